"""Passages that occur more than once anywhere in a corpus, found exactly, to the byte."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.byte_text import BASE, utf8
from tripflow.llm.sieve import sift
from tripflow.llm.storage import materialise

SEGMENT = 1 << 16
LARGEST_GROUP = 100_000


def anchors(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """Places whose `gram` bytes stand for every string of `length` bytes around them.

    Each place is valued by a hash of its next eight bytes. In every string, the places of lowest
    value that have `gram` bytes after them are anchors. They depend on the string alone, so
    two equal strings have the same anchors at the same places. About 2 of
    `length - gram` places are anchors.
    """
    width, found = length - gram + 1, []
    for start in range(0, max(0, len(data) - length + 1), SEGMENT):
        piece = data[start : start + SEGMENT + length - 1]
        words = np.ndarray(len(piece) - gram + 1, "<u8", piece, strides=(1,))
        values = ((words * np.uint64(BASE)) >> np.uint64(32)).astype(np.uint32)
        lowest = sliding(values, width, np.minimum)
        # A place is an anchor if its value is the lowest of some window that holds it.
        edge = np.zeros(width - 1, np.uint32)
        highest = sliding(np.concatenate([edge, lowest, edge]), width, np.maximum)
        found.append(start + np.flatnonzero(highest == values))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest value of every window of `width`, from windows that double."""
    count, reached, best = len(values) - width + 1, 1, values
    while 2 * reached <= width:
        best = pick(best[:-reached], best[reached:])
        reached *= 2
    return pick(best[:count], best[width - reached : width - reached + count])


def shared(one: bytes, two: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(one), len(two))
    if one[:high] == two[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if one[low:middle] == two[low:middle] else (low, middle)
    return low


def reach(lefts: list[bytes], rights: list[bytes], room: int) -> list[tuple[int, int]]:
    """How far each occurrence of one gram repeats to the left and to the right of it.

    `lefts` hold the bytes before the gram, nearest first, `rights` those after it. Only
    repeats of `room` bytes or more besides the gram count; others give (-1, -1).

    The occurrences, sorted by what follows, are a suffix array; a scan with a
    stack visits its common-prefix intervals, each a group that shares the same next `common`
    bytes. A group whose members all differ to the left within the room left
    over is dropped; otherwise the members that extend alike get that extension.
    """
    count = len(lefts)
    order = sorted(range(count), key=rights.__getitem__)
    by_left = sorted(range(count), key=lefts.__getitem__)
    place = np.empty(count, np.int64)
    place[by_left] = np.arange(count)
    by_right = place[order]
    nearest = lowest_between([shared(lefts[a], lefts[b]) for a, b in pairwise(by_left)])
    best_left, best_right = np.full(count, -1), np.full(count, -1)

    def visit(common: int, low: int, high: int) -> None:
        members = np.sort(by_right[low : high + 1])
        alike = nearest(members[:-1], members[1:])
        far = np.maximum(np.append(alike, -1), np.insert(alike, 0, -1))
        enough = far + common >= room
        chosen = members[enough]
        best_left[chosen] = np.maximum(best_left[chosen], far[enough])
        best_right[chosen] = np.maximum(best_right[chosen], common)

    stack = [(0, 0)]
    for rank in range(1, count + 1):
        common = shared(rights[order[rank - 1]], rights[order[rank]]) if rank < count else -1
        low = rank - 1
        while stack and common < stack[-1][0]:
            depth, low = stack.pop()
            if low < rank - 1:
                visit(depth, low, rank - 1)
        if rank < count and (not stack or common > stack[-1][0]):
            stack.append((common, low))
    return list(zip(best_left[place].tolist(), best_right[place].tolist(), strict=True))


def lowest_between(values: list[int]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that gives the lowest of values[start:end] for many ranges at once."""
    levels = [np.array(values, np.int64)]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        step = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))

    def lowest(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        level = np.frexp(ends - starts)[1] - 1
        out = np.empty(len(starts), np.int64)
        for depth in np.unique(level):
            at = level == depth
            out[at] = np.minimum(levels[depth][starts[at]], levels[depth][ends[at] - (1 << depth)])
        return out

    return lowest


def repeated_spans(
    rows: DataFrame,
    key: str,
    text: str = "text",
    length: int = 400,
    gram: int = 128,
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """Return `key`, `version` (a hash of the text) and `spans`, the repeated stretches of each text.

    A byte is in a span if a string of `length` bytes that covers it starts
    anywhere else too, in the same text or another. Spans are (start, end) in UTF-8 bytes, sorted,
    neither touching nor overlapping; texts without any have no row. Nothing matches across
    two texts. NULL, empty and shorter texts have no spans; equal rows count as repeats of each other.

    Instead of all suffixes, only those at anchors are compared (see
    `anchors`): every repeated string holds one. Anchors whose gram is unique fall away first. Of the others,
    those with equal surroundings need no comparison; the different
    surroundings of a gram are compared by `reach`, or, beyond `largest_group` of them, by
    counting all their strings, which spreads over any number of tasks.
    """
    room = length - gram
    texts = rows.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            places, _ = _inside(anchors(data, length, gram), bounds, gram)
            yield pa.RecordBatch.from_arrays([_hashed(data, places, gram)], ["gram"])

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            places, owner = _inside(anchors(data, length, gram), bounds, gram)
            starts = np.maximum(bounds[owner], places - room)
            ends = np.minimum(bounds[owner + 1], places + gram + room)
            view = memoryview(data)
            around = [xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(owner)),
                    batch.column("version").take(pa.array(owner)),
                    _hashed(data, places, gram),
                    pa.array(places - bounds[owner]),
                    pa.array((places - starts).astype(np.int32)),
                    pa.array((ends - places - gram).astype(np.int32)),
                    pa.array(around, pa.binary()),
                ],
                ["key", "version", "gram", "place", "before", "after", "around"],
            )

    kind = rows.schema[key].dataType.simpleString()
    versioned = texts.withColumn("version", F.xxhash64("text"))
    long_enough = versioned.filter(F.octet_length("text") >= length)
    frequent = (
        long_enough.select("text")
        .mapInArrow(grams, "gram long")
        .groupBy("gram")
        .count()
        .filter("count > 1")
        .select("gram")
    )
    found = long_enough.mapInArrow(
        surroundings,
        f"key {kind}, version long, gram long, place long, before int, after int, around binary",
    )
    repeated = materialise(found.join(frequent, "gram"))

    same = ["gram", "before", "after", "around"]
    kinds = (
        repeated.groupBy(*same)
        .agg(F.count("*").alias("n"), F.min(F.struct("key", "version", "place")).alias("first"))
        .withColumn("alone", F.expr("int(n = 1)"))
    )
    # Only grams with an occurrence unlike all others need a comparison of bytes.
    unsure = (
        kinds.groupBy("gram")
        .agg(F.count("*").alias("kinds"), F.max("alone").alias("alone"))
        .filter("kinds > 1 AND alone = 1")
        .select("gram", "kinds")
    )
    asked = materialise(kinds.join(unsure, "gram").select(*same, "first", "kinds", "n"))

    def wanted(chosen: Column) -> DataFrame:
        """The bytes around the chosen occurrences; only texts that hold one are shuffled."""
        by_text = (
            asked.filter(chosen)
            .groupBy("first.key", "first.version")
            .agg(F.collect_list(F.struct(*same, "first.place", "kinds", "n")).alias("asked"))
            .withColumnsRenamed({"key": "asked_key", "version": "asked_version"})
        )
        holding, _ = sift(versioned, F.xxhash64("key", "version"), asked.select(F.xxhash64("first.key", "first.version")))
        return (
            holding.join(
                by_text,
                F.col("key").eqNullSafe(F.col("asked_key")) & (F.col("version") == F.col("asked_version")),
            )
            .dropDuplicates(["key", "version"])
            .select(F.encode("text", "UTF-8").alias("raw"), F.explode("asked").alias("one"))
            .select(
                "one.*",
                F.expr(f"substring(raw, int(one.place - one.before + 1), one.before + {gram} + one.after)").alias("bytes"),
            )
            .drop("place")
        )

    extents = _compared(wanted(F.col("kinds") <= largest_group), gram, room)
    if not asked.filter(F.col("kinds") > largest_group).isEmpty():
        extents = extents.unionByName(_counted(materialise(wanted(F.col("kinds") > largest_group)), length, gram))

    certain = kinds.filter(f"n > 1 AND before + after >= {room}").select(
        *same, F.col("before").alias("left"), F.col("after").alias("right")
    )
    spans = (
        repeated.join(certain.unionByName(extents), same)
        .select(
            "key",
            "version",
            F.struct((F.col("place") - F.col("left")).alias("start"),
                     (F.col("place") + gram + F.col("right")).alias("end")).alias("span"),
        )
        .groupBy("key", "version")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    return spans.select("key", "version", F.expr(_JOINED).alias("spans")).withColumnRenamed("key", key)


def _inside(places: np.ndarray, bounds: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The places whose gram ends within its text, and the number of that text."""
    owner = np.searchsorted(bounds, places, "right") - 1
    whole = places + gram <= bounds[owner + 1]
    return places[whole], owner[whole]


def _hashed(data: np.ndarray, places: np.ndarray, gram: int) -> pa.Array:
    view = memoryview(data)
    hashes = [xxhash.xxh3_64_intdigest(view[place : place + gram]) for place in places.tolist()]
    return pa.array(np.array(hashes, np.uint64).view(np.int64))


# Joins sorted spans that touch or overlap: the last one grows, or a new one begins.
_JOINED = """
    aggregate(spans, cast(array() AS array<struct<start: bigint, end: bigint>>), (done, span) ->
        CASE WHEN size(done) > 0 AND element_at(done, -1).end >= span.start
        THEN concat(slice(done, 1, size(done) - 1), array(struct(
            element_at(done, -1).start AS start, greatest(element_at(done, -1).end, span.end) AS end)))
        ELSE concat(done, array(span)) END)
"""
_EXTENT = "gram long, before int, after int, around binary, left int, right int"


def _compared(wanted: DataFrame, gram: int, room: int) -> DataFrame:
    """Extents from `reach`, one group of surroundings after the other."""

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for _, members in groupby(groups(batches), key=lambda row: row["gram"]):
            group = list(members)
            lefts = [row["bytes"][: row["before"]][::-1] for row in group]
            rights = [row["bytes"][row["before"] + gram :] for row in group]
            for row, (left, right) in zip(group, reach(lefts, rights, room), strict=True):
                if left >= 0 and row["n"] == 1:
                    out.append((row["gram"], row["before"], row["after"], row["around"], left, right))
            if len(out) > 10_000:
                yield _extents(out)
                out = []
        yield _extents(out)

    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return wanted.repartition(tasks, "gram").sortWithinPartitions("gram").mapInArrow(run, _EXTENT)


def _extents(rows: list[tuple]) -> pa.RecordBatch:
    names = ["gram", "before", "after", "around", "left", "right"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)], names
    )


def _counted(wanted: DataFrame, length: int, gram: int) -> DataFrame:
    """Extents from counting every string of `length` bytes around the gram, for groups of any size."""
    strings = wanted.filter(f"before + after + {gram} >= {length}").select(
        "gram", "before", "after", "around", "n",
        F.posexplode(
            F.expr(f"transform(sequence(1, before + after + {gram - length + 1}),"
                   f" at -> unhex(md5(substring(bytes, at, {length}))))")
        ).alias("at", "string"),
    )
    often = (
        strings.groupBy("gram", "string", (F.col("before") - F.col("at")).alias("back"))
        .agg(F.count("*").alias("times"))
        .filter("times > 1")
    )
    return (
        strings.withColumn("back", F.col("before") - F.col("at"))
        .filter("n = 1")
        .join(often, ["gram", "string", "back"])
        .groupBy("gram", "before", "after", "around")
        .agg(
            F.max("back").cast("int").alias("left"),
            (F.lit(length - gram) - F.min("back")).cast("int").alias("right"),
        )
    )


def cut_spans(rows: DataFrame, spans: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Add `spans` and `kept`, the text's UTF-8 bytes outside them, to every row.

    `spans` comes from `repeated_spans` over the same rows. NULL counts as an empty text. Columns
    of these names are replaced.
    """
    found = materialise(spans.select(
        F.col(f"`{key}`").alias("spans_key"), F.col("version").alias("spans_version"), "spans"
    ))
    version = F.xxhash64(F.col(f"`{text}`"))
    holding, clean = sift(
        rows.drop("spans", "kept"), F.xxhash64(F.col(f"`{key}`"), version), found.select(F.xxhash64("spans_key", "spans_version"))
    )
    kept = """
        aggregate(
            transform(sequence(0, size(spans)), i -> struct(
                if(i = 0, 0L, spans[i - 1].end) AS start,
                if(i = size(spans), bigint(octet_length(raw)), spans[i].start) AS end)),
            X'', (done, part) -> concat(done, substring(raw, int(part.start + 1), int(part.end - part.start))))
    """
    return (
        holding.join(
            found, F.col(f"`{key}`").eqNullSafe(F.col("spans_key")) & (version == F.col("spans_version")), "left"
        )
        .drop("spans_key", "spans_version")
        .unionByName(clean.withColumn("spans", F.lit(None).cast(found.schema["spans"].dataType)))
        .withColumn("raw", F.encode(F.coalesce(F.col(f"`{text}`"), F.lit("")), "UTF-8"))
        .withColumn("kept", F.when(F.col("spans").isNull(), F.col("raw")).otherwise(F.expr(kept)))
        .drop("raw")
    )
