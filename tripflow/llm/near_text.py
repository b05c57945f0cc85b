"""Near-duplicate texts: a similarity join on sets of word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.byte_text import BASE, in_pieces, mixed, utf8, word_hashes
from tripflow.llm.graph import components
from tripflow.llm.links import link_groups
from tripflow.llm.storage import materialise

SKETCH = 128
SEGMENT = 1 << 20


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's runs of `words` words, without repeats.

    Words are what ASCII white space separates. A shorter text is one run; a text without words has none.
    """
    data, bounds = utf8(column)
    for start, stop in in_pieces(bounds, SEGMENT):
        edges = bounds[start : stop + 1] - bounds[start]
        first, hashes = word_hashes(data[bounds[start] : bounds[stop]], edges)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for step in range(words):
            runs = runs * np.uint64(BASE) + hashes[step : step + len(runs)]
        runs = mixed(runs)
        cuts = np.searchsorted(first, edges)
        for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if high - low >= words:
                yield np.unique(runs[low : high - words + 1])
            elif high > low:
                places = np.arange(1, high - low + 1, dtype=np.uint64)
                yield mixed((hashes[low:high] * mixed(places)).sum(keepdims=True))
            else:
                yield runs[:0]


def sketch(tokens: np.ndarray) -> bytes:
    """The smallest token in each of `SKETCH` equal ranges, cut to 16 bits; 0 for an empty range."""
    ranges = tokens >> np.uint64(64 - SKETCH.bit_length() + 1)
    first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
    out = np.zeros(SKETCH, np.uint16)
    out[ranges[first].astype(np.int64)] = (tokens[first] & np.uint64(0xFFFF)) | np.uint64(1)
    return out.tobytes()


def sampled(tokens: np.ndarray, runs: int) -> np.ndarray:
    """The tokens on which a set takes a path, for each run: on average two, and always one.

    Each run draws by its own hash of the token, so that similar sets mostly draw the same ones.
    """
    drawn = []
    for run in range(runs):
        values = tokens * np.uint64(2 * run + 3) ^ np.uint64(run)
        values = (values ^ (values >> np.uint64(29))) * np.uint64(BASE)
        chosen = values <= max(int(values.min()), (1 << 64) // len(tokens))
        drawn.append(mixed(tokens[chosen] + np.uint64(run)))
    return np.concatenate(drawn).view(np.int64)


def near_texts(
    rows: DataFrame,
    key: str,
    text: str = "text",
    similarity: float = 0.8,
    words: int = 5,
    runs: int = 6,
    small: int = 500,
    depth: int = 3,
) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `kept` for every row of `rows`.

    Two texts are linked if the Jaccard similarity of their sets of `words`-word
    runs is at least `similarity`. `component_id` is the smallest key reachable by links,
    and `kept` marks that row. Texts without words, NULL among them, link with
    nothing. Equal sets are compared once and count as often as they occur. `key` should be
    unique; rows that repeat one get the same result, from one of their texts.

    A chosen-path join finds who to compare: in each of `runs` runs, sets go into
    buckets by shared tokens drawn at random, and buckets above `small` are split again by further
    tokens, up to `depth` levels. Sketches compared within the buckets join sets into groups. In each group all full sets are
    compared, so links are exact; buckets and groups of any size are compared in blocks.
    """
    kind = rows.schema[key].dataType.simpleString()
    source = rows.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"))

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, exact, data, paths = [], [], [], []
            for place, tokens in enumerate(shingle_sets(batch.column("text"), words)):
                if len(tokens):
                    weights = mixed(tokens)
                    places.append(place)
                    exact.append(np.array([tokens.sum(), weights.sum()]).tobytes())
                    data.append(sketch(tokens))
                    paths.append(sampled(tokens, runs))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(places, pa.int64())),
                    pa.array(exact, pa.binary()),
                    pa.array(data, pa.binary()),
                    pa.array(paths, pa.list_(pa.int64())),
                ],
                ["id", "exact", "data", "paths"],
            )

    sketched = materialise(
        source.mapInArrow(sketches, f"id {kind}, exact binary, data binary, paths array<long>")
    )
    distinct = sketched.groupBy("exact").agg(F.min("id").alias("id"), F.count("*").alias("copies")).dropDuplicates(["id"])
    of_first = sketched.select("id", "data", "paths").dropDuplicates(["id"])
    buckets = _buckets(distinct.select("id").join(of_first, "id"), small, depth)
    met = link_groups(
        buckets.join(of_first.select("id", "data"), "id").withColumn("copies", F.lit(1).cast("long")),
        lambda data: _estimated(data) >= similarity - 0.15,
    )
    joined = materialise(components(met.select(F.col("id").alias("a"), F.col("root").alias("b"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column("text"), words)
            data = pa.array([tokens.tobytes() for tokens in found], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("bucket"), batch.column("id"), batch.column("copies"), data],
                ["bucket", "id", "copies", "data"],
            )

    grouped = (
        source.join(joined, F.col("id") == F.col("node"))
        .join(distinct.withColumnRenamed("id", "first"), F.col("id") == F.col("first"))
        .select(F.xxhash64("component").alias("bucket"), "id", "copies", "text")
        .mapInArrow(sets, f"bucket long, id {kind}, copies long, data binary")
    )
    linked = materialise(link_groups(grouped, lambda data: _jaccard(data) >= similarity - 1e-12))
    classes = components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    by_set = (
        distinct.join(links, "id", "left")
        .join(classes, F.col("id") == F.col("node"), "left")
        .select(
            "exact",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    placed = (
        sketched.select(F.col("id").alias("placed"), "exact")
        .join(by_set, "exact")
        .groupBy("placed")
        .agg(F.min("component_id").alias("component_id"), F.max("n_links").alias("n_links"))
    )
    return (
        source.select("id")
        .join(placed, F.col("id") == F.col("placed"), "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )


def _buckets(sets: DataFrame, small: int, depth: int) -> DataFrame:
    """Return (`bucket`, `id`) for all buckets with two sets or more, the large ones split by further tokens."""
    open_ = sets.select("id", "paths", F.explode("paths").alias("bucket"))
    done = None
    for level in range(depth):
        sizes = open_.groupBy("bucket").count().filter("count > 1")
        sized = materialise(open_.join(sizes, "bucket"))
        last = level == depth - 1
        ready = sized.filter(F.lit(True) if last else F.col("count") <= small).select("bucket", "id")
        done = ready if done is None else done.unionByName(ready)
        if last or sized.filter(F.col("count") > small).isEmpty():
            break
        # The next token on a path is the one with the smallest hash for this path.
        following = F.expr("array_min(transform(paths, token -> xxhash64(bucket, token)))")
        open_ = sized.filter(F.col("count") > small).select("id", "paths", following.alias("bucket"))
    return done.distinct()


def _estimated(data: pa.Array) -> np.ndarray:
    """Estimated similarity of all pairs of sketches."""
    values = np.stack([np.frombuffer(raw, np.uint16) for raw in data.to_pylist()])
    equal = np.zeros((len(values), len(values)), np.int16)
    either = np.zeros_like(equal)
    for column in values.T:
        filled = column > 0
        equal += (column[:, None] == column[None, :]) & filled[:, None]
        either += filled[:, None] | filled[None, :]
    return equal / np.maximum(either, 1)


def _jaccard(data: pa.Array) -> np.ndarray:
    """Exact similarity of all pairs of token sets."""
    sets = [np.frombuffer(raw, np.uint64) for raw in data.to_pylist()]
    sizes = np.array([len(one) for one in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    often = count[token] > 1
    owner, token = owner[often], (np.cumsum(count > 1) - 1)[token[often]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
        low, high = np.searchsorted(token, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[low:high], token[low:high] - start] = 1
        common += part @ part.T
    return common / np.maximum(sizes[:, None] + sizes[None, :] - common.astype(np.float64), 1)
