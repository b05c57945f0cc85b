"""The trie of conversations that begin alike, and what sharing their beginnings would save."""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import add
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import materialise

NODE = ["depth", "high", "low"]
# Nodes are dealt to shards by their path up to this depth, so that most subtrees stay whole.
PATH = [f"turn_{place}" for place in range(1, 9)]
IDS_PER_CHUNK = 10_000

Message = tuple[int, ...]


class SpillingQueue:
    """A priority queue of messages, tuples of `width` integers, with at most `limit` of them in memory.

    Beyond that, those held are written in order to an unnamed file, which lives and dies with the task, and read
    back one by one as their turn comes.
    """

    def __init__(self, width: int, limit: int) -> None:
        self.record, self.limit = struct.Struct(f"<{width}q"), limit
        self.held: list[Message] = []
        self.runs: list[tuple[Message, int, Iterator[bytes]]] = []
        self.spills = 0

    def push(self, message: Message) -> None:
        heapq.heappush(self.held, message)
        if len(self.held) > self.limit:
            run = TemporaryFile()
            run.writelines(self.record.pack(*one) for one in sorted(self.held))
            run.seek(0)
            self.held = []
            self.spills += 1
            self._next(self.spills, iter(lambda: run.read(self.record.size), b""))

    def _next(self, number: int, run: Iterator[bytes]) -> None:
        for packed in run:
            heapq.heappush(self.runs, (self.record.unpack(packed), number, run))
            break

    def first(self) -> Message | None:
        """The smallest message, which stays in the queue."""
        heads = [self.held[0]] if self.held else []
        return min(heads + [self.runs[0][0]] if self.runs else heads, default=None)

    def pop(self) -> Message:
        if self.held and self.held[0] == self.first():
            return heapq.heappop(self.held)
        message, number, run = heapq.heappop(self.runs)
        self._next(number, run)
        return message


def subtree_totals(nodes: Iterable[tuple], limit: int = 200_000) -> Iterator[tuple[int, ...]]:
    """Sum the values of each node over its subtree, by time-forward processing of the nodes of one shard.

    `nodes` are (depth, high, low, parent's high, parent's low, leaves, saved), deepest first, then by high and low.
    Each node's totals wait in a queue until its parent comes. `leaves` None stands for 1 if no child is in the
    shard, else 0. Yields (depth, high, low, children, leaves, saved, inside) for every node. Children whose parent
    is in another shard are summed up in a row of that parent, with `inside` 0.
    """
    queue = SpillingQueue(6, limit)

    def received() -> Message:
        """Take all messages to the same node as the first one and add them up."""
        message = queue.pop()
        node, sums = message[:3], message[3:]
        while (following := queue.first()) and following[:3] == node:
            sums = tuple(map(add, sums, queue.pop()[3:]))
        return sums

    def strays(before: Message | None) -> Iterator[tuple[int, ...]]:
        """Messages to nodes that have not come by now and so are in other shards."""
        while (message := queue.first()) and (before is None or message[:3] < before):
            yield -message[0], *message[1:3], *received(), 0

    for depth, high, low, parent_high, parent_low, leaves, saved in nodes:
        yield from strays((-depth, high, low))
        message = queue.first()
        children, below, saved_below = received() if message and message[:3] == (-depth, high, low) else (0, 0, 0)
        own = (0 if children else 1) if leaves is None else leaves
        yield depth, high, low, children, own + below, saved + saved_below, 1
        if depth:
            queue.push((1 - depth, parent_high, parent_low, 1, own + below, saved + saved_below))
    yield from strays(None)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns], strict=True)


def _batches(rows: Iterable[tuple], names: list[str], kinds: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    for _, part in groupby(enumerate(rows), lambda numbered: numbered[0] // 10_000):
        columns = zip(*[row for _, row in part], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(one, kind) for one, kind in zip(columns, kinds, strict=True)], names)


def _totals(nodes: DataFrame, limit: int) -> DataFrame:
    """`subtree_totals` of each partition of `nodes`, sorted in reverse level order by Spark."""
    names = [*NODE, "children", "leaves", "saved", "inside"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(subtree_totals(_rows(batches), limit), names, [pa.int64()] * len(names))

    ordered = nodes.sortWithinPartitions(F.desc("depth"), "high", "low")
    return ordered.select(*NODE, "parent_high", "parent_low", "leaves", "saved").mapInArrow(
        run, ", ".join(f"{name} long" for name in names)
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", order: str = "turn",
    role: str = "role", text: str = "text", queued: int = 200_000,
) -> tuple[DataFrame, DataFrame]:
    """Build the trie of all conversations' beginnings; returns (nodes, ends).

    A node stands for a distinct sequence of first turns (role and text); the root, for none. `nodes` has `depth`,
    `high` and `low` (together the node's id), `conv_id` (its smallest conversation), `parent_conv_id` (the parent's;
    NULL at the root), `n_convs` (conversations that start with it), `n_children`, `n_leaves` (nodes without children
    in its subtree, itself included) and `saved_tokens`: over the subtree, the characters of each node's last text
    times the conversations beyond the first. `ends` has the id of the node at which each conversation ends.

    `conversations` may name further keys, whose conversations have no turns. Turns are ordered by `order`, NULL
    first; those that tie are put in an order of their own. NULL roles and texts count as empty, repeated rows as
    turns of their own; rows without a key are left out. Without conversations there are no nodes.

    Totals run up the trie within shards first. What shards owe to nodes of others is then added along the paths of
    those nodes alone, of which each shard has few. `queued` messages are held in memory before a queue spills.
    """
    spark = turns.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = materialise(_steps(turns, key, order, role, text))
    first = steps.filter("depth = 1").select("conv_id")
    bare = first.limit(0) if conversations is None else (
        conversations.select(F.col(f"`{key}`").alias("conv_id")).dropna().distinct().join(first, "conv_id", "left_anti")
    )
    root = first.unionByName(bare).agg(
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("high"), F.lit(0).cast("long").alias("low"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.lit(0).cast("long").alias("saved"),
    ).filter("n_convs > 0")
    nodes = materialise(
        steps.groupBy(*NODE)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
             *[F.first(name).alias(name) for name in ("parent_high", "parent_low", "chars", *PATH)])
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars"))
        .drop("chars")
        .unionByName(root, allowMissingColumns=True)
    )
    dealt = nodes.withColumn("leaves", F.lit(None).cast("long")).repartitionByRange(shards, *PATH, "conv_id", "depth")
    summed = materialise(_totals(dealt, queued))
    inside = summed.filter("inside = 1").drop("inside")
    owed = materialise(
        summed.filter("inside = 0")
        .groupBy(*NODE)
        .agg(*[F.sum(name).alias(f"owed_{name}") for name in ("children", "leaves", "saved")])
        .join(inside.select(*NODE, "children"), NODE)
        # A node whose children are all elsewhere was taken for a leaf.
        .withColumn("owed_leaves", F.col("owed_leaves") - (F.col("children") == 0).cast("long"))
        .drop("children")
    )
    extra = _totals(_paths_to(owed, nodes, steps), queued).select(
        *NODE, F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved")
    )
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    found = (
        nodes.select(*NODE, "parent_high", "parent_low", "conv_id", "n_convs")
        .join(parents, ["depth", "parent_high", "parent_low"], "left")
        .join(inside, NODE)
        .join(owed.select(*NODE, "owed_children").join(extra, NODE, "right"), NODE, "left")
    )

    def whole(local: str, more: str):
        return F.col(local) + F.coalesce(more, F.lit(0))

    ends = steps.filter("last").select(*NODE, "conv_id").unionByName(
        bare.select(*[F.lit(0).cast("long").alias(name) for name in NODE], "conv_id")
    )
    return found.select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", whole("children", "owed_children").alias("n_children"),
        whole("leaves", "more_leaves").alias("n_leaves"), whole("saved", "more_saved").alias("saved_tokens"),
    ), ends


def _steps(turns: DataFrame, key: str, order: str, role: str, text: str) -> DataFrame:
    """Every conversation's path: the nodes it passes, each with its parent and the characters of its last text.

    A node's id is its depth and 128 bits that all turns up to it, with their places, leave when combined.
    """
    said = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")) for name in (role, text)]
    hashed = turns.filter(F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").alias("conv_id"), F.col(f"`{order}`").alias("at"), F.length(said[1]).cast("long").alias("chars"),
        *[F.xxhash64(F.lit(seed), *said).alias(name) for seed, name in enumerate(("one", "two"))],
    )
    own = Window.partitionBy("conv_id")
    placed = hashed.withColumn(
        "depth", F.row_number().over(own.orderBy(F.asc_nulls_first("at"), "one", "two", "chars")).cast("long")
    )
    up_to = own.orderBy("depth")
    so_far = up_to.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = placed.select(
        "conv_id", "depth", "chars",
        *[F.bit_xor(F.xxhash64(F.lit(seed), "depth", "one", "two")).over(so_far).alias(name)
          for seed, name in enumerate(("high", "low"))],
        *[F.nth_value("one", place).over(so_far).alias(name) for place, name in enumerate(PATH, 1)],
        F.lead("depth").over(up_to).isNull().alias("last"),
    )
    return walked.withColumns({
        f"parent_{name}": F.lag(name, 1, 0).over(up_to) for name in ("high", "low")
    })


def _paths_to(owed: DataFrame, nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """The nodes that are owed something and all above them, in one partition.

    Only parents that a shard shares with another are owed something: at most a path or so for each shard.
    """
    ends = owed.join(nodes, NODE).groupBy("conv_id").agg(F.max("depth").alias("deepest"))
    parts = [
        steps.join(ends, "conv_id").filter("depth <= deepest").select(*NODE, "parent_high", "parent_low"),
        owed.limit(1).select(*[F.lit(0).cast("long").alias(name) for name in (*NODE, "parent_high", "parent_low")]),
    ]
    return (
        reduce(DataFrame.unionByName, parts)
        .dropDuplicates(NODE)
        .join(owed, NODE, "left")
        .select(*NODE, "parent_high", "parent_low",
                *[F.coalesce(f"owed_{name}", F.lit(0)).alias(name) for name in ("leaves", "saved")])
        .coalesce(1)
    )


def id_digests(rows: DataFrame, by: list[str], key: str) -> DataFrame:
    """`ids_sha256`, the SHA-256 of the comma-joined integer ids of each group, in order.

    Tasks join up to `IDS_PER_CHUNK` ids each, whatever group they are of; only these chunks meet in their
    group's task, which reads them in order and keeps none. `by` names columns of type long.
    """
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width, kinds = len(by), [pa.int64()] * (len(by) + 1) + [pa.string()]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunks() -> Iterator[tuple]:
            numbered = enumerate(_rows(batches))
            for (*group, _), part in groupby(numbered, lambda one: (*one[1][:width], one[0] // IDS_PER_CHUNK)):
                ids = [row[-1] for _, row in part]
                yield *group, ids[0], ",".join(map(str, ids))

        return _batches(chunks(), [*by, "first_id", "ids"], kinds)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for group, part in groupby(_rows(batches), lambda row: row[:width]):
                found, gap = sha256(), b""
                for row in part:
                    found.update(gap + row[-1].encode())
                    gap = b","
                yield *group, found.hexdigest()

        return _batches(digests(), [*by, "ids_sha256"], kinds[1:])

    columns = ", ".join(f"{name} long" for name in by)
    joined = (
        rows.select(*by, F.col(key).cast("long"))
        .repartitionByRange(shards, *by, key)
        .sortWithinPartitions(*by, key)
        .mapInArrow(join, f"{columns}, first_id long, ids string")
    )
    return (
        joined.repartition(shards, *by)
        .sortWithinPartitions(*by, "first_id")
        .mapInArrow(digest, f"{columns}, ids_sha256 string")
    )
