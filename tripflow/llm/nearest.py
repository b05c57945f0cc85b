"""Approximate nearest neighbours by inner product, with a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.links import tables_by_key
from tripflow.llm.near_vectors import unit_vectors
from tripflow.llm.storage import materialise

SAMPLE_ROWS = 20_000
BLOCK_ROWS = 8_000


class Forest:
    """Trees of equal depth; each node splits at the median of a random projection.

    Nodes are numbered as in a heap: the children of node n are 2n and 2n + 1, and the root is 1.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.depth, self.first_leaf = depth, 1 << depth
        self.planes = rng.standard_normal((trees, self.first_leaf, sample.shape[1]))
        self.planes /= np.sqrt((self.planes**2).sum(axis=2, keepdims=True))
        self.middles = np.zeros((trees, self.first_leaf))
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for _ in range(depth):
                sides = (sample * self.planes[tree][node]).sum(axis=1)
                for one in np.unique(node):
                    self.middles[tree, one] = np.median(sides[node == one])
                node = 2 * node + (sides > self.middles[tree][node])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.empty((len(vectors), len(self.planes)), np.int64)
        for tree, planes in enumerate(self.planes):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                sides = (vectors * planes[node]).sum(axis=1)
                node = 2 * node + (sides > self.middles[tree][node])
            out[:, tree] = node - self.first_leaf
        return out

    def search(self, vector: np.ndarray, visits: int) -> list[tuple[int, int]]:
        """The `visits` most promising leaves of all trees, as (tree, leaf).

        One queue holds open nodes of all trees, the one whose boundaries the query violates least first.
        """
        sides = self.planes @ vector - self.middles
        queue, found = [(0.0, tree, 1) for tree in range(len(self.planes))], []
        while queue and len(found) < visits:
            cost, tree, node = heappop(queue)
            while node < self.first_leaf:
                side = sides[tree, node]
                near = 2 * node + int(side > 0)
                heappush(queue, (cost + float(side * side), tree, near ^ 1))
                node = near
            found.append((tree, node - self.first_leaf))
        return found


def nearest(
    rows: DataFrame,
    key: str,
    asks: Column,
    vector: str = "embedding",
    count: int = 20,
    trees: int = 3,
    depth: int = 5,
    visited: float = 0.5,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 5,
) -> DataFrame:
    """Return the `count` nearest rows found for each row that meets `asks`, by largest inner product.

    The result has `query_id`, `rank` from 1, `key` and `score`, the inner product of the original
    vectors in double precision; ties go to the smaller key. A row is never its own
    neighbour. Vectors that are NULL, empty or zero, or hold NULL or non-finite values take
    no part. With fewer candidates than `count`, a query gets those there are.

    The trees' splits are fitted to at most `sample_rows` vectors; every row is then filed in a leaf of each
    tree. A query visits the share `visited` of all leaves, best first over all trees, and is scored
    exactly against all rows in them. Leaves and their queries are cut into blocks, so that one
    with a third of all rows is no single task.
    """
    kind = rows.schema[key].dataType.simpleString()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = rows.select(
        F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"), asks.alias("asks")
    )

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, _ = unit_vectors(batch.column("vector"))
            kept = batch.take(pa.array(places))
            data = [np.asarray(one, np.float64).tobytes() for one in kept.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [kept.column("id"), kept.column("asks"), pa.array(data, pa.binary())], ["id", "asks", "data"]
            )

    vectors = materialise(source.mapInArrow(usable, f"id {kind}, asks boolean, data binary"))
    sample = [np.frombuffer(r["data"]) for r in vectors.orderBy(F.xxhash64("id")).limit(sample_rows).select("data").collect()]
    empty = f"query_id {kind}, rank int, {key} {kind}, score double"
    if not sample:
        return rows.sparkSession.createDataFrame([], empty)
    shared = rows.sparkSession.sparkContext.broadcast(Forest(np.stack(sample), trees, depth, seed))
    visits = max(1, round(visited * trees * 2**depth))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(np.stack([np.frombuffer(raw) for raw in batch.column("data").to_pylist()]))
                numbered = leaves + np.arange(trees) * forest.first_leaf
                yield _placed(batch, list(numbered))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            found = [
                np.array([tree * forest.first_leaf + leaf for tree, leaf in forest.search(np.frombuffer(raw), visits)])
                for raw in batch.column("data").to_pylist()
            ]
            if found:
                yield _placed(batch, found)

    form = f"leaf long, id {kind}, data binary"
    stored = vectors.select("id", "data").mapInArrow(filed, form)
    queries = vectors.filter("asks").select("id", "data").mapInArrow(asked, form)
    blocks = _blocks(stored, "blocks").join(_blocks(queries, "parts"), "leaf")
    both = (
        stored.join(blocks, "leaf")
        .select("leaf", F.expr("int(pmod(xxhash64(id), blocks))").alias("block"),
                F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(0).alias("side"), "id", "data")
        .unionByName(
            queries.join(blocks, "leaf").select(
                "leaf", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
                F.expr("int(pmod(xxhash64(id), parts))").alias("part"), F.lit(1).alias("side"), "id", "data")
        )
    )
    place = ["leaf", "block", "part"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in tables_by_key(batches, place):
            side = group.column("side").to_numpy()
            values = np.stack([np.frombuffer(raw) for raw in group.column("data").to_pylist()])
            ids = group.column("id").combine_chunks()
            first = int(np.searchsorted(side, 1))
            if first in (0, len(side)):
                continue
            # Rows are sorted by id, so a row's place stands for its id where scores tie.
            order = ids.to_numpy(zero_copy_only=False)
            for start in range(first, len(side), 500):
                asking = slice(start, start + 500)
                scores = values[asking] @ values[:first].T
                scores[order[asking][:, None] == order[None, :first]] = -np.inf
                # A matrix product rounds by position: equal vectors must tie, and all trees agree on a score.
                owner, found_at = np.nonzero(_best(np.round(scores, 12), count))
                exact = (values[owner + start] * values[found_at]).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner + start)), ids.take(pa.array(found_at)), pa.array(exact)],
                    ["query_id", "id", "score"],
                )

    found = (
        both.repartition(tasks, *place)
        .sortWithinPartitions(*place, "side", "id")
        .mapInArrow(scored, f"query_id {kind}, id {kind}, score double")
    )
    # An aggregate per query keeps each neighbour once, though several trees found it.
    return (
        found.groupBy("query_id")
        .agg(F.collect_set(F.struct((-F.col("score")).alias("below"), "id")).alias("found"))
        .select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, count)).alias("place", "one"))
        .select(
            "query_id",
            (F.col("place") + 1).cast("int").alias("rank"),
            F.col("one.id").alias(key),
            (-F.col("one.below")).alias("score"),
        )
    )


def _placed(batch: pa.RecordBatch, leaves: list[np.ndarray]) -> pa.RecordBatch:
    owner = pa.array(np.repeat(np.arange(batch.num_rows), [len(one) for one in leaves]))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(leaves)), batch.column("id").take(owner), batch.column("data").take(owner)],
        ["leaf", "id", "data"],
    )


def _blocks(placed: DataFrame, name: str) -> DataFrame:
    return placed.groupBy("leaf").count().select("leaf", F.expr(f"int(ceil(count / {BLOCK_ROWS}))").alias(name))


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Mark the `count` largest scores of each row; among equal ones, those further left."""
    usable = np.isfinite(scores)
    if scores.shape[1] <= count:
        return usable
    edge = -np.partition(-scores, count - 1, axis=1)[:, count - 1 : count]
    above, level = scores > edge, scores == edge
    room = count - above.sum(axis=1, keepdims=True)
    return usable & (above | (level & (np.cumsum(level, axis=1) <= room)))
