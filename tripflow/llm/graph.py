"""Connected components of graphs of any size, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import materialise


def components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`): each node of `edges` (a, b) and the smallest node it is joined to.

    Nodes may be of any type that sorts. Repeated edges, edges in either
    direction and loops are fine; edges with a NULL end are no edges. Every round hangs each node
    and its neighbours below the smallest of them, until nothing changes; the
    number of rounds grows with the logarithm of the graph's size, and every round is written to shared storage.
    """
    # Written once, loops included: finding the edges may be the costly part.
    found = materialise(
        edges.filter("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    loops = found.filter("high = low").select(F.col("high").alias("node"), F.col("low").alias("component"))
    pairs = found.filter("high <> low")
    before = None
    while (now := _state(pairs)) != before and now[0]:
        before = now
        pairs = materialise(_below(_above(pairs)))
    joined = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    tops = pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))
    return joined.unionByName(tops).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _above(pairs: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest of the node and its neighbours."""
    both = pairs.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        pairs.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("smallest"))
    return (
        both.filter("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _below(pairs: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of these."""
    smallest = pairs.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = pairs.join(smallest, "high").filter("low > smallest").select(F.col("low").alias("high"), "smallest")
    return moved.unionByName(smallest).withColumnRenamed("smallest", "low").distinct()
