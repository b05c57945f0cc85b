"""Shards that all hold the sources in the proportions of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.positions import as_fraction, numbered, row_hash


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 17) -> DataFrame:
    """Add `shard` (from 0) and `slot`, the row's place in its shard, to every row.

    Proportional stratified interleaving: the rows of each source are shuffled
    by a seeded hash and ranked; sorting all rows by rank divided by the
    source's size spreads every source evenly over the whole order, which is
    then cut into `shards` runs whose row counts differ by at most one. Each
    shard therefore holds each source in nearly its overall share.

    A NULL source is a source of its own. Equal rows may swap places, so that the
    result is the same in each run. Columns named `shard` or `slot` are replaced. With
    fewer rows than shards some shards stay empty; an empty table gives an
    empty result. Only built-in functions run, and no source or shard has to fit into one
    task.
    """
    kept = rows.drop("shard", "slot")
    count = kept.count()
    hashed = row_hash(kept, seed)
    shuffled = kept.select(
        F.struct(*[F.col(f"`{name}`") for name in kept.columns]).alias("row"),
        F.col(f"`{source}`").alias("stratum"),
        hashed.alias("tie"),
        as_fraction(hashed).alias("at"),
    )
    ranked = numbered(shuffled, "at", ["tie"], by=["stratum"], rows=count)
    spread = ranked.select(
        "row", "tie", ((F.col("position") + 0.5) / F.col("total")).alias("at")
    )
    placed = numbered(spread, "at", ["tie"], rows=count)
    shard = F.expr(f"position * {shards} div total")
    return placed.withColumn("shard", shard.cast("int")).select(
        "row.*",
        "shard",
        F.expr(f"position - (shard * total + {shards - 1}) div {shards}").alias("slot"),
    )
