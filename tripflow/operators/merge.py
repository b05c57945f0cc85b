"""Insert-if-absent and upsert as joins, for tables stored as plain Parquet.

Parquet has no MERGE, so both are expressed as joins that produce the rows to
append (insert-if-absent) or the complete next snapshot (upsert).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not yet in the target (a left anti join; stored rows never change).

    Callers route rows with a NULL key around this, each under a key of its own,
    since NULL never equals anything. Repeated target keys need no distinct
    first: an anti join only asks whether a match exists.

    When the candidate keys are few (one delivery against years of history),
    they are broadcast and the stored keys are only scanned against them, so
    the large target is never shuffled; the small set of keys found is then
    anti-joined. Otherwise both sides shuffle on the key.
    """
    from tripflow.operators.joins import BROADCAST_ROW_LIMIT

    keys = rows.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.limit(BROADCAST_ROW_LIMIT + 1).count() > BROADCAST_ROW_LIMIT:
        return rows.join(target.select(key), key, "left_anti")
    found = target.select(key).join(F.broadcast(keys), key, "left_semi").distinct()
    return rows.join(found, key, "left_anti")


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], values: list[str],
           now: datetime | Column) -> DataFrame:
    """Next snapshot of ``target`` after merging ``updates`` on ``keys``.

    New keys are inserted with both timestamps from ``now``; matched keys take
    every value column (NULL included) and a new ``last_updated`` even when
    nothing changed, and keep ``inserted_at``; keys only in the target stay as
    stored. Adds ``action``: 'inserted', 'updated' or 'kept'.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp_ntz")
    t = target.dropDuplicates(keys).select(
        *keys, *[F.col(v).alias(f"_t_{v}") for v in values],
        F.col("last_updated").alias("_t_last_updated"), F.col("inserted_at").alias("_t_inserted_at"),
        F.lit(True).alias("_in_target"))
    u = updates.select(*keys, *[F.col(v).alias(f"_u_{v}") for v in values], F.lit(True).alias("_in_updates"))
    joined = t.join(u, keys, "full_outer")
    in_t, in_u = F.col("_in_target").isNotNull(), F.col("_in_updates").isNotNull()
    return joined.select(
        *keys,
        *[F.when(in_u, F.col(f"_u_{v}")).otherwise(F.col(f"_t_{v}")).alias(v) for v in values],
        F.when(in_u, now_col).otherwise(F.col("_t_last_updated")).alias("last_updated"),
        F.when(in_t, F.col("_t_inserted_at")).otherwise(now_col).alias("inserted_at"),
        F.when(in_t & in_u, F.lit("updated")).when(in_u, F.lit("inserted")).otherwise(F.lit("kept")).alias("action"),
    )


def insert_new(target: DataFrame, candidates: DataFrame, key: str, row_id: str, order: list[str]) -> DataFrame:
    """Candidates to insert into a table with a unique, nullable key.

    For each non-NULL key absent from the target, the first candidate by
    ``order`` (later candidates lose to earlier inserted ones); every
    candidate with a NULL key whose ``row_id`` is not yet stored, so a rerun
    inserts none of them again.
    """
    keyed = candidates.where(F.col(key).isNotNull())
    first = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(
        F.col("_rn") == 1).drop("_rn")
    new_keyed = insert_if_absent(target, first, key)
    new_unkeyed = candidates.where(F.col(key).isNull()).join(target.select(row_id), row_id, "left_anti")
    return new_keyed.unionByName(new_unkeyed)
