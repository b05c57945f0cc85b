"""Weekly region counts maintained over a stream of silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.marts import WEEK_KEY, countable, with_week
from tripflow.operators.schemas import WEEKLY, conform
from tripflow.plans.warehouse import Warehouse
from tripflow.streaming.tables import append_changes, read_latest

WEEKLY_TABLE = "stream.weekly_counts"


def weekly_count_stream(silver: DataFrame) -> DataFrame:
    """Running count per region, ISO week and calendar year.

    No watermark: a row is counted in its own week however late it arrives.
    State holds one counter per region-week, which grows with weeks, not rows.
    """
    return with_week(countable(silver)).groupBy(*WEEK_KEY).agg(F.count(F.lit(1)).alias("total_trips"))


def run_weekly_stream(silver: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    def on_batch(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("avg_trips_daily", F.col("total_trips") / F.lit(7.0))
        append_changes(warehouse, WEEKLY_TABLE, conform(rows, WEEKLY), batch_id)

    (weekly_count_stream(silver).writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint).foreachBatch(on_batch)
     .trigger(availableNow=True).start().awaitTermination())


def read_weekly_counts(warehouse: Warehouse) -> DataFrame:
    return read_latest(warehouse, WEEKLY_TABLE, WEEKLY.schema, list(WEEK_KEY))
