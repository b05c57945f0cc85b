"""The run log: start and end events folded into one row per logged step.

Events may repeat and arrive in any order. Every fold below is an aggregate
of minima and maxima, so repeated events change nothing and arrival order
does not matter; the same expressions serve batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "processing"
END_STATUSES = ("success", "fail")


def fold_expressions() -> list[F.Column]:
    """Aggregates over one log_id's events giving the start and the final end event."""
    is_start = F.col("status") == START
    is_end = F.col("status").isin(*END_STATUSES)
    return [
        F.min_by(F.struct("event_time", "table_name", "source_file"),
                 F.when(is_start, F.struct("event_time", "event_id"))).alias("start"),
        F.max_by(F.struct("event_time", "status", "records_inserted", "error_message", "table_name", "source_file"),
                 F.when(is_end, F.struct("event_time", "event_id"))).alias("end"),
    ]


def fold_columns(partial: DataFrame) -> DataFrame:
    """Turn the start and end structs of a fold into the audit row columns."""
    has_end = F.col("end").isNotNull()
    start_time = F.col("start.event_time")
    end_time = F.col("end.event_time")
    return partial.select(
        "log_id",
        F.coalesce(F.col("start.table_name"), F.col("end.table_name")).alias("table_name"),
        F.coalesce(F.col("start.source_file"), F.col("end.source_file")).alias("source_file"),
        start_time.alias("execution_start"),
        end_time.alias("execution_end"),
        F.when(has_end, F.col("end.status")).otherwise(F.lit(START)).alias("status"),
        F.when(has_end, F.coalesce(F.col("end.records_inserted"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("records_inserted"),
        F.col("end.error_message").alias("error_message"),
        (end_time - start_time).alias("execution_time_seconds"),
    )


def fold_log(events: DataFrame) -> DataFrame:
    """One row per log_id: table, source, start, end, status, count, error and duration."""
    return fold_columns(events.groupBy("log_id").agg(*fold_expressions()))


def latest_per_table(folded: DataFrame) -> DataFrame:
    """Per table, the step with the latest start (ties: larger log_id)."""
    order = F.struct(F.col("execution_start"), F.col("log_id"))
    latest = folded.groupBy("table_name").agg(
        F.max_by(F.struct("status", "execution_start", "execution_end", "records_inserted"), order).alias("s"))
    return latest.select(
        "table_name",
        F.col("s.status").alias("last_event"),
        F.col("s.execution_start").alias("last_start"),
        F.col("s.execution_end").alias("last_end"),
        F.col("s.records_inserted").alias("records_inserted"),
    )


def seconds_between(start: str, end: str) -> F.Column:
    """Signed seconds from start to end, with microsecond precision."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / F.lit(1_000_000.0)
