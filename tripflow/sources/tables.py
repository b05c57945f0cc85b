"""Access to the input tables kept as Parquet files in one folder.

``landing_files`` and ``trip_lines`` describe what providers delivered: one row
per landed file (with its header line) and one row per data line, already split
into fields. ``audit_events`` is the run log as start and end events, and the
``prior_*`` tables are the warehouse state left by earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "landing_files",
    "trip_lines",
    "audit_events",
    "prior_trips",
    "gazetteer",
    "prior_weekly",
    "prior_regions",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet keeps pushdown and pruning available."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A large table stored as one unsplittable file (a single row group) is
    read by one task, and every per-line expression after it would run there
    too. Only then is it round-robin repartitioned to the default parallelism;
    a table stored as many files or row groups is returned untouched, so at
    scale this adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
