"""Gold-level aggregates and read queries over silver and the stored gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import calendar_year, iso_week

WEEK_KEY = ("region", "week_number", "year")
DAYS_PER_WEEK = 7.0


def with_week(rows: DataFrame, ts: str = "departure_time") -> DataFrame:
    """Add week_number (ISO week) and year (calendar year) of a zoneless time."""
    return rows.withColumns({"week_number": iso_week(ts), "year": calendar_year(ts)})


def countable(rows: DataFrame) -> DataFrame:
    """Trips that carry both a region and a departure time."""
    return rows.where(F.col("region").isNotNull() & F.col("departure_time").isNotNull())


def weekly_counts(trips: DataFrame, count_name: str = "total_trips") -> DataFrame:
    """Trips per region, ISO week and calendar year, with the per-day average.

    A plain hash aggregate: partial counts are combined map-side, so a region
    holding a large share of trips costs one row per map partition.
    ``avg_trips_daily`` divides by seven even for a partial week; weeks without
    trips have no row.
    """
    return (
        with_week(countable(trips))
        .groupBy(*WEEK_KEY)
        .agg(F.count(F.lit(1)).alias(count_name))
        .withColumn("avg_trips_daily", F.col(count_name) / F.lit(DAYS_PER_WEEK))
    )


def events_fact_rows(silver: DataFrame) -> DataFrame:
    """Trip-level fact rows: distinct (trip_id, both cells, region)."""
    return silver.select("trip_id", "origin_geohash", "destination_geohash", "region").distinct()


def enrich_weekly(weekly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join of weekly rows to the region dimension's country and box.

    The dimension has one row per region; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    dim = dimension.select("region", "country", "region_bounding_box")
    return weekly.join(dim, "region", "left")


def lookup_region_week(weekly: DataFrame, dimension: DataFrame, region: str, week: int, year: int) -> DataFrame:
    """At most one row: the stored week of a region with its country and box."""
    hit = weekly.where(
        (F.col("region") == F.lit(region)) & (F.col("week_number") == F.lit(week)) & (F.col("year") == F.lit(year))
    )
    return enrich_weekly(hit, dimension).select(
        "region", "country",
        F.col("avg_trips_daily").cast("double").alias("weekly_avg"),
        F.col("region_bounding_box").alias("bounding_box"),
    )
