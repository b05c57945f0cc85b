"""Jobs over the stored silver and gold tables: weekly statistics and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.marts import WEEK_KEY, countable, enrich_weekly, events_fact_rows as fact_rows
from tripflow.operators.marts import lookup_region_week, weekly_counts
from tripflow.sources import read_table


def weekly_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver trips per region, ISO week and calendar year."""
    return weekly_counts(read_table(spark, folder, "prior_trips")).select(
        *WEEK_KEY, "total_trips", "avg_trips_daily")


WEEKLY_REGION_STATS_SQL = """
SELECT region, week(departure_time)::INT AS week_number, year(departure_time)::INT AS year,
       count(*)::BIGINT AS total_trips, count(*) / 7.0 AS avg_trips_daily
FROM prior_trips WHERE region IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL
"""


def events_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-level fact rows projected from stored silver."""
    return fact_rows(read_table(spark, folder, "prior_trips"))


EVENTS_FACT_ROWS_SQL = """
SELECT DISTINCT trip_id, origin_geohash, destination_geohash, region FROM prior_trips
"""


def weekly_stats_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored weekly row with its region's country and bounding box."""
    weekly = read_table(spark, folder, "prior_weekly")
    return enrich_weekly(weekly, read_table(spark, folder, "prior_regions")).select(
        *WEEK_KEY, "avg_trips_daily", "total_trips", "country", "region_bounding_box")


WEEKLY_STATS_ENRICHED_SQL = """
SELECT w.region, w.week_number, w.year, w.avg_trips_daily, w.total_trips, r.country, r.region_bounding_box
FROM prior_weekly w LEFT JOIN prior_regions r ON r.region = w.region
"""

# Default lookup: a stored region-week.
DEFAULT_LOOKUP = {"region": "Valmora", "week": 22, "year": 2024}


def region_week_stats_lookup(spark: SparkSession, folder: str, region: str = DEFAULT_LOOKUP["region"],
                             week: int = DEFAULT_LOOKUP["week"], year: int = DEFAULT_LOOKUP["year"]) -> DataFrame:
    """Country, daily average and box of one region, ISO week and calendar year."""
    return lookup_region_week(read_table(spark, folder, "prior_weekly"),
                              read_table(spark, folder, "prior_regions"), region, week, year)


REGION_WEEK_STATS_LOOKUP_SQL = """
SELECT w.region, r.country, w.avg_trips_daily AS weekly_avg, r.region_bounding_box AS bounding_box
FROM prior_weekly w LEFT JOIN prior_regions r ON r.region = w.region
WHERE w.region = 'Valmora' AND w.week_number = 22 AND w.year = 2024
"""


def region_week_lookup_many(spark: SparkSession, folder: str) -> DataFrame:
    """Every request for a region-week with its country, daily average and box, if such a week is stored."""
    stored = (
        weekly_stats_enriched(spark, folder)
        .dropDuplicates(list(WEEK_KEY))
        .select(*WEEK_KEY, F.lit(True).alias("found"), "country",
                F.col("avg_trips_daily").alias("weekly_avg"), F.col("region_bounding_box").alias("bounding_box"))
    )
    return read_table(spark, folder, "stats_requests").join(stored, list(WEEK_KEY), "left").select(
        "request_id", *WEEK_KEY, F.coalesce("found", F.lit(False)).alias("found"),
        "country", "weekly_avg", "bounding_box")


REGION_WEEK_LOOKUP_MANY_SQL = """
SELECT q.request_id, q.region, q.week_number, q.year, w.region IS NOT NULL AS found,
       CASE WHEN w.region IS NOT NULL THEN r.country END AS country, w.avg_trips_daily AS weekly_avg,
       CASE WHEN w.region IS NOT NULL THEN r.region_bounding_box END AS bounding_box
FROM stats_requests q
LEFT JOIN (SELECT DISTINCT region, week_number, year, avg_trips_daily FROM prior_weekly) w USING (region, week_number, year)
LEFT JOIN prior_regions r ON r.region = q.region
"""


def weekly_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What a weekly upsert would do to each region-week: insert, update, same or keep."""
    new = weekly_region_stats(spark, folder).select(*WEEK_KEY, F.col("total_trips").alias("new_total"))
    old = read_table(spark, folder, "prior_weekly").select(*WEEK_KEY, F.col("total_trips").alias("old_total"))
    both = old.withColumn("_old", F.lit(True)).join(new.withColumn("_new", F.lit(True)), list(WEEK_KEY), "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("keep"))
        .when(F.col("old_total").eqNullSafe(F.col("new_total")), F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return both.select(*WEEK_KEY, change.alias("change"), "old_total", "new_total")


WEEKLY_UPSERT_CHANGES_SQL = f"""
WITH new AS ({WEEKLY_REGION_STATS_SQL})
SELECT coalesce(o.region, n.region) AS region, coalesce(o.week_number, n.week_number) AS week_number,
       coalesce(o.year, n.year) AS year,
       CASE WHEN o.region IS NULL THEN 'insert' WHEN n.region IS NULL THEN 'keep'
            WHEN o.total_trips IS NOT DISTINCT FROM n.total_trips THEN 'same' ELSE 'update' END AS change,
       o.total_trips AS old_total, n.total_trips AS new_total
FROM prior_weekly o FULL OUTER JOIN new n
  ON o.region = n.region AND o.week_number = n.week_number AND o.year = n.year
"""


def weekly_totals_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One row: countable silver rows, the sum of weekly totals, and rows left out."""
    silver = read_table(spark, folder, "prior_trips")
    counts = silver.agg(
        F.count(F.when(F.col("region").isNotNull() & F.col("departure_time").isNotNull(), 1)).alias("silver_rows"),
        F.count(F.lit(1)).alias("all_rows")).withColumn("one", F.lit(1))
    weekly = weekly_counts(silver).agg(F.sum("total_trips").alias("weekly_total")).withColumn("one", F.lit(1))
    return counts.join(weekly, "one").select(
        "silver_rows", F.coalesce("weekly_total", F.lit(0)).cast("long").alias("weekly_total"),
        (F.col("all_rows") - F.col("silver_rows")).alias("excluded"))


WEEKLY_TOTALS_RECONCILE_SQL = f"""
SELECT count(*) FILTER (WHERE region IS NOT NULL AND departure_time IS NOT NULL)::BIGINT AS silver_rows,
       (SELECT coalesce(sum(total_trips), 0) FROM ({WEEKLY_REGION_STATS_SQL}))::BIGINT AS weekly_total,
       count(*) FILTER (WHERE region IS NULL OR departure_time IS NULL)::BIGINT AS excluded
FROM prior_trips
"""
