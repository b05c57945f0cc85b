"""Line-level jobs: each derived column of a landed line, and the provider union.

These expose, one column family at a time, the rules the silver build applies
to every line, so that each rule can be inspected over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import (
    departure_invalid,
    departure_time,
    na_to_null,
    point_lat,
    point_lon,
    similarity_key,
    spatial_cell,
)
from tripflow.operators.ranking import ordinal
from tripflow.operators.trips import first_per_key
from tripflow.plans.common import bronze_rows, dedup_input
from tripflow.plans.sql import departure, na, point_part, with_loaded
from tripflow.sources import read_table


def spatial_cells(spark: SparkSession, folder: str, length: int = 10) -> DataFrame:
    """Origin and destination cells (text prefixes) of every landed line."""
    lines = read_table(spark, folder, "trip_lines")
    return lines.select(
        "line_id",
        spatial_cell("origin_coord", length).alias("origin_geohash"),
        spatial_cell("destination_coord", length).alias("destination_geohash"),
    )


SPATIAL_CELLS_SQL = """
SELECT line_id, left(origin_coord, 10) AS origin_geohash, left(destination_coord, 10) AS destination_geohash
FROM trip_lines
"""


def departure_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed departure time and an invalid flag for every line with a datetime field."""
    lines = read_table(spark, folder, "trip_lines").where(F.col("field_count") >= 4)
    return lines.select(
        "line_id",
        departure_time("datetime").alias("departure_time"),
        departure_invalid("datetime").alias("invalid"),
    )


DEPARTURE_TIMES_SQL = f"""
SELECT line_id, {departure(na('datetime'))} AS departure_time,
       {na('datetime')} IS NOT NULL AND {departure(na('datetime'))} IS NULL AS invalid
FROM trip_lines WHERE field_count >= 4
"""


def similarity_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity key of every line with a datetime field, after the NA rule."""
    lines = read_table(spark, folder, "trip_lines").where(F.col("field_count") >= 4)
    return lines.select(
        "line_id",
        similarity_key(
            na_to_null("region"),
            spatial_cell(na_to_null("origin_coord")),
            spatial_cell(na_to_null("destination_coord")),
            departure_time("datetime"),
        ).alias("similarity_key"),
    )


SIMILARITY_KEYS_SQL = f"""
SELECT line_id,
       md5({na('region')} || left({na('origin_coord')}, 10) || left({na('destination_coord')}, 10)
           || strftime({departure(na('datetime'))}, '%Y-%m-%d %H:00:00')) AS similarity_key
FROM trip_lines WHERE field_count >= 4
"""


def parsed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Origin longitude and latitude of every line, with a validity flag."""
    lines = read_table(spark, folder, "trip_lines")
    return lines.select(
        "line_id",
        point_lon("origin_coord").alias("origin_lon"),
        point_lat("origin_coord").alias("origin_lat"),
    ).withColumn("valid", F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull())


PARSED_POINTS_SQL = f"""
SELECT line_id, {point_part('origin_coord', 1)} AS origin_lon, {point_part('origin_coord', 2)} AS origin_lat,
       {point_part('origin_coord', 1)} IS NOT NULL AND {point_part('origin_coord', 2)} IS NOT NULL AS valid
FROM trip_lines
"""


def provider_union(spark: SparkSession, folder: str) -> DataFrame:
    """All bronze rows of the three providers, with precedence and load order.

    load_order numbers rows within a provider by landing time, file and line,
    from 1 without gaps.
    """
    rows = bronze_rows(spark, folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = ordinal(rows, "provider_rank", ["landed_at", "file_id", "line_no"], "load_order", parts)
    return ranked.select(
        F.col("provider_rank").cast("int"), "load_order", "file_id", "line_no",
        "region", "origin_coord", "destination_coord", "datetime", "datasource",
    )


PROVIDER_UNION_SQL = with_loaded("""
SELECT provider_rank::INT AS provider_rank,
       row_number() OVER (PARTITION BY provider_rank ORDER BY landed_at, file_id, line_no) AS load_order,
       file_id, line_no, region, origin_coord, destination_coord, datetime, datasource
FROM loaded
""")


def dedup_similar_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The first trip per similarity key by provider, landing time, file and line.

    Lines with an unparsable departure are left out; lines without a key all
    survive. Each survivor keeps its own data source and exact time.
    """
    kept = first_per_key(dedup_input(spark, folder))
    return kept.select(
        "file_id", "line_no", F.col("provider_rank").cast("int"), "region",
        "departure_time", "datasource", "similarity_key",
    )


DEDUP_SIMILAR_TRIPS_SQL = with_loaded("""
SELECT file_id, line_no, provider_rank::INT AS provider_rank, region, departure_time, datasource, similarity_key
FROM survivors
""")
