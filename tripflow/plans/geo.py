"""Jobs about region geography over the cell-phone provider's bronze lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.geo import region_bbox as bbox_of, region_country as country_of_regions, with_origin_point
from tripflow.operators.joins import join_small
from tripflow.plans.common import bronze_rows
from tripflow.plans.sql import point_part, with_loaded
from tripflow.sources import read_table

CELL_PHONE_TABLE = "bronze.cell_phone_data"


def cell_phone_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of the cell-phone provider, before any dedup."""
    return bronze_rows(spark, folder).where(F.col("bronze_table") == CELL_PHONE_TABLE)


def region_bbox(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of cell-phone trip origins per region."""
    return bbox_of(cell_phone_rows(spark, folder))


CELL_ORIGINS_CTE = f"""
cell AS (
  SELECT region, {point_part('origin_coord', 1)} AS lon, {point_part('origin_coord', 2)} AS lat
  FROM loaded WHERE bronze_table = 'bronze.cell_phone_data' AND region IS NOT NULL
),
box AS (
  SELECT region,
         min(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END) AS min_lat,
         min(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END) AS min_lon,
         max(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END) AS max_lat,
         max(CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END) AS max_lon
  FROM cell GROUP BY region
),
countries AS (
  SELECT r.region,
         CASE WHEN g.region IS NULL THEN 'Region not found'
              WHEN g.country IS NOT NULL AND g.country <> '' THEN g.country
              ELSE regexp_replace(split_part(g.display_name, ',', -1), '^\\s+|\\s+$', '', 'g') END AS country
  FROM (SELECT DISTINCT region FROM cell) r LEFT JOIN gazetteer g ON g.region = r.region
)"""

REGION_BBOX_SQL = with_loaded(f", {CELL_ORIGINS_CTE}\nSELECT * FROM box")


def region_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country of every region seen in cell-phone lines, via the gazetteer."""
    return country_of_regions(cell_phone_rows(spark, folder), read_table(spark, folder, "gazetteer"))


REGION_COUNTRY_SQL = with_loaded(f", {CELL_ORIGINS_CTE}\nSELECT region, country FROM countries")


def bbox_containment_check(spark: SparkSession, folder: str) -> DataFrame:
    """Valid origins per region and how many fall outside the region's computed box."""
    rows = with_origin_point(cell_phone_rows(spark, folder).where(F.col("region").isNotNull()))
    box = bbox_of(cell_phone_rows(spark, folder))
    lat, lon = F.col("origin_lat"), F.col("origin_lon")
    inside = lat.between(F.col("min_lat"), F.col("max_lat")) & lon.between(F.col("min_lon"), F.col("max_lon"))
    joined = join_small(rows.where("origin_valid"), box, "region")
    counts = joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("origins"), F.count(F.when(~inside, 1)).alias("outside"))
    return box.select("region").join(counts, "region", "left").select(
        "region", F.coalesce("origins", F.lit(0)).cast("long").alias("origins"),
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"))


BBOX_CONTAINMENT_CHECK_SQL = with_loaded(f""", {CELL_ORIGINS_CTE}
SELECT b.region,
       count(c.lat)::BIGINT AS origins,
       count(c.lat) FILTER (WHERE NOT (c.lat BETWEEN b.min_lat AND b.max_lat AND c.lon BETWEEN b.min_lon AND b.max_lon))::BIGINT AS outside
FROM box b LEFT JOIN cell c ON c.region = b.region AND c.lat IS NOT NULL AND c.lon IS NOT NULL
GROUP BY b.region
""")


def dim_country_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Stored regions whose country the next dimension build would change."""
    new = region_country(spark, folder).withColumnRenamed("country", "new_country")
    old = read_table(spark, folder, "prior_regions").select("region", F.col("country").alias("old_country"))
    return old.join(new, "region").where(~F.col("old_country").eqNullSafe(F.col("new_country"))).select(
        "region", "old_country", "new_country")


DIM_COUNTRY_CORRECTIONS_SQL = with_loaded(f""", {CELL_ORIGINS_CTE}
SELECT p.region, p.country AS old_country, c.country AS new_country
FROM prior_regions p JOIN countries c ON c.region = p.region
WHERE p.country IS DISTINCT FROM c.country
""")
