"""Region geography: bounding boxes of origins and countries from a gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import bbox_text, point_lat, point_lon

NOT_FOUND = "Region not found"


def with_origin_point(rows: DataFrame) -> DataFrame:
    """Add origin_lon, origin_lat and origin_valid (both numbers parsed)."""
    return rows.withColumns({
        "origin_lon": point_lon("origin_coord"),
        "origin_lat": point_lat("origin_coord"),
    }).withColumn("origin_valid", F.col("origin_lon").isNotNull() & F.col("origin_lat").isNotNull())


def region_bbox(rows: DataFrame, *by: str) -> DataFrame:
    """Min and max origin latitude and longitude per region, and per ``by``, over valid origins.

    A region whose origins are all missing or invalid gets four NULLs. A hash
    aggregate with map-side combine, so a dominant region costs nothing extra.
    """
    pts = with_origin_point(rows.where(F.col("region").isNotNull()))
    lat = F.when(F.col("origin_valid"), F.col("origin_lat"))
    lon = F.when(F.col("origin_valid"), F.col("origin_lon"))
    return pts.groupBy(*by, "region").agg(
        F.min(lat).alias("min_lat"), F.min(lon).alias("min_lon"),
        F.max(lat).alias("max_lat"), F.max(lon).alias("max_lon"),
    )


def merged_boxes(boxes: DataFrame) -> DataFrame:
    """One box per region around all of its boxes."""
    return boxes.groupBy("region").agg(*[F.min(c).alias(c) for c in ("min_lat", "min_lon")],
                                       *[F.max(c).alias(c) for c in ("max_lat", "max_lon")])


def country_of(country: str = "country", display_name: str = "display_name", matched: str = "matched") -> F.Column:
    """Structured country if non-empty, else the trimmed last part of the address, else not found."""
    last_part = F.regexp_replace(F.substring_index(F.col(display_name), ",", -1), r"^\s+|\s+$", "")
    return (
        F.when(~F.col(matched), F.lit(NOT_FOUND))
        .when(F.col(country).isNotNull() & (F.col(country) != ""), F.col(country))
        .otherwise(last_part)
    )


def region_country(regions: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Country of each distinct region by exact name through the gazetteer.

    Regions are distinct first, so the join is between two small tables; Spark
    broadcasts whichever side its measured size allows.
    """
    gaz = gazetteer.select(
        F.col("region").alias("g_region"), "country", "display_name", F.lit(True).alias("matched"))
    distinct = regions.select("region").where(F.col("region").isNotNull()).distinct()
    joined = distinct.join(gaz, distinct["region"] == gaz["g_region"], "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False)))
    return joined.select("region", country_of().alias("country"))


def dimension_rows(bbox: DataFrame, countries: DataFrame) -> DataFrame:
    """Region dimension rows: country, four bounds and the rendered box text."""
    return bbox.join(countries, "region", "left").withColumn(
        "region_bounding_box", bbox_text("min_lat", "min_lon", "max_lat", "max_lon"))
