"""Column expressions shared by every job: NA handling, cells, time, keys and points.

Each function takes and returns a ``pyspark.sql.Column`` built only from
built-in Spark functions, so every expression stays inside whole-stage codegen
and never leaves the JVM.
"""

from tripflow.functions.text import NA_TOKENS, na_to_null, spatial_cell, canonical_region
from tripflow.functions.time import (
    departure_time,
    departure_invalid,
    parse_departure,
    hour_bucket_text,
    iso_week,
    calendar_year,
)
from tripflow.functions.keys import similarity_key, uuid_from_text
from tripflow.functions.geo import point_lon, point_lat, plain_number, double_text, bbox_text

__all__ = [
    "NA_TOKENS",
    "na_to_null",
    "spatial_cell",
    "canonical_region",
    "departure_time",
    "departure_invalid",
    "parse_departure",
    "hour_bucket_text",
    "iso_week",
    "calendar_year",
    "similarity_key",
    "uuid_from_text",
    "point_lon",
    "point_lat",
    "plain_number",
    "double_text",
    "bbox_text",
]
