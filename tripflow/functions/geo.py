"""Point text parsing and bounding-box rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.functions.text import col, na_to_null

# A plain decimal number: optional sign, digits with an optional fraction; no exponent.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def plain_number(text: Column) -> Column:
    """Double of a plain decimal text, NULL for anything else."""
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def _point_part(c: Column | str, n: int) -> Column:
    stripped = F.replace(F.replace(na_to_null(c), F.lit("POINT ("), F.lit("")), F.lit(")"), F.lit(""))
    return plain_number(F.split_part(stripped, F.lit(" "), F.lit(n)))


def point_lon(c: Column | str) -> Column:
    """Longitude: the first space-separated field once 'POINT (' and ')' are removed."""
    return _point_part(c, 1)


def point_lat(c: Column | str) -> Column:
    """Latitude: the second space-separated field once 'POINT (' and ')' are removed."""
    return _point_part(c, 2)


def double_text(c: Column | str) -> Column:
    """Shortest decimal text of a double, never in exponent form (1.0E-4 gives 0.0001)."""
    s = col(c).cast("string")
    # Small values need places after the point, large ones before it; no double text has more than 17 digits.
    fraction = s.try_cast("decimal(38,30)").cast("string")
    whole = s.try_cast("decimal(38,6)").cast("string")
    expanded = F.regexp_replace(F.regexp_replace(F.coalesce(fraction, whole), "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), F.coalesce(expanded, s)).otherwise(s)


def bbox_text(min_lat: Column | str, min_lon: Column | str,
              max_lat: Column | str, max_lon: Column | str) -> Column:
    """'min_lat,min_lon,max_lat,max_lon' (latitude first), NULL for an empty box."""
    parts = [double_text(x) for x in (min_lat, min_lon, max_lat, max_lon)]
    return F.when(col(min_lat).isNotNull(), F.concat_ws(",", *parts))
