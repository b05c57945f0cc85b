"""From bronze lines to silver trips: keys, precedence and first-trip-per-key.

Similar trips share a similarity key (region, both cells and the departure
hour). Only the first trip per key survives; precedence is provider order
(cell phone, car navigation, app usage), then landing time, file and line.
Trips without a key cannot be compared and all survive.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import (
    parse_departure,
    similarity_key,
    spatial_cell,
    uuid_from_text,
)
from tripflow.functions.text import CELL_LENGTH
from tripflow.operators.landing import PROVIDER_RANK

# Order in which a key's candidates compete; the smallest tuple wins.
PRECEDENCE = ("provider_rank", "landed_at", "file_id", "line_no")


def union_providers(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Union the provider tables (UNION ALL), each tagged with its precedence."""
    out = None
    for table, df in bronze.items():
        tagged = df.withColumn("provider_rank", F.lit(PROVIDER_RANK[table]).cast("int"))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def derive_trip_columns(rows: DataFrame, cell_length: int = CELL_LENGTH) -> DataFrame:
    """Add cells, departure_time, datetime_invalid and similarity_key to bronze rows.

    Bronze text already went through the NA rule. Each value is computed once
    as a column and referenced by the later ones, so Spark evaluates the
    departure parse and the hash once per row.
    """
    return rows.withColumns({
        "origin_geohash": spatial_cell("origin_coord", cell_length),
        "destination_geohash": spatial_cell("destination_coord", cell_length),
        "departure_time": parse_departure("datetime"),
    }).withColumns({
        "datetime_invalid": F.col("datetime").isNotNull() & F.col("departure_time").isNull(),
        "similarity_key": similarity_key("region", "origin_geohash", "destination_geohash", "departure_time"),
    })


def line_identity(file_id="file_id", line_no="line_no"):
    """Text naming one bronze line; stands in for a key where the key is NULL."""
    return F.concat(F.lit("line:"), F.col(file_id).cast("string"), F.lit(":"), F.col(line_no).cast("string"))


# A stream keeps the trip that arrived first, whoever sent it.
ARRIVAL = ("landed_at", "file_id", "line_no")


def first_per_key(rows: DataFrame, key: str = "similarity_key", order=PRECEDENCE) -> DataFrame:
    """Keep the first row per non-NULL key by ``order``; every NULL-key row survives.

    A NULL key is replaced by the row's own line identity for partitioning, so
    NULL rows never pile into one partition and each is its own group. Spark
    plans ``row_number() == 1`` as a window group limit that also runs before
    the shuffle, so a hot key ships at most one row per map partition.
    """
    group = F.coalesce(F.col(key), line_identity())
    w = Window.partitionBy(group).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def trip_id(key="similarity_key") -> F.Column:
    """Stable trip id: from the key when present, else from the bronze line."""
    return uuid_from_text(
        F.coalesce(F.concat(F.lit("key:"), F.col(key)), line_identity())
    )
