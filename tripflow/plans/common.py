"""Shared building blocks for the named jobs: loaded lines and keyed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.landing import loaded_lines
from tripflow.operators.trips import derive_trip_columns, first_per_key
from tripflow.sources import read_table, spread


def landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "landing_files"), spread(read_table(spark, folder, "trip_lines"))


def bronze_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every line the bronze load accepts, across the three providers."""
    files, lines = landed(spark, folder)
    return loaded_lines(files, lines)


def dedup_input(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed bronze rows whose departure text is absent or valid."""
    return derive_trip_columns(bronze_rows(spark, folder)).where(~F.col("datetime_invalid"))


def survivors(spark: SparkSession, folder: str) -> DataFrame:
    """The first trip per similarity key, plus every trip without a key."""
    return first_per_key(dedup_input(spark, folder))
