"""Repeatable random order, and the position of every row in it, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

ROWS_PER_PART = 10_000


def row_hash(frame: DataFrame, seed: int) -> Column:
    """A 64-bit hash of all of a row's values that can be hashed; equal only for equal rows."""
    hashable = [f"`{field.name}`" for field in frame.schema if not _has_map(field.dataType)]
    return F.xxhash64(F.lit(seed), *[F.col(name) for name in hashable])


def _has_map(kind) -> bool:
    if isinstance(kind, MapType):
        return True
    if isinstance(kind, StructType):
        return any(_has_map(field.dataType) for field in kind)
    return hasattr(kind, "elementType") and _has_map(kind.elementType)


def as_fraction(hashed: Column) -> Column:
    """Map a 64-bit hash to a number in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11).cast("double") * F.lit(2.0**-53)


def numbered(
    frame: DataFrame,
    at: str,
    ties: Sequence[str],
    by: Sequence[str] = (),
    rows: int | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add `position`, a row's 0-based place in its group, and `total`, the group's rows.

    Rows are ordered by column `at`, spread over [0, 1), then by `ties`; only
    rows that agree in all of these may swap places. A group is cut into ranges of `at`
    that are counted first, so that no task sorts more than about
    `rows_per_part` rows, however large the group. NULL is a group of its own.
    """
    parts = (frame.count() if rows is None else rows) // rows_per_part + 1
    parted = frame.withColumn("part", F.floor(F.col(at) * parts))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        parted.groupBy(*by, "part")
        .agg(F.count("*").alias("n"))
        .select(
            *[F.col(name).alias(f"{name}_of") for name in by],
            F.col("part").alias("part_of"),
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
            F.sum("n").over(group).alias("total"),
        )
    )
    same = F.col("part") == F.col("part_of")
    for name in by:
        same = same & F.col(name).eqNullSafe(F.col(f"{name}_of"))
    inside = Window.partitionBy(*by, "part").orderBy(at, *ties)
    return (
        parted.join(counts, same)
        .withColumn("position", F.col("before") + F.row_number().over(inside) - 1)
        .drop("part", "part_of", "before", *[f"{name}_of" for name in by])
    )
