"""Joins against small per-file or per-region tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast explicitly. One row per
# delivery file or region is a few hundred bytes, so this bound keeps a
# broadcast under about 100 MB.
BROADCAST_ROW_LIMIT = 500_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it has at most ``limit`` rows.

    The row count of the small side is checked first (a cheap job over a
    per-file or per-region table). Where ``small`` is costly to compute, pass
    as ``bound`` a stored table with at least as many rows, which is counted
    instead. Within the bound the explicit broadcast
    also keeps adaptive execution from broadcasting the big side instead when
    its shuffled size happens to look small; beyond it the join is left to
    Spark, which shuffles both sides.
    """
    counted = small if bound is None else bound
    if counted.limit(limit + 1).count() <= limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
