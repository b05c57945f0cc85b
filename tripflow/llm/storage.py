"""Materialising intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.session import checkpoint_dir


def materialise(frame: DataFrame) -> DataFrame:
    """Write `frame` to the shared checkpoint folder once and return it read from there.

    Later uses neither repeat the work nor depend on executors that may be lost.
    """
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)
