"""Gap-free positions over a total order, computed without a single-task sort.

``row_number()`` over a window with few groups sends every row of a group to
one task. Here rows are range-partitioned on the ordering, numbered inside
each partition, and shifted by the row counts of earlier partitions: every
task sorts only its own range, and the only broadcast is one row per
(partition, group), bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import checkpoint_dir


def ordinal(df: DataFrame, group: str, order: list[str], name: str, partitions: int) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` by ``order``.

    ``order`` must be unique within a group. Range bounds are sampled anew on
    every evaluation, so the numbered rows are checkpointed (a reliable
    checkpoint in the session's checkpoint folder) and both the counts and the
    final numbering read that one copy.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(partitions, group, *order)
        .sortWithinPartitions(group, *order)
        .withColumns({"_part": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part", group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return (
        ranged.join(F.broadcast(offsets.select("_part", group, "_before", "_first")), ["_part", group])
        .withColumn(name, (F.col("_before") + F.col("_mono") - F.col("_first") + 1).cast("long"))
        .drop("_part", "_mono", "_before", "_first")
    )
