"""Session settings and the shared folder used for checkpoints and job output.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can
reach; it is read from the session and never overridden. Only a local session
without one gets a fresh folder of its own, so tests and single-machine runs
work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tripflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with adaptive execution, UTC and dynamic partition overwrite."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-checkpoint-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for one job's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tripflow-work/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Within it, the session has these settings; afterwards its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def listed_in_few_tasks(spark: SparkSession):
    """Within it, each task that lists files takes a share of the folders.

    By default Spark starts a task for every single one, which takes far longer than
    the listing when thousands of small files lie in folders of their own.
    """
    return _configured(spark, {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(spark.sparkContext.defaultParallelism)})


def planned_for_few_rows(spark: SparkSession):
    """Within it, a query over few rows runs as one job of few tasks.

    By default Spark runs each step between two shuffles as a job of its own and plans the rest anew after it. That
    pays for large tables; for small ones it takes longer than the work.
    """
    return _configured(spark, {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "2", "spark.sql.codegen.wholeStage": "false"})


def held_rows(few: DataFrame) -> DataFrame:
    """The same rows, computed once and held by Spark's driver: for tables with one row per file of a small batch."""
    return few.sparkSession.createDataFrame(few.toArrow(), few.schema)


def local_frame(spark: SparkSession, rows: list[tuple], schema: StructType) -> DataFrame:
    """A few rows as a table held by Spark's driver."""
    columns = [pa.array(values, to_arrow_type(field.dataType)) for field, values in zip(schema, zip(*rows))]
    return spark.createDataFrame(pa.table(columns, names=schema.fieldNames()), schema)
