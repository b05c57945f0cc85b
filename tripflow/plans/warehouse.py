"""A warehouse of Parquet tables in one folder, written so that every step can be retried.

Nothing is ever overwritten or deleted:

* Append tables keep each batch in its own folder. Every write attempt goes to
  a new folder ``batch=<batch>~<attempt>`` and becomes visible only when an
  empty marker ``_committed/<batch>~<attempt>`` is created after the write
  succeeded. Readers take, per logical batch, the latest committed attempt, so
  a retried or replayed batch replaces its earlier attempt for readers while
  the earlier files stay untouched.
* Bronze is the exception: its loads become visible through their manifest
  entry (written after the bronze write), so a load stopped in between stays
  invisible and is simply loaded again.
* Snapshot tables (the weekly fact and the region dimension) are written as a
  new ``version=<n>`` folder; readers take the newest one whose write
  committed (it has ``_SUCCESS``). Earlier versions stay for audit and time
  travel.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.joins import join_small
from tripflow.session import work_folder


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Warehouse:
    """Paths and read/write rules for the tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    def exists(self, path: str) -> bool:
        fs, p = _hadoop_fs(self.spark, path)
        return fs.exists(p)

    def _list(self, path: str):
        if not self.exists(path):
            return []
        fs, p = _hadoop_fs(self.spark, path)
        return list(fs.listStatus(p))

    # Append tables -------------------------------------------------------
    def append(self, table: str, rows: DataFrame, batch: str, partition_by: list[str] | None = None,
               commit: bool = True) -> str:
        """Write ``rows`` as a new attempt of batch ``batch``; returns the attempt's folder path.

        ``partition_by`` lays the batch out in partition folders that readers
        can prune on. With ``commit`` the attempt is marked committed right
        after the write; bronze leaves that to its manifest entry.
        """
        name = f"{batch}~{uuid.uuid4().hex[:12]}"
        folder = f"{self.path(table)}/batch={name}"
        writer = rows.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        if commit:
            fs, marker = _hadoop_fs(self.spark, f"{self.path(table)}/_committed/{name}")
            fs.create(marker, False).close()
        return folder

    def committed(self, table: str) -> dict[str, str]:
        """Logical batch -> folder of its latest committed attempt."""
        latest: dict[str, tuple[int, str]] = {}
        for status in self._list(f"{self.path(table)}/_committed"):
            name = status.getPath().getName()
            batch = name.rsplit("~", 1)[0]
            stamp = (status.getModificationTime(), name)
            if batch not in latest or stamp > latest[batch]:
                latest[batch] = stamp
        return {b: f"{self.path(table)}/batch={name}" for b, (_, name) in latest.items()}

    def read_folders(self, table: str, schema: StructType, folders: list[str], where=None) -> DataFrame:
        """Rows of the given attempt folders; ``where`` may filter partition columns to prune."""
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty when a query is planned
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*folders)
        return (df if where is None else df.where(where)).select(*schema.fieldNames())

    def read(self, table: str, schema: StructType, exclude_batch: str | None = None, where=None) -> DataFrame:
        """All committed rows of an append table, or an empty frame with ``schema``.

        ``exclude_batch`` leaves out one logical batch: a batch being replayed
        must not see the rows of its own earlier attempt. ``where`` is applied
        before the columns are narrowed to ``schema``, so it may filter on
        partition columns and prune folders.
        """
        folders = [f for b, f in sorted(self.committed(table).items()) if b != exclude_batch]
        return self.read_folders(table, schema, folders, where)

    def delete_rows(self, table: str, schema: StructType, gone: DataFrame, on: str,
                    write: Callable[[DataFrame, str], object]) -> int:
        """Take the rows whose ``on`` is in ``gone`` out of an append table; returns the batches written again.

        Each batch that holds such a row is written once more without it, by
        ``write(rows, batch)``; readers then take the new attempt. Others are only scanned for ``on``.
        """
        latest = self.committed(table)
        if not latest:
            return 0
        gone = gone.select(on).distinct().checkpoint(eager=True)
        stored = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*latest.values())
        held = join_small(stored.select(on, F.col("_metadata.file_path").alias("file")), gone, on, "left_semi")
        folders = {r[0] for r in held.select(F.regexp_extract("file", "/batch=([^/]+)/", 1)).distinct().collect()}
        found = [batch for batch, folder in latest.items() if folder.rsplit("/batch=", 1)[1] in folders]
        for batch in found:
            write(join_small(self.read_folders(table, schema, [latest[batch]]), gone, on, "left_anti"), batch)
        return len(found)

    def batches(self, table: str) -> list[str]:
        """Names of the committed logical batches of an append table."""
        return sorted(self.committed(table))

    def read_batches(self, table: str, schema: StructType, batches: list[str]) -> DataFrame:
        """Rows of the named logical batches only."""
        latest = self.committed(table)
        return self.read_folders(table, schema, [latest[b] for b in batches if b in latest])

    # Snapshot tables -----------------------------------------------------
    def _versions(self, table: str, committed_only: bool = True) -> list[int]:
        fs = None
        out = []
        for status in self._list(self.path(table)):
            name = status.getPath().getName()
            if not name.startswith("version="):
                continue
            if committed_only:
                fs = fs or _hadoop_fs(self.spark, self.path(table))[0]
                if not fs.exists(status.getPath().suffix("/_SUCCESS")):
                    continue
            out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def read_snapshot(self, table: str, schema: StructType) -> DataFrame:
        versions = self._versions(table)
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.path(table)}/version={versions[-1]:08d}")

    def write_snapshot(self, table: str, rows: DataFrame) -> int:
        """Write the next version of a snapshot table; returns its number.

        The number is above every existing version folder, committed or not,
        so an interrupted write is never written into again.
        """
        versions = self._versions(table, committed_only=False)
        nxt = (versions[-1] + 1) if versions else 1
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/version={nxt:08d}")
        return nxt


# Batches, or joined copies of equally many, that a stream copies together.
JOINED = 10


class StreamWarehouse(Warehouse):
    """The same tables for a stream that writes very many small batches and is their only writer.

    It remembers what it has written instead of listing it again. Every ten batches it
    copies their rows together, every ten such copies too, and so on: a read opens
    few folders however many batches there are, and a row is copied only a few times. The copies lie in a
    work folder; the tables themselves are as ``Warehouse`` leaves them, and a new stream starts from those.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._lock = RLock()
        self._latest: dict[str, dict[str, str]] = {}
        # Per table the folders to read, each with its level and the batch folders whose rows it holds.
        self._pieces: dict[str, list[tuple[int, str, list[str]]]] = {}
        self._version: dict[str, int] = {}
        # Ids of all deliveries seen, once each of them has gone through every step.
        self.settled: set[str] | None = None

    def committed(self, table: str) -> dict[str, str]:
        with self._lock:
            if table not in self._latest:
                self._latest[table] = super().committed(table)
                self._pieces[table] = [(0, folder, [folder]) for folder in self._latest[table].values()]
            return dict(self._latest[table])

    def append(self, table: str, rows: DataFrame, batch: str, partition_by: list[str] | None = None,
               commit: bool = True) -> str:
        self.committed(table)
        folder = super().append(table, rows, batch, partition_by, commit)
        if commit:
            with self._lock:
                self._latest[table][batch] = folder
                self._pieces[table].append((0, folder, [folder]))
                self._join(table, rows.schema)
        return folder

    def _join(self, table: str, schema: StructType) -> None:
        """Copy the newest pieces of a table together once there are enough of the same level."""
        pieces = self._pieces[table]
        level = pieces[-1][0]
        same = next((n for n, piece in enumerate(reversed(pieces)) if piece[0] != level), len(pieces))
        if same < JOINED:
            return
        kept, joined = pieces[:-same], pieces[-same:]
        current = set(self._latest[table].values())
        folders = [folder for _, _, held in joined for folder in held if folder in current]
        copy = work_folder(self.spark, "joined")
        self._read_pieces(table, schema, joined, current).coalesce(max(1, len(folders) // JOINED)).write.parquet(copy)
        self._pieces[table] = [*kept, (level + 1, copy, folders)]
        self._join(table, schema)

    def _read_pieces(self, table: str, schema: StructType, pieces, wanted: set[str], where=None) -> DataFrame:
        copies = [path for level, path, held in pieces if level and wanted.issuperset(held)]
        single = [folder for level, path, held in pieces if path not in copies for folder in held if folder in wanted]
        rows = self.read_folders(table, schema, single, where)
        if not copies:
            return rows
        stored = self.spark.read.schema(schema).parquet(*copies)
        stored = stored if where is None else stored.where(where)
        return stored.unionByName(rows) if single else stored

    def read(self, table: str, schema: StructType, exclude_batch: str | None = None, where=None) -> DataFrame:
        with self._lock:
            wanted = {folder for batch, folder in self.committed(table).items() if batch != exclude_batch}
            return self._read_pieces(table, schema, self._pieces[table], wanted, where)

    def read_batches(self, table: str, schema: StructType, batches: list[str]) -> DataFrame:
        with self._lock:
            latest = self.committed(table)
            return self._read_pieces(table, schema, self._pieces[table], {latest[b] for b in batches if b in latest})

    def _versions(self, table: str, committed_only: bool = True) -> list[int]:
        return [self._version[table]] if table in self._version else super()._versions(table, committed_only)

    def write_snapshot(self, table: str, rows: DataFrame) -> int:
        # Forgotten while it is written: after a failed write, the folders tell which number is free.
        last = self._versions(table, committed_only=False)
        self._version.pop(table, None)
        version = (last[-1] + 1) if last else 1
        rows.write.mode("errorifexists").parquet(f"{self.path(table)}/version={version:08d}")
        self._version[table] = version
        return version


def count_of(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1))).first()[0]
