"""The layer jobs: bronze load, silver build, weekly fact, trip fact and region dimension.

Every step writes only through ``Warehouse`` (idempotent batches and
snapshots) and logs a start and an end event to the audit log, so a failed or
interrupted step can be rerun without duplicating data. A step that fails
writes no data rows, is logged 'fail', and later steps still run.
"""

from __future__ import annotations

import traceback
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tripflow.functions import uuid_from_text
from tripflow.operators.audit import fold_log
from tripflow.operators.joins import join_small
from tripflow.operators.geo import dimension_rows, merged_boxes, region_bbox, region_country, with_origin_point
from tripflow.operators.landing import BRONZE_TABLES, DATA_FIELDS, PROVIDER_RANK, file_verdicts, is_loadable, target_table
from tripflow.operators.marts import WEEK_KEY, countable, weekly_counts, with_week
from tripflow.operators.merge import insert_if_absent, upsert
from tripflow.operators.schemas import (
    ARCHIVED, AUDIT_EVENTS, BOXES, BRONZE, DIMENSION, EVENTS_FACT, FACT_PROGRESS, MANIFEST, QUARANTINE, SILVER,
    SILVER_PROGRESS, WEEK_COUNTS, WEEKLY, TableSpec, conform, marked_faults,
)
from tripflow.operators.trips import PRECEDENCE, derive_trip_columns, first_per_key, trip_id
from tripflow.functions.text import na_to_null
from tripflow.plans.warehouse import Warehouse, _hadoop_fs
from tripflow.sources.copies import copy_files
from tripflow.sources.records import list_files, read_records

CELL_PHONE_TABLE = "bronze.cell_phone_data"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class Run:
    """One execution of the job: its id, clock and warehouse; of its similar trips, the first by ``order`` is kept."""

    warehouse: Warehouse
    clock: Callable[[], datetime] = utc_now
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    on_invalid: str = "quarantine"
    order: tuple = PRECEDENCE

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def now(self) -> datetime:
        return self.clock()

    # Audit ---------------------------------------------------------------
    def _events(self, rows: list[tuple]) -> DataFrame:
        return self.spark.createDataFrame(rows, AUDIT_EVENTS.schema)

    def log_starts(self, steps: list[tuple[str, str, str]]) -> None:
        """Start events for (log_id, table, source) steps, written together."""
        now = self.now()
        self.warehouse.append(AUDIT_EVENTS.name, self._events(
            [(uuid.uuid4().hex, log_id, self.run_id, table, source, "processing", now, None, None)
             for log_id, table, source in steps]), once(f"{self.run_id}-start"))

    def log_ends(self, ends: list[tuple[str, str, str, bool, int, str | None]]) -> None:
        """End events for (log_id, table, source, ok, records, error) steps, written together."""
        now = self.now()
        self.warehouse.append(AUDIT_EVENTS.name, self._events(
            [(uuid.uuid4().hex, log_id, self.run_id, table, source, "success" if ok else "fail", now,
              int(records if ok else 0), error) for log_id, table, source, ok, records, error in ends]),
            once(f"{self.run_id}-end"))

    def log_start(self, log_id: str, table: str, source: str) -> None:
        self.log_starts([(log_id, table, source)])

    def log_end(self, log_id: str, table: str, source: str, ok: bool, records: int, error: str | None) -> None:
        self.log_ends([(log_id, table, source, ok, records, error)])

    def logged(self, table: str, source: str, work: Callable[[], int]) -> tuple[str, int]:
        """Run ``work`` as one logged step; a failure is logged and returned, never raised."""
        log_id = str(uuid.uuid4())
        self.log_start(log_id, table, source)
        try:
            n = int(work())
        except Exception as exc:
            self.log_end(log_id, table, source, False, 0, _message(exc))
            return "fail", 0
        self.log_end(log_id, table, source, True, n, None)
        return "success", n

    def outcomes(self) -> DataFrame:
        """This run's steps, folded from the audit events it wrote."""
        events = self.warehouse.read(AUDIT_EVENTS.name, AUDIT_EVENTS.schema).where(F.col("run_id") == self.run_id)
        return fold_log(events)

    def quarantine(self, rows: DataFrame, target: str, faults: dict[str, Column], tag: str) -> None:
        """Copy each row to the quarantine once for every fault it has (reason -> condition).

        Each tag keeps one batch, replaced by the next run that recomputes it,
        so reruns never grow the quarantine.
        """
        reasons = F.array(*[F.when(fault, F.lit(reason)) for reason, fault in faults.items()])
        # Every faulty row has a reason. The plain explode would have Spark test that first, for all rows and all faults again.
        faulty = rows.where(reduce(or_, faults.values())).withColumn("reason", F.explode_outer(F.array_compact(reasons)))
        q = faulty.select(
            F.lit(target).alias("target_table"), "reason",
            *[F.col(c) if c in rows.columns else F.lit(None).alias(c)
              for c in ("bronze_table", "file_id", "line_no", "region", "origin_coord", "datetime")],
            F.lit(self.run_id).alias("run_id"), F.lit(self.now()).cast("timestamp_ntz").alias("quarantined_at"),
        )
        self.warehouse.append(QUARANTINE.name, conform(q, QUARANTINE), tag)


def once(name: str) -> str:
    """A logical batch name used by this attempt only.

    Records that only accumulate (manifest entries, progress marks, audit
    events) must never replace an earlier attempt's records, so each attempt
    gets its own logical batch.
    """
    return f"{name}-{uuid.uuid4().hex[:12]}"


def _message(exc: BaseException) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def delivery_id(path="path", size="size_bytes", landed="landed_at") -> F.Column:
    """Id of one delivery: a file is known by its path, size and landing time."""
    return F.md5(F.concat_ws("|", F.col(path), F.col(size).cast("string"), F.col(landed).cast("string")))


# Guarded writes -----------------------------------------------------------

def write_guarded(run: Run, spec: TableSpec, rows: DataFrame, mode: str = "quarantine") -> tuple[str, int, int]:
    """Append rows to a table under its contract; returns (status, rows written, rows quarantined).

    In mode 'fail' any row that breaks a rule refuses the whole write: the step
    is logged 'fail' and the table stays as it is. In mode 'quarantine' only
    the rows that break a rule are diverted, whole, to ``quarantine.<table>`` with the rule as
    reason. The rules hold within ``rows``; rows already stored are the caller's to exclude.
    """
    wh, diverted = run.warehouse, 0

    def work() -> int:
        nonlocal diverted
        marked = marked_faults(rows, spec).checkpoint(eager=True)
        sound = F.col("reason").isNull()
        counts = marked.agg(F.count_if(sound), F.count_if(~sound)).first()
        if counts[1] and mode == "fail":
            reasons = [r[0] for r in marked.where(~sound).select("reason").distinct().orderBy("reason").collect()]
            raise ValueError(f"{counts[1]} row(s) break the rules of {spec.name}: {', '.join(reasons)}")
        if counts[1]:
            wh.append(f"quarantine.{spec.name}", marked.where(~sound), f"{run.run_id}-{spec.name}")
        wh.append(spec.name, marked.where(sound).drop("reason"), f"{run.run_id}-guarded")
        diverted = int(counts[1])
        return counts[0]

    status, written = run.logged(spec.name, "Guarded write", work)
    return status, written, diverted


# Seeding ------------------------------------------------------------------

# Silver batches are laid out by calendar year and month of departure, so jobs
# that need only some years (the recount of touched weeks) prune the rest.
SILVER_PARTITIONS = ["dep_year", "dep_month"]


def write_silver(warehouse: Warehouse, rows: DataFrame, batch: str) -> None:
    laid_out = rows.withColumns({"dep_year": F.year("departure_time"), "dep_month": F.month("departure_time")})
    warehouse.append(SILVER.name, laid_out, batch, SILVER_PARTITIONS)


def seed(warehouse: Warehouse, prior_trips: DataFrame | None = None, prior_weekly: DataFrame | None = None,
         prior_regions: DataFrame | None = None) -> None:
    """Start a warehouse from stored silver, weekly and dimension tables."""
    if prior_trips is not None:
        write_silver(warehouse, conform(prior_trips, SILVER), "seed")
    if prior_weekly is not None:
        warehouse.write_snapshot(WEEKLY.name, conform(prior_weekly.dropDuplicates(list(WEEK_KEY)), WEEKLY))
    if prior_regions is not None:
        warehouse.write_snapshot(DIMENSION.name, conform(prior_regions, DIMENSION))


def start_from_stored(warehouse: Warehouse, prior_trips: DataFrame, prior_weekly: DataFrame,
                      prior_regions: DataFrame) -> None:
    """Seed a warehouse and bring the weekly table in line with the stored silver.

    Afterwards every week with a stored trip holds its recount, so later runs
    only need to recount the weeks that new trips touch.
    """
    seed(warehouse, prior_trips, prior_weekly, prior_regions)
    build_weekly(Run(warehouse, run_id="reconcile"))


# Bronze -------------------------------------------------------------------

# What tells one delivered file from another.
DELIVERY = ["path", "size_bytes", "landed_at"]


def known_deliveries(warehouse: Warehouse) -> DataFrame:
    """Files that must not load again; ``_known`` says why: 'already_loaded' or 'withdrawn'."""
    manifest = warehouse.read(MANIFEST.name, MANIFEST.schema).where(F.col("outcome").isin("loaded", "withdrawn"))
    return manifest.groupBy(*DELIVERY).agg(F.when(
        F.max(F.col("outcome") == "withdrawn"), F.lit("withdrawn")).otherwise(F.lit("already_loaded")).alias("_known"))


def loaded_entries(warehouse: Warehouse) -> DataFrame:
    """Manifest entries of the deliveries whose lines are in bronze: loaded, and not withdrawn since."""
    manifest = warehouse.read(MANIFEST.name, MANIFEST.schema)
    withdrawn = manifest.where(F.col("outcome") == "withdrawn").select("load_id")
    return manifest.where(F.col("outcome") == "loaded").join(withdrawn, "load_id", "left_anti")


def is_attempted() -> Column:
    """Whether this run loads the file or tried to."""
    return F.col("outcome").isin("loaded", "failed")

def plan_deliveries(run: Run, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Routable files of this batch with verdict and whether an earlier batch loaded them.

    A file loaded successfully before (same path, size and landing time in the
    manifest) is never loaded again, nor is one that was withdrawn; a failed one
    is tried again. The small per-file plan is checkpointed so every later use
    sees the same rows.
    """
    verdicts = file_verdicts(files, lines).where(F.col("target_table").isNotNull()).withColumn(
        "load_id", delivery_id())
    planned = verdicts.join(known_deliveries(run.warehouse), DELIVERY, "left").withColumn(
        "outcome", F.coalesce("_known", "outcome")
    ).withColumn("log_id", uuid_from_text(F.concat_ws(":", F.lit(run.run_id), F.col("load_id"))))
    return planned.drop("_known").checkpoint(eager=True)


def bronze_lines(lines: DataFrame, plan: DataFrame, extracted_at: datetime, inserted_at: datetime) -> DataFrame:
    """Rows a batch appends to bronze: all lines with fields of the files that load."""
    load = plan.where(F.col("outcome") == "loaded").select(
        "file_id", "load_id", "landed_at", F.col("target_table").alias("bronze_table"))
    rows = join_small(lines.where(is_loadable()), load, "file_id")
    return conform(rows.select(
        "bronze_table", "file_id", "line_id", "line_no", "landed_at",
        *[na_to_null(c).alias(c) for c in DATA_FIELDS],
        F.lit(extracted_at).cast("timestamp_ntz").alias("extracted_at"),
        F.lit(inserted_at).cast("timestamp_ntz").alias("inserted_at"),
        F.lit("bronze").alias("layer"), "load_id",
    ), BRONZE)


def write_bronze(run: Run, lines: DataFrame, plan: DataFrame) -> str:
    """Write the batch's rows to a new bronze folder, laid out by table; returns the folder.

    Loads share files, so that many small deliveries do not become as many small files. The rows stay invisible until the manifest names the folder, so a load
    stopped before its manifest entry is loaded again into a new folder.
    """
    start = run.now()
    rows = bronze_lines(lines, plan, start, max(run.now(), start))
    return run.warehouse.append("bronze", rows, f"{run.run_id}-bronze", ["bronze_table"], commit=False)


def plan_events(run: Run, plan: DataFrame, start: bool) -> DataFrame:
    """Start or end audit events, one per delivery the plan loads or fails."""
    loads = F.col("outcome") == "loaded"
    return plan.where(is_attempted()).select(
        F.md5(F.concat_ws(":", F.col("log_id"), F.lit("start" if start else "end"))).alias("event_id"),
        "log_id", F.lit(run.run_id).alias("run_id"), F.col("target_table").alias("table_name"),
        F.col("path").alias("source_file"),
        (F.lit("processing") if start else F.when(loads, F.lit("success")).otherwise(F.lit("fail"))).alias("status"),
        F.lit(run.now()).cast("timestamp_ntz").alias("event_time"),
        (F.lit(None).cast("long") if start else F.when(loads, F.col("rows_loaded")).otherwise(F.lit(0)))
        .cast("long").alias("records_inserted"),
        (F.lit(None).cast("string") if start else F.col("failure")).alias("error_message"),
    )


def record_loads(run: Run, plan: DataFrame, bronze_folder: str) -> None:
    """Manifest entries for the batch; written only after its bronze write succeeded."""
    entries = plan.where(is_attempted()).select(
        "load_id", F.lit(run.run_id).alias("run_id"), "file_id", "path", "size_bytes", "landed_at",
        F.col("target_table").alias("bronze_table"), "outcome", "rows_loaded",
        F.lit(bronze_folder).alias("bronze_folder"),
        F.lit(run.now()).cast("timestamp_ntz").alias("recorded_at"))
    run.warehouse.append(MANIFEST.name, conform(entries, MANIFEST), once(f"{run.run_id}-bronze"))


def ingest_bronze(run: Run, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load every routable, not yet loaded file into its bronze table, logging each file.

    Returns the plan: one row per routable file with outcome 'loaded',
    'failed', 'already_loaded' or 'withdrawn' and rows_loaded. Without a file
    to load, nothing is written.
    """
    plan = plan_deliveries(run, files, lines)
    if plan.where(is_attempted()).isEmpty():
        return plan
    run.warehouse.append(AUDIT_EVENTS.name, plan_events(run, plan, True), once(f"{run.run_id}-bronze-start"))
    try:
        record_loads(run, plan, write_bronze(run, lines, plan))
    except Exception as exc:
        failed = plan.withColumn("outcome", F.when(F.col("outcome") == "loaded", F.lit("failed"))
                                 .otherwise(F.col("outcome"))).withColumn(
            "failure", F.coalesce(F.col("failure"), F.lit(_message(exc))))
        run.warehouse.append(AUDIT_EVENTS.name, plan_events(run, failed, False), once(f"{run.run_id}-bronze-end"))
        return failed
    run.warehouse.append(AUDIT_EVENTS.name, plan_events(run, plan, False), once(f"{run.run_id}-bronze-end"))
    return plan


def archive_loaded(run: Run, plan: DataFrame, landing_root: str, archive_root: str, move: bool = False) -> int:
    """Put the files that the batch loaded under ``archive_root/files/<load_id>/``; returns their number.

    Called only after the manifest entry committed. Failed files stay where
    they landed and are tried again. With ``move`` a file is renamed, which the storage does without
    copying its bytes, and landing never grows; otherwise Spark's tasks copy it and it stays. A file that
    was replaced since it was listed is left alone. Each delivery has an archive folder of its
    own, so none replaces another. The archive's own table ``deliveries`` keeps what a replay needs to
    know of each file, such as when it landed.
    """
    jvm, conf = run.spark.sparkContext._jvm, run.spark.sparkContext._jsc.hadoopConfiguration()
    archive = Warehouse(run.spark, archive_root)
    fs, landing = _hadoop_fs(run.spark, landing_root)
    top = len(fs.makeQualified(landing).toUri().getPath().rstrip("/"))

    def put(row) -> tuple | None:
        """The file's row in the archive table, and what is still to be copied: source, copy, target."""
        source = jvm.org.apache.hadoop.fs.Path(row["path"])
        target = jvm.org.apache.hadoop.fs.Path(
            f"{archive.root}/files/{row['load_id']}{source.toUri().getPath()[top:]}")
        copy = None
        if not fs.exists(target):
            status = fs.getFileStatus(source) if fs.exists(source) else None
            if status is None or _landed_at(status) != row["landed_at"] or status.getLen() != row["size_bytes"]:
                return None
            fs.mkdirs(target.getParent())
            if not move:
                # A name that starts with '_' hides a file that is still being written.
                copy = source, jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}"), target
            elif not fs.rename(source, target):
                return None
        return (row["file_id"], row["path"], row["file_name"], row["size_bytes"], row["landed_at"],
                fs.makeQualified(target).toString()), copy

    loaded = plan.where(F.col("outcome") == "loaded").select("load_id", "file_name", "file_id", *DELIVERY)
    with ThreadPoolExecutor(16) as pool:
        found = [one for one in pool.map(put, loaded.toLocalIterator()) if one]
        copies = [copy for _, copy in found if copy]
        copy_files(run.spark, [(fs.makeQualified(source).toUri().toString(), fs.makeQualified(copy).toUri().toString())
                               for source, copy, _ in copies])
        unnamed = {target.toString() for (_, copy, target), named in zip(
            copies, pool.map(lambda one: fs.rename(one[1], one[2]), copies)) if not named}
    done = [row for row, copy in found if not copy or copy[2].toString() not in unnamed]
    if done:
        archive.append(ARCHIVED.name, run.spark.createDataFrame(done, ARCHIVED.schema), once(run.run_id))
    return len(done)


def _landed_at(status) -> datetime:
    return datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc).replace(tzinfo=None)


def ingest_landing_folder(run: Run, landing_root: str, archive_root: str, move: bool = False) -> DataFrame:
    """Load the CSV deliveries at any depth under ``landing_root`` once each, then archive the loaded files.

    Files that the manifest knows are dropped from the listing before any is
    read. ``move`` takes archived files out of the landing folder. Returns the load plan
    (one row per routable file with its outcome).
    """
    listed = list_files(run.spark, landing_root).where(target_table().isNotNull()).checkpoint(eager=True)
    known = known_deliveries(run.warehouse)
    files, lines = read_records(listed.join(known, DELIVERY, "left_anti"))
    seen = listed.join(known, DELIVERY, "left_semi").select(*files.columns[:-1], F.lit(None).cast("string").alias("header"))
    plan = ingest_bronze(run, files.unionByName(seen), lines)
    archive_loaded(run, plan, landing_root, archive_root, move)
    return plan


def read_archive(spark: SparkSession, archive_root: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of all archived deliveries, as they were when they landed."""
    archive = Warehouse(spark, archive_root)
    kept = archive.read(ARCHIVED.name, ARCHIVED.schema).dropDuplicates(["archived_path"]).checkpoint(eager=True)
    stored = list_files(spark, f"{archive.root}/files").select(F.col("path").alias("archived_path"), "uri")
    found = kept.join(stored, "archived_path")
    files, lines = read_records(found.withColumn("path", F.col("archived_path")))
    headers = files.select("file_id", "header")
    return kept.drop("archived_path").join(headers, "file_id"), lines


def read_bronze(warehouse: Warehouse, where=None) -> DataFrame:
    """Bronze rows of every load the manifest records as loaded.

    The manifest names the bronze folder of each loaded delivery, and a
    delivery is never loaded twice, so reading exactly those folders gives
    every loaded line once. ``where`` may name the partition column
    bronze_table to prune. Only the folder list reaches the driver.
    """
    manifest = warehouse.read(MANIFEST.name, MANIFEST.schema)
    folders = sorted(r["bronze_folder"] for r in loaded_entries(warehouse).select("bronze_folder").distinct().collect())
    withdrawn = [r["load_id"] for r in manifest.where(F.col("outcome") == "withdrawn").select("load_id").distinct().collect()]
    if withdrawn:
        remaining = ~F.col("load_id").isin(withdrawn)
        where = remaining if where is None else where & remaining
    return warehouse.read_folders("bronze", BRONZE.schema, folders, where)


# Silver -------------------------------------------------------------------

def with_rank(bronze: DataFrame) -> DataFrame:
    """Add provider_rank, the precedence of a row's provider."""
    rank = None
    for table, r in PROVIDER_RANK.items():
        rank = F.when(F.col("bronze_table") == table, F.lit(r)) if rank is None else rank.when(
            F.col("bronze_table") == table, F.lit(r))
    return bronze.withColumn("provider_rank", rank.cast("int"))


def pending_loads(warehouse: Warehouse) -> DataFrame:
    """Manifest entries of the loaded deliveries that no successful silver step has consumed yet."""
    done = warehouse.read(SILVER_PROGRESS.name, SILVER_PROGRESS.schema).select("load_id")
    return loaded_entries(warehouse).join(done, "load_id", "left_anti")


def read_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Bronze rows of the given manifest entries; no other load's folder is opened, nor another table's part of it."""
    places = loads.select("bronze_folder", "bronze_table").distinct().collect()
    folders, tables = sorted({r["bronze_folder"] for r in places}), sorted({r["bronze_table"] for r in places})
    rows = warehouse.read_folders("bronze", BRONZE.schema, folders, F.col("bronze_table").isin(tables))
    return join_small(rows, loads.select("load_id").distinct(), "load_id", "left_semi")


def departs_with(rows: DataFrame) -> Column:
    """Whether a stored trip departs in the same month as one of ``rows``, or has no time."""
    months = [r["month"] for r in rows.where(F.col("departure_time").isNotNull()).select(
        (F.year("departure_time") * 12 + F.month("departure_time")).alias("month")).distinct().collect()]
    return F.col("dep_year").isNull() | (F.col("dep_year") * 12 + F.col("dep_month")).isin(months)


def silver_candidates(run: Run, rows: DataFrame) -> DataFrame:
    """New silver rows: first trip per key not yet stored, plus unstored trips without a key.

    The batch's own first trips are written to shared storage once. A key
    contains its departure hour, and a trip without a key is known by its own
    line, so only the stored months in which the new trips depart can hold
    either, along with stored trips without a time.
    """
    # Lines with an invalid time have no key, so they displace no other line and can be dropped last, once times are parsed.
    first = conform(first_per_key(rows, order=run.order).where(~F.col("datetime_invalid")).withColumns({
        "trip_id": trip_id(), "inserted_at": F.lit(run.now()).cast("timestamp_ntz"), "layer": F.lit("silver")}),
        SILVER).checkpoint(eager=True)
    stored = read_silver(run.warehouse, departs_with(first), exclude_batch=f"{run.run_id}-silver")
    keyless = F.col("similarity_key").isNull()
    return insert_if_absent(stored, first.where(~keyless), "similarity_key").unionByName(
        insert_if_absent(stored.where(keyless), first.where(keyless), "trip_id"))


def build_silver(run: Run) -> dict[str, tuple[str, int]]:
    """Insert new trips from all bronze providers into silver; one logged step per provider.

    Lines whose departure text does not parse are invalid. With
    ``on_invalid='quarantine'`` they are diverted with a reason and the rest
    load; with ``'fail'`` a provider with any invalid line inserts nothing and
    its step fails, while the other providers load.
    """
    wh = run.warehouse
    steps = {t: str(uuid.uuid4()) for t in BRONZE_TABLES}
    run.log_starts([(log_id, SILVER.name, f"Step: {t}") for t, log_id in steps.items()])
    result: dict[str, tuple[str, int]] = {}

    def finish() -> dict[str, tuple[str, int]]:
        run.log_ends([(steps[t], SILVER.name, f"Step: {t}", status == "success", n, errors.get(t))
                      for t, (status, n) in result.items()])
        return result

    errors: dict[str, str] = {}
    try:
        pending = pending_loads(wh)
        if pending.isEmpty():
            # Nothing new: write nothing, so a replayed batch never replaces the
            # rows its earlier attempt already inserted.
            for t in steps:
                result[t] = ("success", 0)
            return finish()
        keyed = derive_trip_columns(with_rank(read_loads(wh, pending)))
        failed: dict[str, str] = {}
        if run.on_invalid == "fail":
            bad = keyed.where("datetime_invalid").groupBy("bronze_table").agg(F.count(F.lit(1)).alias("n")).collect()
            failed = {r["bronze_table"]: f"{r['n']} line(s) with an unparsable datetime" for r in bad}
        else:
            run.quarantine(keyed, SILVER.name, {"bad_datetime": F.col("datetime_invalid")}, f"silver-{run.run_id}")
        new = silver_candidates(run, keyed.where(~F.col("bronze_table").isin(*failed)) if failed else keyed)
        obs = Observation(f"silver-{run.run_id}")
        new = new.observe(obs, *[F.count(F.when(F.col("provider_rank") == r, 1)).alias(str(r))
                                 for r in PROVIDER_RANK.values()])
        write_silver(wh, new, f"{run.run_id}-silver")
        counts = obs.get
        consumed = pending.where(~F.col("bronze_table").isin(list(failed)))
        wh.append(SILVER_PROGRESS.name, consumed.select("load_id", "bronze_table").distinct().select(
            "load_id", "bronze_table", F.lit(run.run_id).alias("run_id"),
            F.lit(run.now()).cast("timestamp_ntz").alias("recorded_at")), once(f"{run.run_id}-silver"))
        for t in steps:
            if t in failed:
                errors[t] = failed[t]
                result[t] = ("fail", 0)
            else:
                result[t] = ("success", int(counts.get(str(PROVIDER_RANK[t]), 0)))
    except Exception as exc:
        for t in steps:
            if t not in result:
                errors[t] = _message(exc)
                result[t] = ("fail", 0)
    return finish()


def read_silver(warehouse: Warehouse, where: Column | None = None, exclude_batch: str | None = None) -> DataFrame:
    """Silver rows; ``where`` may name dep_year and dep_month, the departure's, to prune folders."""
    if where is None:
        return warehouse.read(SILVER.name, SILVER.schema, exclude_batch)
    schema = StructType([*SILVER.schema.fields, StructField("dep_year", IntegerType()),
                         StructField("dep_month", IntegerType())])
    return warehouse.read(SILVER.name, schema, exclude_batch, where).select(*SILVER.columns)


# Gold ---------------------------------------------------------------------

def recount_touched_weeks(run: Run, new_rows: DataFrame) -> int:
    """Recount from all of silver only the region-weeks that ``new_rows`` fall in, and upsert them.

    Those that have no trip left, after a withdrawal, leave the weekly table.

    Groups are chosen by key (region, ISO week, calendar year), never by date
    range, because a week and its calendar year can disagree at year ends.
    The calendar year is part of the key, so silver is read only for the
    touched years (a handful of values), pruned by its year folders.
    """
    touched = with_week(countable(new_rows)).select(*WEEK_KEY).distinct()
    years = [r["year"] for r in touched.select("year").distinct().collect()]
    if not years:
        return 0
    silver = with_week(countable(read_silver(run.warehouse, F.col("dep_year").isin(years))))
    counts = weekly_counts(silver.join(touched, list(WEEK_KEY), "left_semi").drop("week_number", "year"))
    return upsert_weekly_counts(run, counts, touched)


def count_new_batches(run: Run) -> DataFrame:
    """Trips per region and week of each silver batch; only batches that were not counted yet are read.

    A batch that was written again, after a withdrawal, is counted again: its
    counts are kept under the name of the attempt that they come from. Rows
    without a region or a time cannot be keyed and are quarantined.
    """
    wh = run.warehouse
    current = {folder.rsplit("/batch=", 1)[1]: batch for batch, folder in wh.committed(SILVER.name).items()}
    counted = set(wh.batches(WEEK_COUNTS.name))
    for attempt, batch in current.items():
        if attempt not in counted:
            rows = wh.read_batches(SILVER.name, SILVER.schema, [batch])
            run.quarantine(rows, WEEKLY.name, {"null_region": F.col("region").isNull(),
                                               "null_departure_time": F.col("departure_time").isNull()}, f"weekly-{batch}")
            wh.append(WEEK_COUNTS.name, conform(weekly_counts(rows), WEEK_COUNTS), attempt)
    return wh.read_batches(WEEK_COUNTS.name, WEEK_COUNTS.schema, list(current))


def build_weekly(run: Run, batch: str | None = None) -> int:
    """Count silver per region, ISO week and calendar year and upsert a new snapshot.

    The counts of all batches add up to those of silver, so a run reads what
    silver gained since the last one. With ``batch`` only the weeks that this silver batch
    falls in are updated. Returns inserted plus updated rows.
    """
    wh, counts = run.warehouse, count_new_batches(run)
    if batch is not None:
        attempt = wh.committed(SILVER.name)[batch].rsplit("/batch=", 1)[1]
        touched = wh.read_batches(WEEK_COUNTS.name, WEEK_COUNTS.schema, [attempt]).select(*WEEK_KEY)
        counts = counts.join(touched, list(WEEK_KEY), "left_semi")
    counts = counts.groupBy(*WEEK_KEY).agg(F.sum("total_trips").alias("total_trips"))
    return upsert_weekly_counts(run, counts.withColumn("avg_trips_daily", F.col("total_trips") / F.lit(7.0)))


def upsert_weekly_counts(run: Run, counts: DataFrame, recounted: DataFrame | None = None) -> int:
    """Write the weekly table's next version; weeks in ``recounted`` without a count are dropped from it."""
    wh = run.warehouse
    stored = wh.read_snapshot(WEEKLY.name, WEEKLY.schema)
    if recounted is not None:
        counts = counts.checkpoint(eager=True)
        empty = recounted.join(counts, list(WEEK_KEY), "left_anti")
        stored = stored.join(empty, list(WEEK_KEY), "left_anti")
    merged = upsert(stored, counts, list(WEEK_KEY), ["avg_trips_daily", "total_trips"], run.now())
    obs = Observation(f"weekly-{uuid.uuid4().hex}")
    merged = merged.observe(obs, F.count(F.when(F.col("action") != "kept", 1)).alias("changed"))
    wh.write_snapshot(WEEKLY.name, conform(merged.withColumn("layer", F.lit("gold")), WEEKLY))
    return int(obs.get["changed"])


def build_events_fact(run: Run) -> int:
    """Insert each silver trip not yet in the trip fact table. Returns rows inserted.

    The fact consumes silver batch by batch: only silver batches it has not
    recorded yet are read, so a run costs what silver gained since the last
    one; a failed run leaves its batches pending for the next. ``trip_id`` is
    silver's primary key (every silver write is an insert-if-absent), so the
    projection has one row per trip and needs no distinct; the anti-join
    against the stored fact keeps a replay from inserting twice.
    """
    wh = run.warehouse
    done = {r["silver_batch"] for r in wh.read(FACT_PROGRESS.name, FACT_PROGRESS.schema).collect()}
    pending = [b for b in wh.batches(SILVER.name) if b not in done]
    if not pending:
        return 0
    rows = wh.read_batches(SILVER.name, SILVER.schema, pending).select(
        "trip_id", "origin_geohash", "destination_geohash", "region")
    stored = wh.read(EVENTS_FACT.name, EVENTS_FACT.schema, exclude_batch=f"{run.run_id}-fact")
    new = insert_if_absent(stored, rows, "trip_id").withColumns({
        "last_updated": F.lit(run.now()).cast("timestamp_ntz"),
        "inserted_at": F.lit(run.now()).cast("timestamp_ntz"), "layer": F.lit("gold")})
    obs = Observation(f"fact-{run.run_id}")
    new = new.observe(obs, F.count(F.lit(1)).alias("n"))
    wh.append(EVENTS_FACT.name, conform(new, EVENTS_FACT), f"{run.run_id}-fact")
    inserted = int(obs.get["n"])
    if pending:
        progress = run.spark.createDataFrame([(b, run.run_id, run.now()) for b in pending], FACT_PROGRESS.schema)
        wh.append(FACT_PROGRESS.name, progress, once(f"{run.run_id}-fact"))
    return inserted


def origin_faults() -> dict[str, Column]:
    """Why a cell-phone row adds nothing to the box of a region."""
    return {"null_region": F.col("region").isNull(),
            "bad_origin": F.col("origin_coord").isNotNull() & ~F.col("origin_valid")}


def box_new_loads(run: Run) -> DataFrame:
    """One box per region and cell-phone load; only loads that have none yet are read.

    Returns the boxes of all loads in bronze. Unparsable origins and rows
    without a region are quarantined when their load is first read.
    """
    wh = run.warehouse
    loads = loaded_entries(wh).where(F.col("bronze_table") == CELL_PHONE_TABLE)
    stored = wh.read(BOXES.name, BOXES.schema)
    pending = loads.join(stored, "load_id", "left_anti")
    if not pending.isEmpty():
        rows = read_loads(wh, pending)
        run.quarantine(with_origin_point(rows), DIMENSION.name, origin_faults(), f"dimension-{run.run_id}")
        wh.append(BOXES.name, conform(region_bbox(rows, "load_id"), BOXES), once(f"{run.run_id}-boxes"))
        stored = wh.read(BOXES.name, BOXES.schema)
    return stored.join(loads, "load_id", "left_semi")


def build_dimension(run: Run, gazetteer: DataFrame, load_ids: list[str] | None = None) -> int:
    """Merge the boxes of all cell-phone loads per region and upsert the dimension.

    Origins come from bronze cell-phone rows only, before dedup. The minimum
    and maximum of a union are those of its parts, so merged boxes equal a
    rebuild over all of bronze, while a run reads its new loads only. With
    ``load_ids`` only the regions of those loads are updated, and regions that
    have no load left, after a withdrawal, leave the dimension. Returns inserted plus updated rows.
    """
    wh = run.warehouse
    boxes = box_new_loads(run)
    stored = wh.read_snapshot(DIMENSION.name, DIMENSION.schema)
    if load_ids is not None:
        touched = wh.read(BOXES.name, BOXES.schema).where(F.col("load_id").isin(load_ids)).select("region").distinct()
        boxes = boxes.join(touched, "region", "left_semi")
        stored = stored.join(touched.join(boxes, "region", "left_anti"), "region", "left_anti")
    new = dimension_rows(merged_boxes(boxes), region_country(boxes, gazetteer))
    values = ["country", "min_lat", "min_lon", "max_lat", "max_lon", "region_bounding_box"]
    merged = upsert(stored, new, ["region"], values, run.now())
    obs = Observation(f"dim-{uuid.uuid4().hex}")
    merged = merged.observe(obs, F.count(F.when(F.col("action") != "kept", 1)).alias("changed"))
    wh.write_snapshot(DIMENSION.name, conform(merged.withColumn("layer", F.lit("gold")), DIMENSION))
    return int(obs.get["changed"])


def read_weekly(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_snapshot(WEEKLY.name, WEEKLY.schema)


def read_dimension(warehouse: Warehouse) -> DataFrame:
    return warehouse.read_snapshot(DIMENSION.name, DIMENSION.schema)


def read_events_fact(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(EVENTS_FACT.name, EVENTS_FACT.schema)


# The whole job --------------------------------------------------------------

def run_medallion(run: Run, files: DataFrame, lines: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Bronze, silver, weekly fact, trip fact and dimension in order; every step logged.

    Returns this run's steps with their status and record counts: the real
    outcome of each step, never a blanket success.
    """
    try:
        ingest_bronze(run, files, lines)
    except Exception as exc:
        log_id = str(uuid.uuid4())
        run.log_start(log_id, "bronze", "landing")
        run.log_end(log_id, "bronze", "landing", False, 0, _message(exc))
    return build_layers(run, gazetteer)


def build_layers(run: Run, gazetteer: DataFrame) -> DataFrame:
    """Silver, weekly fact, trip fact and dimension from what bronze holds; returns the run's steps."""
    build_silver(run)
    run.logged(WEEKLY.name, SILVER.name, lambda: build_weekly(run))
    run.logged(EVENTS_FACT.name, SILVER.name, lambda: build_events_fact(run))
    run.logged(DIMENSION.name, CELL_PHONE_TABLE, lambda: build_dimension(run, gazetteer))
    return run.outcomes()


# Corrections ------------------------------------------------------------------

def withdraw_deliveries(run: Run, withdrawn: DataFrame, gazetteer: DataFrame) -> tuple[str, int]:
    """Take deliveries (``file_id``) back out of all tables, as though they had never landed; one logged step.

    A similar trip that lost its kept line is represented by the next one in
    order from the remaining deliveries, or disappears. Only silver batches with withdrawn lines, the weeks
    and regions of those lines and lines that share a key with them are read or
    written again. Everything follows from the withdrawn lines, which stay in
    their bronze folder, unseen by readers: a withdrawal that was interrupted can simply be repeated.
    Returns the step's status and the withdrawn bronze lines.
    """
    wh = run.warehouse

    def work() -> int:
        manifest = wh.read(MANIFEST.name, MANIFEST.schema)
        entries = manifest.where(F.col("outcome") == "loaded").join(withdrawn, "file_id", "left_semi").checkpoint(eager=True)
        if entries.isEmpty():
            return 0
        wh.append(MANIFEST.name, conform(entries.withColumn("outcome", F.lit("withdrawn")), MANIFEST), once(f"{run.run_id}-withdrawn"))
        gone = derive_trip_columns(with_rank(read_loads(wh, entries))).withColumn("trip_id", trip_id()).checkpoint(eager=True)
        wh.delete_rows(SILVER.name, SILVER.schema, entries.select("file_id"), "file_id",
                       lambda rows, batch: write_silver(wh, rows, batch))
        consumed = loaded_entries(wh).join(wh.read(SILVER_PROGRESS.name, SILVER_PROGRESS.schema), "load_id", "left_semi")
        # A line with a key has a valid time. Keys are compared null-safely, or Spark would derive them twice to drop missing ones first.
        rivals = derive_trip_columns(with_rank(read_loads(wh, consumed)))
        keys = gone.select(F.col("similarity_key").alias("lost_key")).dropna().distinct()
        shared = F.col("similarity_key").eqNullSafe(F.col("lost_key"))
        write_silver(wh, silver_candidates(run, join_small(rivals, keys, shared, "left_semi")), f"{run.run_id}-silver")
        months = [r[0] for r in gone.select((F.year("departure_time") * 12 + F.month("departure_time"))).distinct().collect()]
        kept = read_silver(wh, F.col("dep_year").isNull() | (F.col("dep_year") * 12 + F.col("dep_month")).isin(
            [month for month in months if month is not None]))
        wh.delete_rows(EVENTS_FACT.name, EVENTS_FACT.schema, gone.select("trip_id").distinct().join(kept, "trip_id", "left_anti"),
                       "trip_id", lambda rows, batch: wh.append(EVENTS_FACT.name, rows, batch))
        recount_touched_weeks(run, gone)
        cells = [r["load_id"] for r in entries.where(F.col("bronze_table") == CELL_PHONE_TABLE).select("load_id").collect()]
        if cells:
            build_dimension(run, gazetteer, cells)
        return gone.count()

    return run.logged(SILVER.name, "Withdrawal", work)
