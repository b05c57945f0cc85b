"""Named jobs that run the layer steps in a fresh warehouse and return what they wrote.

Each job reads the input tables from ``folder``, starts a new warehouse in the
session's shared checkpoint folder (seeded from the stored silver and gold
tables where the job needs them), runs its steps and returns a DataFrame over
the written tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.audit import fold_log
from tripflow.operators.landing import BRONZE_TABLES, DATA_FIELDS, loaded_lines
from tripflow.operators.marts import WEEK_KEY, enrich_weekly, weekly_counts
from tripflow.operators.schemas import AUDIT_LOG, QUARANTINE, SILVER, WEEKLY
from tripflow.operators.trips import derive_trip_columns, trip_id
from tripflow.plans import jobs
from tripflow.plans.sql import point_part, with_loaded
from tripflow.plans.warehouse import Warehouse, count_of
from tripflow.session import work_folder
from tripflow.sources import read_table
from tripflow.sources.deliveries import split_texts
from tripflow.sources.tables import spread


@dataclass
class Inputs:
    files: DataFrame
    lines: DataFrame
    gazetteer: DataFrame
    prior_trips: DataFrame
    prior_weekly: DataFrame
    prior_regions: DataFrame


def inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(*(read_table(spark, folder, t) for t in (
        "landing_files", "trip_lines", "gazetteer", "prior_trips", "prior_weekly", "prior_regions")))


def fresh_run(spark: SparkSession, name: str, **kw) -> jobs.Run:
    return jobs.Run(Warehouse(spark, work_folder(spark, name)), **kw)


def _step(run: jobs.Run, table: str, source: str, work: Callable[[], int]) -> None:
    """Run one logged step on its own; unlike in a whole run, its failure ends the job."""
    status, _ = run.logged(table, source, work)
    if status == "fail":
        raise RuntimeError(run.outcomes().where(F.col("table_name") == table).first()["error_message"])


BRONZE_COLUMNS = ["bronze_table", "file_id", "line_no", "region", "origin_coord", "destination_coord",
                  "datetime", "datasource"]


def ingest_landing_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Load every routable landed file once into its provider's bronze table."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "bronze")
    jobs.ingest_bronze(run, src.files, src.lines)
    return jobs.read_bronze(run.warehouse).select(*BRONZE_COLUMNS, "extracted_at", "inserted_at", "layer")


def lineage_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Load metadata stamped on each bronze row: extraction time, insertion time, layer."""
    return ingest_landing_to_bronze(spark, folder).select("file_id", "line_no", "extracted_at", "inserted_at", "layer")


def load_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load whole CSV files, held as texts in ``raw_files``, into bronze, one row per record.

    Quoted fields may hold commas, quotes and line breaks. Unrouted files are
    left out; files with a bad header, a record that is too long or a quote
    that never closes load nothing and are logged as failed with a message.
    """
    run = fresh_run(spark, "raw-csv")
    texts = spread(read_table(spark, folder, "raw_files")).select(
        F.col("raw_id").alias("file_id"), F.concat_ws("/", F.lit("raw"), "raw_id", "file_name").alias("path"),
        "file_name", F.lit(run.now()).cast("timestamp_ntz").alias("landed_at"), "content")
    jobs.ingest_bronze(run, *split_texts(texts))
    return jobs.read_bronze(run.warehouse).select(
        F.col("file_id").alias("raw_id"), F.col("line_no").alias("record_no"), "bronze_table", *DATA_FIELDS)


SILVER_COLUMNS = ["trip_id", "line_id", "region", "origin_geohash", "destination_geohash", "departure_time",
                  "datasource", "similarity_key", "inserted_at", "layer"]


def build_silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver plus the new first trip of every unseen key and every keyless trip."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "silver")
    jobs.seed(run.warehouse, prior_trips=src.prior_trips)
    jobs.ingest_bronze(run, src.files, src.lines)
    jobs.build_silver(run)
    return jobs.read_silver(run.warehouse).select(*SILVER_COLUMNS)


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze lines whose departure text cannot be parsed, diverted with a reason."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "quarantine")
    jobs.ingest_bronze(run, src.files, src.lines)
    jobs.build_silver(run)
    q = run.warehouse.read(QUARANTINE.name, QUARANTINE.schema)
    return q.where(F.col("target_table") == "silver.trips_events").select(
        "file_id", "line_no", "bronze_table", "datetime", "reason")


def provider_failure_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Silver build in fail mode: each provider's step succeeds or fails on its own."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "fail-mode", on_invalid="fail")
    jobs.seed(run.warehouse, prior_trips=src.prior_trips)
    jobs.ingest_bronze(run, src.files, src.lines)
    result = jobs.build_silver(run)
    rows = [(t, status, n) for t, (status, n) in result.items()]
    return spark.createDataFrame(rows, "source_table string, status string, records_inserted bigint")


def build_weekly_region_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Stored weekly table after upserting a full recount of stored silver."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "weekly")
    jobs.seed(run.warehouse, prior_trips=src.prior_trips, prior_weekly=src.prior_weekly)
    _step(run, jobs.WEEKLY.name, jobs.SILVER.name, lambda: jobs.build_weekly(run))
    return jobs.read_weekly(run.warehouse)


def build_events_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Trip fact table after inserting every stored silver trip not yet in it."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "fact")
    jobs.seed(run.warehouse, prior_trips=src.prior_trips)
    _step(run, jobs.EVENTS_FACT.name, jobs.SILVER.name, lambda: jobs.build_events_fact(run))
    return jobs.read_events_fact(run.warehouse)


def build_geolocation_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Region dimension after upserting boxes and countries built from cell-phone origins."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "dimension")
    jobs.seed(run.warehouse, prior_regions=src.prior_regions)
    jobs.ingest_bronze(run, src.files, src.lines)
    _step(run, jobs.DIMENSION.name, jobs.CELL_PHONE_TABLE, lambda: jobs.build_dimension(run, src.gazetteer))
    return jobs.read_dimension(run.warehouse)


def pending_silver_loads(spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 5, 20)) -> DataFrame:
    """Per provider, the loads that silver has not consumed: their number, bronze rows and earliest landing.

    Files landed before ``cutoff`` are loaded and built in fail mode; later
    ones are only loaded.
    """
    src = inputs(spark, folder)
    run = fresh_run(spark, "pending", on_invalid="fail")
    jobs.seed(run.warehouse, prior_trips=src.prior_trips)
    jobs.ingest_bronze(run, src.files.where(F.col("landed_at") < F.lit(cutoff)), src.lines)
    jobs.build_silver(run)
    jobs.ingest_bronze(jobs.Run(run.warehouse), src.files, src.lines)
    tables = spark.createDataFrame([(table,) for table in BRONZE_TABLES], "bronze_table string")
    return tables.join(jobs.pending_loads(run.warehouse), "bronze_table", "left").groupBy("bronze_table").agg(
        F.count("load_id").alias("pending_loads"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("long").alias("pending_rows"),
        F.min("landed_at").alias("oldest_landed_at"))


def _medallion(spark: SparkSession, folder: str, name: str) -> tuple[Inputs, jobs.Run, DataFrame]:
    src = inputs(spark, folder)
    run = fresh_run(spark, name)
    jobs.seed(run.warehouse, src.prior_trips, src.prior_weekly, src.prior_regions)
    steps = jobs.run_medallion(run, src.files, src.lines, src.gazetteer)
    return src, run, steps


def run_medallion(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job once: one row per logged step with its real outcome."""
    _, _, steps = _medallion(spark, folder, "medallion")
    return steps.select("table_name", "source_file", "status", "records_inserted")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that one whole run diverts, per target table, reason and delivery."""
    src, run, _ = _medallion(spark, folder, "quarantine-summary")
    counts = run.warehouse.read(QUARANTINE.name, QUARANTINE.schema).groupBy("target_table", "reason", "file_id").agg(
        F.count(F.lit(1)).alias("rows"))
    return counts.join(src.files.select("file_id", "path"), "file_id", "left").select(
        "target_table", "reason", "file_id", "path", "rows")


def warehouse_run_history(spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """What two runs on one warehouse did to each table, from the log that they wrote.

    The first run is offered the files landed before ``cutoff``, the second all files.
    """
    src = inputs(spark, folder)
    first = fresh_run(spark, "history")
    second = jobs.Run(first.warehouse)
    jobs.seed(first.warehouse, src.prior_trips, src.prior_weekly, src.prior_regions)
    jobs.run_medallion(first, src.files.where(F.col("landed_at") < F.lit(cutoff)), src.lines, src.gazetteer)
    jobs.run_medallion(second, src.files, src.lines, src.gazetteer)
    steps = first.outcomes().withColumn("run", F.lit(1)).unionByName(second.outcomes().withColumn("run", F.lit(2)))
    return steps.groupBy("run", "table_name").agg(
        F.count(F.lit(1)).alias("steps"),
        F.count_if(F.col("status") == "success").alias("succeeded"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.sum("records_inserted").alias("records_inserted"))


def region_week_stats_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every weekly row after a full run, with country and bounding box."""
    _, run, _ = _medallion(spark, folder, "serve")
    weekly = jobs.read_weekly(run.warehouse)
    return enrich_weekly(weekly, jobs.read_dimension(run.warehouse)).select(
        *WEEK_KEY, F.col("avg_trips_daily").alias("weekly_avg"), "total_trips", "country",
        F.col("region_bounding_box").alias("bounding_box"))


def table_counts(warehouse: Warehouse) -> dict[str, int]:
    bronze = jobs.read_bronze(warehouse)
    counts = {r["bronze_table"]: r["n"] for r in bronze.groupBy("bronze_table").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    out = {t: int(counts.get(t, 0)) for t in BRONZE_TABLES}
    out["silver.trips_events"] = count_of(jobs.read_silver(warehouse))
    out["gold.events_fact"] = count_of(jobs.read_events_fact(warehouse))
    out["gold.weekly_region_stats_fact"] = count_of(jobs.read_weekly(warehouse))
    out["gold.geolocation_dim"] = count_of(jobs.read_dimension(warehouse))
    return out


def rerun_without_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every data table after a run and after a second run with no new files."""
    src, run, _ = _medallion(spark, folder, "rerun")
    first = table_counts(run.warehouse)
    second_run = jobs.Run(run.warehouse)
    jobs.run_medallion(second_run, src.files, src.lines, src.gazetteer)
    second = table_counts(run.warehouse)
    return spark.createDataFrame([(t, first[t], second[t]) for t in first],
                                 "table_name string, rows_after_first bigint, rows_after_second bigint")


def ingest_once(spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Two loads: files landed before ``cutoff``, then all files; nothing loads twice."""
    src = inputs(spark, folder)
    run = fresh_run(spark, "ingest-once")
    first = jobs.ingest_bronze(run, src.files.where(F.col("landed_at") < F.lit(cutoff)), src.lines)
    second = jobs.ingest_bronze(jobs.Run(run.warehouse), src.files, src.lines)

    def shape(plan, batch):
        return plan.select(F.lit(batch).alias("batch"), "file_id", "outcome",
                           F.when(F.col("outcome") == "loaded", F.col("rows_loaded")).otherwise(F.lit(0))
                           .cast("long").alias("rows_loaded"))

    return shape(first, 1).unionByName(shape(second, 2))


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the same loadable lines twice: bronze keeps every copy and doubles."""
    src = inputs(spark, folder)
    wh = Warehouse(spark, work_folder(spark, "append"))
    plan = jobs.plan_deliveries(jobs.Run(wh), src.files, src.lines)
    out = []
    for round_no in (1, 2):
        now = jobs.utc_now()
        rows = jobs.bronze_lines(src.lines, plan, now, now)
        wh.append("bronze_rounds", rows, f"round-{round_no}")
        added = {r["bronze_table"]: r["n"] for r in rows.groupBy("bronze_table").agg(
            F.count(F.lit(1)).alias("n")).collect()}
        total = {r["bronze_table"]: r["n"] for r in spark.read.parquet(wh.path("bronze_rounds"))
                 .groupBy("bronze_table").agg(F.count(F.lit(1)).alias("n")).collect()}
        out += [(t, round_no, int(added.get(t, 0)), int(total.get(t, 0))) for t in BRONZE_TABLES]
    return spark.createDataFrame(out, "bronze_table string, round int, rows_added bigint, rows_total bigint")


def guarded_table_writes(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of three sets of rows when each is written under its table's rules, in either mode.

    The sets are all trips before dedup, all requested region-weeks and the folded audit log.
    """
    src = inputs(spark, folder)
    trips = derive_trip_columns(loaded_lines(src.files, src.lines)).where(~F.col("datetime_invalid"))
    candidates = [
        (SILVER, trips.withColumns({"trip_id": trip_id(), "inserted_at": F.lit(jobs.utc_now())})),
        (WEEKLY, read_table(spark, folder, "stats_requests").select(*WEEK_KEY)),
        (AUDIT_LOG, fold_log(read_table(spark, folder, "audit_events"))),
    ]
    out = []
    for mode in ("fail", "quarantine"):
        run = fresh_run(spark, f"guarded-{mode}")
        out += [(spec.name, mode, *jobs.write_guarded(run, spec, rows, mode)) for spec, rows in candidates]
    return spark.createDataFrame(
        out, "table_name string, mode string, status string, rows_written bigint, rows_quarantined bigint")


def withdraw_deliveries(spark: SparkSession, folder: str, file_ids: list[int] | None = None) -> DataFrame:
    """Silver after deliveries were withdrawn, and which of its lines came in for a withdrawn one.

    By default the earliest loaded file of each bronze table is withdrawn from a warehouse built from all files.
    """
    src = inputs(spark, folder)
    run = fresh_run(spark, "withdrawal")
    jobs.run_medallion(run, src.files, src.lines, src.gazetteer)
    if file_ids is None:
        earliest = jobs.loaded_entries(run.warehouse).groupBy("bronze_table").agg(
            F.min(F.struct("landed_at", "file_id"))["file_id"].alias("file_id"))
        withdrawn = earliest.select("file_id").checkpoint(eager=True)
    else:
        withdrawn = spark.createDataFrame([(one,) for one in file_ids], "file_id bigint")
    line = ["file_id", "line_no"]
    before = jobs.read_silver(run.warehouse).select(*line, F.lit(False).alias("promoted"))
    correction = jobs.Run(run.warehouse)
    status, _ = jobs.withdraw_deliveries(correction, withdrawn, src.gazetteer)
    if status == "fail":
        raise RuntimeError(correction.outcomes().first()["error_message"])
    return jobs.read_silver(run.warehouse).join(before, line, "left").select(
        *line, "similarity_key", F.coalesce("promoted", F.lit(True)).alias("promoted"))


# Reference statements for the jobs above whose output carries no clock values.

_NEW_SILVER = """,
winners AS (
  SELECT * FROM dedup_input
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
),
new_silver AS (
  SELECT * FROM winners
  WHERE similarity_key IS NULL
     OR similarity_key NOT IN (SELECT similarity_key FROM prior_trips WHERE similarity_key IS NOT NULL)
),
final_silver AS (
  SELECT region, departure_time FROM prior_trips UNION ALL SELECT region, departure_time FROM new_silver
),
recount AS (
  SELECT region, week(departure_time)::INT AS week_number, year(departure_time)::INT AS year,
         count(*)::BIGINT AS total_trips, count(*) / 7.0 AS avg_trips_daily
  FROM final_silver WHERE region IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL
),
cell_regions AS (
  SELECT DISTINCT region FROM loaded WHERE bronze_table = 'bronze.cell_phone_data' AND region IS NOT NULL
),
providers(bronze_table) AS (
  VALUES ('bronze.cell_phone_data'), ('bronze.car_navigation_data'), ('bronze.app_usage_data')
)"""

QUARANTINE_INVALID_ROWS_SQL = with_loaded("""
SELECT file_id, line_no, bronze_table, datetime, 'bad_datetime' AS reason FROM keyed WHERE datetime_invalid
""")

PROVIDER_FAILURE_ISOLATION_SQL = with_loaded(""",
bad AS (SELECT DISTINCT bronze_table FROM keyed WHERE datetime_invalid),
winners AS (
  SELECT * FROM dedup_input WHERE bronze_table NOT IN (SELECT bronze_table FROM bad)
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
),
new_silver AS (
  SELECT * FROM winners
  WHERE similarity_key IS NULL
     OR similarity_key NOT IN (SELECT similarity_key FROM prior_trips WHERE similarity_key IS NOT NULL)
),
providers(bronze_table) AS (
  VALUES ('bronze.cell_phone_data'), ('bronze.car_navigation_data'), ('bronze.app_usage_data')
)
SELECT p.bronze_table AS source_table,
       CASE WHEN p.bronze_table IN (SELECT bronze_table FROM bad) THEN 'fail' ELSE 'success' END AS status,
       (SELECT count(*) FROM new_silver n WHERE n.bronze_table = p.bronze_table)::BIGINT AS records_inserted
FROM providers p
""")

PENDING_SILVER_LOADS_SQL = with_loaded(""",
bad AS (
  SELECT DISTINCT bronze_table FROM keyed WHERE datetime_invalid AND landed_at < TIMESTAMP '2025-05-20'
),
pending AS (
  SELECT * FROM outcomes
  WHERE outcome = 'loaded'
    AND (landed_at >= TIMESTAMP '2025-05-20' OR target_table IN (SELECT bronze_table FROM bad))
),
providers(bronze_table) AS (
  VALUES ('bronze.cell_phone_data'), ('bronze.car_navigation_data'), ('bronze.app_usage_data')
)
SELECT p.bronze_table, count(l.file_id)::BIGINT AS pending_loads,
       coalesce(sum(l.loadable_rows), 0)::BIGINT AS pending_rows, min(l.landed_at) AS oldest_landed_at
FROM providers p LEFT JOIN pending l ON l.target_table = p.bronze_table GROUP BY ALL
""")

QUARANTINE_SUMMARY_SQL = with_loaded(_NEW_SILVER + f""",
silver AS (
  SELECT file_id, region, departure_time FROM new_silver
  UNION ALL SELECT NULL, region, departure_time FROM prior_trips
),
cell_lines AS (SELECT * FROM loaded WHERE bronze_table = 'bronze.cell_phone_data'),
diverted AS (
  SELECT 'silver.trips_events' AS target_table, 'bad_datetime' AS reason, file_id FROM keyed WHERE datetime_invalid
  UNION ALL SELECT 'gold.weekly_region_stats_fact', 'null_region', file_id FROM silver WHERE region IS NULL
  UNION ALL SELECT 'gold.weekly_region_stats_fact', 'null_departure_time', file_id FROM silver
            WHERE departure_time IS NULL
  UNION ALL SELECT 'gold.geolocation_dim', 'null_region', file_id FROM cell_lines WHERE region IS NULL
  UNION ALL SELECT 'gold.geolocation_dim', 'bad_origin', file_id FROM cell_lines
            WHERE origin_coord IS NOT NULL
              AND ({point_part('origin_coord', 1)} IS NULL OR {point_part('origin_coord', 2)} IS NULL)
)
SELECT d.target_table, d.reason, d.file_id, f.path, count(*)::BIGINT AS rows
FROM diverted d LEFT JOIN landing_files f ON f.file_id = d.file_id GROUP BY ALL
""")

RUN_MEDALLION_SQL = with_loaded(_NEW_SILVER + """
SELECT target_table AS table_name, path AS source_file,
       CASE WHEN outcome = 'loaded' THEN 'success' ELSE 'fail' END AS status,
       CASE WHEN outcome = 'loaded' THEN loadable_rows ELSE 0 END::BIGINT AS records_inserted
FROM outcomes WHERE target_table IS NOT NULL
UNION ALL
SELECT 'silver.trips_events', 'Step: ' || p.bronze_table, 'success',
       (SELECT count(*) FROM new_silver n WHERE n.bronze_table = p.bronze_table)::BIGINT
FROM providers p
UNION ALL
SELECT 'gold.weekly_region_stats_fact', 'silver.trips_events', 'success', (SELECT count(*) FROM recount)::BIGINT
UNION ALL
SELECT 'gold.events_fact', 'silver.trips_events', 'success', (SELECT count(*) FROM final_silver)::BIGINT
UNION ALL
SELECT 'gold.geolocation_dim', 'bronze.cell_phone_data', 'success', (SELECT count(*) FROM cell_regions)::BIGINT
""")

RERUN_WITHOUT_NEW_FILES_SQL = with_loaded(_NEW_SILVER + """,
counts(table_name, n) AS (
  SELECT p.bronze_table, (SELECT count(*) FROM loaded l WHERE l.bronze_table = p.bronze_table) FROM providers p
  UNION ALL SELECT 'silver.trips_events', (SELECT count(*) FROM final_silver)
  UNION ALL SELECT 'gold.events_fact', (SELECT count(*) FROM final_silver)
  UNION ALL SELECT 'gold.weekly_region_stats_fact',
               (SELECT count(*) FROM (SELECT region, week_number, year FROM prior_weekly
                                      UNION SELECT region, week_number, year FROM recount))
  UNION ALL SELECT 'gold.geolocation_dim',
               (SELECT count(*) FROM (SELECT region FROM prior_regions UNION SELECT region FROM cell_regions))
)
SELECT table_name, n::BIGINT AS rows_after_first, n::BIGINT AS rows_after_second FROM counts
""")

INGEST_ONCE_SQL = with_loaded("""
SELECT 1 AS batch, file_id, outcome, CASE WHEN outcome = 'loaded' THEN loadable_rows ELSE 0 END::BIGINT AS rows_loaded
FROM outcomes WHERE target_table IS NOT NULL AND landed_at < TIMESTAMP '2025-01-01'
UNION ALL
SELECT 2, file_id,
       CASE WHEN landed_at < TIMESTAMP '2025-01-01' AND outcome = 'loaded' THEN 'already_loaded' ELSE outcome END,
       CASE WHEN landed_at >= TIMESTAMP '2025-01-01' AND outcome = 'loaded' THEN loadable_rows ELSE 0 END::BIGINT
FROM outcomes WHERE target_table IS NOT NULL
""")

BRONZE_APPEND_SQL = with_loaded(""",
providers(bronze_table) AS (
  VALUES ('bronze.cell_phone_data'), ('bronze.car_navigation_data'), ('bronze.app_usage_data')
),
added AS (
  SELECT p.bronze_table, (SELECT count(*) FROM loaded l WHERE l.bronze_table = p.bronze_table) AS n FROM providers p
)
SELECT bronze_table, r AS round, n::BIGINT AS rows_added, (n * r)::BIGINT AS rows_total
FROM added, (VALUES (1), (2)) rounds(r)
""")

REGION_WEEK_STATS_FULL_SQL = with_loaded(_NEW_SILVER + """,
weekly AS (
  SELECT region, week_number, year, avg_trips_daily, total_trips FROM recount
  UNION ALL
  SELECT DISTINCT w.region, w.week_number, w.year, w.avg_trips_daily, w.total_trips FROM prior_weekly w
  WHERE NOT EXISTS (SELECT 1 FROM recount r
                    WHERE r.region = w.region AND r.week_number = w.week_number AND r.year = w.year)
),
cell AS (
  SELECT region,
         CASE WHEN regexp_full_match(split_part(replace(replace(origin_coord, 'POINT (', ''), ')', ''), ' ', 1),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
               AND regexp_full_match(split_part(replace(replace(origin_coord, 'POINT (', ''), ')', ''), ' ', 2),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              THEN 1 END AS ok,
         try_cast(split_part(replace(replace(origin_coord, 'POINT (', ''), ')', ''), ' ', 1) AS DOUBLE) AS lon,
         try_cast(split_part(replace(replace(origin_coord, 'POINT (', ''), ')', ''), ' ', 2) AS DOUBLE) AS lat
  FROM loaded WHERE bronze_table = 'bronze.cell_phone_data' AND region IS NOT NULL
),
box AS (
  SELECT region, min(lat) FILTER (WHERE ok = 1) AS min_lat, min(lon) FILTER (WHERE ok = 1) AS min_lon,
         max(lat) FILTER (WHERE ok = 1) AS max_lat, max(lon) FILTER (WHERE ok = 1) AS max_lon
  FROM cell GROUP BY region
),
dim AS (
  SELECT b.region,
         CASE WHEN g.region IS NULL THEN 'Region not found'
              WHEN g.country IS NOT NULL AND g.country <> '' THEN g.country
              ELSE regexp_replace(split_part(g.display_name, ',', -1), '^\\s+|\\s+$', '', 'g') END AS country,
         CASE WHEN b.min_lat IS NOT NULL THEN
           CAST(b.min_lat AS VARCHAR) || ',' || CAST(b.min_lon AS VARCHAR) || ',' ||
           CAST(b.max_lat AS VARCHAR) || ',' || CAST(b.max_lon AS VARCHAR) END AS box
  FROM box b LEFT JOIN gazetteer g ON g.region = b.region
  UNION ALL
  SELECT region, country, region_bounding_box FROM prior_regions WHERE region NOT IN (SELECT region FROM box)
)
SELECT w.region, w.week_number, w.year, w.avg_trips_daily AS weekly_avg, w.total_trips, d.country, d.box AS bounding_box
FROM weekly w LEFT JOIN dim d ON d.region = w.region
""")

WITHDRAW_DELIVERIES_SQL = with_loaded(""",
withdrawn AS (
  SELECT file_id FROM outcomes WHERE outcome = 'loaded'
  QUALIFY row_number() OVER (PARTITION BY target_table ORDER BY landed_at, file_id) = 1
),
before AS (
  SELECT file_id, line_no FROM dedup_input
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
),
remaining AS (
  SELECT * FROM dedup_input WHERE file_id NOT IN (SELECT file_id FROM withdrawn)
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
)
SELECT r.file_id, r.line_no, r.similarity_key, b.file_id IS NULL AS promoted
FROM remaining r LEFT JOIN before b ON b.file_id = r.file_id AND b.line_no = r.line_no
""")

GUARDED_TABLE_WRITES_SQL = with_loaded(""",
trips AS (
  SELECT count(*) AS n, count(DISTINCT similarity_key) + count(*) FILTER (WHERE similarity_key IS NULL) AS sound
  FROM dedup_input
),
requests AS (
  SELECT count(*) AS n, count(DISTINCT (region, week_number, year))
           FILTER (WHERE region IS NOT NULL AND week_number IS NOT NULL AND year IS NOT NULL) AS sound
  FROM stats_requests
),
log AS (
  SELECT count(DISTINCT log_id) AS n, count(DISTINCT log_id) FILTER (WHERE status = 'processing') AS sound FROM audit_events
),
sets AS (
  SELECT 'silver.trips_events' AS table_name, * FROM trips
  UNION ALL SELECT 'gold.weekly_region_stats_fact', * FROM requests
  UNION ALL SELECT 'audit.ingestion_logs', * FROM log
)
SELECT table_name, mode, CASE WHEN mode = 'fail' AND sound < n THEN 'fail' ELSE 'success' END AS status,
       CASE WHEN mode = 'fail' AND sound < n THEN 0 ELSE sound END::BIGINT AS rows_written,
       CASE WHEN mode = 'fail' THEN 0 ELSE n - sound END::BIGINT AS rows_quarantined
FROM sets, (VALUES ('fail'), ('quarantine')) modes(mode)
""")
