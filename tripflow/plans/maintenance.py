"""Maintenance jobs: incremental weekly recount, partitioned silver, ordered replay, table checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import calendar_year
from tripflow.operators.audit import fold_log
from tripflow.operators.landing import file_verdicts
from tripflow.operators.marts import WEEK_KEY, weekly_counts, with_week
from tripflow.operators.schemas import AUDIT_LOG, SILVER, WEEKLY, violations
from tripflow.operators.trips import first_per_key
from tripflow.plans import jobs
from tripflow.plans.common import dedup_input
from tripflow.plans.runs import fresh_run, inputs
from tripflow.plans.sql import with_loaded
from tripflow.streaming.deliveries import batch_silver
from tripflow.session import work_folder
from tripflow.sources import read_table

DEFAULT_CUTOFF = datetime(2025, 1, 1)


def incremental_weekly_recount(spark: SparkSession, folder: str, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Weekly table after a later load, recounting only the region-weeks the new trips touch.

    Silver and the weekly table are first built from files landed before
    ``cutoff``; the later files are then loaded and only the touched groups
    are recounted from all of silver. The result equals a full recount.
    """
    src = inputs(spark, folder)
    run = fresh_run(spark, "incremental")
    jobs.ingest_bronze(run, src.files.where(F.col("landed_at") < F.lit(cutoff)), src.lines)
    jobs.build_silver(run)
    jobs.build_weekly(run)
    later = jobs.Run(run.warehouse)
    jobs.ingest_bronze(later, src.files, src.lines)
    jobs.build_silver(later)
    new_rows = batch_silver(later)
    jobs.recount_touched_weeks(later, new_rows)
    touched = weekly_counts(new_rows).select(*WEEK_KEY).withColumn("recounted", F.lit(True))
    weekly = jobs.read_weekly(run.warehouse)
    return weekly.join(touched, list(WEEK_KEY), "left").select(
        *WEEK_KEY, "total_trips", "avg_trips_daily", F.coalesce("recounted", F.lit(False)).alias("recounted"))


INCREMENTAL_WEEKLY_RECOUNT_SQL = with_loaded(""",
early AS (
  SELECT * FROM dedup_input WHERE landed_at < TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
),
late AS (
  SELECT * FROM dedup_input
  WHERE landed_at >= TIMESTAMP '2025-01-01'
    AND (similarity_key IS NULL OR similarity_key NOT IN (SELECT similarity_key FROM early WHERE similarity_key IS NOT NULL))
  QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                             ORDER BY provider_rank, landed_at, file_id, line_no) = 1
),
final AS (SELECT region, departure_time FROM early UNION ALL SELECT region, departure_time FROM late),
touched AS (
  SELECT DISTINCT region, week(departure_time)::INT AS week_number, year(departure_time)::INT AS year
  FROM late WHERE region IS NOT NULL AND departure_time IS NOT NULL
)
SELECT c.region, c.week_number, c.year, c.total_trips, c.avg_trips_daily,
       t.region IS NOT NULL AS recounted
FROM (SELECT region, week(departure_time)::INT AS week_number, year(departure_time)::INT AS year,
             count(*)::BIGINT AS total_trips, count(*) / 7.0 AS avg_trips_daily
      FROM final WHERE region IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL) c
LEFT JOIN touched t USING (region, week_number, year)
""")


def partitioned_silver_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write stored silver partitioned by departure year and month, check the round trip, count partitions.

    Date filters on the written table prune to the matching folders; rows
    without a departure time land in the NULL partition.
    """
    silver = read_table(spark, folder, "prior_trips")
    path = f"{work_folder(spark, 'silver-partitioned')}/silver"
    (silver.withColumns({"year": calendar_year("departure_time"), "month": F.month("departure_time")})
     .write.partitionBy("year", "month").parquet(path))
    back = spark.read.parquet(path)
    cols = silver.columns
    lost = silver.exceptAll(back.select(*cols)).count() + back.select(*cols).exceptAll(silver).count()
    if lost:
        raise AssertionError(f"partitioned silver differs from its input in {lost} rows")
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"))


PARTITIONED_SILVER_WRITE_SQL = """
SELECT year(departure_time)::INT AS year, month(departure_time)::INT AS month, count(*)::BIGINT AS rows
FROM prior_trips GROUP BY ALL
"""

# First arrival wins: landing time, file, then line.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_no")


def ordered_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every loaded delivery in landing order on top of stored silver.

    A line is kept when its key is in neither stored silver nor an earlier kept
    line; keyless lines are all kept. The per-delivery result (one row per
    loaded file) carries its step number, new rows and the silver size after
    it; the running figures are computed over that per-file table, one row
    per delivery.
    """
    prior = read_table(spark, folder, "prior_trips")
    lines = dedup_input(spark, folder)
    first = first_per_key(lines, order=ARRIVAL_ORDER)
    stored_keys = prior.select("similarity_key").where(F.col("similarity_key").isNotNull()).distinct()
    kept = first.where(F.col("similarity_key").isNull()).unionByName(
        first.where(F.col("similarity_key").isNotNull()).join(stored_keys, "similarity_key", "left_anti"))
    per_file = kept.groupBy("file_id").agg(F.count(F.lit(1)).alias("new_rows"))
    src = inputs(spark, folder)
    loaded = file_verdicts(src.files, src.lines).where(F.col("outcome") == "loaded").select("file_id", "landed_at")
    base = prior.agg(F.count(F.lit(1)).alias("base")).withColumn("one", F.lit(1))
    order = Window.orderBy("landed_at", "file_id")
    steps = loaded.join(per_file, "file_id", "left").withColumn(
        "new_rows", F.coalesce("new_rows", F.lit(0)).cast("long")).withColumns({
            "step": F.row_number().over(order).cast("long"),
            "running": F.sum("new_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)),
            "one": F.lit(1)})
    return steps.join(base, "one").select(
        "step", "file_id", "new_rows", (F.col("base") + F.col("running")).cast("long").alias("silver_rows"))


ORDERED_BACKFILL_SQL = with_loaded(""",
kept AS (
  SELECT * FROM dedup_input
  WHERE similarity_key IS NULL
     OR similarity_key NOT IN (SELECT similarity_key FROM prior_trips WHERE similarity_key IS NOT NULL)
  QUALIFY similarity_key IS NULL
       OR row_number() OVER (PARTITION BY similarity_key ORDER BY landed_at, file_id, line_no) = 1
),
per_file AS (
  SELECT o.file_id, o.landed_at, count(k.line_no) AS new_rows
  FROM outcomes o LEFT JOIN kept k ON k.file_id = o.file_id
  WHERE o.outcome = 'loaded' GROUP BY o.file_id, o.landed_at
)
SELECT row_number() OVER (ORDER BY landed_at, file_id)::BIGINT AS step, file_id, new_rows::BIGINT AS new_rows,
       ((SELECT count(*) FROM prior_trips) + sum(new_rows) OVER (ORDER BY landed_at, file_id))::BIGINT AS silver_rows
FROM per_file
""")


def conform_table(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the silver, weekly and audit table contracts by their candidate rows."""
    silver_candidates = dedup_input(spark, folder)
    trips = read_table(spark, folder, "prior_trips")
    groups = with_week(trips).groupBy("region", "week_number", "year").agg(F.count(F.lit(1)).alias("n"))
    log = fold_log(read_table(spark, folder, "audit_events"))
    return (violations(silver_candidates, SILVER)
            .unionByName(violations(groups, WEEKLY))
            .unionByName(violations(log, AUDIT_LOG)))


CONFORM_TABLE_SQL = with_loaded(""",
weekly_groups AS (
  SELECT region, week(departure_time) AS week_number, year(departure_time) AS year
  FROM prior_trips GROUP BY ALL
),
""" + """folded AS (
  SELECT log_id,
         coalesce(arg_min(table_name, (event_time, event_id)) FILTER (WHERE status = 'processing'),
                  arg_max(table_name, (event_time, event_id)) FILTER (WHERE status IN ('success', 'fail'))) AS table_name,
         min(event_time) FILTER (WHERE status = 'processing') AS execution_start,
         coalesce(arg_max(status, (event_time, event_id)) FILTER (WHERE status IN ('success', 'fail')), 'processing') AS status
  FROM audit_events GROUP BY log_id
),
v AS (
  SELECT 'silver.trips_events' AS table_name, 'unique:similarity_key' AS rule,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dedup_input WHERE similarity_key IS NOT NULL
                                           GROUP BY similarity_key HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 'gold.weekly_region_stats_fact', 'not_null:region', (SELECT count(*) FROM weekly_groups WHERE region IS NULL)
  UNION ALL SELECT 'gold.weekly_region_stats_fact', 'not_null:week_number', (SELECT count(*) FROM weekly_groups WHERE week_number IS NULL)
  UNION ALL SELECT 'gold.weekly_region_stats_fact', 'not_null:year', (SELECT count(*) FROM weekly_groups WHERE year IS NULL)
  UNION ALL SELECT 'audit.ingestion_logs', 'not_null:table_name', (SELECT count(*) FROM folded WHERE table_name IS NULL)
  UNION ALL SELECT 'audit.ingestion_logs', 'not_null:execution_start', (SELECT count(*) FROM folded WHERE execution_start IS NULL)
  UNION ALL SELECT 'audit.ingestion_logs', 'unique:log_id', 0
  UNION ALL SELECT 'audit.ingestion_logs', 'check:status',
                   (SELECT count(*) FROM folded WHERE status NOT IN ('processing', 'success', 'fail'))
)
SELECT table_name, rule, violations::BIGINT AS violations FROM v WHERE violations > 0
""")
