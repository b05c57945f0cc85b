"""Jobs about deliveries: routing, load outcomes, re-deliveries and line quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import departure_time, point_lat, point_lon
from tripflow.functions.text import NA_TOKENS, canonical_region
from tripflow.operators.joins import join_small
from tripflow.operators.landing import ROUTES, file_verdicts, loaded_lines, route_files
from tripflow.operators.marts import with_week
from tripflow.plans.common import bronze_rows, landed
from tripflow.plans.sql import departure, na, point_part, with_loaded
from tripflow.sources import read_table

ROUTED_NAMES = tuple(name for name, _, _ in ROUTES)


def landing_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every listed (.csv) landed file with its bronze table, NULL when skipped."""
    files, _ = landed(spark, folder)
    return route_files(files)


LANDING_ROUTE_SQL = with_loaded("""
SELECT file_id, path, file_name, target_table, provider_rank::INT AS provider_rank
FROM verdicts WHERE file_name LIKE '%.csv'
""")


def unrouted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that routing skips, with why: not a .csv, wrong case or unknown name."""
    files, _ = landed(spark, folder)
    name = F.col("file_name")
    reason = (
        F.when(~name.endswith(".csv"), F.lit("not_csv"))
        .when(F.lower(name).isin(*ROUTED_NAMES), F.lit("case_mismatch"))
        .otherwise(F.lit("unknown_name"))
    )
    return files.where(~name.isin(*ROUTED_NAMES)).select("file_id", "file_name", reason.alias("reason"))


UNROUTED_FILES_SQL = """
SELECT file_id, file_name,
       CASE WHEN NOT file_name LIKE '%.csv' THEN 'not_csv'
            WHEN lower(file_name) IN ('cell_phone_trips.csv', 'navigation_trips.csv', 'app_logs.csv') THEN 'case_mismatch'
            ELSE 'unknown_name' END AS reason
FROM landing_files
WHERE file_name NOT IN ('cell_phone_trips.csv', 'navigation_trips.csv', 'app_logs.csv')
"""


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per landed file: routing, load outcome, rows put into bronze, blank lines."""
    files, lines = landed(spark, folder)
    return file_verdicts(files, lines).select(
        "file_id", "path", "target_table", "outcome", "rows_loaded", "blank_lines")


DELIVERY_MANIFEST_SQL = with_loaded("""
SELECT file_id, path, target_table, outcome,
       CASE WHEN outcome = 'loaded' THEN loadable_rows ELSE 0 END::BIGINT AS rows_loaded,
       blank_lines::BIGINT AS blank_lines
FROM outcomes
""")


def provider_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, failed files, lines and loaded rows per provider and landing day."""
    files, lines = landed(spark, folder)
    v = file_verdicts(files, lines).where(F.col("target_table").isNotNull())
    return v.groupBy("target_table", F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("failed"),
        F.sum("line_rows").cast("long").alias("lines"),
        F.sum("rows_loaded").cast("long").alias("loaded_rows"),
    )


PROVIDER_DAILY_VOLUME_SQL = with_loaded("""
SELECT target_table, CAST(landed_at AS DATE) AS day, count(*)::BIGINT AS files,
       count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS failed,
       sum(line_rows)::BIGINT AS lines,
       sum(CASE WHEN outcome = 'loaded' THEN loadable_rows ELSE 0 END)::BIGINT AS loaded_rows
FROM outcomes WHERE target_table IS NOT NULL GROUP BY ALL
""")

_LINE_FIELDS = ("field_count", "region", "origin_coord", "destination_coord", "datetime", "datasource", "extra")


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose every line repeats an earlier delivery of the same name.

    Each file gets a content fingerprint (line count plus two independent sums
    of per-line hashes that include the line number), a partial aggregate with
    no per-file sort. Files sharing name and fingerprint are compared only with
    the earliest of them, and that candidate pair is confirmed line by line with
    NULL-safe equality, so a hash collision can never report a false match.
    """
    files, lines = landed(spark, folder)
    encoded = F.to_json(F.struct(*[F.col(c) for c in ("line_no", *_LINE_FIELDS)]))
    prints = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64(encoded).cast("decimal(38,0)")).alias("fp1"),
        F.sum(F.hash(encoded).cast("decimal(38,0)")).alias("fp2"),
    )
    nonempty = files.where((F.col("size_bytes") > 0) & F.col("header").isNotNull())
    fp = nonempty.join(prints, "file_id").select("file_id", "file_name", "landed_at", "lines", "fp1", "fp2")
    group = ["file_name", "lines", "fp1", "fp2"]
    first = fp.groupBy(*group).agg(
        F.min(F.struct("landed_at", "file_id")).getField("file_id").alias("original_file_id"))
    pairs = fp.join(first, group).where(F.col("file_id") != F.col("original_file_id")).select(
        "file_id", "original_file_id", "lines")
    a = lines.select("file_id", "line_no", *[F.col(c).alias(f"a_{c}") for c in _LINE_FIELDS])
    b = lines.select(F.col("file_id").alias("original_file_id"), "line_no",
                     *[F.col(c).alias(f"b_{c}") for c in _LINE_FIELDS])
    # Only lines of the originals are shuffled to be compared.
    originals = join_small(b, pairs.select("original_file_id").distinct(), "original_file_id", "left_semi", bound=files)
    same = F.lit(True)
    for c in _LINE_FIELDS:
        same = same & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    matched = (
        join_small(a, pairs, "file_id", bound=files).join(originals, ["original_file_id", "line_no"])
        .groupBy("file_id", "original_file_id", "lines")
        .agg(F.count(F.when(same, 1)).alias("equal_lines"))
    )
    return matched.where(F.col("equal_lines") == F.col("lines")).select(
        "file_id", "original_file_id", F.col("lines").cast("long"))


REDELIVERED_FILES_SQL = """
WITH nonempty AS (
  SELECT f.file_id, f.file_name, f.landed_at, (SELECT count(*) FROM trip_lines l WHERE l.file_id = f.file_id) AS lines
  FROM landing_files f WHERE f.size_bytes > 0 AND f.header IS NOT NULL
),
pairs AS (
  SELECT x.file_id, y.file_id AS original_file_id, x.lines, y.landed_at AS o_landed
  FROM nonempty x JOIN nonempty y
    ON x.file_name = y.file_name AND x.lines = y.lines AND x.lines > 0
   AND (y.landed_at < x.landed_at OR (y.landed_at = x.landed_at AND y.file_id < x.file_id))
),
matches AS (
  SELECT p.file_id, p.original_file_id, p.lines, p.o_landed
  FROM pairs p
  WHERE NOT EXISTS (
    SELECT 1 FROM trip_lines a JOIN trip_lines b ON a.line_no = b.line_no
    WHERE a.file_id = p.file_id AND b.file_id = p.original_file_id
      AND NOT (a.field_count IS NOT DISTINCT FROM b.field_count AND a.region IS NOT DISTINCT FROM b.region
               AND a.origin_coord IS NOT DISTINCT FROM b.origin_coord
               AND a.destination_coord IS NOT DISTINCT FROM b.destination_coord
               AND a.datetime IS NOT DISTINCT FROM b.datetime AND a.datasource IS NOT DISTINCT FROM b.datasource
               AND a.extra IS NOT DISTINCT FROM b.extra))
)
SELECT file_id, arg_min(original_file_id, (o_landed, original_file_id)) AS original_file_id, any_value(lines)::BIGINT AS lines
FROM matches GROUP BY file_id
"""


def bronze_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file, counts of data-quality problems in its lines after the NA rule."""
    files, lines = landed(spark, folder)
    rows = loaded_lines(files, lines)
    fields = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]
    repeats = (
        rows.groupBy("file_id", *fields).agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_id").agg(F.sum(F.col("n") - 1).alias("exact_repeats"))
    )

    def bad_point(c):
        return F.col(c).isNotNull() & (point_lon(c).isNull() | point_lat(c).isNull())

    counts = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("region").isNull(), 1)).alias("null_region"),
        F.count(F.when(F.col("datetime").isNotNull() & departure_time("datetime").isNull(), 1)).alias("bad_datetime"),
        F.count(F.when(F.col("datetime").isNull(), 1)).alias("null_datetime"),
        F.count(F.when(bad_point("origin_coord"), 1)).alias("bad_origin"),
        F.count(F.when(bad_point("destination_coord"), 1)).alias("bad_destination"),
        F.count(F.when(F.col("origin_coord").isNull() | F.col("destination_coord").isNull(), 1)).alias("null_coord"),
        F.count(F.when(F.col("field_count") < 5, 1)).alias("short_lines"),
    )
    found = counts.join(repeats, "file_id")
    loaded = file_verdicts(files, lines).where(F.col("outcome") == "loaded").select("file_id")
    return loaded.join(found, "file_id", "left").select(
        "file_id", *[F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name) for name in found.columns[1:]])


def _bad_point_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND ({point_part(c, 1)} IS NULL OR {point_part(c, 2)} IS NULL))"


BRONZE_QUALITY_REPORT_SQL = with_loaded(f"""
SELECT file_id, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE region IS NULL)::BIGINT AS null_region,
       count(*) FILTER (WHERE datetime IS NOT NULL AND {departure('datetime')} IS NULL)::BIGINT AS bad_datetime,
       count(*) FILTER (WHERE datetime IS NULL)::BIGINT AS null_datetime,
       count(*) FILTER (WHERE {_bad_point_sql('origin_coord')})::BIGINT AS bad_origin,
       count(*) FILTER (WHERE {_bad_point_sql('destination_coord')})::BIGINT AS bad_destination,
       count(*) FILTER (WHERE origin_coord IS NULL OR destination_coord IS NULL)::BIGINT AS null_coord,
       count(*) FILTER (WHERE field_count = 4)::BIGINT AS short_lines,
       (count(*) - count(DISTINCT (region, origin_coord, destination_coord, datetime, datasource)))::BIGINT AS exact_repeats
FROM loaded GROUP BY file_id
UNION ALL
SELECT file_id, 0, 0, 0, 0, 0, 0, 0, 0, 0 FROM outcomes WHERE outcome = 'loaded' AND loadable_rows = 0
""")


def late_trips(spark: SparkSession, folder: str, lag_days: int = 7) -> DataFrame:
    """Loaded lines departing more than ``lag_days`` before their file landed."""
    rows = bronze_rows(spark, folder).withColumn("departure_time", departure_time("datetime"))
    lag_us = F.expr("timestampdiff(MICROSECOND, departure_time, landed_at)")
    late = rows.where(F.col("departure_time").isNotNull() & (lag_us > F.lit(lag_days * 86_400_000_000)))
    return with_week(late).select(
        "file_id", "line_no", "departure_time", "landed_at",
        F.expr("timestampdiff(SECOND, departure_time, landed_at)").cast("long").alias("lag_seconds"),
        "week_number", "year",
    )


LATE_TRIPS_SQL = with_loaded("""
SELECT file_id, line_no, departure_time, landed_at,
       (epoch_us(landed_at) - epoch_us(departure_time)) // 1000000 AS lag_seconds,
       week(departure_time)::INT AS week_number, year(departure_time)::INT AS year
FROM keyed
WHERE departure_time IS NOT NULL AND epoch_us(landed_at) - epoch_us(departure_time) > 604800000000::BIGINT
""")


def region_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Region spellings that differ only in case, surrounding white space or Unicode form.

    Lines are first counted per exact text; the canonical form is then
    computed once per distinct text, so Python touches only the small
    vocabulary of spellings.
    """
    lines = read_table(spark, folder, "trip_lines")
    region = F.col("region")
    texts = (
        lines.where(region.isNotNull() & (region != "") & ~region.isin(*NA_TOKENS))
        .groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("canonical", canonical_region("region"))
    )
    shared = texts.groupBy("canonical").agg(F.count(F.lit(1)).alias("spellings")).where(F.col("spellings") >= 2)
    return texts.join(shared, "canonical").select("canonical", "region", F.col("lines").cast("long"))


REGION_NAME_VARIANTS_SQL = """
WITH texts AS (
  SELECT region, count(*) AS lines,
         lower(regexp_replace(nfc_normalize(region), '^\\s+|\\s+$', '', 'g')) AS canonical
  FROM trip_lines
  WHERE region IS NOT NULL AND region NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')
  GROUP BY region
)
SELECT canonical, region, lines::BIGINT AS lines FROM texts
WHERE canonical IN (SELECT canonical FROM texts GROUP BY canonical HAVING count(*) >= 2)
"""
