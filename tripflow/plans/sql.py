"""DuckDB statements that state, independently of Spark, what the jobs return.

They run over the input tables registered as views under their own names and
serve as test oracles. Shared pieces are common table expressions that later
statements build on.
"""

NA_LIST = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')"


def na(c: str) -> str:
    return f"CASE WHEN {c} IN {NA_LIST} THEN NULL ELSE {c} END"


def departure(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)? *') "
        f"THEN try_cast(replace(regexp_replace({c}, '^ +| +$', '', 'g'), 'T', ' ') AS TIMESTAMP) END"
    )


def number(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({c} AS DOUBLE) END"


def point_part(c: str, n: int) -> str:
    return number(f"split_part(replace(replace({na(c)}, 'POINT (', ''), ')', ''), ' ', {n})")


# Landed files with their verdict; then the lines that reach bronze.
LOADED_LINES_CTE = f"""
file_stats AS (
  SELECT file_id,
         count(*) AS line_rows,
         count(*) FILTER (WHERE field_count IN (4, 5)) AS loadable_rows,
         count(*) FILTER (WHERE field_count = 0) AS blank_lines,
         count(*) FILTER (WHERE field_count = 6) AS long_lines
  FROM trip_lines GROUP BY file_id
),
verdicts AS (
  SELECT f.*,
         CASE WHEN f.file_name LIKE '%.csv' THEN
           CASE f.file_name WHEN 'cell_phone_trips.csv' THEN 'bronze.cell_phone_data'
                            WHEN 'navigation_trips.csv' THEN 'bronze.car_navigation_data'
                            WHEN 'app_logs.csv' THEN 'bronze.app_usage_data' END END AS target_table,
         CASE WHEN f.file_name LIKE '%.csv' THEN
           CASE f.file_name WHEN 'cell_phone_trips.csv' THEN 1
                            WHEN 'navigation_trips.csv' THEN 2
                            WHEN 'app_logs.csv' THEN 3 END END AS provider_rank,
         coalesce(s.line_rows, 0) AS line_rows,
         coalesce(s.loadable_rows, 0) AS loadable_rows,
         coalesce(s.blank_lines, 0) AS blank_lines,
         coalesce(s.long_lines, 0) AS long_lines
  FROM landing_files f LEFT JOIN file_stats s USING (file_id)
),
outcomes AS (
  SELECT *,
         CASE WHEN target_table IS NULL THEN 'skipped'
              WHEN size_bytes = 0 OR header IS NULL THEN 'failed'
              WHEN len(string_split(header, ',')) <> 5 THEN 'failed'
              WHEN long_lines > 0 THEN 'failed'
              ELSE 'loaded' END AS outcome
  FROM verdicts
),
loaded AS (
  SELECT o.target_table AS bronze_table, o.provider_rank, l.file_id, o.path, o.landed_at, l.line_no, l.field_count,
         {na('l.region')} AS region, {na('l.origin_coord')} AS origin_coord,
         {na('l.destination_coord')} AS destination_coord, {na('l.datetime')} AS datetime,
         {na('l.datasource')} AS datasource
  FROM trip_lines l JOIN outcomes o ON l.file_id = o.file_id
  WHERE o.outcome = 'loaded' AND l.field_count IN (4, 5)
),
keyed AS (
  SELECT *,
         left(origin_coord, 10) AS origin_geohash,
         left(destination_coord, 10) AS destination_geohash,
         {departure('datetime')} AS departure_time,
         datetime IS NOT NULL AND {departure('datetime')} IS NULL AS datetime_invalid
  FROM loaded
),
dedup_input AS (
  SELECT *, md5(region || origin_geohash || destination_geohash
                || strftime(departure_time, '%Y-%m-%d %H:00:00')) AS similarity_key
  FROM keyed WHERE NOT datetime_invalid
),
survivors AS (
  SELECT * FROM dedup_input
  QUALIFY row_number() OVER (
    PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
    ORDER BY provider_rank, landed_at, file_id, line_no) = 1
)"""


def with_loaded(select: str) -> str:
    """A statement that may read the CTEs verdicts, outcomes, loaded, keyed, dedup_input, survivors."""
    return f"WITH {LOADED_LINES_CTE}\n{select}"
