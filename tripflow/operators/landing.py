"""Routing of landed files and the rules that decide which lines reach bronze.

A landed file is routed by its exact name to one provider's bronze table. A
routed file fails as a whole when it is empty, when its header does not have
five fields, when any line has more, or when a quoted field never closes;
otherwise every line loads but blank ones, and short lines are padded with NULL. '' and the NA tokens become NULL; other text is kept as
delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.csv import UNCLOSED, field_count
from tripflow.functions.text import na_to_null
from tripflow.operators.joins import join_small

# Exact file name -> (bronze table, provider precedence). Names are case-sensitive.
ROUTES = (
    ("cell_phone_trips.csv", "bronze.cell_phone_data", 1),
    ("navigation_trips.csv", "bronze.car_navigation_data", 2),
    ("app_logs.csv", "bronze.app_usage_data", 3),
)
BRONZE_TABLES = tuple(table for _, table, _ in ROUTES)
PROVIDER_RANK = {table: rank for _, table, rank in ROUTES}

# Number of fields a provider file carries.
FIELD_COUNT = 5
DATA_FIELDS = ("region", "origin_coord", "destination_coord", "datetime", "datasource")


def is_loadable() -> Column:
    """Whether a line has fields, and not more than a provider file carries."""
    return F.col("field_count").between(1, FIELD_COUNT)


def _case(column: Column, pairs) -> Column:
    expr = None
    for key, value in pairs:
        expr = F.when(column == key, F.lit(value)) if expr is None else expr.when(column == key, F.lit(value))
    return expr


def target_table(file_name: Column | str = "file_name") -> Column:
    """Bronze table for an exactly matching file name, NULL when the file is skipped."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return _case(c, [(name, table) for name, table, _ in ROUTES])


def provider_rank(file_name: Column | str = "file_name") -> Column:
    """1 cell phone, 2 car navigation, 3 app usage; NULL when the file is skipped."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return _case(c, [(name, rank) for name, _, rank in ROUTES]).cast("int")


def is_listed(file_name: Column | str = "file_name") -> Column:
    """Only names ending in '.csv' (case-sensitive) are looked at at all."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.endswith(".csv")


def route_files(files: DataFrame) -> DataFrame:
    """One row per listed file with its target table and precedence (NULL: skipped)."""
    return files.where(is_listed()).select(
        "file_id", "path", "file_name",
        target_table().alias("target_table"),
        provider_rank().alias("provider_rank"),
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per-file line counts by kind; a partial aggregate, so only one row per file shuffles."""
    fc = F.col("field_count")
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.count(F.when(is_loadable(), 1)).alias("loadable_rows"),
        F.count(F.when(fc == 0, 1)).alias("blank_lines"),
        F.count(F.when(fc > FIELD_COUNT, 1)).alias("long_lines"),
        F.count(F.when(fc == UNCLOSED, 1)).alias("unclosed_lines"),
    )


def header_fields(header: Column | str = "header") -> Column:
    c = F.col(header) if isinstance(header, str) else header
    return field_count(c)


def file_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome of loading each landed file: 'skipped', 'failed' or 'loaded'.

    Columns: the file's own columns, target_table, provider_rank, outcome,
    failure (message or NULL), reason (its kind: the first of 'empty', 'open_quote',
    'bad_header' and 'too_many_fields'), rows_loaded, blank_lines, line_rows.
    """
    stats = line_stats(lines)
    target = target_table()
    n_header = header_fields()
    failure = (
        F.when(target.isNull(), F.lit(None).cast("string"))
        .when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty file"))
        .when(n_header == UNCLOSED, F.lit("a quote in the header never closes"))
        .when(n_header != FIELD_COUNT,
              F.concat(F.lit("header has "), n_header.cast("string"), F.lit(" fields, expected 5")))
        .when(F.col("long_lines") > 0,
              F.concat(F.col("long_lines").cast("string"), F.lit(f" line(s) with more than {FIELD_COUNT} fields")))
        .when(F.col("unclosed_lines") > 0,
              F.concat(F.col("unclosed_lines").cast("string"), F.lit(" line(s) with a quote that never closes")))
    )
    reason = (
        F.when((F.col("size_bytes") == 0) | F.col("header").isNull(), F.lit("empty"))
        .when((n_header == UNCLOSED) | (F.col("unclosed_lines") > 0), F.lit("open_quote"))
        .when(n_header != FIELD_COUNT, F.lit("bad_header"))
        .otherwise(F.lit("too_many_fields"))
    )
    outcome = (
        F.when(target.isNull() | ~is_listed(), F.lit("skipped"))
        .when(failure.isNotNull(), F.lit("failed"))
        .otherwise(F.lit("loaded"))
    )
    return (
        files.join(stats, "file_id", "left")
        .withColumns({
            "target_table": F.when(is_listed(), target),
            "provider_rank": F.when(is_listed(), provider_rank()),
            "failure": failure,
            "reason": F.when(failure.isNotNull(), reason),
            "outcome": outcome,
        })
        .withColumns({
            "rows_loaded": F.when(F.col("outcome") == "loaded",
                                  F.coalesce(F.col("loadable_rows"), F.lit(0))).otherwise(F.lit(0)).cast("long"),
            "blank_lines": F.coalesce(F.col("blank_lines"), F.lit(0)).cast("long"),
            "line_rows": F.coalesce(F.col("line_rows"), F.lit(0)).cast("long"),
        })
        .drop("loadable_rows", "long_lines", "unclosed_lines")
    )


def loaded_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that reach bronze: all lines with fields of the files that load.

    Columns: bronze_table, provider_rank, file_id, path, landed_at, line_no, field_count and
    the five data fields after the NA rule.
    """
    loaded = (
        file_verdicts(files, lines)
        .where(F.col("outcome") == "loaded")
        .select("file_id", "path", "landed_at",
                F.col("target_table").alias("bronze_table"), "provider_rank")
    )
    return (
        join_small(lines.where(is_loadable()), loaded, "file_id", bound=files)
        .select(
            "bronze_table", "provider_rank", "file_id", "path", "landed_at", "line_no", "field_count",
            *[na_to_null(c).alias(c) for c in DATA_FIELDS],
        )
    )


def lineage_stamp(rows: DataFrame, extracted_at, inserted_at) -> DataFrame:
    """Add extracted_at (start of the file's load), inserted_at (time of the write) and layer."""
    return rows.withColumns({
        "extracted_at": F.lit(extracted_at).cast("timestamp_ntz"),
        "inserted_at": F.lit(inserted_at).cast("timestamp_ntz"),
        "layer": F.lit("bronze"),
    })
