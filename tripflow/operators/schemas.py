"""Table contracts: column types, keys, NOT NULL columns and value checks.

Each warehouse table has a ``TableSpec``. ``conform`` casts rows to the
contract and adds defaults for absent columns; ``violations`` reports the rows
or groups that break a rule, as one row per (table, rule).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DayTimeIntervalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

from tripflow.session import checkpoint_dir

S, TS, L, I, D = StringType(), TimestampNTZType(), LongType(), IntegerType(), DoubleType()


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    checks: dict[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


BRONZE = TableSpec(
    "bronze", _schema(("bronze_table", S), ("file_id", L), ("line_id", L), ("line_no", I), ("landed_at", TS),
                      ("region", S), ("origin_coord", S), ("destination_coord", S), ("datetime", S),
                      ("datasource", S), ("extracted_at", TS), ("inserted_at", TS), ("layer", S),
                      ("load_id", S)),
    defaults={"layer": "bronze"},
)

SILVER = TableSpec(
    "silver.trips_events",
    _schema(("trip_id", S), ("line_id", L), ("file_id", L), ("line_no", I), ("region", S), ("origin_geohash", S),
            ("destination_geohash", S), ("departure_time", TS), ("datasource", S), ("similarity_key", S),
            ("provider_rank", I), ("inserted_at", TS), ("layer", S)),
    keys=("trip_id",), unique=("similarity_key",), not_null=("trip_id", "inserted_at", "layer"),
    defaults={"layer": "silver"},
)

EVENTS_FACT = TableSpec(
    "gold.events_fact",
    _schema(("trip_id", S), ("origin_geohash", S), ("destination_geohash", S), ("region", S),
            ("last_updated", TS), ("inserted_at", TS), ("layer", S)),
    keys=("trip_id",), not_null=("trip_id",), defaults={"layer": "gold"},
)

WEEKLY = TableSpec(
    "gold.weekly_region_stats_fact",
    _schema(("region", S), ("week_number", I), ("year", I), ("avg_trips_daily", D), ("total_trips", L),
            ("last_updated", TS), ("inserted_at", TS), ("layer", S)),
    keys=("region", "week_number", "year"), not_null=("region", "week_number", "year"),
    defaults={"layer": "gold"},
)

DIMENSION = TableSpec(
    "gold.geolocation_dim",
    _schema(("region", S), ("country", S), ("min_lat", D), ("min_lon", D), ("max_lat", D), ("max_lon", D),
            ("region_bounding_box", S), ("last_updated", TS), ("inserted_at", TS), ("layer", S)),
    keys=("region",), not_null=("region",), defaults={"layer": "gold"},
)

AUDIT_LOG = TableSpec(
    "audit.ingestion_logs",
    _schema(("log_id", S), ("table_name", S), ("source_file", S), ("execution_start", TS), ("execution_end", TS),
            ("status", S), ("records_inserted", L), ("error_message", S),
            ("execution_time_seconds", DayTimeIntervalType())),
    keys=("log_id",), not_null=("table_name", "execution_start"),
    checks={"status": ("processing", "success", "fail")}, defaults={"records_inserted": 0},
)

TABLE_STATUS = TableSpec(
    "stream.table_status",
    _schema(("table_name", S), ("last_event", S), ("last_start", TS), ("last_end", TS), ("records_inserted", L)),
    keys=("table_name",),
)

DELIVERY_OUTCOMES = TableSpec(
    "stream.delivery_outcomes",
    _schema(("load_id", S), ("file_id", L), ("path", S), ("file_name", S), ("outcome", S), ("rows_loaded", L),
            ("reason", S), ("recorded_at", TS)),
    keys=("load_id",),
)

AUDIT_EVENTS = TableSpec(
    "audit.ingestion_events",
    _schema(("event_id", S), ("log_id", S), ("run_id", S), ("table_name", S), ("source_file", S), ("status", S),
            ("event_time", TS), ("records_inserted", L), ("error_message", S)),
)

MANIFEST = TableSpec(
    "meta.load_manifest",
    _schema(("load_id", S), ("run_id", S), ("file_id", L), ("path", S), ("size_bytes", L), ("landed_at", TS),
            ("bronze_table", S), ("outcome", S), ("rows_loaded", L), ("bronze_folder", S), ("recorded_at", TS)),
)

SILVER_PROGRESS = TableSpec(
    "meta.silver_progress", _schema(("load_id", S), ("bronze_table", S), ("run_id", S), ("recorded_at", TS)),
)

FACT_PROGRESS = TableSpec(
    "meta.fact_progress", _schema(("silver_batch", S), ("run_id", S), ("recorded_at", TS)),
)

# Trips of one silver batch in one region and week.
WEEK_COUNTS = TableSpec(
    "meta.week_counts", _schema(("region", S), ("week_number", I), ("year", I), ("total_trips", L)),
)

# The box around the origins of one cell-phone load in one region.
BOXES = TableSpec(
    "meta.region_boxes", _schema(("load_id", S), ("region", S), ("min_lat", D), ("min_lon", D), ("max_lat", D), ("max_lon", D)),
)

# Kept in the archive, beside the files.
ARCHIVED = TableSpec(
    "deliveries", _schema(("file_id", L), ("path", S), ("file_name", S), ("size_bytes", L), ("landed_at", TS),
                          ("archived_path", S)),
)

QUARANTINE = TableSpec(
    "quarantine.rows",
    _schema(("target_table", S), ("reason", S), ("bronze_table", S), ("file_id", L), ("line_no", I),
            ("region", S), ("origin_coord", S), ("datetime", S), ("detail", S), ("run_id", S),
            ("quarantined_at", TS)),
)

SPECS = {s.name: s for s in (SILVER, EVENTS_FACT, WEEKLY, DIMENSION, AUDIT_LOG)}


def conform(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the contract's columns in order, cast to its types, defaults for absent ones."""
    present = set(rows.columns)
    cols = []
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def violations(rows: DataFrame, spec: TableSpec, table_name: str | None = None) -> DataFrame:
    """One row per broken rule with the number of offending rows (or key groups).

    Rules: ``not_null:<col>``, ``unique:<col>`` for each key and unique column
    (rows whose non-NULL value occurs more than once) and ``check:<col>`` for
    values outside the allowed set. All counts come from one pass per
    uniqueness rule plus one pass for the row rules.
    """
    name = table_name or spec.name
    row_rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null if c in rows.columns]
    row_rules += [(f"check:{c}", F.col(c).isNotNull() & ~F.col(c).isin(*allowed))
                  for c, allowed in spec.checks.items() if c in rows.columns]
    parts = []
    if row_rules:
        agg = rows.agg(*[F.count(F.when(cond, 1)).alias(f"r{i}") for i, (_, cond) in enumerate(row_rules)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
            for i, (rule, _) in enumerate(row_rules)])).alias("v")).select("v.*"))
    single_keys = list(spec.keys) if len(spec.keys) == 1 else []
    for c in dict.fromkeys([*single_keys, *spec.unique]):
        if c not in rows.columns:
            continue
        dup = (rows.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
        parts.append(dup.select(F.lit(f"unique:{c}").alias("rule"), F.col("violations").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0).select(F.lit(name).alias("table_name"), "rule", "violations")


def marked_faults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows in the table's columns, with ``reason``: the first rule that a row breaks, or NULL.

    Rules are required columns ('null:<column>'), allowed values
    ('value:<column>') and keys ('duplicate:<columns>'): of the rows that are
    otherwise sound and share a key, all but one are faulty. A key with a NULL
    in it is never shared. Rows are counted per key before they meet, and told
    apart by a number of their own, so a key of any size takes no more than one row per task.
    """
    checkpoint_dir(rows.sparkSession)
    faults = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in spec.not_null]
    faults += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.lit(f"value:{c}"))
               for c, allowed in spec.checks.items()]
    marked = conform(rows, spec).withColumns({
        "reason": F.coalesce(*faults, F.lit(None).cast("string")), "row_number": F.monotonically_increasing_id(),
    }).checkpoint(eager=True)
    for key in dict.fromkeys([spec.keys, *[(c,) for c in spec.unique]]):
        if not key:
            continue
        keyed = F.col("reason").isNull()
        for c in key:
            keyed = keyed & F.col(c).isNotNull()
        first = marked.where(keyed).groupBy(*key).agg(F.min("row_number").alias("row_number")).select(
            "row_number", F.lit(True).alias("first"))
        marked = marked.join(first, "row_number", "left").withColumn("reason", F.when(
            keyed & F.col("first").isNull(), F.lit("duplicate:" + ",".join(key))).otherwise(F.col("reason"))).drop("first")
    return marked.drop("row_number")
