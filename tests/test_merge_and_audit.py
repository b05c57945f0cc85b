"""Insert-if-absent, upsert, and the audit-log fold on hand-written events."""

from datetime import datetime, timedelta

from tripflow.operators.audit import fold_log, latest_per_table
from tripflow.operators.merge import insert_if_absent, upsert

T = datetime(2024, 1, 1)


def test_upsert_inserts_updates_and_keeps(spark):
    target = spark.createDataFrame(
        [("a", 1, T, T), ("b", 2, T, T)], "k string, v bigint, last_updated timestamp_ntz, inserted_at timestamp_ntz")
    updates = spark.createDataFrame([("a", 1), ("c", None)], "k string, v bigint")
    now = T + timedelta(days=1)
    got = {r["k"]: r for r in upsert(target, updates, ["k"], ["v"], now).collect()}
    assert (got["a"]["action"], got["a"]["v"], got["a"]["last_updated"], got["a"]["inserted_at"]) == ("updated", 1, now, T)
    assert (got["b"]["action"], got["b"]["last_updated"]) == ("kept", T)
    assert (got["c"]["action"], got["c"]["v"], got["c"]["inserted_at"]) == ("inserted", None, now)


def test_insert_if_absent_never_touches_stored_keys(spark):
    target = spark.createDataFrame([("k1",), ("k2",)], "key string")
    rows = spark.createDataFrame([("k1", 1), ("k3", 2)], "key string, v int")
    assert [r["key"] for r in insert_if_absent(target, rows, "key").collect()] == ["k3"]


EV = "event_id bigint, log_id string, table_name string, source_file string, status string, " \
     "event_time timestamp_ntz, records_inserted bigint, error_message string"


def test_fold_handles_repeats_order_and_missing_ends(spark):
    events = spark.createDataFrame([
        (2, "L1", "t", "s", "success", T + timedelta(seconds=5), 10, None),
        (1, "L1", "t", "s", "processing", T, None, None),
        (1, "L1", "t", "s", "processing", T, None, None),  # a repeated copy
        (3, "L2", "t", "s", "processing", T + timedelta(seconds=9), None, None),
        (4, "L3", "u", "s", "fail", T + timedelta(seconds=3), 0, "boom\nline 2"),  # end without start
    ], EV)
    got = {r["log_id"]: r for r in fold_log(events).collect()}
    assert (got["L1"]["status"], got["L1"]["records_inserted"], got["L1"]["execution_time_seconds"]) == (
        "success", 10, timedelta(seconds=5))
    assert (got["L2"]["status"], got["L2"]["execution_end"], got["L2"]["records_inserted"]) == ("processing", None, 0)
    assert (got["L3"]["status"], got["L3"]["execution_start"], got["L3"]["error_message"]) == ("fail", None, "boom\nline 2")
    latest = {r["table_name"]: r for r in latest_per_table(fold_log(events)).collect()}
    assert latest["t"]["last_event"] == "processing" and latest["t"]["last_end"] is None


def test_latest_step_ties_break_on_log_id(spark):
    events = spark.createDataFrame([
        (1, "A", "t", "s", "processing", T, None, None), (2, "A", "t", "s", "success", T, 1, None),
        (3, "B", "t", "s", "processing", T, None, None), (4, "B", "t", "s", "fail", T, 0, "x"),
    ], EV)
    assert latest_per_table(fold_log(events)).first()["last_event"] == "fail"
