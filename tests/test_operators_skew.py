"""Operators on skewed and dirty input: a group or key holding a third of all rows."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tripflow.operators.ranking import ordinal
from tripflow.operators.schemas import AUDIT_LOG, WEEKLY, violations
from tripflow.operators.trips import first_per_key

T = datetime(2024, 6, 1)


def test_table_rules_count_each_violation(spark):
    # Made-up audit rows: a repeated log id, a missing table, a missing start and an unknown status.
    rows = spark.createDataFrame([
        ("a", "t", T, "success"), ("a", "t", T, "success"), ("b", None, T, "fail"),
        ("c", "t", None, "processing"), ("d", "t", T, "done"),
    ], "log_id string, table_name string, execution_start timestamp_ntz, status string")
    got = {(r["table_name"], r["rule"]): r["violations"] for r in violations(rows, AUDIT_LOG).collect()}
    assert got == {("audit.ingestion_logs", "unique:log_id"): 2, ("audit.ingestion_logs", "not_null:table_name"): 1,
                   ("audit.ingestion_logs", "not_null:execution_start"): 1, ("audit.ingestion_logs", "check:status"): 1}
    groups = spark.createDataFrame([("A", 1, 2024), (None, 2, 2024), ("B", None, None)],
                                   "region string, week_number int, year int")
    got = {r["rule"]: r["violations"] for r in violations(groups, WEEKLY).collect()}
    assert got == {"not_null:region": 1, "not_null:week_number": 1, "not_null:year": 1}


def test_ordinal_is_gap_free_when_one_group_holds_a_third(spark):
    n = 3000
    rows = [("hot" if i % 3 == 0 else f"g{i % 7}", n - i, i) for i in range(n)]
    df = spark.createDataFrame(rows, "grp string, k int, id int")
    got = ordinal(df, "grp", ["k", "id"], "pos", 8).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["grp"], []).append((r["k"], r["id"], r["pos"]))
    for members in by_group.values():
        members.sort()
        assert [m[2] for m in members] == list(range(1, len(members) + 1))
    assert len(by_group["hot"]) == n // 3


def test_first_per_key_with_a_hot_key(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i}", T + timedelta(seconds=(7919 * i) % 1000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "similarity_key string, landed_at timestamp_ntz, line_no int").withColumns({
        "provider_rank": F.lit(1), "file_id": F.lit(1).cast("long")})
    kept = first_per_key(df)
    hot = [r for r in kept.collect() if r["similarity_key"] == "hot"]
    want = min((landed, i) for key, landed, i in rows if key == "hot")
    assert [(r["landed_at"], r["line_no"]) for r in hot] == [want]
    assert kept.count() == 1 + 2000
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
