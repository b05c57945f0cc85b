"""Routing, file verdicts, bronze line rules and first-trip-per-key precedence."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import T0, files_df, lines_df
from tripflow.operators.landing import file_verdicts, loaded_lines, route_files
from tripflow.operators.marts import weekly_counts
from tripflow.operators.trips import derive_trip_columns, first_per_key

P = "POINT (1.5 2.5)"


def test_routing_is_exact(spark):
    files = files_df(spark, [(1, "cell_phone_trips.csv", T0), (2, "APP_LOGS.CSV", T0), (3, "notes.txt", T0),
                             (4, "other.csv", T0), (5, "navigation_trips.csv", T0), (6, "app_logs.csv", T0)])
    got = {r["file_id"]: (r["target_table"], r["provider_rank"]) for r in route_files(files).collect()}
    assert got == {1: ("bronze.cell_phone_data", 1), 4: (None, None), 5: ("bronze.car_navigation_data", 2),
                   6: ("bronze.app_usage_data", 3)}


def test_file_verdicts_and_loaded_lines(spark):
    files = files_df(spark, [
        (1, "app_logs.csv", T0),
        (2, "app_logs.csv", T0, "region,origin_coord,destination_coord,datetime"),  # four header fields
        (3, "app_logs.csv", T0),  # has a six-field line
        (4, "app_logs.csv", T0, None, 0),  # empty file
        (5, "other.csv", T0),
    ])
    lines = lines_df(spark, [
        (1, 1, "NA", P, P, "2024-06-01 10:00:00", "007"),
        (1, 2, None, None, None, None, None, 0),  # blank line
        (1, 3, "Valmora", P, P, "2024-06-01 10:00:00", None, 4),  # short line
        (2, 1, "Valmora", P, P, "2024-06-01 10:00:00", "x"),
        (3, 1, "Valmora", P, P, "2024-06-01 10:00:00", "x"),
        (3, 2, "Valmora", P, P, "2024-06-01 10:00:00", "x", 6, "extra"),
        (5, 1, "Valmora", P, P, "2024-06-01 10:00:00", "x"),
    ])
    v = {r["file_id"]: (r["outcome"], r["rows_loaded"], r["blank_lines"]) for r in file_verdicts(files, lines).collect()}
    assert v == {1: ("loaded", 2, 1), 2: ("failed", 0, 0), 3: ("failed", 0, 0), 4: ("failed", 0, 0),
                 5: ("skipped", 0, 0)}
    rows = {r["line_no"]: r for r in loaded_lines(files, lines).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["region"] is None and rows[1]["datasource"] == "007"
    assert rows[3]["datasource"] is None


def survivors_of(spark, rows):
    """rows: (provider_rank, landed_at, file_id, line_no, region, origin, dest, datetime, datasource)"""
    df = spark.createDataFrame(rows, "provider_rank int, landed_at timestamp_ntz, file_id bigint, line_no int, "
                                     "region string, origin_coord string, destination_coord string, datetime string, "
                                     "datasource string")
    return first_per_key(derive_trip_columns(df))


def test_higher_precedence_provider_wins_whatever_the_time(spark):
    kept = survivors_of(spark, [
        (3, T0, 1, 1, "A", P, P, "2024-06-01 09:05:00", "app"),
        (1, T0 + timedelta(days=1), 2, 1, "A", P, P, "2024-06-01 09:50:00", "cell"),
    ]).collect()
    assert [(r["datasource"], r["departure_time"]) for r in kept] == [("cell", datetime(2024, 6, 1, 9, 50))]


def test_rows_without_key_all_survive(spark):
    kept = survivors_of(spark, [
        (1, T0, 1, 1, "A", P, None, "2024-06-01 09:05:00", "x"),
        (1, T0, 1, 2, "A", P, None, "2024-06-01 09:05:00", "x"),
        (1, T0, 1, 3, None, P, P, "2024-06-01 09:05:00", "x"),
    ])
    assert kept.count() == 3


def test_dedup_matches_brute_force_and_ignores_partitioning(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        region = rnd.choice(["A", "B", None])
        hour = rnd.randrange(3)
        rows.append((rnd.randint(1, 3), T0 + timedelta(hours=rnd.randrange(5)), rnd.randrange(4), i,
                     region, rnd.choice([P, "POINT (9.1 1)", None]), P,
                     f"2024-06-01 0{hour}:{rnd.randrange(60):02d}:00", "x"))
    best = {}
    nulls = 0
    import hashlib
    for r in rows:
        if r[4] is None or r[5] is None:
            nulls += 1
            continue
        key = hashlib.md5(f"{r[4]}{r[5][:10]}{r[6][:10]}{r[7][:13]}:00:00".encode()).hexdigest()
        order = (r[0], r[1], r[2], r[3])
        if key not in best or order < best[key][0]:
            best[key] = (order, r[3])
    want = sorted([v[1] for v in best.values()])
    got = survivors_of(spark, rows)
    keyed = sorted(r["line_no"] for r in got.where(F.col("similarity_key").isNotNull()).collect())
    assert keyed == want
    assert got.where(F.col("similarity_key").isNull()).count() == nulls
    again = survivors_of(spark, rows[::-1])
    assert sorted(r["line_no"] for r in again.repartition(7).collect()) == sorted(r["line_no"] for r in got.collect())


def test_iso_week_pairs_with_calendar_year(spark):
    df = spark.createDataFrame([("A", datetime(2018, 1, 1, 8)), ("A", datetime(2018, 12, 31, 8))],
                               "region string, departure_time timestamp_ntz")
    rows = weekly_counts(df).collect()
    assert [(r["week_number"], r["year"], r["total_trips"], r["avg_trips_daily"]) for r in rows] == [(1, 2018, 2, 2 / 7)]
