"""Withdrawn deliveries, guarded writes and real landing folders on small made-up inputs."""

import os
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import files_df, lines_df
from tripflow.operators.schemas import SILVER, WEEK_COUNTS, WEEKLY, conform
from tripflow.plans import jobs
from tripflow.plans.warehouse import Warehouse

HEADER = "region,origin_coord,destination_coord,datetime,datasource"
DAY = datetime(2024, 6, 3, 8)


def new_run(spark):
    return jobs.Run(Warehouse(spark, tempfile.mkdtemp(prefix="tripflow-wh-")))


def deliveries(spark):
    """Two cell-phone files, one navigation and one app file that share some trips; made up."""
    files = files_df(spark, [(1, "cell_phone_trips.csv", DAY), (2, "cell_phone_trips.csv", DAY + timedelta(days=1)),
                             (3, "navigation_trips.csv", DAY), (4, "app_logs.csv", DAY)])
    trip = ("POINT (10.5 50.5)", "POINT (11.5 50.5)")
    far = ("POINT (12.5 57.5)", "POINT (13.5 50.5)")
    lines = lines_df(spark, [
        (1, 1, "Aldmoor", *trip, "2024-06-03 08:10:00", "a"),    # similar trips follow in files 3 and 4
        (1, 2, "Aldmoor", *far, "2024-06-03 09:10:00", "a"),     # only here; stretches the box
        (1, 3, "Brenwick", *trip, "2024-06-10 09:10:00", "a"),   # the region's only trip
        (1, 4, None, *trip, "2024-06-03 08:10:00", "a"),         # no key
        (2, 1, "Aldmoor", *trip, "2024-06-04 08:10:00", "b"),
        (3, 1, "Aldmoor", *trip, "2024-06-03 08:20:00", "c"),
        (3, 2, None, *trip, "2024-06-03 08:10:00", "c"),
        (4, 1, "Aldmoor", *trip, "2024-06-03 08:30:00", "d"),
    ])
    places = spark.createDataFrame([("Aldmoor", "Norland", "Aldmoor, Norland")], "region string, country string, display_name string")
    return files, lines, places


def contents(warehouse):
    """All data tables without their clock columns."""
    tables = {"bronze": jobs.read_bronze(warehouse), "silver": jobs.read_silver(warehouse),
              "fact": jobs.read_events_fact(warehouse), "weekly": jobs.read_weekly(warehouse),
              "dimension": jobs.read_dimension(warehouse)}
    clocks = ("extracted_at", "inserted_at", "last_updated")
    return {name: sorted(map(str, rows.drop(*clocks).collect())) for name, rows in tables.items()}


def test_many_small_deliveries_share_bronze_files(spark):
    run = new_run(spark)
    numbers = range(1, 31)
    jobs.ingest_bronze(run, files_df(spark, [(n, "app_logs.csv", DAY + timedelta(hours=n)) for n in numbers]), lines_df(
        spark, [(n, 1, "Aldmoor", "POINT (10.5 50.5)", "POINT (11.5 50.5)", "2024-06-03 08:10:00", "a") for n in numbers]).coalesce(2))
    stored = [name for _, _, names in os.walk(f"{run.warehouse.root}/bronze") for name in names if name.endswith(".parquet")]
    assert jobs.read_bronze(run.warehouse).select("load_id").distinct().count() == 30
    assert len(stored) < 10


def test_withdrawal_leaves_what_the_other_deliveries_give(spark):
    files, lines, places = deliveries(spark)
    run, rest = new_run(spark), new_run(spark)
    jobs.run_medallion(run, files, lines, places)
    jobs.run_medallion(rest, files.where("file_id <> 1"), lines, places)
    withdrawn = spark.createDataFrame([(1,)], "file_id bigint")
    correction = jobs.Run(run.warehouse)
    assert jobs.withdraw_deliveries(correction, withdrawn, places) == ("success", 4)
    assert contents(run.warehouse) == contents(rest.warehouse)
    assert correction.outcomes().first()["source_file"] == "Withdrawal"

    # It never loads again, and withdrawing it twice changes nothing; a corrected file under a new path does load.
    again = jobs.Run(run.warehouse)
    jobs.run_medallion(again, files, lines, places)
    assert jobs.withdraw_deliveries(jobs.Run(run.warehouse), withdrawn, places)[0] == "success"
    assert contents(run.warehouse) == contents(rest.warehouse)
    corrected = files.where("file_id = 1").withColumns({"file_id": F.lit(9).cast("bigint"), "path": F.lit("landing/new/cell_phone_trips.csv")})
    jobs.ingest_bronze(jobs.Run(run.warehouse), corrected, lines.where("file_id = 1").withColumn("file_id", F.lit(9).cast("bigint")))
    assert jobs.read_bronze(run.warehouse).where("file_id = 9").count() == 4


def test_guarded_write_refuses_or_diverts_faulty_rows(spark):
    rows = spark.createDataFrame(
        [("a", 1, 2024)] * 3 + [("a", 2, 2024), ("b", None, 2024), (None, 1, 2024)], "region string, week_number int, year int")
    run = new_run(spark)
    assert jobs.write_guarded(run, WEEKLY, rows, "fail") == ("fail", 0, 0)
    assert run.warehouse.read(WEEKLY.name, WEEKLY.schema).count() == 0
    assert "duplicate:region,week_number,year" in run.outcomes().first()["error_message"]
    assert jobs.write_guarded(run, WEEKLY, rows) == ("success", 2, 4)
    diverted = spark.read.parquet(run.warehouse.path(f"quarantine.{WEEKLY.name}"))
    assert sorted(r["reason"] for r in diverted.collect()) == [
        "duplicate:region,week_number,year", "duplicate:region,week_number,year", "null:region", "null:week_number"]
    nothing = spark.createDataFrame([], SILVER.schema)
    assert jobs.write_guarded(run, SILVER, nothing, "fail") == ("success", 0, 0)


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_moved_files_are_archived_once_and_rebuild_all_tables(spark):
    landing, archive = [tempfile.mkdtemp(prefix=f"tripflow-{name}-") for name in ("landing", "archive")]
    trip = "Aldmoor,POINT (10.5 50.5),POINT (11.5 50.5),2024-06-03 08:10:00,a\n"
    places = spark.createDataFrame([], "region string, country string, display_name string")
    run = new_run(spark)
    assert jobs.ingest_landing_folder(run, landing, archive, move=True).count() == 0
    assert not os.path.exists(run.warehouse.root + "/bronze")  # an empty folder changes nothing
    write(landing, "cell_phone_trips.csv", HEADER + "\n" + trip)
    write(landing, "day/navigation_trips.csv", HEADER + "\n" + trip * 2)
    write(landing, "day/app_logs.csv", "region\nA\n")
    jobs.ingest_landing_folder(run, landing, archive, move=True)
    left = [name for _, _, names in os.walk(landing) for name in names if not name.endswith(".crc")]
    assert left == ["app_logs.csv"]
    write(landing, "cell_phone_trips.csv", HEADER + "\n" + trip.replace("Aldmoor", "Brenwick"))
    jobs.ingest_landing_folder(jobs.Run(run.warehouse), landing, archive, move=True)
    assert jobs.read_bronze(run.warehouse).count() == 4
    jobs.build_layers(run, places)

    rebuilt = new_run(spark)
    jobs.run_medallion(rebuilt, *jobs.read_archive(spark, archive), places)
    assert contents(rebuilt.warehouse) == contents(run.warehouse)


def test_weekly_build_reads_only_silver_batches_that_are_new_or_rewritten(spark):
    run = new_run(spark)
    trips = spark.createDataFrame(
        [("a", "Aldmoor", DAY), ("b", "Aldmoor", DAY), ("c", None, DAY), ("d", "Aldmoor", DAY + timedelta(days=1)), ("e", "Brenwick", DAY)],
        "trip_id string, region string, departure_time timestamp_ntz")

    def store(ids, batch):
        jobs.write_silver(run.warehouse, conform(trips.where(F.col("trip_id").isin(ids)), SILVER), batch)
        jobs.build_weekly(run)
        counts = {r["region"]: r["total_trips"] for r in jobs.read_weekly(run.warehouse).collect()}
        return counts, len(run.warehouse.batches(WEEK_COUNTS.name))

    assert store(["a", "b", "c"], "one") == ({"Aldmoor": 2}, 1)
    assert store(["d", "e"], "two") == ({"Aldmoor": 3, "Brenwick": 1}, 2)
    assert store(["a", "c"], "one") == ({"Aldmoor": 2, "Brenwick": 1}, 3)  # written again, without a trip
