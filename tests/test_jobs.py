"""The layer jobs end to end on tiny inputs with an injected clock."""

import itertools
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from builders import T0, files_df, lines_df
from tripflow.operators.marts import lookup_region_week
from tripflow.plans import jobs
from tripflow.plans.warehouse import Warehouse

P1, P2 = "POINT (1.5 2.5)", "POINT (3.5 4.5)"
GAZ = "region string, country string, display_name string"


def clock_from(start):
    ticks = itertools.count()
    return lambda: start + timedelta(seconds=next(ticks))


def new_run(spark, warehouse=None, start=datetime(2025, 1, 1), **kw):
    wh = warehouse or Warehouse(spark, tempfile.mkdtemp(prefix="tripflow-wh-"))
    return jobs.Run(wh, clock=clock_from(start), **kw)


def sample(spark):
    files = files_df(spark, [(1, "cell_phone_trips.csv", T0), (2, "app_logs.csv", T0 + timedelta(hours=1)),
                             (3, "navigation_trips.csv", T0), (4, "other.csv", T0)])
    lines = lines_df(spark, [
        (1, 1, "Valmora", P1, P2, "2024-06-01 09:50:00", "cell"),
        (1, 2, "Valmora", None, P2, "2024-06-01 09:00:00", "cell"),  # no origin: no key
        (2, 1, "Valmora", P1, P2, "2024-06-01 09:05:00", "app"),  # similar to 1/1, loses
        (2, 2, "Kelderwick", P1, P2, "2024-06-02 10:00:00", "app"),  # only in app usage
        (2, 3, "Valmora", P1, P2, "junk", "app"),  # bad datetime
        (3, 1, "Valmora", P1, P2, "2024-06-03 10:00:00", "nav"),
        (4, 1, "Valmora", P1, P2, "2024-06-03 10:00:00", "nav"),
    ])
    gaz = spark.createDataFrame([("Valmora", None, "Valmora, North Ward, Meridia ")], GAZ)
    return files, lines, gaz


def test_medallion_rerun_adds_nothing_and_keeps_inserted_at(spark):
    files, lines, gaz = sample(spark)
    run = new_run(spark)
    steps = {(r["table_name"], r["source_file"]): (r["status"], r["records_inserted"])
             for r in jobs.run_medallion(run, files, lines, gaz).collect()}
    assert steps[("silver.trips_events", "Step: bronze.cell_phone_data")] == ("success", 2)
    assert steps[("silver.trips_events", "Step: bronze.app_usage_data")] == ("success", 1)
    assert steps[("silver.trips_events", "Step: bronze.car_navigation_data")] == ("success", 1)
    assert steps[("gold.weekly_region_stats_fact", "silver.trips_events")] == ("success", 3)
    assert steps[("gold.geolocation_dim", "bronze.cell_phone_data")] == ("success", 1)
    assert len(steps) == 3 + 3 + 3
    wh = run.warehouse
    first = {t: sorted(map(tuple, df.drop("last_updated").collect())) for t, df in tables(wh).items()}
    again = new_run(spark, wh, start=datetime(2025, 2, 1))
    jobs.run_medallion(again, files, lines, gaz)
    second = {t: sorted(map(tuple, df.drop("last_updated").collect())) for t, df in tables(wh).items()}
    assert first == second
    bronze_steps = again.outcomes().where(F.col("table_name").startswith("bronze")).count()
    assert bronze_steps == 0


def tables(wh):
    return {"bronze": jobs.read_bronze(wh).drop("extracted_at", "inserted_at", "load_id"),
            "silver": jobs.read_silver(wh), "fact": jobs.read_events_fact(wh),
            "weekly": jobs.read_weekly(wh), "dim": jobs.read_dimension(wh)}


def test_region_only_in_app_usage_has_no_dimension_row(spark):
    files, lines, gaz = sample(spark)
    run = new_run(spark)
    jobs.run_medallion(run, files, lines, gaz)
    dim = jobs.read_dimension(run.warehouse)
    row = lookup_region_week(jobs.read_weekly(run.warehouse), dim, "Kelderwick", 22, 2024).collect()
    assert [(r["country"], r["bounding_box"], r["weekly_avg"]) for r in row] == [(None, None, 1 / 7)]
    valmora = dim.where("region = 'Valmora'").first()
    assert (valmora["country"], valmora["region_bounding_box"]) == ("Meridia", "2.5,1.5,2.5,1.5")
    assert lookup_region_week(jobs.read_weekly(run.warehouse), dim, "Valmora", 40, 2024).count() == 0


def test_failing_step_is_logged_and_later_steps_run(spark):
    files, lines, _ = sample(spark)
    broken_gazetteer = spark.createDataFrame([("Valmora",)], "name string")
    run = new_run(spark)
    steps = {r["table_name"]: r["status"] for r in jobs.run_medallion(run, files, lines, broken_gazetteer).collect()
             if r["table_name"].startswith("gold")}
    assert steps == {"gold.weekly_region_stats_fact": "success", "gold.events_fact": "success",
                     "gold.geolocation_dim": "fail"}


def test_fail_mode_blocks_only_the_provider_with_bad_lines(spark):
    files, lines, _ = sample(spark)
    run = new_run(spark, on_invalid="fail")
    jobs.ingest_bronze(run, files, lines)
    result = jobs.build_silver(run)
    assert result == {"bronze.cell_phone_data": ("success", 2), "bronze.car_navigation_data": ("success", 1),
                      "bronze.app_usage_data": ("fail", 0)}


def test_keyless_trips_are_kept_once_across_runs(spark):
    files, lines, _ = sample(spark)
    run = new_run(spark)
    jobs.ingest_bronze(run, files, lines)
    jobs.build_silver(run)
    jobs.build_silver(new_run(spark, run.warehouse))
    silver = jobs.read_silver(run.warehouse)
    assert silver.where(F.col("similarity_key").isNull()).count() == 1
    assert silver.count() == 4


def test_late_trip_recounts_its_stored_week(spark):
    files, lines, gaz = sample(spark)
    run = new_run(spark)
    jobs.run_medallion(run, files, lines, gaz)
    before = jobs.read_weekly(run.warehouse).where("region = 'Valmora' AND week_number = 22").first()
    late_files = files_df(spark, [(9, "cell_phone_trips.csv", T0 + timedelta(days=40))])
    late_lines = lines_df(spark, [(9, 1, "Valmora", P2, P1, "2024-06-01 11:00:00", "late")])
    again = new_run(spark, run.warehouse, start=datetime(2025, 3, 1))
    jobs.run_medallion(again, late_files, late_lines, gaz)
    after = jobs.read_weekly(run.warehouse).where("region = 'Valmora' AND week_number = 22").collect()
    assert len(after) == 1
    assert after[0]["total_trips"] == before["total_trips"] + 1
    assert after[0]["inserted_at"] == before["inserted_at"]
    assert after[0]["last_updated"] > before["last_updated"]


def test_silver_steps_are_logged_under_the_silver_table(spark):
    files, lines, gaz = sample(spark)
    run = new_run(spark)
    jobs.run_medallion(run, files, lines, gaz)
    names = [r["table_name"] for r in run.outcomes().where(F.col("source_file").startswith("Step: ")).collect()]
    assert names == ["silver.trips_events"] * 3


def test_silver_opens_only_the_folders_of_pending_loads(spark):
    files, lines, _ = sample(spark)
    run = new_run(spark)
    jobs.ingest_bronze(run, files.where("file_id = 1"), lines)
    jobs.build_silver(run)
    assert jobs.pending_loads(run.warehouse).isEmpty()
    later = new_run(spark, run.warehouse)
    jobs.ingest_bronze(later, files, lines)
    fresh = jobs.read_loads(run.warehouse, jobs.pending_loads(run.warehouse))
    assert fresh.count() == 4
    assert all(later.run_id in path for path in fresh.inputFiles() if "/bronze/" in path)
