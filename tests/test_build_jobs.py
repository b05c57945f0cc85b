"""Build jobs over the project tables: content checked against DuckDB, clock columns by their rules."""

from pyspark.sql import functions as F

import compare
from tripflow.plans import geo, runs
from tripflow.plans.sql import with_loaded


def test_bronze_load_rows_and_stamps(spark, sf001):
    bronze = runs.ingest_landing_to_bronze(spark, sf001)
    compare.assert_same(bronze.drop("extracted_at", "inserted_at"), compare.duck(sf001), with_loaded("""
        SELECT bronze_table, file_id, line_no, region, origin_coord, destination_coord, datetime, datasource,
               'bronze' AS layer FROM loaded"""))
    stamps = bronze.groupBy("file_id").agg(
        F.countDistinct("extracted_at").alias("e"), F.min(F.col("inserted_at") >= F.col("extracted_at")).alias("ok"))
    assert all(r["e"] == 1 and r["ok"] for r in stamps.collect())


def test_silver_build_adds_first_trips_to_stored_silver(spark, sf001):
    silver = runs.build_silver_trips(spark, sf001)
    assert silver.select("trip_id").distinct().count() == silver.count()
    compare.assert_same(
        silver.select("line_id", "region", "origin_geohash", "destination_geohash", "departure_time", "datasource",
                      "similarity_key", "layer"),
        compare.duck(sf001), with_loaded(""",
        trip_lines_ids AS (SELECT file_id, line_no, line_id FROM trip_lines),
        winners AS (
          SELECT * FROM dedup_input
          QUALIFY row_number() OVER (PARTITION BY coalesce(similarity_key, 'line:' || file_id || ':' || line_no)
                                     ORDER BY provider_rank, landed_at, file_id, line_no) = 1)
        SELECT NULL::BIGINT AS line_id, region, origin_geohash, destination_geohash, departure_time, datasource,
               similarity_key, layer FROM prior_trips
        UNION ALL
        SELECT t.line_id, w.region, w.origin_geohash, w.destination_geohash, w.departure_time, w.datasource,
               w.similarity_key, 'silver'
        FROM winners w JOIN trip_lines_ids t USING (file_id, line_no)
        WHERE w.similarity_key IS NULL
           OR w.similarity_key NOT IN (SELECT similarity_key FROM prior_trips WHERE similarity_key IS NOT NULL)"""))


def test_weekly_build_recounts_and_keeps_inserted_at(spark, sf001):
    weekly = runs.build_weekly_region_stats(spark, sf001)
    con = compare.duck(sf001)
    compare.assert_same(weekly.select("region", "week_number", "year", "avg_trips_daily", "total_trips", "layer"), con, """
        WITH recount AS (
          SELECT region, week(departure_time)::INT AS week_number, year(departure_time)::INT AS year,
                 count(*) / 7.0 AS avg_trips_daily, count(*)::BIGINT AS total_trips
          FROM prior_trips WHERE region IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL)
        SELECT *, 'gold' AS layer FROM recount
        UNION ALL
        SELECT DISTINCT w.region, w.week_number, w.year, w.avg_trips_daily, w.total_trips, 'gold' FROM prior_weekly w
        WHERE NOT EXISTS (SELECT 1 FROM recount r WHERE r.region = w.region AND r.week_number = w.week_number
                          AND r.year = w.year)""")
    stored = {(r[0], r[1], r[2]): r[3] for r in con.sql(
        "SELECT region, week_number, year, inserted_at FROM prior_weekly").fetchall()}
    for r in weekly.collect():
        key = (r["region"], r["week_number"], r["year"])
        if key in stored:
            assert r["inserted_at"] == stored[key]


def test_events_fact_build_copies_silver_once(spark, sf001):
    fact = runs.build_events_fact(spark, sf001)
    compare.assert_same(fact.select("trip_id", "origin_geohash", "destination_geohash", "region", "layer"),
                        compare.duck(sf001),
                        "SELECT trip_id, origin_geohash, destination_geohash, region, 'gold' AS layer FROM prior_trips")


def test_dimension_build_upserts_boxes_and_countries(spark, sf001):
    dim = runs.build_geolocation_dim(spark, sf001)
    compare.assert_same(
        dim.select("region", "country", "min_lat", "min_lon", "max_lat", "max_lon", "layer"),
        compare.duck(sf001), with_loaded(f""", {geo.CELL_ORIGINS_CTE}
        SELECT b.region, c.country, b.min_lat, b.min_lon, b.max_lat, b.max_lon, 'gold' AS layer
        FROM box b JOIN countries c USING (region)
        UNION ALL
        SELECT region, country, NULL, NULL, NULL, NULL, layer FROM prior_regions
        WHERE region NOT IN (SELECT region FROM box)"""))
    valmora = dim.where("region = 'Valmora'").first()
    assert valmora["region_bounding_box"] == ",".join(
        str(valmora[c]) for c in ("min_lat", "min_lon", "max_lat", "max_lon"))


def test_run_history_adds_up_over_both_runs(spark, odd):
    rows = runs.warehouse_run_history(spark, odd).collect()
    assert all(row["succeeded"] + row["failed"] == row["steps"] for row in rows)
    added = {}
    for row in rows:
        added[row["table_name"]] = added.get(row["table_name"], 0) + row["records_inserted"]
    assert {row["run"] for row in rows if row["table_name"] == "silver.trips_events" and row["steps"] == 3} == {1, 2}
    stored = spark.read.parquet(f"{odd}/prior_trips.parquet").count()
    assert added["gold.events_fact"] == added["silver.trips_events"] + stored
    loaded = runs.ingest_landing_to_bronze(spark, odd).count()
    assert sum(count for table, count in added.items() if table.startswith("bronze.")) == loaded
