"""The CSV delivery scanner on small hand-written files.

The deliveries are made up for the tests, including the deliberately broken
lines (a short line, a six-field line, a junk datetime, a blank line).
"""

import os
import tempfile

import pytest

import compare
from tripflow.functions.text import NA_TOKENS
from tripflow.operators.landing import ROUTES
from tripflow.plans import jobs, runs
from tripflow.plans.warehouse import Warehouse

HEADER = "region,origin_coord,destination_coord,datetime,datasource"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_folder_load_archives_loaded_files_and_keeps_failed_ones(spark):
    landing = tempfile.mkdtemp(prefix="tripflow-landing-")
    archive = tempfile.mkdtemp(prefix="tripflow-archive-")
    ok = write(landing, "day1/dlv-1/app_logs.csv", HEADER + "\nA,POINT (1 2),POINT (3 4),2024-06-01 10:00:00,s\n")
    bad = write(landing, "day1/dlv-2/navigation_trips.csv", "region,origin_coord\nA,B\n")
    other = write(landing, "day1/dlv-3/notes.txt", "hello\n")
    run = jobs.Run(Warehouse(spark, tempfile.mkdtemp(prefix="tripflow-wh-")))
    plan = jobs.ingest_landing_folder(run, landing, archive)
    outcomes = {r["file_name"]: r["outcome"] for r in plan.collect()}
    assert outcomes == {"app_logs.csv": "loaded", "navigation_trips.csv": "failed"}
    assert os.path.exists(ok) and os.path.exists(bad) and os.path.exists(other)
    archived = [os.path.join(d, f) for d, _, fs in os.walk(archive) for f in fs if f.endswith(".csv")]
    assert len(archived) == 1 and archived[0].endswith("day1/dlv-1/app_logs.csv")
    assert jobs.read_bronze(run.warehouse).count() == 1
    again = jobs.ingest_landing_folder(jobs.Run(run.warehouse), landing, archive)
    assert {r["file_name"]: r["outcome"] for r in again.collect()} == {
        "app_logs.csv": "already_loaded", "navigation_trips.csv": "failed"}
    assert jobs.read_bronze(run.warehouse).count() == 1


def parse_plainly(text):
    """All records that are not blank, read character by character; None if a quote never closes."""
    records, fields, field, place, quoted = [], [], "", 0, False
    while place <= len(text):
        char = text[place : place + 1]
        if char == '"' and not field and not quoted:
            quoted, place = True, place + 1
            while True:
                end = text.find('"', place)
                if end < 0:
                    return None
                field, place = field + text[place:end], end + 1
                if text[place : place + 1] != '"':
                    break
                field, place = field + '"', place + 1
            while text[place : place + 1] not in ("", ",", "\r", "\n"):
                field, place = field + text[place], place + 1
            continue
        if char in ("", ",", "\r", "\n"):
            fields.append((field, quoted))
            field, quoted = "", False
            if char != ",":
                if len(fields) > 1 or fields[0][1] or fields[0][0].strip(" \t"):
                    records.append([value for value, _ in fields])
                fields = []
            if char == "\r" and text[place + 1 : place + 2] == "\n":
                place += 1
        else:
            field += char
        place += 1
    return records


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_files_load_every_record(spark, scale):
    folder = compare.data_dir(scale)
    expected = set()
    for row in spark.read.parquet(f"{folder}/raw_files.parquet").collect():
        records = parse_plainly(row["content"].removeprefix("﻿"))
        table = {name: table for name, table, _ in ROUTES}.get(row["file_name"])
        if not table or not records or len(records[0]) != 5 or max(map(len, records)) > 5:
            continue
        for number, record in enumerate(records[1:], 1):
            values = [None if value in ("", *NA_TOKENS) else value for value in record]
            expected.add((row["raw_id"], number, table, *values, *[None] * (5 - len(record))))
    loaded = [tuple(row) for row in runs.load_raw_csv(spark, folder).collect()]
    assert len(loaded) == len(expected) > 100
    assert set(loaded) == expected


def test_a_reused_path_is_new_data_and_a_time_zone_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="tripflow-landing-")
    archive = tempfile.mkdtemp(prefix="tripflow-archive-")
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="tripflow-wh-"))

    def load():
        run = jobs.Run(warehouse)
        jobs.ingest_landing_folder(run, root, archive)
        jobs.build_silver(run)
        return jobs.read_bronze(warehouse).count(), jobs.read_silver(warehouse).count()

    assert load() == (0, 0)
    path = write(root, "app_logs.csv", HEADER + "\nA,,POINT (3 4),2024-06-01 10:00:00,s\n")
    os.utime(path, (1_700_000_000, 1_700_000_000))
    assert load() == (1, 1)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert load() == (1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    write(root, "app_logs.csv", HEADER + "\nB,,POINT (3 4),2024-06-01 10:00:00,s\n")
    assert load() == (2, 2)
