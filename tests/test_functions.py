"""Column rules on hand-picked values, including the awkward ones."""

from datetime import datetime

from pyspark.sql import functions as F

from tripflow.functions import (
    bbox_text, departure_invalid, departure_time, na_to_null, point_lat, point_lon, similarity_key, spatial_cell,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_na_tokens_become_null_and_other_text_is_kept(spark):
    for token in ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]:
        assert one(spark, na_to_null, token) is None
    for kept in ["007", " NA", "na", "Valmora "]:
        assert one(spark, na_to_null, kept) == kept


def test_departure_accepts_iso_forms_only(spark):
    cases = {
        "2024-05-28 10:00:00": datetime(2024, 5, 28, 10),
        "2024-05-28T10:00:00": datetime(2024, 5, 28, 10),
        " 2024-05-28 10:00:00 ": datetime(2024, 5, 28, 10),
        "2024-05-28 10:00:00.123456": datetime(2024, 5, 28, 10, 0, 0, 123456),
        "2024-05-28": datetime(2024, 5, 28),
        "28/05/2024 10:00": None,
        "2024-02-30 10:00:00": None,
        "2024-05-28 24:00:00": None,
        "junk": None,
        "NA": None,
    }
    for text, want in cases.items():
        assert one(spark, departure_time, text) == want, text
    assert one(spark, departure_invalid, "junk") is True
    assert one(spark, departure_invalid, "NA") is False
    assert one(spark, departure_invalid, "2024-05-28") is False


def test_cell_is_a_text_prefix(spark):
    assert one(spark, spatial_cell, "POINT (14.49 50.0)") == "POINT (14."
    assert one(spark, spatial_cell, "POINT (-58.4 -34.6)") == "POINT (-58"
    assert one(spark, spatial_cell, " POINT (1 2)") == " POINT (1 "
    assert one(spark, spatial_cell, "PO") == "PO"
    assert one(spark, spatial_cell, None) is None


def key_of(spark, region, o, d, ts):
    df = spark.createDataFrame([(region, o, d, ts)], "r string, o string, d string, t timestamp_ntz")
    return df.select(similarity_key("r", spatial_cell("o"), spatial_cell("d"), "t").alias("k")).first()["k"]


def test_similar_trips_share_a_key(spark):
    t = datetime(2024, 6, 1, 9, 5)
    # Same first ten characters of the origin: one key (the cell ignores latitude).
    assert key_of(spark, "A", "POINT (14.1 50.0)", "POINT (1 1)", t) == key_of(spark, "A", "POINT (14.9 10.0)", "POINT (1 1)", t)
    # Longitude under 10 keeps one decimal: different cells.
    assert key_of(spark, "A", "POINT (7.61 45.0)", "POINT (1 1)", t) != key_of(spark, "A", "POINT (7.71 45.0)", "POINT (1 1)", t)
    # Same date and hour share a key; another hour or day does not.
    k = key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", datetime(2024, 6, 1, 9, 0))
    assert k == key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", datetime(2024, 6, 1, 9, 59, 59))
    assert k != key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", datetime(2024, 6, 1, 10, 0))
    assert k != key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", datetime(2024, 6, 2, 9, 0))
    assert key_of(spark, None, "POINT (1 1)", "POINT (2 2)", t) is None


def test_key_is_the_md5_of_the_parts(spark):
    import hashlib
    t = datetime(2024, 6, 1, 9, 5)
    want = hashlib.md5("ValmoraPOINT (4.2POINT (4.32024-06-01 09:00:00".encode()).hexdigest()
    assert key_of(spark, "Valmora", "POINT (4.25 47.9)", "POINT (4.31 47.8)", t) == want


def test_key_ignores_session_time_zone(spark):
    t = datetime(2018, 3, 25, 2, 30)
    utc = key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", t)
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        assert key_of(spark, "A", "POINT (1 1)", "POINT (2 2)", t) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_points_parse_only_the_exact_form(spark):
    def parse(text):
        df = spark.createDataFrame([(text,)], "v string")
        r = df.select(point_lon("v").alias("lon"), point_lat("v").alias("lat")).first()
        return r["lon"], r["lat"]

    assert parse("POINT (14.5 50.25)") == (14.5, 50.25)
    assert parse("POINT (-58.4 -34.6)") == (-58.4, -34.6)
    assert parse("POINT(1 2)") == (None, 2.0)
    assert parse("POINT (1,2)") == (None, None)
    assert parse("point (1 2)") == (None, None)
    assert parse("POINT EMPTY") == (None, None)
    assert parse("NA") == (None, None)
    assert parse(None) == (None, None)


def test_box_text_never_uses_exponents(spark):
    df = spark.createDataFrame([(0.0001, 9.8, -1.0, 10.199661)], "a double, b double, c double, d double")
    assert df.select(bbox_text("a", "b", "c", "d").alias("t")).first()["t"] == "0.0001,9.8,-1.0,10.199661"
    empty = spark.createDataFrame([(None, None, None, None)], "a double, b double, c double, d double")
    assert empty.select(bbox_text("a", "b", "c", "d").alias("t")).first()["t"] is None


def test_final_line_break_and_large_numbers(spark):
    from pyspark.sql import functions as F
    from tripflow.functions.geo import double_text, plain_number
    from tripflow.functions.time import parse_departure

    row = spark.range(1).select(
        parse_departure(F.lit("2024-05-01 10:00:00\n")).alias("time"),
        plain_number(F.lit("12.5\n")).alias("number"),
        *[double_text(F.lit(value)).alias(name) for name, value in (("large", 123456789.0), ("small", 1e-4), ("huge", 1e25))],
    ).first()
    assert (row.time, row.number, row.large, row.small) == (None, None, "123456789.0", "0.0001")
    assert row.huge == "10000000000000000000000000.0"
