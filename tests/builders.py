"""Small hand-built inputs in the shape of the landing tables.

All regions, points, labels and times here are made up for the tests.
"""

from datetime import datetime

HEADER = "region,origin_coord,destination_coord,datetime,datasource"

FILES_SCHEMA = "file_id bigint, path string, file_name string, landed_at timestamp_ntz, size_bytes bigint, header string"
LINES_SCHEMA = ("line_id bigint, file_id bigint, line_no int, field_count int, region string, origin_coord string, "
                "destination_coord string, datetime string, datasource string, extra string")


def files_df(spark, rows):
    """rows: (file_id, file_name, landed_at[, header[, size]])"""
    out = []
    for r in rows:
        fid, name, landed = r[0], r[1], r[2]
        header = r[3] if len(r) > 3 else HEADER
        size = r[4] if len(r) > 4 else 100
        out.append((fid, f"landing/d/dlv-{fid:012d}/{name}", name, landed, size, header))
    return spark.createDataFrame(out, FILES_SCHEMA)


def lines_df(spark, rows):
    """rows: (file_id, line_no, region, origin, destination, datetime, datasource[, field_count[, extra]])"""
    out = []
    for i, r in enumerate(rows):
        fc = r[7] if len(r) > 7 else 5
        extra = r[8] if len(r) > 8 else None
        out.append((i + 1, r[0], r[1], fc, *r[2:7], extra))
    return spark.createDataFrame(out, LINES_SCHEMA)


T0 = datetime(2024, 6, 1, 12, 0, 0)
