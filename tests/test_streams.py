"""Streams over several micro-batches: what they add to their tables, and what becomes of each delivery.

All events and deliveries here are made up for the tests.
"""

import os
import tempfile
from datetime import datetime

from tripflow.operators.schemas import AUDIT_EVENTS
from tripflow.plans.warehouse import StreamWarehouse, Warehouse

HEADER = "region,origin_coord,destination_coord,datetime,datasource\n"
ROW = "Aldmoor,POINT (10.5 50.5),POINT (11.5 50.5),2024-06-03 08:10:00,a\n"


def event(number, log_id, table, status, minute, records=None):
    return (f"e{number}", log_id, "r", table, "s", status, datetime(2024, 6, 3, 8, minute), records, None)


def test_many_small_batches_are_read_from_few_folders(spark):
    warehouse = StreamWarehouse(spark, tempfile.mkdtemp(prefix="tripflow-stream-"))
    schema = "number int, value string"
    for number in range(23):
        warehouse.append("t", spark.createDataFrame([(number, "first")], schema).coalesce(1), f"{number:02d}")
    warehouse.append("t", spark.createDataFrame([(22, "again")], schema).coalesce(1), "22")
    rows = warehouse.read("t", spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, rows.collect())) == [*((number, "first") for number in range(22)), (22, "again")]
    assert len({os.path.dirname(file) for file in rows.inputFiles()}) <= 6
    without = warehouse.read("t", rows.schema, exclude_batch="03")
    assert sorted(r["number"] for r in without.collect()) == [number for number in range(23) if number != 3]
    assert sorted(map(tuple, Warehouse(spark, warehouse.root).read("t", rows.schema).collect())) == sorted(map(tuple, rows.collect()))
