"""Incremental stream tables under corrections, on lines made up for the test."""

import datetime as dt
import os

from shipwise.operators.enrich import enrich_order_lines
from shipwise.operators.reports import lead_time_box_stats, orders_by_facility
from shipwise.operators.scenarios import formula_scenarios
from shipwise.operators.versions import current_order_lines
from shipwise.sources.tables import ORDER_LINES_SCHEMA, Dimensions
from shipwise.streaming import deltas

T1, T2, T0 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2023, 12, 1)


def _line(row_id, product, destination, loaded, units=2, profit=5.0):
    return (row_id, f"O-{row_id}", dt.date(2023, 12, 1), None, "Standard Class", 1, "US", "Town", destination, "1",
            "Sugar", "Gulf", "X", product, units, 10.0, profit, 5.0, loaded)


LOADS = [
    [_line(1, "P1", "D", T1), _line(2, "P1", "D", T1)],
    [_line(1, "P2", "D", T2, units=3), _line(2, "P1", "Nowhere", T2), _line(3, "P2", "E", T2)],
    [_line(1, "P1", "D", T0), _line(3, "P2", "E", T2, units=9)],
]


def _dims(spark):
    products = spark.createDataFrame([("A", "P1", "Sugar", "F1", 1.0, 1.0), ("B", "P2", "Sugar", "F2", 1.0, 1.0)],
                                     "product_id string, product_name string, division string, factory string, unit_price double, unit_cost double")
    factories = spark.createDataFrame([("F1", 30.0, -90.0, "US", dt.date(2000, 1, 1)), ("F2", 40.0, -100.0, "US", dt.date(2000, 1, 1))],
                                      "factory string, lat double, lon double, country string, opened date")
    destinations = spark.createDataFrame([("D", "US", 35.0, -95.0), ("E", "US", 45.0, -110.0)],
                                         "destination string, country string, lat double, lon double")
    return Dimensions.of(products, factories, destinations)


def _write_loads(spark, folder):
    for i, rows in enumerate(LOADS):
        spark.createDataFrame(rows, ORDER_LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/load={i}")


def test_a_batch_looks_only_into_the_buckets_of_its_lines(spark, scratch):
    log = deltas.ContributionLog(spark, f"{scratch}/log", buckets=8)
    fields = log.schema.fieldNames()
    row = lambda row_id, day: tuple({"row_id": row_id, "loaded_at": dt.datetime(2024, 1, day)}.get(f) for f in fields)
    log.append(spark.createDataFrame([row(i * 5_000, 1) for i in range(40)], log.schema), 0)
    log.append(spark.createDataFrame([row(5_000, 2)], log.schema), 1)
    earlier = log.previous(spark.createDataFrame([(5_000,), (5_001,)], "row_id long"), 2)
    assert [(r.row_id, r.loaded_at.day) for r in earlier.collect()] == [(5_000, 2)]
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_batch" in plan and "_bucket" in plan.split("PartitionFilters")[1].split("]")[0]
