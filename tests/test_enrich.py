"""Enrichment rules on lookups made up for the test."""

import datetime as dt
import os

import pytest

from shipwise.operators.enrich import UnknownFactoryError, enrich_order_lines, unmatched_order_lines
from shipwise.plans import batch
from shipwise.sources.tables import ORDER_LINES_SCHEMA, Dimensions


def _line(row_id, product, destination, mode="Standard Class", sales=10.0, profit=4.0):
    return (row_id, "O", dt.date(2024, 1, 1), None, mode, 1, "US", "Town", destination, "1", "Sugar", "Gulf",
            "X", product, 1, sales, profit, 1.0, dt.datetime(2024, 1, 2))


def _tables(spark, factory_of_p="F"):
    products = spark.createDataFrame([("A", "P", "Sugar", factory_of_p, 1.0, 1.0), ("B", "Q", "Sugar", None, 1.0, 1.0)],
                                     "product_id string, product_name string, division string, factory string, unit_price double, unit_cost double")
    factories = spark.createDataFrame([("F", 0.0, 0.0, "US", dt.date(2000, 1, 1))],
                                      "factory string, lat double, lon double, country string, opened date")
    destinations = spark.createDataFrame([("D", "US", 0.0, 1.0)], "destination string, country string, lat double, lon double")
    return products, factories, destinations


def test_enrichment_cases(spark):
    dims = Dimensions.of(*_tables(spark))
    lines = spark.createDataFrame(
        [_line(1, "P", "D"), _line(2, "P", "D", "Same Day", 0.0), _line(3, "P", "D", "Other", 0.0, 0.0),
         _line(4, "Q", "D"), _line(5, "Z", "D"), _line(6, "P", "Nowhere"), _line(7, None, "D")],
        ORDER_LINES_SCHEMA,
    )
    out = {r.row_id: r for r in enrich_order_lines(lines, dims, sigma=0.0).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].lead_time_days == 5.28 and out[1].margin_pct == 40.0
    assert out[1].distance_km == pytest.approx(111.194927, abs=1e-6)
    assert out[2].margin_pct is None
    assert out[3].lead_time_days is None
    reasons = {r.row_id: r.reason for r in unmatched_order_lines(lines, dims).collect()}
    assert reasons == {4: "unassigned_product", 5: "unknown_product", 6: "unknown_destination", 7: "unknown_product"}


def test_unknown_assigned_factory_fails(spark, scratch):
    products, factories, destinations = _tables(spark, factory_of_p="Missing Works")
    lines = spark.createDataFrame([_line(1, "P", "D")], ORDER_LINES_SCHEMA)
    with pytest.raises(UnknownFactoryError):
        enrich_order_lines(lines, Dimensions.of(products, factories, destinations)).collect()
    for name, df in (("products", products), ("factories", factories), ("destinations", destinations), ("order_lines", lines)):
        df.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(UnknownFactoryError):
        batch.enrich_order_lines(spark, scratch)
    statuses = {r.product_name: r.status for r in batch.assignment_check(spark, scratch).collect()}
    assert statuses == {"P": "unknown_factory", "Q": "unassigned"}
