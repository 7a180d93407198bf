"""Missing scores, coinciding routes, changed inputs and uploads in pieces. All rows are
made up for the tests."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from shipwise.operators import quantiles, recommend, routes
from shipwise.plans import batch, common
from shipwise.session import spread
from shipwise.sources.tables import  read_table, table_identity


def test_product_without_scores_stays(spark):
    scored = spark.createDataFrame(
        [("P", f, None, 1.0, None) for f in ("A", "B")],
        "product_name string, factory string, avg_predicted_lead_time double, total_adjusted_profit double, combined_score double",
    )
    products = spark.createDataFrame([("P", "B")], "product_name string, factory string")
    row = recommend.recommend(scored, products).first()
    assert (row.recommended_factory, row.reassignment_needed) == ("B", False)


def test_coinciding_routes_fill_every_cluster(spark):
    places = spark.createDataFrame([(r, 0.0 if r < 4 else 1.0) for r in range(6)], "route int, z double")
    keys = {name: F.col("route").cast("string") for name in routes.ROUTE_KEYS}
    points = places.select(*(c.alias(n) for n, c in keys.items()), *(F.col("z").alias(n) for n in routes.Z_COLUMNS))
    found = routes._one_place_each(points, 3).collect()
    assert {r.cluster for r in found} == {0, 1, 2} and len(found) == 6


def test_quantiles_do_not_need_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(1_000_000).select(F.lit("a").alias("k"), (F.col("id") * 7919 % 1_000_003).alias("v"))
        row = quantiles.exact_quantiles(df, ["k"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = np.quantile(np.arange(1_000_000) * 7919 % 1_000_003, [0.25, 0.5, 0.75])
    assert np.allclose([row.q1, row.q2, row.q3], want)


def test_appending_inside_a_partition_changes_the_identity(spark, scratch):
    path = f"{scratch}/order_lines.parquet"
    spark.range(3).withColumn("p", F.lit(1)).write.partitionBy("p").parquet(path)
    before = table_identity(spark, scratch, ["order_lines"])
    spark.range(1).write.mode("append").parquet(f"{path}/p=1")
    assert table_identity(spark, scratch, ["order_lines"]) != before


def test_volumes_add_up(spark, small_tables):
    rows = batch.factory_volume_after_moves(spark, small_tables).collect()
    lines = batch.enrich_order_lines(spark, small_tables).count()
    assert sum(r.current_lines for r in rows) == sum(r.new_lines for r in rows) == lines
    assert sum(r.current_units for r in rows) == sum(r.new_units for r in rows)


def test_few_input_files_do_not_make_few_large_tasks(spark, small_tables):
    lines = read_table(spark, small_tables, "order_lines").coalesce(1)
    cores = spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * cores))
    try:
        plan = spread(lines, "row_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert "hashpartitioning(row_id" in plan and f", {10 * cores})" in plan


def test_large_tables_are_dealt_to_more_tasks(spark, small_tables, monkeypatch):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    want = batch.current_order_lines(spark, small_tables)
    lines = read_table(spark, small_tables, "order_lines").count()
    monkeypatch.setattr(common, "LINES_PER_TASK", lines // (2 * usual))
    assert common.order_lines(spark, small_tables).rdd.getNumPartitions() >= 2 * usual
    got = batch.current_order_lines(spark, small_tables)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
