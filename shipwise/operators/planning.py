"""What recommended moves mean beyond each product: for customers, for orders with several
products, and when a product may be made at two factories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import formula_lead_time, haversine_km
from shipwise.operators.recommend import scenario_scores
from shipwise.operators.scenarios import scenarios_at_distance


def customer_impact(enriched: DataFrame, recs: DataFrame, factories: DataFrame) -> DataFrame:
    """Per customer: lines, how many of them move, mean formula lead times before and after
    all recommended moves, and the lines that get slower.

    Each line needs its product's new factory only, so the lines are never multiplied by the
    factories, and counts and sums are combined before the shuffle by customer.
    """
    new_place = factories.select(F.col("factory").alias("recommended_factory"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    moves = recs.where("reassignment_needed").select("product_name", "recommended_factory").join(new_place, "recommended_factory")
    moved = F.col("recommended_factory").isNotNull()
    now = formula_lead_time(F.col("ship_mode"), F.col("distance_km"))
    new_km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("dest_lat"), F.col("dest_lon"))
    lines = enriched.join(moves, "product_name", "left").select(
        "customer_id",
        moved.alias("moved"),
        now.alias("now"),
        F.when(moved, formula_lead_time(F.col("ship_mode"), new_km)).otherwise(now).alias("new"),
    )
    return lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("moved").alias("moved_lines"),
        F.avg("now").alias("current_lead_time"),
        F.avg("new").alias("new_lead_time"),
        F.count_if(F.col("new") > F.col("now")).alias("slower_lines"),
    )


def split_orders(enriched: DataFrame, recs: DataFrame) -> DataFrame:
    """Orders and lines by the number of factories an order ships from, now and after all
    recommended moves. An order's set of factories stays small, however many lines it has."""
    new = recs.select("product_name", "recommended_factory")
    lines = enriched.select("order_id", "product_name", "factory").join(new, "product_name", "left")
    orders = lines.groupBy("order_id").agg(
        F.size(F.collect_set("factory")).cast("bigint").alias("factories_now"),
        F.size(F.collect_set(F.coalesce("recommended_factory", "factory"))).cast("bigint").alias("factories_after"),
        F.count(F.lit(1)).alias("lines"),
    )
    return orders.groupBy("factories_now", "factories_after").agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"))


def dual_sourcing(statistics: DataFrame, scenarios: DataFrame, recs: DataFrame, factories: DataFrame, w: float = 0.5) -> DataFrame:
    """The best two factories per product, and what they gain over the recommended one.

    Each line ships from the nearer factory of a pair. Which one that is depends on the
    destination alone, so pairs are tried on ``statistics`` of the lines (see
    ``scenario_statistics``), not on lines. Products without a pair have nulls.
    """
    one, other = (
        factories.select(F.col("factory").alias(f"factory_{x}"), F.col("lat").alias(f"_lat_{x}"), F.col("lon").alias(f"_lon_{x}")) for x in "ab"
    )
    pairs = one.join(other, F.col("factory_a") < F.col("factory_b"))
    km_a, km_b = (haversine_km(F.col(f"_lat_{x}"), F.col(f"_lon_{x}"), F.col("dest_lat"), F.col("dest_lon")) for x in "ab")
    tried = statistics.crossJoin(pairs).withColumn("_km", F.least(km_a, km_b)).withColumn("_from_a", km_a <= km_b)
    by = ["product_name", "factory_a", "factory_b"]
    shipped = tried.groupBy(*by).agg(*(F.sum(F.when(near, F.col("lines")).otherwise(0)).alias(f"lines_{x}") for x, near in (("a", F.col("_from_a")), ("b", ~F.col("_from_a")))))
    best = Window.partitionBy("product_name").orderBy(F.col("combined_score").desc_nulls_last(), "factory_a", "factory_b")
    chosen = scenario_scores(scenarios_at_distance(tried, by), w).withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    chosen = chosen.select(*by, F.col("avg_predicted_lead_time").alias("_pair_lead"), F.col("total_adjusted_profit").alias("_pair_profit"))
    single = scenarios.select("product_name", F.col("factory").alias("single_factory"), "avg_predicted_lead_time", "total_adjusted_profit")
    rows = recs.select("product_name", F.col("recommended_factory").alias("single_factory")).join(single, ["product_name", "single_factory"], "left")
    return rows.join(chosen.join(shipped, by), "product_name", "left").select(
        *by,
        "lines_a",
        "lines_b",
        "single_factory",
        (F.col("avg_predicted_lead_time") - F.col("_pair_lead")).alias("lead_time_gain"),
        (F.col("_pair_profit") - F.col("total_adjusted_profit")).alias("profit_gain"),
    )
