"""Per-product factory recommendations from the scenario table, their risk and sweeps.

The scenario table has one row per product x factory, so it is small whatever the size
of the fact table; every window here is partitioned by product (or by weight and
product) and never spans the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import round_half_even

# Guard added to score ranges and to the profit base, so equal values never divide by zero.
EPSILON = 1e-9

RECOMMENDATION_COLUMNS = [
    "product_name",
    "current_factory",
    "recommended_factory",
    "current_lead_time",
    "recommended_lead_time",
    "lead_time_reduction_pct",
    "profit_impact",
    "profit_impact_pct",
    "reassignment_needed",
]


def scenario_scores(scenarios: DataFrame, w: float = 0.5, by: Sequence[str] = ("product_name",)) -> DataFrame:
    """Min-max speed and profit scores within each product, blended by weight ``w``.

    ``speed = 1 - (L - min L)/(max L - min L + eps)``, ``profit = (P - min P)/(max P - min P + eps)``,
    ``combined = w * speed + (1 - w) * profit``; 0 is pure profit, 1 pure speed.
    ``w`` may also be a column name, to score many weights at once.
    """
    win = Window.partitionBy(*by)
    lead = F.col("avg_predicted_lead_time")
    profit = F.col("total_adjusted_profit")
    weight = F.col(w) if isinstance(w, str) else F.lit(float(w))
    speed = F.lit(1.0) - (lead - F.min(lead).over(win)) / (
        F.max(lead).over(win) - F.min(lead).over(win) + F.lit(EPSILON)
    )
    prof = (profit - F.min(profit).over(win)) / (
        F.max(profit).over(win) - F.min(profit).over(win) + F.lit(EPSILON)
    )
    return (
        scenarios.withColumn("speed_score", speed)
        .withColumn("profit_score", prof)
        .withColumn(
            "combined_score",
            weight * F.col("speed_score") + (F.lit(1.0) - weight) * F.col("profit_score"),
        )
    )


def recommend(scored: DataFrame, products: DataFrame, by: Sequence[str] = ("product_name",)) -> DataFrame:
    """Per product: the best-scoring factory against the current one, with rounded deltas.

    Best is the highest ``combined_score`` (ties by smaller factory name, NULL never wins).
    Products without a current factory are left out.
    """
    by = list(by)
    current = products.where(F.col("factory").isNotNull()).select(
        "product_name", F.col("factory").alias("current_factory")
    )
    rows = scored.join(current, "product_name")
    win = Window.partitionBy(*by)
    is_cur = F.col("factory") == F.col("current_factory")
    # Where all scores are NULL, the product stays where it is.
    best_order = Window.partitionBy(*by).orderBy(
        F.col("combined_score").desc_nulls_last(), F.when(F.col("combined_score").isNull(), ~is_cur), F.col("factory")
    )
    rows = (
        rows.withColumn("_rank", F.row_number().over(best_order))
        .withColumn("_l_cur", F.max(F.when(is_cur, F.col("avg_predicted_lead_time"))).over(win))
        .withColumn("_p_cur", F.max(F.when(is_cur, F.col("total_adjusted_profit"))).over(win))
        .withColumn("_has_cur", F.max(is_cur.cast("int")).over(win))
        .where((F.col("_rank") == 1) & (F.col("_has_cur") == 1))
    )
    l_cur, l_best = F.col("_l_cur"), F.col("avg_predicted_lead_time")
    p_cur, p_best = F.col("_p_cur"), F.col("total_adjusted_profit")
    reduction = F.try_divide((l_cur - l_best), l_cur) * F.lit(100.0)
    impact_pct = (p_best - p_cur) / (F.abs(p_cur) + F.lit(EPSILON)) * F.lit(100.0)
    extra = [c for c in by if c != "product_name"]
    return rows.select(
        *extra,
        "product_name",
        "current_factory",
        F.col("factory").alias("recommended_factory"),
        round_half_even(l_cur, 2).alias("current_lead_time"),
        round_half_even(l_best, 2).alias("recommended_lead_time"),
        round_half_even(reduction, 1).alias("lead_time_reduction_pct"),
        round_half_even(p_best - p_cur, 2).alias("profit_impact"),
        round_half_even(impact_pct, 1).alias("profit_impact_pct"),
        (F.col("factory") != F.col("current_factory")).alias("reassignment_needed"),
    )


def recommendations(scenarios: DataFrame, products: DataFrame, w: float = 0.5) -> DataFrame:
    return recommend(scenario_scores(scenarios, w), products)


def changed_recommendations(previous: DataFrame, new: DataFrame, products: DataFrame) -> DataFrame:
    """Recommendations and line counts of two states of the order lines, side by side.

    Both inputs have ``product_name``, ``recommended_factory`` (NULL for none) and ``lines``.
    """
    before = previous.select("product_name", F.col("recommended_factory").alias("previous_recommendation"), F.col("lines").alias("_before"))
    rows = products.select("product_name", F.col("factory").alias("current_factory")).join(before, "product_name", "left")
    rows = rows.join(new, "product_name", "left")
    old, now = F.col("previous_recommendation"), F.col("recommended_factory")
    return rows.where(old.isNotNull() | now.isNotNull()).select(
        "product_name",
        "current_factory",
        "previous_recommendation",
        "recommended_factory",
        (~old.eqNullSafe(now)).alias("is_changed"),
        F.coalesce(F.col("_before"), F.lit(0)).cast("bigint").alias("previous_lines"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("new_lines"),
    )


def backtest(scenarios: DataFrame, lines: DataFrame, products: DataFrame, w: float = 0.5) -> DataFrame:
    """What each year's recommendations gain on the orders of the year after.

    ``scenarios`` has one scenario table per ``year``, and ``lines`` the number of lines per
    ``year`` and product. Gains compare the recommended factory with the current one under the
    later year's scenarios: days saved and profit added.
    """
    decided = recommend(scenario_scores(scenarios, w, by=("year", "product_name")), products, by=("year", "product_name"))
    decided = decided.select("year", "product_name", "current_factory", "recommended_factory")
    # Everything a year is compared with carries the number of the year before.
    before = (F.col("year") - 1).alias("year")
    following = lines.select(before, "product_name", F.col("lines").alias("next_lines"))
    own = decided.select(before, "product_name", F.col("recommended_factory").alias("next_recommended"))

    def outcome(role: str) -> DataFrame:
        values = F.struct(F.col("avg_predicted_lead_time").alias("lead"), F.col("total_adjusted_profit").alias("profit"))
        return scenarios.select(before, "product_name", F.col("factory").alias(f"{role}_factory"), values.alias(role))

    rows = decided.join(following, ["year", "product_name"])
    for role in ("current", "recommended"):
        rows = rows.join(outcome(role), ["year", "product_name", f"{role}_factory"], "left")
    rows = rows.join(own, ["year", "product_name"], "left")
    return rows.select(
        F.col("year").cast("int").alias("decision_year"),
        "product_name",
        "current_factory",
        "recommended_factory",
        F.col("next_lines").cast("bigint").alias("next_lines"),
        (F.col("current.lead") - F.col("recommended.lead")).alias("lead_time_gain"),
        (F.col("recommended.profit") - F.col("current.profit")).alias("profit_gain"),
        "next_recommended",
        F.coalesce(F.col("next_recommended") == F.col("recommended_factory"), F.lit(False)).alias("still_best"),
    )


def recommendation_moves(recs: DataFrame) -> DataFrame:
    """Products whose recommended factory differs, ranked by lead-time reduction."""
    w = Window.orderBy(F.col("lead_time_reduction_pct").desc_nulls_last(), F.col("product_name"))
    moves = recs.where(F.col("reassignment_needed"))
    return moves.select(*RECOMMENDATION_COLUMNS, F.row_number().over(w).alias("position"))


def what_if(recs: DataFrame, product: str) -> DataFrame:
    """Current and recommended factory and lead time of one product, as two rows."""
    one = recs.where(F.col("product_name") == F.lit(product))
    return one.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("Current").alias("scenario"),
                    F.col("current_factory").alias("factory"),
                    F.col("current_lead_time").alias("lead_time"),
                    F.col("reassignment_needed").alias("reassignment_needed"),
                ),
                F.struct(
                    F.lit("Recommended").alias("scenario"),
                    F.col("recommended_factory").alias("factory"),
                    F.col("recommended_lead_time").alias("lead_time"),
                    F.col("reassignment_needed").alias("reassignment_needed"),
                ),
            )
        )
    )


def risk_class(threshold):
    impact = F.col("profit_impact_pct")
    t = threshold if not isinstance(threshold, (int, float)) else F.lit(float(threshold))
    return F.when(impact.isNull(), F.lit(None).cast("string")).when(
        impact < t, F.lit("high_risk")
    ).otherwise(F.lit("safe"))


def reassignment_risk(recs: DataFrame, threshold: float = -5.0) -> DataFrame:
    """Moves labelled high_risk when the rounded profit impact % is strictly below ``threshold``."""
    return recs.where(F.col("reassignment_needed")).select(
        "product_name",
        "current_factory",
        "recommended_factory",
        "lead_time_reduction_pct",
        "profit_impact_pct",
        risk_class(threshold).alias("risk_class"),
    )


def recommendation_summary(recs: DataFrame, threshold: float = -5.0) -> DataFrame:
    """Products, moves, coverage % and the number of high-risk and safe moves."""
    moved = F.col("reassignment_needed")
    cls = risk_class(threshold)
    return recs.agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        F.count(F.when(moved, 1)).cast("bigint").alias("moves"),
        F.try_divide(F.count(F.when(moved, 1)) * F.lit(100.0), F.count(F.lit(1))).alias("coverage_pct"),
        F.count(F.when(moved & (cls == "high_risk"), 1)).cast("bigint").alias("high_risk"),
        F.count(F.when(moved & (cls == "safe"), 1)).cast("bigint").alias("safe"),
    )


def priority_weight_sweep(scenarios: DataFrame, products: DataFrame, steps: int = 20) -> DataFrame:
    """Recommendations for every weight k/steps, k = 0..steps, in one plan."""
    spark = scenarios.sparkSession
    weights = spark.range(steps + 1).select((F.col("id") / F.lit(float(steps))).alias("w"))
    grid = scenarios.crossJoin(F.broadcast(weights))
    scored = scenario_scores(grid, "w", by=("w", "product_name"))
    return recommend(scored, products, by=("w", "product_name"))


def classified_weight_sweep(scenarios: DataFrame, products: DataFrame, threshold: float = -5.0, steps: int = 20) -> DataFrame:
    """The weight sweep with the risk class of every move (NULL for products that stay)."""
    sweep = priority_weight_sweep(scenarios, products, steps)
    return sweep.withColumn("risk_class", F.when(F.col("reassignment_needed"), risk_class(threshold)))


def weight_summary(classified: DataFrame) -> DataFrame:
    """Products, moves, coverage % and moves per risk class for every weight."""
    moved = F.col("reassignment_needed")
    count = lambda cond: F.count(F.when(cond, 1)).cast("bigint")
    return classified.groupBy("w").agg(
        F.count(F.lit(1)).cast("bigint").alias("products"),
        count(moved).alias("moves"),
        F.try_divide(F.count(F.when(moved, 1)) * F.lit(100.0), F.count(F.lit(1))).alias("coverage_pct"),
        count(F.col("risk_class") == "high_risk").alias("high_risk"),
        count(F.col("risk_class") == "safe").alias("safe"),
    )


def factory_volumes(enriched: DataFrame, recs: DataFrame, factories: DataFrame) -> DataFrame:
    """Lines and units per factory now, and if every recommendation were applied.

    Lines are summed per product first, so the moves work on a handful of rows.
    """
    made = enriched.groupBy("product_name", "factory").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("units")
    )
    moved = made.join(recs.select("product_name", "recommended_factory"), "product_name", "left")
    places = F.array(
        F.struct(F.col("factory"), F.lit("current").alias("when")),
        F.struct(F.coalesce("recommended_factory", "factory").alias("factory"), F.lit("new").alias("when")),
    )
    volumes = moved.select("lines", "units", F.explode(places).alias("at")).groupBy(F.col("at.factory").alias("factory")).agg(
        *(
            F.sum(F.when(F.col("at.when") == when, F.col(what))).alias(f"{when}_{what}")
            for when in ("current", "new")
            for what in ("lines", "units")
        )
    )
    counts = ["current_lines", "current_units", "new_lines", "new_units"]
    return factories.select("factory").join(volumes, "factory", "left").select(
        "factory", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts)
    )


def risk_threshold_sweep(recs: DataFrame, low: int = -50, high: int = 0) -> DataFrame:
    """High-risk and safe move counts for every integer threshold from ``low`` to ``high``.

    high_risk counts moves whose rounded impact % is strictly below the threshold; safe
    counts the other moves, so their sum is the same on every row.
    """
    spark = recs.sparkSession
    thresholds = spark.range(low, high + 1).select(F.col("id").cast("int").alias("threshold"))
    moves = recs.where(F.col("reassignment_needed")).select("profit_impact_pct")
    below = thresholds.join(
        moves, F.col("profit_impact_pct") < F.col("threshold"), "left"
    ).groupBy("threshold").agg(F.count("profit_impact_pct").alias("_high"))
    total = moves.agg(F.count(F.lit(1)).alias("_moves"))
    return below.crossJoin(total).select(
        "threshold",
        F.col("_high").cast("bigint").alias("high_risk"),
        (F.col("_moves") - F.col("_high")).cast("bigint").alias("safe"),
    )


def recommendation_flip_points(sweep: DataFrame) -> DataFrame:
    """From a weight sweep: every weight at which a product's recommended factory differs
    from the one at the next smaller weight, with both factories."""
    w = Window.partitionBy("product_name").orderBy("w")
    return (
        sweep.select("product_name", "w", "recommended_factory")
        .withColumn("from_factory", F.lag("recommended_factory").over(w))
        .where(F.col("from_factory").isNotNull() & (F.col("from_factory") != F.col("recommended_factory")))
        .select("product_name", "w", "from_factory", F.col("recommended_factory").alias("to_factory"))
    )
