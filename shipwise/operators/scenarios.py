"""Counterfactual sourcing: every order line scored against every candidate factory, and
the per product x factory scenario table.

Three plans compute the scenario table:

* :func:`scenarios_from_candidates` aggregates scored candidate lines.
* :func:`scenarios_by_features` serves fitted models. A prediction depends on a line's
  features alone, so lines with equal features are summed up first and scored once.
* :func:`formula_scenarios` uses the noise-free formula, under which a line's candidate
  distance and lead time depend only on (destination, ship mode, factory). It first
  reduces the lines to sufficient statistics per (product, destination, ship mode) in
  one pass with map-side partial aggregation, then crosses that small table with the
  factories. The fact table is read once and never multiplied by the factory count, and
  a product holding a large share of the rows is pre-aggregated before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import (
    FREIGHT_RATE_PER_UNIT_KM,
    SHIP_MODES,
    formula_lead_time,
    haversine_km,
    ship_mode_base_days,
    ship_mode_km_per_day,
)

CANDIDATE_COLUMNS = [
    "row_id",
    "product_name",
    "factory",
    "is_current",
    "candidate_km",
    "predicted_lead_time",
    "freight_delta",
    "adjusted_profit",
    "units",
]

SCENARIO_COLUMNS = [
    "product_name",
    "factory",
    "avg_distance_km",
    "avg_predicted_lead_time",
    "total_adjusted_profit",
    "total_units",
]

# A scorer adds ``predicted_lead_time`` to candidate lines that carry the line's features
# with ``factory`` and ``distance_km`` already replaced by the candidate's.
Scorer = Callable[[DataFrame], DataFrame]


def formula_scorer(modes: dict | None = None) -> Scorer:
    """Score with the noise-free formula ``base + km / speed``."""

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "predicted_lead_time", formula_lead_time(F.col("ship_mode"), F.col("distance_km"), modes)
        )

    return score


def candidate_lines(
    enriched: DataFrame,
    factories: DataFrame,
    scorer: Scorer | None = None,
    rate: float = FREIGHT_RATE_PER_UNIT_KM,
    keep_features: bool = False,
) -> DataFrame:
    """Each enriched line paired with each factory (its current one included).

    ``candidate_km`` is the distance from the candidate factory to the line's destination;
    ``freight_delta = rate * units * (candidate_km - distance_km)`` and
    ``adjusted_profit = gross_profit - freight_delta``. The factory table is a size-checked
    broadcast, so the pairing is a map-side expansion with no shuffle.
    """
    scorer = scorer or formula_scorer()
    fac = factories.select(
        F.col("factory").alias("_cand_factory"),
        F.col("lat").alias("_cand_lat"),
        F.col("lon").alias("_cand_lon"),
    )
    pairs = enriched.crossJoin(fac)
    cand_km = haversine_km(F.col("_cand_lat"), F.col("_cand_lon"), F.col("dest_lat"), F.col("dest_lon"))
    pairs = (
        pairs.withColumn("candidate_km", cand_km)
        .withColumn("is_current", F.col("_cand_factory") == F.col("factory"))
        .withColumn(
            "freight_delta",
            F.lit(rate) * F.col("units") * (F.col("candidate_km") - F.col("distance_km")),
        )
        .withColumn("adjusted_profit", F.col("gross_profit") - F.col("freight_delta"))
    )
    # The scorer sees the line as if it shipped from the candidate factory.
    as_candidate = pairs.withColumn("factory", F.col("_cand_factory")).withColumn(
        "distance_km", F.col("candidate_km")
    )
    scored = scorer(as_candidate)
    cols = [c for c in CANDIDATE_COLUMNS]
    if keep_features:
        cols += [c for c in scored.columns if c not in cols and not c.startswith("_")]
    return scored.select(*cols)


def scenarios_from_candidates(candidates: DataFrame) -> DataFrame:
    """Per product x factory: mean candidate distance, mean non-null predicted lead time
    (per line), total non-null adjusted profit (0 if none) and total units."""
    return candidates.groupBy("product_name", "factory").agg(
        F.avg("candidate_km").alias("avg_distance_km"),
        F.avg("predicted_lead_time").alias("avg_predicted_lead_time"),
        F.coalesce(F.sum("adjusted_profit"), F.lit(0.0)).alias("total_adjusted_profit"),
        F.sum("units").cast("bigint").alias("total_units"),
    ).select(*SCENARIO_COLUMNS)


def scenarios_by_features(
    enriched: DataFrame, factories: DataFrame, scorer: Scorer, features: list[str], rate: float = FREIGHT_RATE_PER_UNIT_KM
) -> DataFrame:
    """The scenarios of :func:`scenarios_from_candidates`, scoring equal lines once.

    ``features`` are the columns that ``scorer`` reads; ``factory`` and ``distance_km`` among
    them are the candidate's.
    """
    keys = ["product_name", "dest_lat", "dest_lon", "units"]
    keys += [c for c in features if c not in (*keys, "factory", "distance_km")]
    priced = F.col("gross_profit").isNotNull() & F.col("units").isNotNull()
    equal = enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(priced, 1)).alias("_priced"),
        F.sum(F.when(priced, F.col("gross_profit"))).alias("_profit"),
        F.sum(F.when(priced, F.col("distance_km"))).alias("_km"),
    )
    fac = factories.select("factory", F.col("lat").alias("_f_lat"), F.col("lon").alias("_f_lon"))
    km = haversine_km(F.col("_f_lat"), F.col("_f_lon"), F.col("dest_lat"), F.col("dest_lon"))
    scored = scorer(equal.crossJoin(fac).withColumn("distance_km", km))
    lead = F.col("predicted_lead_time")
    freight = F.lit(rate) * F.col("units") * (F.col("_priced") * F.col("distance_km") - F.col("_km"))
    return scored.groupBy("product_name", "factory").agg(
        (F.sum(F.col("_lines") * F.col("distance_km")) / F.sum("_lines")).alias("avg_distance_km"),
        F.try_divide(F.sum(F.col("_lines") * lead), F.sum(F.when(lead.isNotNull(), F.col("_lines")))).alias("avg_predicted_lead_time"),
        F.coalesce(F.sum(F.col("_profit") - freight), F.lit(0.0)).alias("total_adjusted_profit"),
        F.sum(F.col("_lines") * F.col("units")).cast("bigint").alias("total_units"),
    ).select(*SCENARIO_COLUMNS)


def scenario_statistics(enriched: DataFrame, modes: dict | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sufficient statistics of the enriched lines per (product, destination, ship mode).

    Every column is a sum or count, so statistics of disjoint sets of lines add up; the
    streaming job maintains them by adding the statistics of each batch. ``by`` names further
    columns to keep apart, such as the year of the order.
    """
    modes = modes or SHIP_MODES
    priced = F.col("gross_profit").isNotNull() & F.col("units").isNotNull()
    return enriched.groupBy(
        *by,
        "product_name",
        "dest_lat",
        "dest_lon",
        ship_mode_base_days(F.col("ship_mode"), modes).alias("base_days"),
        ship_mode_km_per_day(F.col("ship_mode"), modes).alias("km_per_day"),
    ).agg(*statistic_aggregates(priced))


def statistic_aggregates(priced: Column, sign: Column | None = None) -> list[Column]:
    """The sums behind a scenario, optionally multiplied by ``sign`` (+1 or -1)."""
    s = sign if sign is not None else F.lit(1)
    return [
        F.sum(s).cast("bigint").alias("lines"),
        F.sum(s * F.col("units")).cast("bigint").alias("units"),
        F.sum(F.when(priced, s)).cast("bigint").alias("priced_lines"),
        F.sum(F.when(priced, s * F.col("gross_profit"))).alias("priced_profit"),
        F.sum(F.when(priced, s * F.col("units"))).cast("double").alias("priced_units"),
        F.sum(F.when(priced, s * F.col("units") * F.col("distance_km"))).alias("priced_unit_km"),
    ]


def scenarios_from_statistics(
    stats: DataFrame, factories: DataFrame, rate: float = FREIGHT_RATE_PER_UNIT_KM, by: Sequence[str] = ()
) -> DataFrame:
    """Cross the statistics with the factories and finish the scenario aggregates, apart for
    each value of the columns ``by``."""
    fac = factories.select(
        "factory", F.col("lat").alias("_f_lat"), F.col("lon").alias("_f_lon")
    )
    km = haversine_km(F.col("_f_lat"), F.col("_f_lon"), F.col("dest_lat"), F.col("dest_lon"))
    return scenarios_at_distance(stats.crossJoin(fac).withColumn("_km", km), [*by, "product_name", "factory"], rate)


def scenarios_at_distance(rows: DataFrame, by: Sequence[str], rate: float = FREIGHT_RATE_PER_UNIT_KM) -> DataFrame:
    """The scenario aggregates for each value of the columns ``by``, from statistics of lines
    that ship over ``_km``."""
    timed = F.col("base_days").isNotNull()
    lead = F.col("base_days") + F.col("_km") / F.col("km_per_day")
    profit = F.col("priced_profit") - F.lit(rate) * (
        F.col("_km") * F.col("priced_units") - F.col("priced_unit_km")
    )
    agg = rows.groupBy(*by).agg(
        F.sum(F.col("lines") * F.col("_km")).alias("_sum_km"),
        F.sum("lines").alias("_lines"),
        F.sum(F.when(timed, F.col("lines") * lead)).alias("_sum_lead"),
        F.sum(F.when(timed, F.col("lines"))).alias("_timed_lines"),
        F.sum(F.when(F.col("priced_lines") > 0, profit)).alias("_profit"),
        F.sum("units").alias("_units"),
    )
    return agg.where(F.col("_lines") > 0).select(
        *by,
        (F.col("_sum_km") / F.col("_lines")).alias("avg_distance_km"),
        F.try_divide(F.col("_sum_lead"), F.col("_timed_lines")).alias("avg_predicted_lead_time"),
        F.coalesce(F.col("_profit"), F.lit(0.0)).alias("total_adjusted_profit"),
        F.col("_units").cast("bigint").alias("total_units"),
    )


def formula_scenarios(
    enriched: DataFrame, factories: DataFrame, rate: float = FREIGHT_RATE_PER_UNIT_KM, modes: dict | None = None
) -> DataFrame:
    """The scenario table under the noise-free formula, via sufficient statistics."""
    return scenarios_from_statistics(scenario_statistics(enriched, modes), factories, rate)


def compare_facilities(scenarios: DataFrame, products: DataFrame, product: str) -> DataFrame:
    """One product's scenarios, flagged ``is_current``, fastest first (nulls last, then name)."""
    current = products.where(F.col("product_name") == F.lit(product)).select(
        F.col("factory").alias("_current")
    )
    rows = scenarios.where(F.col("product_name") == F.lit(product)).crossJoin(current)
    w = Window.orderBy(F.col("avg_predicted_lead_time").asc_nulls_last(), F.col("factory"))
    return rows.select(
        F.row_number().over(w).alias("position"),
        "factory",
        "avg_distance_km",
        "avg_predicted_lead_time",
        "total_adjusted_profit",
        F.coalesce(F.col("factory") == F.col("_current"), F.lit(False)).alias("is_current"),
    )
