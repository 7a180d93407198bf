"""Batch jobs over the order tables: current lines, enrichment and its checks, profiles,
reports, formula scenarios and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import enrich as en
from shipwise.operators import profiling as pf
from shipwise.operators import recommend as rc
from shipwise.operators import reports as rp
from shipwise.operators import scenarios as sc
from shipwise.operators import versions as vs
from shipwise.plans.common import (
    DEFAULT_PRODUCT,
    DEFAULT_SHIP_MODE,
    DEFAULT_THRESHOLD,
    DEFAULT_WEIGHT,
    current_lines,
    dimensions,
    enriched_lines,
    order_lines,
    scenarios,
)
from shipwise.session import save
from shipwise.sources.csv_files import read_order_csv
from shipwise.sources.tables import read_table

def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order lines as stored, for single-pass profiles that gain nothing from a shuffle."""
    return read_table(spark, tables_dir, "order_lines")


# --- line versions -------------------------------------------------------------------


def current_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the current version of every order line."""
    return save(vs.current_order_lines(order_lines(spark, tables_dir), deterministic=True), "current_order_lines")


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vs.duplicate_line_report(order_lines(spark, tables_dir))


# --- enrichment and its checks ---------------------------------------------------------


def enrich_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the enriched current lines (fails on an unknown assigned factory)."""
    return save(enriched_lines(spark, tables_dir), "enriched_order_lines")


def unmatched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return en.unmatched_order_lines(current_lines(spark, tables_dir), dimensions(spark, tables_dir))


def assignment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return en.assignment_check(dims.products, dims.factories, current_lines(spark, tables_dir))


def key_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return en.key_mismatch_report(current_lines(spark, tables_dir), dims.products, dims.destinations)


# --- profiles of the raw table -------------------------------------------------------


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.table_shape(raw_lines(spark, tables_dir))


def profile_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.profile_columns(raw_lines(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.describe_numeric(raw_lines(spark, tables_dir))


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.approx_describe_numeric(raw_lines(spark, tables_dir))


def describe_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = raw_lines(spark, tables_dir)
    return pf.describe_categorical(lines, pf.categorical_columns(lines, exclude=("loaded_at",)))


def preview_head(spark: SparkSession, tables_dir: str, n: int = 5, transposed: bool = False) -> DataFrame:
    preview = pf.preview_head(raw_lines(spark, tables_dir), ["row_id", "loaded_at"], n)
    return pf.transposed(preview) if transposed else preview


def preview_tail(spark: SparkSession, tables_dir: str, n: int = 5, transposed: bool = False) -> DataFrame:
    preview = pf.preview_tail(raw_lines(spark, tables_dir), ["row_id", "loaded_at"], n)
    return pf.transposed(preview) if transposed else preview


# --- reports over enriched lines -----------------------------------------------------


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.filter_options(enriched_lines(spark, tables_dir))


def filter_lines(
    spark: SparkSession,
    tables_dir: str,
    product: str | None = DEFAULT_PRODUCT,
    region: str | None = None,
    ship_mode: str | None = DEFAULT_SHIP_MODE,
) -> DataFrame:
    return rp.filter_lines(enriched_lines(spark, tables_dir), product, region, ship_mode)


def filtered_kpis(
    spark: SparkSession,
    tables_dir: str,
    product: str | None = DEFAULT_PRODUCT,
    region: str | None = None,
    ship_mode: str | None = DEFAULT_SHIP_MODE,
) -> DataFrame:
    return rp.filtered_kpis(filter_lines(spark, tables_dir, product, region, ship_mode))


def overview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return rp.overview_kpis(enriched_lines(spark, tables_dir, dims), dims.factories)


def orders_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.orders_by_facility(enriched_lines(spark, tables_dir))


def lead_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.lead_time_box_stats(enriched_lines(spark, tables_dir), "region", "lead_time_days")


def approx_lead_time_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_lead_time_by_region(enriched_lines(spark, tables_dir))


def proxy_noise_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.proxy_noise_check(enriched_lines(spark, tables_dir))


def ship_date_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.ship_date_offset_audit(current_lines(spark, tables_dir))


def factory_map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.factory_map_points(read_table(spark, tables_dir, "factories"))


def destination_factory_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return rp.destination_factory_distances(dims.factories, dims.destinations)


# --- formula scenarios and recommendations -------------------------------------------


def formula_candidate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return sc.candidate_lines(enriched_lines(spark, tables_dir, dims), dims.factories)


def formula_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios(spark, tables_dir)


def compare_facilities(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return sc.compare_facilities(scenarios(spark, tables_dir, dims), dims.products, product)


def scenario_scores(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    return rc.scenario_scores(scenarios(spark, tables_dir), w).select(
        "product_name", "factory", "speed_score", "profit_score", "combined_score"
    )


def formula_recommendations(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return rc.recommendations(scenarios(spark, tables_dir, dims), dims.products, w)


def recommendation_backtest(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """Decide on each year's orders and measure the choices on the orders of the year after."""
    dims = dimensions(spark, tables_dir)
    enriched = enriched_lines(spark, tables_dir, dims).withColumn("year", F.year("order_date")).where("year is not null")
    statistics = save(sc.scenario_statistics(enriched, by=["year"]), "yearly_statistics")
    lines = statistics.groupBy("year", "product_name").agg(F.sum("lines").alias("lines"))
    return rc.backtest(sc.scenarios_from_statistics(statistics, dims.factories, by=["year"]), lines, dims.products, w)


def csv_reallocation(
    spark: SparkSession, csv_paths: str | Sequence[str], tables_dir: str, w: float = DEFAULT_WEIGHT
) -> DataFrame:
    """Write and return a factory recommendation per product for exported order lines.

    ``csv_paths`` names the exports as in :func:`read_order_csv`; ``tables_dir`` holds the
    lookup tables.
    """
    dims = dimensions(spark, tables_dir)
    enriched = en.enrich_order_lines(read_order_csv(spark, csv_paths), dims)
    return save(rc.recommendations(sc.formula_scenarios(enriched, dims.factories), dims.products, w), "recommendations")


def recommendation_moves(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    return rc.recommendation_moves(formula_recommendations(spark, tables_dir, w))


def what_if(spark: SparkSession, tables_dir: str, product: str = DEFAULT_PRODUCT, w: float = DEFAULT_WEIGHT) -> DataFrame:
    return rc.what_if(formula_recommendations(spark, tables_dir, w), product)


def reassignment_risk(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD, w: float = DEFAULT_WEIGHT
) -> DataFrame:
    return rc.reassignment_risk(formula_recommendations(spark, tables_dir, w), threshold)


def recommendation_summary(
    spark: SparkSession, tables_dir: str, threshold: float = DEFAULT_THRESHOLD, w: float = DEFAULT_WEIGHT
) -> DataFrame:
    return rc.recommendation_summary(formula_recommendations(spark, tables_dir, w), threshold)


def priority_weight_sweep(spark: SparkSession, tables_dir: str, steps: int = 20) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return rc.priority_weight_sweep(scenarios(spark, tables_dir, dims), dims.products, steps)


def risk_threshold_sweep(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    return rc.risk_threshold_sweep(formula_recommendations(spark, tables_dir, w))


def recommendation_flip_points(spark: SparkSession, tables_dir: str, steps: int = 20) -> DataFrame:
    """Weights at which each product's recommended factory changes."""
    return rc.recommendation_flip_points(priority_weight_sweep(spark, tables_dir, steps))


def factory_volume_after_moves(spark: SparkSession, tables_dir: str, w: float = DEFAULT_WEIGHT) -> DataFrame:
    """Lines and units per factory now and if every recommendation were applied."""
    dims = dimensions(spark, tables_dir)
    recs = formula_recommendations(spark, tables_dir, w)
    return rc.factory_volumes(enriched_lines(spark, tables_dir, dims), recs, dims.factories)
