"""Enrichment of order lines with the assigned factory, coordinates, distance, proxy lead
time and margin, and the checks that make dropped lines visible.

The fact table is never shuffled here: the three lookups are small, size-checked
dimensions joined by broadcast, and everything else is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.functions import (
    LEAD_TIME_FLOOR_DAYS,
    SHIP_MODES,
    haversine_km,
    nan_to_null,
    proxy_lead_time,
    seeded_normal,
)
from shipwise.sources.tables import Dimensions

ENRICHED_EXTRA_COLUMNS = [
    "factory",
    "dest_lat",
    "dest_lon",
    "factory_lat",
    "factory_lon",
    "distance_km",
    "lead_time_days",
    "margin_pct",
]

NOISE_SEED = 42
NOISE_SIGMA = 0.6


class UnknownFactoryError(ValueError):
    """A product is assigned to a factory that the factory table does not list."""


def check_assignment(products: DataFrame, factories: DataFrame) -> None:
    """Raise :class:`UnknownFactoryError` when an assigned factory is not in ``factories``."""
    missing = (
        products.where(F.col("factory").isNotNull())
        .join(factories.select("factory"), "factory", "left_anti")
        .select("product_name", "factory")
    )
    total = missing.count()
    if total:
        listed = ", ".join(f"{r.product_name!r} -> {r.factory!r}" for r in missing.orderBy("product_name").limit(20).collect())
        more = f" and {total - 20} more" if total > 20 else ""
        raise UnknownFactoryError(f"{total} products assigned to factories missing from the factory table: {listed}{more}")


def check_dimensions(dims: Dimensions) -> None:
    """Raise :class:`UnknownFactoryError` for an unknown assigned factory (uses the result
    recorded on ``dims`` when there is one)."""
    if dims.assignment_ok is not True:
        check_assignment(dims.products, dims.factories)


def assigned_locations(dims: Dimensions) -> DataFrame:
    """product_name -> (factory, factory_lat, factory_lon) for products with a factory."""
    return (
        dims.products.where(F.col("factory").isNotNull())
        .select("product_name", "factory")
        .join(
            dims.factories.select(
                "factory", F.col("lat").alias("factory_lat"), F.col("lon").alias("factory_lon")
            ),
            "factory",
        )
    )


def enrich_order_lines(
    lines: DataFrame,
    dims: Dimensions,
    seed: int = NOISE_SEED,
    sigma: float = NOISE_SIGMA,
    floor: float = LEAD_TIME_FLOOR_DAYS,
    modes: dict | None = None,
    check: bool = True,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Add factory, coordinates, ``distance_km``, ``lead_time_days`` and ``margin_pct``.

    Lines whose product has no factory or whose destination is unknown are dropped
    (exact matching); with ``keep_unmatched`` they stay with NULL enrichment instead. An
    unknown ship mode keeps the line with a NULL lead time. The noise of the lead time
    is a seeded draw per ``row_id``, so reruns and repartitioning reproduce it.
    """
    if check:
        check_dimensions(dims)
    modes = modes or SHIP_MODES
    located = assigned_locations(dims)
    # At most one row per product: broadcast when the lookups were counted small.
    products = F.broadcast(located) if dims.small else located
    dests = dims.destinations.select(
        "destination", F.col("lat").alias("dest_lat"), F.col("lon").alias("dest_lon")
    )
    how = "left" if keep_unmatched else "inner"
    joined = lines.join(products, "product_name", how).join(dests, "destination", how)
    if keep_unmatched:
        matched = F.col("factory").isNotNull() & F.col("dest_lat").isNotNull()
        joined = joined.select(
            *lines.columns,
            *[F.when(matched, F.col(c)).alias(c) for c in ("factory", "factory_lat", "factory_lon", "dest_lat", "dest_lon")],
        )
    distance = haversine_km(
        F.col("factory_lat"), F.col("factory_lon"), F.col("dest_lat"), F.col("dest_lon")
    )
    out = joined.withColumn("distance_km", distance)
    noise = seeded_normal(F.col("row_id"), seed, sigma)
    out = out.withColumn(
        "lead_time_days", proxy_lead_time(F.col("ship_mode"), F.col("distance_km"), noise, floor, modes)
    ).withColumn(
        "margin_pct",
        nan_to_null(F.try_divide(F.col("gross_profit"), F.col("sales")) * F.lit(100.0)),
    )
    return out.select(*lines.columns, *ENRICHED_EXTRA_COLUMNS)


def unmatched_order_lines(lines: DataFrame, dims: Dimensions) -> DataFrame:
    """The lines enrichment drops, with the first reason: unknown_product (also NULL),
    unassigned_product, unknown_destination (also NULL)."""
    products = dims.products.select(
        "product_name", F.col("factory").alias("_factory"), F.lit(True).alias("_known_product")
    )
    dests = dims.destinations.select("destination", F.lit(True).alias("_known_destination"))
    flagged = lines.select("row_id", "product_name", "destination").join(
        products, "product_name", "left"
    ).join(dests, "destination", "left")
    reason = (
        F.when(F.col("_known_product").isNull(), F.lit("unknown_product"))
        .when(F.col("_factory").isNull(), F.lit("unassigned_product"))
        .when(F.col("_known_destination").isNull(), F.lit("unknown_destination"))
    )
    return flagged.select("row_id", "product_name", "destination", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def assignment_check(products: DataFrame, factories: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: its factory, a status (ok, unassigned, unknown_factory) and its line count."""
    per_product = lines.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"))
    known = factories.select("factory", F.lit(True).alias("_known"))
    status = (
        F.when(F.col("factory").isNotNull() & F.col("_known").isNull(), F.lit("unknown_factory"))
        .when(F.col("factory").isNull(), F.lit("unassigned"))
        .otherwise(F.lit("ok"))
    )
    return (
        products.join(known, "factory", "left")
        .join(per_product, "product_name", "left")
        .select(
            "product_name",
            "product_id",
            "factory",
            status.alias("status"),
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )


def _fold(col):
    """Trim white space at both ends and lower-case: the near-match normal form."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


KEY_COLUMNS = ["product_name", "destination", "ship_mode"]


def key_mismatch_report(lines: DataFrame, products: DataFrame, destinations: DataFrame, modes: dict | None = None) -> DataFrame:
    """Key values on lines with no exact match in their lookup, with the value they would
    match after trimming and case folding, and their line counts.

    One pass over the lines counts every (key, value) pair with map-side partial
    aggregation; the lookups then work on a handful of rows however large the fact
    table is.
    """
    spark = lines.sparkSession
    mode_names = spark.createDataFrame([(m,) for m in (modes or SHIP_MODES)], "lookup string")
    lookup = (
        products.select(F.lit("product_name").alias("key_name"), F.col("product_name").alias("lookup"))
        .unionByName(destinations.select(F.lit("destination").alias("key_name"), F.col("destination").alias("lookup")))
        .unionByName(mode_names.select(F.lit("ship_mode").alias("key_name"), "lookup"))
        .distinct()
    )
    pairs = lines.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).alias("value")) for k in KEY_COLUMNS])).alias("_kv")
    ).select("_kv.key_name", "_kv.value")
    counts = pairs.groupBy("key_name", "value").agg(F.count(F.lit(1)).alias("lines"))
    exact = lookup.select("key_name", F.col("lookup").alias("value"))
    missing = counts.join(exact, ["key_name", "value"], "left_anti")
    near = lookup.groupBy("key_name", _fold(F.col("lookup")).alias("_folded")).agg(F.min("lookup").alias("near_match"))
    return missing.join(
        near, (missing["key_name"] == near["key_name"]) & (_fold(missing["value"]) == near["_folded"]), "left"
    ).select(
        missing["key_name"],
        "value",
        F.when(F.col("value").isNotNull(), F.col("near_match")).alias("near_match"),
        F.col("lines").cast("bigint").alias("lines"),
    )
