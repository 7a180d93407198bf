"""Descriptive reports over enriched lines: filter choices, filtered and headline KPIs,
volume per factory, lead-time distributions, checks of the proxy lead time and of the
exported ship dates, and the factory/destination lookups behind maps and distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.functions import LEAD_TIME_FLOOR_DAYS, formula_lead_time, haversine_km
from shipwise.operators.quantiles import interpolated, lower_median, order_statistics

FILTER_COLUMNS = ("product_name", "region", "ship_mode")


def filter_options(enriched: DataFrame, columns=FILTER_COLUMNS) -> DataFrame:
    """Distinct non-null values of each filter column with their code-point rank."""
    longed = enriched.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    distinct = longed.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.select("column_name", "value", F.row_number().over(w).cast("int").alias("position"))


def filter_lines(
    enriched: DataFrame, product: str | None = None, region: str | None = None, ship_mode: str | None = None
) -> DataFrame:
    """Lines equal to every given (non-None) filter value; None switches a filter off."""
    out = enriched
    for col, value in (("product_name", product), ("region", region), ("ship_mode", ship_mode)):
        if value is not None:
            out = out.where(F.col(col) == F.lit(value))
    return out


def filtered_kpis(lines: DataFrame) -> DataFrame:
    """Line count and total non-null sales; 0 and 0.0 when nothing matches."""
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"),
    )


def overview_kpis(enriched: DataFrame, factories: DataFrame) -> DataFrame:
    """Enriched line count, distinct products, factory-table size and mean lead time."""
    facts = enriched.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("product_name").cast("bigint").alias("products"),
        F.avg("lead_time_days").alias("avg_lead_time"),
    )
    n_fac = factories.agg(F.count(F.lit(1)).cast("bigint").alias("factories"))
    return facts.crossJoin(n_fac).select("total_orders", "products", "factories", "avg_lead_time")


def orders_by_facility(enriched: DataFrame) -> DataFrame:
    """Lines per current factory (rows, not distinct orders)."""
    return enriched.groupBy("factory").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def lead_time_box_stats(enriched: DataFrame, by: str = "region", value: str = "lead_time_days") -> DataFrame:
    """Box-plot statistics per group: n, exact quartiles, whiskers (furthest values within
    1.5 IQR of the box) and the count of values outside the whiskers."""
    vals = enriched.where(F.col(by).isNotNull() & F.col(value).isNotNull()).select(by, value)
    quarts = order_statistics(
        vals, [by], value, {"q1": interpolated(0.25), "median": interpolated(0.5), "q3": interpolated(0.75)}
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quarts.select(
        by,
        "_n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * iqr).alias("_low_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("_high_fence"),
    )
    v = F.col(value)
    # One row per group; adaptive execution broadcasts it from its measured size.
    whiskers = vals.join(fences, by).groupBy(by).agg(
        F.min(F.when(v >= F.col("_low_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_high_fence"), v)).alias("upper_whisker"),
        F.first("_low_fence").alias("_lf"),
        F.first("_high_fence").alias("_hf"),
        F.count(F.when((v < F.col("_low_fence")) | (v > F.col("_high_fence")), 1)).alias("outliers"),
    )
    return fences.join(whiskers, by).select(
        by,
        F.col("_n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint").alias("outliers"),
    )


def box_stats_of_counts(counts: DataFrame, by: str, value: str, count: str) -> DataFrame:
    """The statistics of :func:`lead_time_box_stats` from the number of rows per group and value.

    For values of limited precision, such as rounded days, of which a group has few.
    """
    upto = Window.partitionBy(by).orderBy(value)
    ranked = counts.withColumn("_end", F.sum(count).over(upto)).withColumn("_n", F.sum(count).over(Window.partitionBy(by)))

    def quantile(share: float) -> Column:
        place = (F.col("_n") - 1) * F.lit(share)
        low, high = (F.min(F.when(F.col("_end") > rank, F.col(value))) for rank in (F.floor(place), F.ceil(place)))
        return low + F.max(place - F.floor(place)) * (high - low)

    boxes = ranked.groupBy(by).agg(
        F.first("_n").alias("n"), quantile(0.25).alias("q1"), quantile(0.5).alias("median"), quantile(0.75).alias("q3")
    )
    reach = F.lit(1.5) * (F.col("q3") - F.col("q1"))
    below, above = F.col(value) < F.col("q1") - reach, F.col(value) > F.col("q3") + reach
    return counts.join(boxes, by).groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(~below, F.col(value))).alias("lower_whisker"),
        F.max(F.when(~above, F.col(value))).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(below | above, F.col(count))), F.lit(0)).cast("bigint").alias("outliers"),
    )


def approx_lead_time_by_region(
    enriched: DataFrame, by: str = "region", value: str = "lead_time_days", accuracy: int = 10000
) -> DataFrame:
    """Per group: exact n and approximate quartiles from one mergeable sketch per group."""
    vals = enriched.where(F.col(by).isNotNull() & F.col(value).isNotNull())
    return vals.groupBy(by).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def proxy_noise_check(
    enriched: DataFrame, min_formula_days: float = 2.5, floor: float = LEAD_TIME_FLOOR_DAYS, modes: dict | None = None
) -> DataFrame:
    """Per ship mode: lines, lines at the floor, and over lines whose noise-free formula is
    at least ``min_formula_days`` (where the floor cannot bias them) the mean error and
    RMSE of the proxy lead time against the formula."""
    rows = enriched.where(F.col("lead_time_days").isNotNull())
    f = formula_lead_time(F.col("ship_mode"), F.col("distance_km"), modes)
    err = F.col("lead_time_days") - F.col("_f")
    checked = F.col("_f") >= F.lit(min_formula_days)
    return rows.withColumn("_f", f).groupBy("ship_mode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(F.when(F.col("lead_time_days") == F.lit(floor), 1)).cast("bigint").alias("at_floor"),
        F.count(F.when(checked, 1)).cast("bigint").alias("checked_lines"),
        F.avg(F.when(checked, err)).alias("mean_error"),
        F.sqrt(F.avg(F.when(checked, err * err))).alias("rmse"),
    )


def ship_date_offset_audit(lines: DataFrame) -> DataFrame:
    """Per order year: lines, lines with a ship date, least, lower-median and greatest
    ship-date offset in days, and lines over 900 days or negative."""
    base = lines.select(
        F.year("order_date").alias("order_year"),
        F.datediff(F.col("ship_date"), F.col("order_date")).alias("offset"),
    )
    off = F.col("offset")
    stats = base.groupBy("order_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count(off).cast("bigint").alias("with_ship_date"),
        F.min(off).cast("int").alias("min_offset"),
        F.max(off).cast("int").alias("max_offset"),
        F.count(F.when(off > 900, 1)).cast("bigint").alias("over_900"),
        F.count(F.when(off < 0, 1)).cast("bigint").alias("negative"),
    )
    med = order_statistics(
        base.where(off.isNotNull() & F.col("order_year").isNotNull()), ["order_year"], "offset", {"median_offset": lower_median()}
    ).select("order_year", F.col("median_offset").cast("int").alias("median_offset"))
    return stats.join(med, "order_year", "left").select(
        "order_year", "lines", "with_ship_date", "min_offset", "median_offset", "max_offset", "over_900", "negative"
    )


def factory_map_points(factories: DataFrame) -> DataFrame:
    """Factories as map points: name, coordinates and the point type 'Factory'."""
    return factories.select(
        F.col("factory").alias("name"), "lat", "lon", F.lit("Factory").alias("point_type")
    )


def destination_factory_distances(factories: DataFrame, destinations: DataFrame) -> DataFrame:
    """Great-circle km from every factory to every destination centroid (two small dimensions)."""
    f = factories.select("factory", F.col("lat").alias("_flat"), F.col("lon").alias("_flon"))
    d = destinations.select("destination", F.col("lat").alias("_dlat"), F.col("lon").alias("_dlon"))
    return f.crossJoin(d).select(
        "factory",
        "destination",
        haversine_km(F.col("_flat"), F.col("_flon"), F.col("_dlat"), F.col("_dlon")).alias("distance_km"),
    )
