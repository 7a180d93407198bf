"""Route profiles (region x current factory) and their clustering into Fast, Moderate and
Slow routes.

The route table has one row per region and factory, so it is bounded by the lookup
tables, not by the fact table: the profile is one aggregate with map-side combine over
the lines, and the K-means fits run on that small table, persisted once for all starts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE_KEYS = ["region", "factory"]
PROFILE_COLUMNS = ["avg_distance_km", "avg_lead_time", "avg_margin_pct"]
Z_COLUMNS = ["z_distance", "z_lead_time", "z_margin"]
# Names given to the clusters ranked by mean lead time; ranks past the list stay unnamed.
CLUSTER_LABELS = ["Fast Routes", "Moderate Routes", "Slow Routes"]
CLUSTER_COLUMNS = [
    "region",
    "factory",
    "avg_distance_km",
    "avg_lead_time",
    "avg_margin_pct",
    "orders",
    "cluster",
    "cluster_rank",
    "cluster_label",
]


def route_profile(enriched: DataFrame) -> DataFrame:
    """Per region x factory: mean distance, lead time and margin, line count, and z-scores
    of the three means across routes (sample deviation; 0 when it is 0 or undefined)."""
    routes = (
        enriched.where(F.col("region").isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.avg("distance_km").alias("avg_distance_km"),
            F.avg("lead_time_days").alias("avg_lead_time"),
            F.avg("margin_pct").alias("avg_margin_pct"),
            F.count(F.lit(1)).cast("bigint").alias("orders"),
        )
    )
    moments = routes.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in PROFILE_COLUMNS],
        *[F.stddev_samp(c).alias(f"_s_{c}") for c in PROFILE_COLUMNS],
    )
    out = routes.crossJoin(moments)
    zs = []
    for c, z in zip(PROFILE_COLUMNS, Z_COLUMNS):
        s = F.col(f"_s_{c}")
        zs.append(
            F.when(F.col(c).isNull(), F.lit(None).cast("double"))
            .when(s.isNull() | (s == 0), F.lit(0.0))
            .otherwise((F.col(c) - F.col(f"_m_{c}")) / s)
            .alias(z)
        )
    return out.select(*ROUTE_KEYS, *PROFILE_COLUMNS, "orders", *zs)


def _fit_best(points: DataFrame, k: int, starts: int, seed: int, max_iter: int):
    """Fit K-means from ``starts`` seeds; keep the lowest cost with ``k`` non-empty clusters.

    The starts are independent Spark jobs on a small table, so they run concurrently.
    """

    def fit(i: int):
        model = KMeans(
            k=k, seed=seed + i, maxIter=max_iter, tol=1e-9, featuresCol="features", predictionCol="cluster"
        ).fit(points)
        sizes = model.summary.clusterSizes
        valid = len(sizes) == k and min(sizes) > 0
        return (model.summary.trainingCost, i, model) if valid else None

    with ThreadPoolExecutor(max_workers=min(starts, 10)) as pool:
        fits = [f for f in pool.map(fit, range(starts)) if f is not None]
    if not fits:
        raise RuntimeError(f"no K-means start produced {k} non-empty clusters")
    return min(fits, key=lambda f: (f[0], f[1]))[2]


def _one_place_each(points: DataFrame, k: int) -> DataFrame:
    """``k`` clusters where routes lie on at most ``k`` places: one for each place, and the
    rest for single routes that share one."""
    shared = Window.partitionBy(*Z_COLUMNS).orderBy(*ROUTE_KEYS)
    first = points.withColumn("_copy", F.row_number().over(shared))
    order = Window.orderBy((F.col("_copy") > 1).cast("int"), *Z_COLUMNS, *ROUTE_KEYS)
    numbered = first.withColumn("_n", F.row_number().over(order) - 1)
    place = F.min("_n").over(Window.partitionBy(*Z_COLUMNS))
    return numbered.select(*ROUTE_KEYS, F.when(F.col("_n") < k, F.col("_n")).otherwise(place).cast("int").alias("cluster"))


def cluster_routes(
    profile: DataFrame, k: int = 3, starts: int = 10, seed: int = 42, max_iter: int = 300
) -> DataFrame:
    """Cluster routes on their z-scores and label clusters by mean lead time.

    Every start re-reads ``profile``, so pass a materialised (written) profile.

    ``k`` is capped at the number of routes with complete z-scores. The kept clustering
    is the lowest within-cluster sum of squares over ``starts`` seeded K-means runs with
    all clusters non-empty. ``cluster_rank`` orders clusters by the unweighted mean
    ``avg_lead_time`` of their routes (ties by mean distance); ranks 1-3 are named Fast,
    Moderate and Slow Routes, higher ranks stay NULL.
    """
    complete = profile.where(
        F.col("z_distance").isNotNull() & F.col("z_lead_time").isNotNull() & F.col("z_margin").isNotNull()
    )
    points = complete.withColumn("features", array_to_vector(F.array(*Z_COLUMNS)))
    n = points.count()
    k_eff = min(k, n)
    if points.select(*Z_COLUMNS).distinct().count() <= k_eff:
        clustered = _one_place_each(points, k_eff)
    elif k_eff >= 2:
        model = _fit_best(points, k_eff, starts, seed, max_iter)
        clustered = model.transform(points).select(*ROUTE_KEYS, F.col("cluster").cast("int"))
    else:
        clustered = points.select(*ROUTE_KEYS, F.lit(0).alias("cluster"))
    return label_clusters(profile.join(clustered, ROUTE_KEYS, "left"))


def label_clusters(routes: DataFrame) -> DataFrame:
    """Add ``cluster_rank`` and ``cluster_label`` from each cluster's mean lead time."""
    per_cluster = routes.where(F.col("cluster").isNotNull()).groupBy("cluster").agg(
        F.avg("avg_lead_time").alias("_mean_lead"), F.avg("avg_distance_km").alias("_mean_km")
    )
    w = Window.orderBy(F.col("_mean_lead").asc_nulls_last(), F.col("_mean_km").asc_nulls_last(), "cluster")
    labels = F.array(*[F.lit(x) for x in CLUSTER_LABELS])
    ranked = per_cluster.select(
        "cluster",
        F.row_number().over(w).cast("int").alias("cluster_rank"),
    ).withColumn(
        "cluster_label",
        F.when(F.col("cluster_rank") <= len(CLUSTER_LABELS), F.element_at(labels, F.col("cluster_rank"))),
    )
    return routes.join(F.broadcast(ranked), "cluster", "left").select(*CLUSTER_COLUMNS)


def route_cluster_summary(clustered: DataFrame) -> DataFrame:
    """One row per cluster: rank, label, routes, lines and unweighted mean lead time and distance."""
    return (
        clustered.where(F.col("cluster").isNotNull())
        .groupBy("cluster_rank", "cluster_label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("routes"),
            F.sum("orders").cast("bigint").alias("orders"),
            F.avg("avg_lead_time").alias("mean_lead_time"),
            F.avg("avg_distance_km").alias("mean_distance_km"),
        )
        .select("cluster_rank", "cluster_label", "routes", "orders", "mean_lead_time", "mean_distance_km")
    )


def slow_route_list(clustered: DataFrame, label: str = "Slow Routes") -> DataFrame:
    """The routes with ``label`` as one text, ``region ← factory`` joined by ', ' in
    order of lead time, region, factory; NULL when there are none."""
    slow = clustered.where(F.col("cluster_label") == F.lit(label))
    ordered = F.array_sort(F.collect_list(F.struct("avg_lead_time", "region", "factory")))
    texts = F.transform(ordered, lambda r: F.concat(r["region"], F.lit(" ← "), r["factory"]))
    return slow.agg(
        F.when(F.count(F.lit(1)) > 0, F.array_join(texts, ", ")).alias("slow_routes"),
        F.count(F.lit(1)).cast("bigint").alias("slow_count"),
    )
