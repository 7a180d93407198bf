"""Route jobs: profile, clusters, cluster sweep, cluster summary and the slow-route list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.operators import routes as rt
from shipwise.plans.common import enriched_lines
from shipwise.session import save

DEFAULT_CLUSTERS = 3


def route_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.route_profile(enriched_lines(spark, tables_dir))


def _saved_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Written once so the K-means starts read a small table, not the whole plan again.
    return save(route_profile(spark, tables_dir), "route_profile")


def route_clusters(spark: SparkSession, tables_dir: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    return rt.cluster_routes(_saved_profile(spark, tables_dir), k)


def route_cluster_sweep(spark: SparkSession, tables_dir: str, ks=(2, 3, 4, 5)) -> DataFrame:
    profile = _saved_profile(spark, tables_dir)
    out = None
    for k in ks:
        part = rt.cluster_routes(profile, k).select(F.lit(k).cast("int").alias("k"), *rt.CLUSTER_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def route_cluster_summary(spark: SparkSession, tables_dir: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    return rt.route_cluster_summary(route_clusters(spark, tables_dir, k))


def slow_route_list(spark: SparkSession, tables_dir: str, k: int = DEFAULT_CLUSTERS) -> DataFrame:
    return rt.slow_route_list(route_clusters(spark, tables_dir, k))
