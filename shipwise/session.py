"""Session helpers: where the library writes its tables, and a local session for tests."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Tables the jobs write (current lines, enriched lines, metrics, stream logs) go below
    it, so every executor can read them back after a failure. The setting is read from
    the session. Without one, a local session gets a temporary folder, and a cluster an error.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not configured and re.match(r"local(\[|$)", context.master):
        # One machine: any folder of its own will do.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="shipwise-"))
        configured = context.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written table of one run."""
    return f"{work_dir(spark)}/shipwise/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the table read back.

    Reading back cuts the lineage: later steps start from the written files instead of
    recomputing the whole plan, and a lost executor only costs a re-read.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` under a fresh folder of the work dir and return it read back."""
    return write_table(df, new_table_path(df.sparkSession, name), partition_by)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give ``df`` more partitions when it has fewer than there are cores.

    A table stored as one Parquet row group reads as one partition, so everything up to
    the first shuffle (and every pass of an iterative fit) would run in a single task.
    With ``keys`` the rows are hash-partitioned on them, so a later window or aggregate
    on the same keys reuses the partitioning instead of shuffling again. Their number is then
    that of any other shuffle, so that a task's share doesn't depend on how the input is cut
    into files. Inputs that already have enough partitions, as on a cluster, are left untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(*keys) if keys else df.repartition(cores)
    return df


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (tests and small runs)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("shipwise")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
