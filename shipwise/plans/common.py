"""Shared inputs of the jobs: raw tables, current lines, dimensions and enriched lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipwise.operators.enrich import enrich_order_lines
from shipwise.operators.scenarios import formula_scenarios
from shipwise.operators.versions import current_order_lines
from shipwise.session import spread
from shipwise.sources.tables import Dimensions, load_dimensions, read_table

# Product shown by the single-product views when none is given.
DEFAULT_PRODUCT = "Cocoa Bar - Classic Milk"
DEFAULT_SHIP_MODE = "Standard Class"
DEFAULT_WEIGHT = 0.5
DEFAULT_THRESHOLD = -5.0

# Versions of a line are told apart by sorting, and a task sorts about so many lines at most.
LINES_PER_TASK = 500_000


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw order lines, hash-spread by row_id when the files give too few partitions, or
    when the table is so large that the tasks of a usual shuffle would get too many lines."""
    lines = read_table(spark, tables_dir, "order_lines")
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")):
        return lines.repartition(tasks, "row_id")
    return spread(lines, "row_id")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_order_lines(order_lines(spark, tables_dir))


def dimensions(spark: SparkSession, tables_dir: str) -> Dimensions:
    return load_dimensions(spark, tables_dir)


def enriched_lines(spark: SparkSession, tables_dir: str, dims: Dimensions | None = None) -> DataFrame:
    """Enriched current lines as a lazy plan: a consumer reading a few columns only scans those."""
    dims = dims or dimensions(spark, tables_dir)
    return enrich_order_lines(current_lines(spark, tables_dir), dims)


def scenarios(spark: SparkSession, tables_dir: str, dims: Dimensions | None = None) -> DataFrame:
    dims = dims or dimensions(spark, tables_dir)
    return formula_scenarios(enriched_lines(spark, tables_dir, dims), dims.factories)
