"""Laws the jobs promise, checked on the small tables."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from shipwise.plans import batch
from shipwise.plans.common import dimensions, enriched_lines


def _rank_ok(values, got, q, tol):
    """``got`` is a value of ``values`` whose 1-based rank is within tol of ceil(q n)."""
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    target = math.ceil(q * n)
    lo = np.searchsorted(v, got, side="left") + 1
    hi = np.searchsorted(v, got, side="right")
    return got in set(v) and (lo - tol <= target <= hi + tol)


def test_approximate_quartiles_rank_error(spark, small_tables):
    lines = spark.read.parquet(f"{small_tables}/order_lines.parquet")
    approx = {r.column_name: r for r in batch.approx_describe_numeric(spark, small_tables).collect()}
    for c in ["units", "sales", "gross_profit", "cost", "row_id", "customer_id"]:
        vals = [r[0] for r in lines.select(c).where(F.col(c).isNotNull()).collect()]
        tol = 0.01 * len(vals)
        row = approx[c]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, row[name], q, tol), (c, name)
        assert row.min <= row.p25 <= row.p50 <= row.p75 <= row.max


def test_approximate_region_quartiles(spark, small_tables):
    enriched = enriched_lines(spark, small_tables).where("region IS NOT NULL AND lead_time_days IS NOT NULL")
    by_region = {}
    for r in enriched.select("region", "lead_time_days").collect():
        by_region.setdefault(r.region, []).append(r.lead_time_days)
    for r in batch.approx_lead_time_by_region(spark, small_tables).collect():
        vals = by_region[r.region]
        assert r.n == len(vals)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(vals, r[name], q, 0.01 * len(vals))


def test_candidate_laws(spark, small_tables):
    dims = dimensions(spark, small_tables)
    n_lines = enriched_lines(spark, small_tables, dims).count()
    n_fac = dims.factories.count()
    cands = batch.formula_candidate_lines(spark, small_tables)
    assert cands.count() == n_lines * n_fac
    current = cands.where("is_current")
    assert current.count() == n_lines
    assert current.where("abs(freight_delta) > 1e-9").count() == 0


def test_box_statistics_order(spark, small_tables):
    for r in batch.lead_time_by_region(spark, small_tables).collect():
        assert r.lower_whisker <= r.q1 <= r.median <= r.q3 <= r.upper_whisker
