"""Exact distributed quantiles agree with numpy on skewed, tied data."""

import numpy as np
import pytest

from shipwise.operators.quantiles import exact_quantiles, lower_median, order_statistics


def test_exact_quantiles_match_numpy_with_heavy_ties(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.integers(0, 5, 5000).astype(float), "b": rng.normal(size=777), "c": np.array([4.0])}
    rows = [(k, float(v)) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double").repartition(13)
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).collect()}
    for k, vs in groups.items():
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert getattr(got[k], name) == pytest.approx(float(np.quantile(vs, p)), abs=1e-12)
        assert got[k]._n == len(vs)


def test_lower_median(spark):
    df = spark.createDataFrame([("x", float(v)) for v in [5, 1, 3, 2]] + [("y", 7.0)], "k string, v double")
    got = {r.k: r.m for r in order_statistics(df, ["k"], "v", {"m": lower_median()}).collect()}
    assert got == {"x": 2.0, "y": 7.0}
