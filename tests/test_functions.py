"""Scalar expressions against hand-computed values and their stated properties."""

import math

import pytest
from pyspark.sql import functions as F

from shipwise.functions import haversine_km, proxy_lead_time, round_half_even, seeded_normal


def test_haversine_known_distances(spark):
    pts = [(0.0, 0.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.0, 1.0, 111.194927), (0.0, 0.0, 90.0, 0.0, 10007.543398),
           (0.0, 0.0, 0.0, 180.0, 20015.086796)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double, want double")
    got = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("km"), "want").collect()
    for r in got:
        assert r.km == pytest.approx(r.want, abs=1e-6)


def test_haversine_is_symmetric(spark):
    df = spark.createDataFrame([(10.5, -20.25, -33.0, 151.0)], "a double, b double, c double, d double")
    r = df.select(
        haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
    ).first()
    assert r.x == pytest.approx(r.y, rel=1e-12)
    assert r.x <= math.pi * 6371.0


def test_round_half_even_on_binary_doubles(spark):
    df = spark.createDataFrame([(2.675,), (1.015,), (0.125,), (0.545,), (0.575,)], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got == [2.68, 1.01, 0.12, 0.55, 0.57]


def test_proxy_lead_time_cases(spark):
    # (ship mode, km, noise) -> expected days; an unknown mode keeps a NULL lead time.
    rows = [("Standard Class", 111.19492664455873, 0.0, 5.28), ("Same Day", 111.19492664455873, -1.0, 0.3),
            ("unknown", 111.19492664455873, 0.0, None), (None, 10.0, 0.0, None)]
    df = spark.createDataFrame(rows, "mode string, km double, noise double, want double")
    got = df.select(proxy_lead_time(F.col("mode"), F.col("km"), F.col("noise")).alias("d"), "want").collect()
    for r in got:
        assert r.d == r.want


def test_seeded_normal_is_fixed_per_key_and_well_shaped(spark):
    keys = spark.range(200_000).select(F.col("id").alias("k"))
    a = keys.select("k", seeded_normal(F.col("k"), 42, 0.6).alias("e"))
    b = keys.repartition(7).select("k", seeded_normal(F.col("k"), 42, 0.6).alias("e2"))
    assert a.join(b, "k").where(F.col("e") != F.col("e2")).count() == 0
    stats = a.agg(F.avg("e").alias("m"), F.stddev_pop("e").alias("s")).first()
    assert abs(stats.m) < 3 * 0.6 / math.sqrt(200_000)
    assert stats.s == pytest.approx(0.6, rel=0.01)
    other = keys.select("k", seeded_normal(F.col("k"), 7, 0.6).alias("e7"))
    corr = a.join(other, "k").agg(F.corr("e", "e7")).first()[0]
    assert abs(corr) < 0.02
