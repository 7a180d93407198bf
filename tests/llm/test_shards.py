"""Dealing rows into shards: exact sizes, whole rows and even chances."""

from collections import Counter
from math import comb, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipwise.llm import shards


def test_blocks_cover_their_shards():
    shard, places = shards.block_sizes(1_003, 4, block_rows=100)
    assert Counter(np.repeat(shard, places).tolist()) == {0: 251, 1: 251, 2: 251, 3: 250}
    assert places.max() <= 100 and places.max() - places.min() <= 1
    assert shards.block_sizes(2, 4)[1].tolist() == [1, 1, 0, 0]


@pytest.mark.parametrize("limit", [10**9, 2])
def test_counts_have_the_chances_of_a_uniform_shuffle(monkeypatch, limit):
    monkeypatch.setattr(shards, "_LIBRARY_LIMIT", limit)  # 2: as for tables of a thousand million rows
    rows, places, draws = np.array([3, 1, 4]), np.array([2, 1, 2, 1, 2]), 6_000
    seen = Counter()
    for seed in range(draws):
        matrix = np.array([shards.sent_rows(rows, places, p, seed) for p in range(3)])
        assert (matrix.sum(axis=0) == places).all() and (matrix.sum(axis=1) == rows).all()
        seen[tuple(matrix[0].tolist())] += 1
    chance = lambda sent: prod(comb(n, k) for n, k in zip(places.tolist(), sent)) / comb(8, 3)
    assert sum((n - draws * chance(s)) ** 2 / (draws * chance(s)) for s, n in seen.items()) < 60  # 21 degrees of freedom


def test_rows_stay_whole_and_slots_are_gapless(spark):
    table = spark.range(1_000).select("id", F.when(F.col("id") % 7 > 0, F.repeat(F.lit("x"), F.col("id").cast("int"))).alias("text"), F.lit(1).alias("Slot"), F.lit("s").alias("row"))
    table = table.union(table.where("id < 100")).repartition(7)
    got = shards.deal_rows(table, 6, block_rows=50).collect()
    assert sorted(Counter(r.shard for r in got).values()) == [183, 183, 183, 183, 184, 184]
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in Counter(r.shard for r in got).items() for i in range(n)}
    assert sorted((r.id, r.text or "", r.row) for r in got) == sorted((r.id, r.text or "", r.row) for r in table.collect())


def test_every_row_reaches_every_place(spark):
    table = spark.range(8, numPartitions=3)
    seen = Counter((r.id, r.shard, r.slot) for seed in range(24) for r in shards.deal_rows(table, 3, seed=seed, block_rows=2).collect())
    assert len(seen) > 50 and max(seen.values()) < 14  # of 64 places, 3 times each on average


def test_fewer_rows_than_shards(spark):
    assert sorted((r.shard, r.slot) for r in shards.deal_rows(spark.range(2), 5).collect()) == [(0, 0), (1, 0)]
    assert shards.deal_rows(spark.range(0), 5).columns == ["id", "shard", "slot"]
    assert shards.deal_rows(spark.range(0), 5).count() == 0
