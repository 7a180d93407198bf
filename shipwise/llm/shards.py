"""A uniform shuffle of a table into shards of exact sizes.

Every order of the rows is equally likely, and shard sizes differ by one row at most. No
task sees more than one partition or one block of a shard:

1. How many rows each partition sends to each block is drawn from the distribution that a
   uniform shuffle gives these counts. Blocks are filled exactly. The draw halves the
   partitions again and again, and each half draws its part of the free places, so a task
   works out its own partition's counts and nobody holds the whole matrix.
2. Each partition permutes its rows and cuts them by its counts.
3. Rows move to their blocks and are permuted there.

All draws depend on the seed and on row numbers written with the rows before anything is
drawn. A task that runs again after a loss therefore sends every row to the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.session import save

BLOCK_ROWS = 100_000
"""Most rows of a block, which one task sorts. A shard has as many blocks as it needs."""

_LIBRARY_LIMIT = 10**9  # numpy draws from fewer items only


def _draw_share(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` items, drawn from ``good`` and ``bad`` ones, are good."""
    if good + bad < _LIBRARY_LIMIT:
        return int(rng.hypergeometric(good, bad, taken))
    mean = taken * (good / (good + bad))
    spread = int(12 * np.sqrt(mean * (bad / (good + bad)) + 1)) + 1
    low, high = max(0, taken - bad, int(mean) - spread), min(good, taken, int(mean) + spread)
    # Logarithms of each count's chance over the one before; what lies outside weighs below 1e-30.
    k = np.arange(low, high, dtype=np.float64)
    chance = np.log((good - k) * (taken - k)) - np.log((k + 1) * (bad - taken + k + 1))
    chance = np.concatenate(([0.0], np.cumsum(chance)))
    total = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(total, rng.random() * total[-1], side="right"))


def draw_places(rng: np.random.Generator, free: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` random places lie in each block, given its free places."""
    if free.sum() < _LIBRARY_LIMIT:
        return rng.multivariate_hypergeometric(free, taken, method="marginals")
    if len(free) == 1:
        return np.array([taken])
    half = len(free) // 2
    first = _draw_share(rng, int(free[:half].sum()), int(free[half:].sum()), taken)
    return np.concatenate((draw_places(rng, free[:half], first), draw_places(rng, free[half:], taken - first)))


def sent_rows(rows: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """How many rows ``partition`` sends to each block.

    ``rows`` counts the rows of every partition and ``blocks`` the places of every block;
    both have the same sum.
    """
    low, high, free = 0, len(rows), blocks
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_places(np.random.default_rng([seed, low, high]), free, int(rows[low:middle].sum()))
        if partition < middle:
            high, free = middle, left
        else:
            low, free = middle, free - left
    return free


def block_sizes(n: int, shards: int, block_rows: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The shard of each block and its number of rows, for ``n`` rows."""
    per_shard = np.full(shards, n // shards) + (np.arange(shards) < n % shards)
    pieces = np.maximum(1, -(-per_shard // block_rows))
    shard = np.repeat(np.arange(shards), pieces)
    number = np.arange(len(shard)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return shard, per_shard[shard] // pieces[shard] + (number < per_shard[shard] % pieces[shard])


def deal_rows(table: DataFrame, shards: int, seed: int = 42, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All rows and columns of ``table`` with ``shard`` (from 0) and ``slot``, the row's place
    in its shard (gapless from 0).

    The contents never matter: nulls, long texts and repeated rows are dealt like any other
    row. Columns of ``table`` named ``shard`` or ``slot`` are replaced. An empty table gives
    an empty result; with fewer rows than shards the last shards stay empty.
    """
    columns = [c for c in table.columns if c.lower() not in ("shard", "slot")]
    written = save(table.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("number")), "rows_to_deal")
    partition = F.shiftright("number", 33)  # as Spark composes these numbers
    counted = {r.partition: r.n for r in written.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).collect()}
    names = np.array(sorted(counted), np.int64)
    sizes = np.array([counted[p] for p in names.tolist()], np.int64)
    shard_of, places = block_sizes(int(sizes.sum()), shards, block_rows)
    first_slot = np.cumsum(places) - places
    first_slot -= first_slot[np.searchsorted(shard_of, shard_of)]

    @F.pandas_udf("struct<block: long, shard: int, start: long>")
    def place_of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        current, sent = None, None  # a partition, and the block of each of its rows
        for batch in batches:
            number = batch.to_numpy()
            at, row = np.searchsorted(names, number >> 33), number & (2**33 - 1)
            block = np.empty(len(number), np.int64)
            for one in np.unique(at).tolist():
                if one != current:
                    current, sent = one, np.repeat(np.arange(len(places)), sent_rows(sizes, places, one, seed))
                    sent = np.random.default_rng([seed, one]).permutation(sent)
                block[at == one] = sent[row[at == one]]
            yield pd.DataFrame({"block": block, "shard": shard_of[block], "start": first_slot[block]})

    again = Window.partitionBy("place.block").orderBy(F.xxhash64("number", F.lit(seed)), "number")
    moved = written.withColumn("place", place_of("number")).withColumn("turn", F.row_number().over(again) - 1)
    return moved.select("row.*", F.col("place.shard").alias("shard"), (F.col("place.start") + F.col("turn")).alias("slot"))
