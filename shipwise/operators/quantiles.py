"""Exact order statistics without gathering a group into one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer, which
breaks on a unique-valued column of a large table. Here:

1. values are counted per (key, value) with map-side partial aggregation, so a column
   with few distinct values shrinks to a few rows before anything is sorted;
2. the distinct values are range-sorted across all tasks, and each gets a position from
   ``monotonically_increasing_id`` (partition index in the upper bits);
3. per-partition sums of the counts, and running sums inside each partition, give every
   distinct value the interval of 0-based ranks it occupies;
4. each wanted rank is matched to the value whose interval contains it.

No step holds more than one range partition of distinct values, however skewed the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.session import save


def _rank_intervals(long_df: DataFrame, keys: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    keys = list(keys)
    counted = long_df.groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    ranked = (
        counted.orderBy(*keys, "_v")
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
    )
    # Read twice below. Sorted again, the values could fall into other partitions, so the
    # sorted ones are written once.
    ranked = save(ranked, "ranked_values")
    blocks = ranked.groupBy(*keys, "_part").agg(F.sum("_c").alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    inside = Window.partitionBy(*keys, "_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per key and partition; adaptive execution broadcasts it from its measured size.
    intervals = ranked.withColumn("_before", F.coalesce(F.sum("_c").over(inside), F.lit(0))).join(
        blocks.select(*keys, "_part", "_offset"), [*keys, "_part"]
    ).select(
        *keys,
        "_v",
        (F.col("_offset") + F.col("_before")).alias("_lo"),
        (F.col("_offset") + F.col("_before") + F.col("_c")).alias("_hi"),
    )
    totals = blocks.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    return intervals, totals


def order_statistics(
    long_df: DataFrame,
    keys: Sequence[str],
    value: str,
    picks: dict[str, tuple[Column, Column, Column]],
) -> DataFrame:
    """Values at chosen ranks of ``value`` within each key.

    ``picks`` maps an output name to ``(lo, hi, frac)`` columns written in terms of
    ``F.col("_n")`` (the count of the key); the output is ``v[lo] + frac * (v[hi] - v[lo])``
    over the ascending 0-based order. NULL values must be removed by the caller.
    """
    keys = list(keys)
    intervals, totals = _rank_intervals(long_df, keys, value)
    targets = totals
    for name, (lo, hi, frac) in picks.items():
        targets = targets.withColumn(f"_lo_{name}", lo).withColumn(f"_hi_{name}", hi).withColumn(f"_fr_{name}", frac)

    def covers(rank: Column) -> Column:
        return (F.col("_lo") <= rank) & (rank < F.col("_hi"))

    wanted = None
    for name in picks:
        cond = covers(F.col(f"_lo_{name}")) | covers(F.col(f"_hi_{name}"))
        wanted = cond if wanted is None else wanted | cond
    # One row per key; broadcast at run time when measured small.
    hits = intervals.join(targets, keys).where(wanted)
    aggs = []
    for name in picks:
        aggs.append(F.max(F.when(covers(F.col(f"_lo_{name}")), F.col("_v"))).alias(f"_vlo_{name}"))
        aggs.append(F.max(F.when(covers(F.col(f"_hi_{name}")), F.col("_v"))).alias(f"_vhi_{name}"))
        aggs.append(F.first(f"_fr_{name}").alias(f"_f_{name}"))
    got = hits.groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
    return got.select(
        *keys,
        "_n",
        *[
            (F.col(f"_vlo_{n}") + F.col(f"_f_{n}") * (F.col(f"_vhi_{n}") - F.col(f"_vlo_{n}"))).alias(n)
            for n in picks
        ],
    )


def interpolated(p: float) -> tuple[Column, Column, Column]:
    """Linear interpolation at probability ``p``: position ``h = (n - 1) p``."""
    h = (F.col("_n") - F.lit(1)) * F.lit(float(p))
    lo = F.floor(h)
    hi = F.least(lo + F.lit(1), F.col("_n") - F.lit(1))
    return lo, hi, h - lo


def lower_median() -> tuple[Column, Column, Column]:
    """The smallest value with at least half of the values at or below it."""
    r = F.ceil(F.col("_n") / F.lit(2.0)) - F.lit(1)
    return r, r, F.lit(0.0)


def exact_quantiles(long_df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Per key: ``_n`` and linearly interpolated quantiles named as in ``probs``."""
    return order_statistics(long_df, keys, value, {k: interpolated(p) for k, p in probs.items()})
