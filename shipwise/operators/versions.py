"""Order lines loaded more than once: the current version of each line, the repeat report
and the upsert of newly parsed rows.

Every operator here shuffles once by ``row_id``. Row ids are close to unique, so that key
never concentrates load on one task, however skewed products or customers are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key: str | Sequence[str] = "row_id",
    order_by: Sequence[Column] | None = None,
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per ``key``: the first in ``order_by`` order.

    ``tie_break`` names columns hashed into a last sort key, which makes the choice
    among rows that tie on ``order_by`` repeatable. Leave it out when any tied row will
    do: then Catalyst can prune every column the caller does not read.
    """
    ordering = list(order_by) if order_by is not None else [F.col("loaded_at").desc()]
    if tie_break:
        ordering.append(F.xxhash64(*[F.col(c) for c in tie_break]).desc())
    w = Window.partitionBy(key).orderBy(*ordering)
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def current_order_lines(lines: DataFrame, deterministic: bool = False) -> DataFrame:
    """One row per ``row_id``: the version with the greatest ``loaded_at``.

    Exact repeats collapse to one row. With ``deterministic`` the choice among differing
    rows that share the greatest ``loaded_at`` is fixed by a hash of all their columns.
    """
    tie = list(lines.columns) if deterministic else None
    return latest_per_key(lines, "row_id", (F.col("loaded_at").desc(),), tie).select(
        *lines.columns
    )


def merge_latest(
    table: DataFrame, updates: DataFrame, ts_col: str = "loaded_at", key: str = "row_id"
) -> DataFrame:
    """Upsert ``updates`` into ``table``: per key, the row with the greatest ``ts_col``.

    On equal timestamps the update wins. Applying the same updates twice gives the same
    result, because a re-applied row ties with itself.
    """
    cols = table.columns
    both = table.select(*cols, F.lit(0).alias("_from_update")).unionByName(
        updates.select(*cols, F.lit(1).alias("_from_update"))
    )
    return latest_per_key(
        both,
        key,
        (F.col(ts_col).desc(), F.col("_from_update").desc()),
        tie_break=cols,
    ).select(*cols)


def duplicate_line_report(lines: DataFrame, key: str = "row_id", ts_col: str = "loaded_at") -> DataFrame:
    """One row per key loaded more than once: copies, distinct versions, first and last
    load, and the sorted names of the columns (other than ``ts_col``) that changed.

    A column changed when its values differ among the copies, NULL counting as a value.
    That test uses ``min``/``max``/``count`` only, so memory stays bounded however many
    times one line was loaded.
    """
    value_cols = [c for c in lines.columns if c not in (key, ts_col)]
    all_cols = [c for c in lines.columns if c != key]
    w = Window.partitionBy(key)
    repeated = lines.withColumn("_copies", F.count(F.lit(1)).over(w)).where(
        F.col("_copies") > 1
    )

    # Distinct rows per key: group on every column; the data is already partitioned by key.
    versions = repeated.groupBy(key, *all_cols).agg(F.count(F.lit(1)).alias("_n")).groupBy(
        key
    ).agg(F.count(F.lit(1)).alias("versions"))

    changed_flags = []
    for c in value_cols:
        col = F.col(c)
        differs = (~F.min(col).eqNullSafe(F.max(col))) | (
            (F.count(col) > 0) & (F.count(col) < F.count(F.lit(1)))
        )
        changed_flags.append(F.when(differs, F.lit(c)))
    stats = repeated.groupBy(key).agg(
        F.first("_copies").alias("copies"),
        F.min(ts_col).alias("first_loaded"),
        F.max(ts_col).alias("last_loaded"),
        F.array_sort(F.filter(F.array(*changed_flags), lambda x: x.isNotNull())).alias(
            "changed_columns"
        ),
    )
    return stats.join(versions, key).select(
        key,
        F.col("copies").cast("bigint").alias("copies"),
        F.col("versions").cast("bigint").alias("versions"),
        "first_loaded",
        "last_loaded",
        "changed_columns",
    )
