"""Column profiles of a raw table: shape, types and null counts, numeric and text
summaries, and stable previews of the first and last rows.

Each profile is one wide aggregate or one long-format aggregate over the whole table,
never a job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.functions import nan_to_null
from shipwise.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def table_shape(df: DataFrame) -> DataFrame:
    """Row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _is_missing(df: DataFrame, name: str):
    col = F.col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def sql_type_name(dtype: T.DataType) -> str:
    """Lower-case SQL name of a column type; a timestamp without time zone is a timestamp."""
    if isinstance(dtype, T.TimestampNTZType):
        return "timestamp"
    return dtype.simpleString()


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type name, total rows, non-null and null counts (NaN is null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(df.columns):
        aggs.append(F.count(F.when(~_is_missing(df, name), 1)).alias(f"_nn{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(sql_type_name(df.schema[name].dataType)).alias("data_type"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            (F.col("_rows") - F.col(f"_nn{i}")).cast("bigint").alias("nulls"),
        )
        for i, name in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    longed = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value"))
                    for c in columns
                ]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value")
    return longed


def _moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min and max of every column in one wide aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact linearly interpolated quartiles, max per numeric column."""
    columns = columns or numeric_columns(df)
    moments = _moments(df, columns)
    long_df = _numeric_long(df, columns).where(F.col("value").isNotNull())
    quarts = exact_quantiles(long_df, ["column_name"], "value", QUARTILES)
    return moments.join(quarts, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def approx_describe_numeric(df: DataFrame, columns: list[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric` with quartiles from ``percentile_approx``.

    The quantile sketch merges map-side, so this is one pass with a small shuffle; the
    rank error of each quartile is at most ``count / accuracy``.
    """
    columns = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_m{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"_q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_q{i}")[0].alias("p25"),
            F.col(f"_q{i}")[1].alias("p50"),
            F.col(f"_q{i}")[2].alias("p75"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def categorical_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.StringType, T.DateType)) and f.name not in exclude
    ]


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per text or date column: non-null count, distinct count, most frequent value (ties
    to the smallest in code-point order) and its frequency. Dates render as yyyy-MM-dd.

    Values are counted per (column, value) with map-side partial aggregation; the
    per-column reduction also merges partially, so a column with many distinct values
    never lands whole on one task.
    """
    columns = columns or categorical_columns(df)
    spark = df.sparkSession
    longed = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
            )
        ).alias("_kv")
    ).select("_kv.column_name", "_kv.value").where(F.col("value").isNotNull())
    counts = longed.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_freq"))
    summary = counts.groupBy("column_name").agg(
        F.sum("_freq").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(F.struct(F.col("value"), F.col("_freq")), F.struct(-F.col("_freq"), F.col("value"))).alias("_top"),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        F.broadcast(names)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            F.col("_top.value").alias("top"),
            F.col("_top._freq").cast("bigint").alias("freq"),
        )
    )


def preview_head(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with a 1-based ``position``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge of n rows per
    partition, never a full sort.
    """
    first = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return first.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def preview_tail(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``order_by`` order, returned ascending with ``position`` 1..n."""
    last = df.orderBy(*[F.col(c).desc() for c in order_by]).limit(n)
    w = Window.orderBy(*order_by)
    return last.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


def transposed(preview: DataFrame) -> DataFrame:
    """A preview with one row per column, in the table's order: ``column_name`` and the values
    of each previewed row as text, in columns named by their ``position``."""
    columns = [c for c in preview.columns if c != "position"]
    cells = F.posexplode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    positions = [row.position for row in preview.select("position").orderBy("position").collect()]  # the few previewed rows
    by_column = preview.select("position", cells.alias("place", "cell")).groupBy("place", "cell.column_name")
    wide = by_column.pivot("position", positions).agg(F.first("cell.value"))
    return wide.orderBy("place").drop("place")
