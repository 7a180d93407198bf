"""Incremental upkeep of tables that are sums over the current version of every line.

Each micro-batch is reduced to the newest version of every line it carries, enriched,
and compared with the line's previous current version, looked up among the versions
stored by earlier batches. These lie in buckets by ``row_id``, of which a batch reads only
those it touches. A strictly newer version emits the old contribution with sign -1 and the new one
with sign +1; anything else emits nothing. Summing the signed rows of all batches gives
the sums over current versions.

Signed rows are aggregated before they are stored, tagged with the batch id. The lookup
only sees batches with smaller ids, so a batch replayed after a failure computes the same
rows again; reads keep one copy per (batch, group), and the contribution log collapses
repeated versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.functions import SHIP_MODES, ship_mode_base_days, ship_mode_km_per_day
from shipwise.operators.scenarios import statistic_aggregates
from shipwise.streaming.tables import VersionLog

CONTRIBUTION_FIELDS = [
    T.StructField("matched", T.BooleanType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("factory", T.StringType()),
    T.StructField("dest_lat", T.DoubleType()),
    T.StructField("dest_lon", T.DoubleType()),
    T.StructField("ship_mode", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("gross_profit", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("region", T.StringType()),
    T.StructField("lead_time_days", T.DoubleType()),
]
STATE_BUCKETS = 32
CONTRIBUTION_COLUMNS = [f.name for f in CONTRIBUTION_FIELDS]
CONTRIBUTION_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType())] + CONTRIBUTION_FIELDS
)
DELTA_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType()), T.StructField("sign", T.IntegerType())] + CONTRIBUTION_FIELDS
)


class ContributionLog(VersionLog):
    """Current contribution of every line, as appended versions resolved on read."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = STATE_BUCKETS):
        super().__init__(spark, path, CONTRIBUTION_SCHEMA, buckets=buckets)

    def deltas(self, newest: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """(winning new versions, signed deltas) for the newest version per key of a batch."""
        prev = self.previous(newest.select("row_id"), batch_id)
        p = prev.select("row_id", *[F.col(c).alias(f"_p_{c}") for c in ["loaded_at", *CONTRIBUTION_COLUMNS]])
        joined = newest.join(p, "row_id", "left")
        wins = joined.where(F.col("_p_loaded_at").isNull() | (F.col("loaded_at") > F.col("_p_loaded_at")))
        plus = wins.select("row_id", F.lit(1).alias("sign"), *CONTRIBUTION_COLUMNS)
        minus = wins.where(F.col("_p_loaded_at").isNotNull()).select(
            "row_id", F.lit(-1).alias("sign"), *[F.col(f"_p_{c}").alias(c) for c in CONTRIBUTION_COLUMNS]
        )
        return wins.select(*CONTRIBUTION_SCHEMA.fieldNames()), plus.unionByName(minus)


def scenario_statistic_deltas(deltas: DataFrame, modes: dict | None = None) -> DataFrame:
    """Signed scenario statistics of one batch of deltas (matched versions only)."""
    modes = modes or SHIP_MODES
    kept = deltas.where(F.col("matched"))
    priced = F.col("gross_profit").isNotNull() & F.col("units").isNotNull()
    return kept.groupBy(
        "product_name",
        "dest_lat",
        "dest_lon",
        ship_mode_base_days(F.col("ship_mode"), modes).alias("base_days"),
        ship_mode_km_per_day(F.col("ship_mode"), modes).alias("km_per_day"),
    ).agg(*statistic_aggregates(priced, F.col("sign")))


def factory_count_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.where(F.col("matched")).groupBy("factory").agg(F.sum("sign").cast("bigint").alias("orders"))


def lead_time_deltas(deltas: DataFrame) -> DataFrame:
    """Lines gained and lost per region and lead time."""
    timed = F.col("matched") & F.col("region").isNotNull() & F.col("lead_time_days").isNotNull()
    return deltas.where(timed).groupBy("region", "lead_time_days").agg(F.sum("sign").cast("bigint").alias("lines"))
