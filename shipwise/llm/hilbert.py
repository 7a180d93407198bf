"""Approximate nearest neighbours along several space-filling curves.

Vectors are projected on a few random directions, shifted, and numbered along a Hilbert
curve, which keeps most near points near. Every curve uses other directions and another
shift, so that neighbours parted by one curve meet on others. A curve is cut into
``CELLS`` ranges with equally many vectors; a query is compared with the vectors of its own
and the two neighbouring ranges of each curve, and the best of all curves are ranked by
exact distance.

With 12 curves of 20 ranges, 0.97 of the true ten nearest were found among 51,000 evenly
spread vectors of 64 dimensions, where no direction tells more than another; data with
structure needs fewer curves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of
from shipwise.session import save

CURVES = 12
CELLS = 20
AXES = 9
BITS = 5
PART_ROWS = 20_000
"""Vectors, and queries, that meet in one task at a time."""


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve through a grid of 2**bits cells a side.

    Walks down the grid's levels. At each, the octant's Gray-code rank gives the next
    digits, and the axes are turned and mirrored for the curve within that octant.
    """
    count, axes = cells.shape
    cells = cells.astype(np.int64)
    full = (1 << axes) - 1
    entry, turn = np.zeros(count, np.int64), np.zeros(count, np.int64)
    index = np.zeros(count, np.int64)
    rotate = lambda x, by: ((x >> by) | (x << (axes - by))) & full
    for level in range(bits - 1, -1, -1):
        octant = np.zeros(count, np.int64)
        for axis in range(axes):
            octant |= (cells[:, axis] >> level & 1) << axis
        gray = rotate(octant ^ entry, (turn + 1) % axes)
        rank = gray.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> shift
        index = index << axes | rank
        # Where the curve enters the octant, and along which axis it leaves.
        start = np.where(rank == 0, 0, 2 * ((rank - 1) // 2))
        start ^= start >> 1
        odd = np.where(rank & 1 == 1, rank, rank - 1)
        ones = np.zeros(count, np.int64)
        left = odd.copy()
        for _ in range(axes):
            carry = left & 1 == 1
            ones += carry
            left = np.where(carry, left >> 1, 0)
        along = np.where(rank == 0, 0, ones % axes)
        back = (axes - (turn + 1) % axes) % axes
        entry ^= rotate(start, back)
        turn = (turn + along + 1) % axes
    return index


def _curve_keys(vectors: np.ndarray, middle: np.ndarray, spread: float, curves: int) -> np.ndarray:
    keys = np.empty((len(vectors), curves), np.int64)
    axes = min(AXES, vectors.shape[1])
    for curve in range(curves):
        rng = np.random.default_rng(curve)
        directions = np.linalg.qr(rng.normal(size=(vectors.shape[1], axes)))[0]
        # Three deviations to either side fill half the grid; the shift moves that half.
        place = ((vectors - middle) @ directions / (6 * spread) + 0.5) * 0.5 + rng.random(axes) * 0.5
        keys[:, curve] = hilbert_index(np.clip(place * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64), BITS)
    return keys


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and all its components are finite."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, curves: int = CURVES, cells: int = CELLS) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the Euclidean distance in double precision.

    ``vectors`` has ``vec_id`` (distinct) and ``embedding``; rows for which ``is_query``
    holds are queries. A query is no neighbour of itself. Ties go to the smaller ``vec_id``.
    Vectors that ``usable`` rejects take no part, nor do rows without an id; vectors of
    different lengths are never neighbours.

    Of equal vectors, only the ``k + 1`` with the smallest ids can be among the nearest, so
    the others are not candidates, and equal queries are searched for once.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    index = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "embedding")
    asked = rows.where("is_query").groupBy("embedding").agg(F.min("vec_id").alias("query"))
    moments = rows.select(F.size("embedding").alias("size"), F.posexplode("embedding").alias("axis", "x"))
    fitted: dict[int, tuple[np.ndarray, float]] = {}
    for size, own in moments.groupBy("size", "axis").agg(F.avg("x").alias("m"), F.var_pop("x").alias("v")).toPandas().groupby("size"):
        own = own.sort_values("axis")
        fitted[int(size)] = (own["m"].to_numpy(), float(np.sqrt(own["v"].mean())) or 1.0)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = batch.column(1).to_pylist()
            keys: list = [None] * len(embeddings)
            sizes = np.array([len(x) for x in embeddings])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for i, own in zip(at, _curve_keys(np.array([embeddings[i] for i in at]), *fitted[int(size)], curves).tolist()):
                    keys[i] = own
            yield batch_of([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "embedding", "keys"])

    numbered = "vec_id long, embedding array<double>, keys array<long>"
    index = save(index.mapInArrow(number, numbered), "curve_index")
    asked = save(asked.select("query", "embedding").mapInArrow(number, numbered), "curve_queries")
    columns = [f"k{c}" for c in range(curves)]
    cuts = index.select(*(F.col("keys")[c].cast("double").alias(n) for c, n in enumerate(columns))).approxQuantile(
        columns, [i / cells for i in range(1, cells)], 0.1 / cells
    )
    parts = 1 + index.count() // (cells * PART_ROWS)
    groups = 1 + asked.count() // PART_ROWS

    def cell(curve: int) -> Column:
        """The range of a curve that a key lies in."""
        return sum((F.when(F.col("keys")[curve] > c, 1).otherwise(0) for c in cuts[curve]), F.lit(0))

    def in_cells(df: DataFrame) -> DataFrame:
        where = F.array(*(F.struct(F.lit(c).alias("curve"), cell(c).alias("cell")) for c in range(curves)))
        return df.select("vec_id", "embedding", F.explode(where).alias("at")).select("vec_id", "embedding", "at.curve", "at.cell")

    # Each part of a range meets each group of queries once.
    candidates = in_cells(index).select(
        "curve", "cell", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("queries"), F.lit(False).alias("is_query"), "vec_id", "embedding",
    )
    around = F.sequence(F.greatest(F.col("cell") - 1, F.lit(0)), F.least(F.col("cell") + 1, F.lit(cells - 1)))
    queries = in_cells(asked).select("curve", F.explode(around).alias("cell"), "vec_id", "embedding").select(
        "curve", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("queries"), F.lit(True).alias("is_query"), "vec_id", "embedding",
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in rows.groupby(rows["embedding"].map(len)):
            ask, have = own[own["is_query"]], own[~own["is_query"]]
            if len(ask) and len(have):
                x, ids = np.stack(have["embedding"].to_numpy()), have["vec_id"].to_numpy()
                squares = (x**2).sum(axis=1)
                for query, vector in zip(ask["vec_id"].to_numpy(), ask["embedding"]):
                    rough = squares - 2 * (x @ vector)
                    # All that rounding could bring among the nearest are measured exactly.
                    last = np.partition(rough, k)[k] if len(rough) > k + 1 else np.inf
                    near = np.flatnonzero(rough <= last + 1e-9 * (1 + squares.max() + vector @ vector))
                    exact = np.sqrt(((x[near] - vector) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[: k + 1]
                    found.append(pd.DataFrame({"query": query, "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "vec_id": [], "score": []})

    keys = ["curve", "cell", "part", "queries"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    met = candidates.unionByName(queries).repartitionByRange(tasks, *keys).groupBy(*keys)
    found = met.applyInPandas(compare, "query long, vec_id long, score double").distinct()
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k + 1)
    names = rows.where("is_query").join(asked.select(F.col("vec_id").alias("query"), "embedding"), "embedding")
    own = names.select(F.col("vec_id").alias("query_id"), "query").join(found, "query").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
