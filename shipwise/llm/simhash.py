"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: it is set if it is set in over
half of the hashes of the text's word shingles. Texts that share most shingles differ in
few bits. Fingerprints within ``max_distance`` bits are linked, and documents whose
fingerprints are connected through links form one group.

Links are found without comparing all pairs. The 64 bits are cut into blocks; two close
fingerprints differ in at most ``max_distance`` of them, so they agree on all bits of some
set of the other blocks, and only fingerprints that agree there meet. Where a great many
agree, as for one text with thousands of variants, they meet at their neighbours instead:
two fingerprints within two bits have a common neighbour at one bit or less from each. So
the work grows with the number of fingerprints, not with its square, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of
from shipwise.session import save

BLOCKS = 4
CROWD = 64
"""Fingerprints that may agree on a set of blocks before they meet at neighbours instead."""


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = iter([b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text or b"", shingle_words) for text in batch.column(1).to_pylist()]
            yield batch_of([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def _block_keys(column: Column, blocks: int, kept: int) -> Column:
    """For every choice of ``kept`` blocks: which choice, and the bits in those blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = []
    for n, chosen in enumerate(combinations(range(blocks), kept)):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(n).alias("choice"), column.bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def links(prints: DataFrame, max_distance: int = 2, blocks: int = BLOCKS, crowd: int = CROWD) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that connect all those within
    ``max_distance`` bits. ``prints`` has distinct values in ``fingerprint``.

    In a crowd, pairs are fingerprints and the smallest one beside the same neighbour.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2: crowds meet at neighbours one bit away")
    keyed = prints.select("fingerprint", F.explode(_block_keys(F.col("fingerprint"), blocks, blocks - max_distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = save(keyed.join(sizes, "key"), "fingerprint_blocks")
    few = shared.where(F.col("size") <= crowd)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & close)
        .select("a", "b")
    )
    if max_distance == 0:
        return pairs
    flips = [F.lit((1 << i) - (1 << 64) if i == 63 else 1 << i) for i in range(64)]
    crowded = shared.where(F.col("size") > crowd).select("fingerprint").distinct()
    if max_distance == 1:
        # One bit apart: each is a neighbour of the other.
        near = crowded.select("fingerprint", F.explode(F.array(*flips)).alias("flip"))
        met = near.select(F.col("fingerprint").alias("a"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("b"))
        return pairs.union(met.join(crowded.select(F.col("fingerprint").alias("b")), "b", "left_semi").select("a", "b"))
    around = crowded.select("fingerprint", F.explode(F.array(F.lit(0), *flips)).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("neighbour")
    )
    first = around.groupBy("neighbour").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("size"))
    met = around.join(first.where("size > 1"), "neighbour").where("fingerprint > a").select("a", F.col("fingerprint").alias("b"))
    return pairs.union(met)


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges``.

    Each round hangs the larger neighbours of every node, and then the smaller ones, on
    the smallest node around, until no edge changes. Rounds grow with the logarithm of the
    longest chain. Each is written to the shared work folder, which cuts the lineage.
    """
    edges = save(edges.select("a", "b").where("a <> b").distinct(), "component_edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("other_least"))
        least = least.select("node", F.least("node", "other_least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("least").alias("a"), F.col("other").alias("b"))
        large = large.where("a <> b").distinct()
        # Now b > a everywhere: hang b's smaller neighbours on the smallest of them.
        least = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(least, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        edges = save(small.where("a <> b").distinct(), "component_edges")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    tops = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(tops)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` reachable through links, the document's own
    included. Null and empty texts have fingerprint zero and are linked like any other. A
    row without ``doc_id`` keeps its place in the result and is never a ``component_id``
    while its group has another row.
    """
    prints = save(fingerprints(docs, shingle_words), "fingerprints")
    firsts = save(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    groups = components(links(firsts.select("fingerprint"), max_distance))
    members = firsts.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
