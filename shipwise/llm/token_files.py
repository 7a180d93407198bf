"""Token counts of the documents in flat token files.

A flat token file is nothing but token ids of a fixed width, with an end-of-document id
after each document and no index. Files are read in blocks by any number of tasks; each
block is searched for separators at once. A document that crosses blocks is put together
by a running maximum over the blocks: it starts after the last separator before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipwise.llm.arrow import batch_of, rows

BLOCK_TOKENS = 2_000_000


def open_store(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return FileSystem.from_uri(path)


def count_tokens(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``document`` (its place in the file, from 0),
    ``first_token`` and ``n_tokens`` without the separator.

    ``files`` has ``path`` and ``n_tokens``, the length in ids of ``width`` bytes (little
    endian). Two separators in a row enclose an empty document. Ids after the last
    separator are a last document; an empty file has none. Null paths are left out, and a
    path that occurs twice is read twice but counts once.
    """
    number = np.dtype(f"<u{width}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, total, start in rows(batch):
                store, place = open_store(path)
                with store.open_input_file(place) as file:
                    file.seek(start * width)
                    ids = np.frombuffer(file.read(min(block_tokens, total - start) * width), number)
                ends = np.flatnonzero(ids == separator) + start
                if start + len(ids) == total and ids[-1] != separator:
                    ends = np.append(ends, total)  # the file ends without a separator
                yield batch_of([pa.array([path]), pa.array([start]), pa.array([ends.tolist()], pa.list_(pa.int64()))], ["path", "start", "ends"])

    known = files.where("path is not null and n_tokens > 0").select("path", F.col("n_tokens").cast("long")).distinct()
    blocks = known.select("path", "n_tokens", F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(block_tokens))).alias("start"))
    spread = blocks.repartition("path", "start")
    found = spread.mapInArrow(search, "path string, start long, ends array<long>")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select(
        "path",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("last"),
    )
    return stitched.select("path", "documents", "last", "ends", F.posexplode("ends").alias("i", "end")).select(
        "path",
        (F.col("documents") + F.col("i")).alias("document"),
        (F.when(F.col("i") == 0, F.col("last")).otherwise(F.expr("ends[i - 1]")) + 1).alias("first_token"),
        (F.col("end") - F.when(F.col("i") == 0, F.col("last")).otherwise(F.expr("ends[i - 1]")) - 1).alias("n_tokens"),
    )
