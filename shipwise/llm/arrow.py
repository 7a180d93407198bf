"""Small helpers for functions that ``mapInArrow`` runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    data = np.ascontiguousarray(values)
    width = data.itemsize * int(np.prod(data.shape[1:]))
    offsets = (np.asarray(bounds, np.int64) * width).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())]
    )


def batch_of(columns: Sequence, names: Sequence[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=list(names)
    )


def said_of_text(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> Column:
    """What a function for ``mapInArrow`` says of each row's ``text``, as a column.

    The function gets ``doc_id`` (null here) and ``text`` and returns ``doc_id`` and the fields
    of ``schema`` for every row, in order. Other columns of the rows never leave Spark.
    """

    @F.arrow_udf(f"struct<{schema}>")
    def of_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["doc_id", "text"]
        for found in function(pa.RecordBatch.from_arrays([pa.nulls(len(t), pa.int64()), t], names=names) for t in texts):
            yield pa.StructArray.from_arrays(found.columns[1:], names=found.schema.names[1:])

    return of_text("text")
