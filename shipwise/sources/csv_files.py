"""Order lines from CSV files with a header, as exported by the order system.

Every file's own header names its columns, in any order. Files are read by Spark's CSV
reader once for each order of columns that occurs. Values are read as text and typed with
the same rules as uploads, so a bad value becomes NULL instead of failing the read.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.sources import uploads as up
from shipwise.sources.tables import ORDER_LINES_SCHEMA

HEADER_READERS = 16
"""Headers read at the same time: one short read per file."""


class MissingColumnsError(ValueError):
    """A file lacks required columns."""


def csv_files(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """The files at the first of ``paths`` that has any. A path is a file, folder or glob."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    for path in paths:
        try:
            files = spark.read.text(path).inputFiles()
        except AnalysisException:  # nothing there
            continue
        if files:
            return sorted(files)
    raise FileNotFoundError(f"no CSV file at {', '.join(paths)}")


def read_header(spark: SparkSession, file: str) -> tuple[tuple[str, ...], str]:
    """The column names on a file's first line, without a byte-order mark, and how it ends."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        text = jvm.org.apache.hadoop.io.Text()
        jvm.org.apache.hadoop.util.LineReader(stream, bytearray(b"\n")).readLine(text)
    finally:
        stream.close()
    line = text.toString().removeprefix("\ufeff")
    names = tuple(next(csv.reader([line.removesuffix("\r")]), ()))
    return names, "\r\n" if line.endswith("\r") else "\n"


def _typed(field: T.StructField, header: str, text: Column) -> Column:
    text = F.when(text != F.lit(""), text)
    if header in up.INTEGER_FIELDS:
        text = F.when(text.rlike(up.INTEGER_PATTERN), text.try_cast("bigint"))
    elif header in up.DECIMAL_FIELDS:
        text = F.when(text.rlike(up.DECIMAL_PATTERN), text.try_cast("double"))
    elif header in up.DATE_FIELDS:
        text = up.parse_date(text)
    return text.cast(field.dataType)


def read_order_csv(
    spark: SparkSession, paths: str | Sequence[str], required: Sequence[str] = tuple(up.EXPECTED_HEADER), line_breaks: bool = True
) -> DataFrame:
    """Order lines from the CSV files at the first of ``paths`` that has any.

    Fields may hold commas, quotes and line breaks within double quotes; empty ones are NULL
    and others stay as written. Columns that are not expected are ignored, and ``loaded_at``,
    which exports lack, is NULL. Fails without any file, and where a file lacks a ``required``
    column; other missing columns are NULL.

    A file whose fields may hold line breaks can't be split, so one task reads it. Where an
    export is known to have none, ``line_breaks=False`` lets many tasks share a large file.
    """
    files = csv_files(spark, paths)
    with ThreadPoolExecutor(HEADER_READERS) as pool:
        headers = list(pool.map(lambda file: read_header(spark, file), files))
    by_header = defaultdict(list)
    for file, (names, ending) in zip(files, headers):
        missing = [name for name in required if name not in names]
        if missing:
            raise MissingColumnsError(f"{file} lacks the columns {', '.join(missing)}")
        by_header[names, ending].append(file)

    parts = []
    for (header, ending), same in by_header.items():
        places = {name: f"_{i}" for i, name in reversed(list(enumerate(header)))}  # the first of equal names counts
        schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(header))])
        # Naming the line ending keeps line breaks within fields as they are.
        raw = spark.read.schema(schema).csv(same, header=True, escape='"', multiLine=line_breaks, lineSep=ending)
        columns = []
        for field in ORDER_LINES_SCHEMA.fields:
            name = next((n for n in up.EXPECTED_HEADER if up.column_name(n) == field.name), None)
            value = _typed(field, name, F.col(places[name])) if name in places else F.lit(None).cast(field.dataType)
            columns.append(value.alias(field.name))
        parts.append(raw.select(*columns))
    return reduce(DataFrame.unionByName, parts)
