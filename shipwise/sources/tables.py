"""Table readers with declared schemas.

Reading with a declared schema skips inference, fails fast on a changed file and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER_LINES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("ship_date", T.DateType()),
        T.StructField("ship_mode", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("units", T.LongType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("gross_profit", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

UPLOAD_LINES_SCHEMA = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("factory", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("unit_cost", T.DoubleType()),
    ]
)

FACTORIES_SCHEMA = T.StructType(
    [
        T.StructField("factory", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country", T.StringType()),
        T.StructField("opened", T.DateType()),
    ]
)

DESTINATIONS_SCHEMA = T.StructType(
    [
        T.StructField("destination", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "factories": FACTORIES_SCHEMA,
    "destinations": DESTINATIONS_SCHEMA,
}

ORDER_LINE_COLUMNS = [f.name for f in ORDER_LINES_SCHEMA.fields]

# Largest dimension that is broadcast to every task; larger ones are joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """A path for ``readStream`` that matches exactly table ``name`` of ``tables_dir``.

    A file stream source needs a folder or a glob. The one-character class in the glob
    matches the table whether it is one file or a folder of files, and nothing else of
    ``tables_dir``.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast-hint ``df`` when a count proves it small; otherwise leave the join to a shuffle.

    The count runs on the dimension only, never on the fact table.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


DIMENSION_TABLES = ["products", "factories", "destinations"]


@dataclass(frozen=True)
class Dimensions:
    """The three lookup tables, each size-checked and broadcast when small.

    ``assignment_ok`` records whether every assigned factory is in the factory table,
    when that is already known (None: not checked yet); ``small`` whether all three were
    counted small enough to broadcast.
    """

    products: DataFrame
    factories: DataFrame
    destinations: DataFrame
    assignment_ok: bool | None = None
    small: bool = False

    @staticmethod
    def of(products: DataFrame, factories: DataFrame, destinations: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> "Dimensions":
        rows = [products.count(), factories.count(), destinations.count()]
        hinted = [F.broadcast(df) if n <= max_rows else df for df, n in zip((products, factories, destinations), rows)]
        return Dimensions(*hinted, small=max(rows) <= max_rows)


def table_identity(spark: SparkSession, tables_dir: str, names: list[str]) -> tuple:
    """The application, and path, size and modification time of every file of each named
    table: equal identities mean the tables have not changed in this application."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts: list = [spark.sparkContext.applicationId, tables_dir]
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        found = []
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        parts.append((name, tuple(sorted(found))))
    return tuple(parts)


# Row counts and assignment check per dimension-table identity, so repeated jobs of a
# session do not recount unchanged lookups.
_DIMENSION_FACTS: dict[tuple, tuple[dict[str, int], bool]] = {}


def load_dimensions(spark: SparkSession, tables_dir: str, max_rows: int = MAX_BROADCAST_ROWS) -> Dimensions:
    tables = {name: read_table(spark, tables_dir, name) for name in DIMENSION_TABLES}
    key = table_identity(spark, tables_dir, DIMENSION_TABLES)
    if key not in _DIMENSION_FACTS:
        rows = {name: df.count() for name, df in tables.items()}
        unknown = (
            tables["products"].where(F.col("factory").isNotNull())
            .join(tables["factories"].select("factory"), "factory", "left_anti")
            .limit(1)
            .count()
        )
        _DIMENSION_FACTS[key] = (rows, unknown == 0)
    rows, ok = _DIMENSION_FACTS[key]
    hinted = {name: F.broadcast(df) if rows[name] <= max_rows else df for name, df in tables.items()}
    small = max(rows.values()) <= max_rows
    return Dimensions(hinted["products"], hinted["factories"], hinted["destinations"], ok, small)
