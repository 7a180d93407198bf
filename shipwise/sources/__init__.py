"""Readers for the order tables (declared schemas) and the raw CSV upload parser."""

from shipwise.sources.tables import (
    DESTINATIONS_SCHEMA,
    FACTORIES_SCHEMA,
    ORDER_LINES_SCHEMA,
    PRODUCTS_SCHEMA,
    UPLOAD_LINES_SCHEMA,
    Dimensions,
    load_dimensions,
    read_table,
    small_dimension,
)

__all__ = [
    "DESTINATIONS_SCHEMA",
    "FACTORIES_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "PRODUCTS_SCHEMA",
    "UPLOAD_LINES_SCHEMA",
    "Dimensions",
    "load_dimensions",
    "read_table",
    "small_dimension",
]
