"""Declared schemas and batch and streaming readers for the six source tables."""

from ordermart.sources.arrivals import read_stream
from ordermart.sources.schemas import SCHEMAS, SchemaError
from ordermart.sources.tables import (
    Source,
    read_table,
    read_tables,
    register_tables,
    source_state,
)

__all__ = [
    "SCHEMAS",
    "SchemaError",
    "Source",
    "read_stream",
    "read_table",
    "read_tables",
    "register_tables",
    "source_state",
]
