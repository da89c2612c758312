"""Reading the operational tables with their declared schemas and writing warehouse tables."""

from starwright.sources.reader import SchemaMismatch, Sources, read_declared
from starwright.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from starwright.sources.writer import read_table, write_table

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "SchemaMismatch",
    "Sources",
    "read_declared",
    "read_table",
    "write_table",
]
