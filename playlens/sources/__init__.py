"""Readers and writers: declared schemas, Parquet and CSV scans, curated table output."""

from playlens.sources.schemas import SCHEMAS
from playlens.sources.tables import (
    load_pbp_seasons,
    read_csv,
    read_csv_shards,
    read_table,
    read_tables,
    write_tables,
)

__all__ = [
    "SCHEMAS",
    "load_pbp_seasons",
    "read_csv",
    "read_csv_shards",
    "read_table",
    "read_tables",
    "write_tables",
]
