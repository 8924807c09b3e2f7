"""Readers and writers: Parquet source tables, CSV sheets, text logs, JDBC."""

from starloom.sources.files import read_leads_csv, read_log_lines, read_lookup_csv, write_log_lines
from starloom.sources.tables import read_source_table, read_sources

__all__ = [
    "read_leads_csv",
    "read_log_lines",
    "read_lookup_csv",
    "read_source_table",
    "read_sources",
    "write_log_lines",
]
