"""Readers and writers: Parquet, JSON lines, headerless CSV and JDBC."""

from reviewmart.sources.files import read_source, read_sources, scan_csv, scan_json, write_csv, write_json
from reviewmart.sources.jdbc import append_jdbc, overwrite_jdbc, scan_jdbc

__all__ = [
    "append_jdbc",
    "overwrite_jdbc",
    "read_source",
    "read_sources",
    "scan_csv",
    "scan_jdbc",
    "scan_json",
    "write_csv",
    "write_json",
]
