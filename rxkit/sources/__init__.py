"""Readers: the named Parquet tables, CSV claim files and mixed folders."""

from rxkit.sources.files import (
    CLAIM_SCHEMA,
    CSV_GLOB,
    FolderFormatError,
    detect_format,
    load_folder,
    scan_csv,
    scan_parquet,
)
from rxkit.sources.tables import load_table, table_path

__all__ = [
    "CLAIM_SCHEMA",
    "CSV_GLOB",
    "FolderFormatError",
    "detect_format",
    "load_folder",
    "scan_csv",
    "scan_parquet",
    "load_table",
    "table_path",
]
