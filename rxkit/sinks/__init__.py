"""Writers: file folders, catalog tables, JDBC tables and atomic publishing."""

from rxkit.sinks.files import cap_output_files, write_files
from rxkit.sinks.workspace import work_path

__all__ = ["write_files", "work_path"]
