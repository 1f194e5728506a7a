"""File exports: CSV, ORC and Parquet folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

_DEFAULT_CODEC = {"csv": "gzip", "orc": "snappy", "parquet": "snappy", "json": "gzip"}


def cap_output_files(df: DataFrame, max_files: int | None) -> DataFrame:
    """Limit an export to at most ``max_files`` part files.

    ``repartition`` rather than ``coalesce``: a coalesce would also narrow the
    stage that computes the rows, while a repartition keeps that stage fully
    parallel and only funnels the finished rows into ``max_files`` writers.
    """
    if max_files is None:
        return df
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    return df.repartition(max_files)


def write_files(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    mode: str = "errorifexists",
    compression: str | None = None,
    max_files: int | None = None,
    header: bool = True,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as a folder of ``fmt`` files and return the path.

    The default save mode fails when the folder already exists; ``append``
    adds files.  CSV is written with a header and gzip compression by
    default, ORC and Parquet with snappy.
    """
    codec = compression or _DEFAULT_CODEC.get(fmt)
    writer = cap_output_files(df, max_files).write.mode(mode).format(fmt)
    if codec:
        writer = writer.option("compression", codec)
    if fmt == "csv":
        # Keep leading and trailing spaces of text values as they are.
        writer = writer.option("header", header).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        writer = writer.option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    log.info("wrote %s files to %s", fmt, path)
    return path
