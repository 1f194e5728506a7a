"""Managed catalog tables and JDBC tables."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def save_partitioned_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str],
    mode: str = "append",
    fmt: str = "parquet",
    database_location: str | None = None,
) -> str:
    """Write ``df`` to the managed table ``db.table``, partitioned by ``partition_by``.

    The database is created when absent (at ``database_location`` when
    given); the session's current database is left alone.  Partition columns
    end up last in the table, and each append adds the rows again.
    """
    spark = df.sparkSession
    if "." in table:
        db = table.rsplit(".", 1)[0]
        location = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}{location}")
    df.write.mode(mode).format(fmt).partitionBy(*partition_by).saveAsTable(table)
    log.info("saved table %s (%s)", table, mode)
    return table


_SECRET_KEYS = ("password", "user", "secret", "token")


def _redact(text: str, secrets: Sequence[str]) -> str:
    for s in secrets:
        if s:
            text = text.replace(s, "***")
    text = re.sub(r"(?i)(password|user)=([^;&\s]+)", r"\1=***", text)
    return text


class JdbcWriteError(RuntimeError):
    pass


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: Mapping[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to a database table over JDBC.

    The caller supplies the connection URL and properties (user, password,
    driver).  Credentials are never logged, and a failure is re-raised with
    them removed from the message.  ``num_partitions`` caps the number of
    concurrent connections.
    """
    props = dict(properties or {})
    out = df if num_partitions is None else df.coalesce(num_partitions)
    secrets = [v for k, v in props.items() if any(s in k.lower() for s in _SECRET_KEYS)]
    try:
        out.write.jdbc(url, table, mode=mode, properties=props)
    except Exception as err:
        raise JdbcWriteError(_redact(f"JDBC write to {table} failed: {err}", secrets)) from None
    log.info("wrote JDBC table %s (%s)", table, mode)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
