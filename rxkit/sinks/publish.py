"""Atomic publishing of partitioned report tables.

A report is written as an immutable *version*: a Parquet folder partitioned
by one column, registered as an external catalog table with a declared
schema.  Readers use a catalog *view* named like the report; publishing a new
version (or a partial refresh) is a single ``CREATE OR REPLACE VIEW``, so a
reader sees either the old report or the new one, never a half-written one.

* ``publish_partitioned`` replaces the whole report.  Leftovers of a run that
  stopped part-way are versions no view points at, so a rerun replaces them
  instead of appending to them.
* ``refresh_partitions`` writes only the partitions whose rows changed into a
  new version; the view keeps reading every other partition from the version
  that already holds it, whose files stay untouched.

The view records which partitions each version serves in its table
properties, written in the same statement that switches it.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWNERS = "rxkit.branches"


def _ident(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl(df: DataFrame, partition_col: str) -> str:
    fields = [f for f in df.schema.fields if f.name != partition_col] + [df.schema[partition_col]]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)


def write_version(df: DataFrame, name: str, root: str, partition_col: str) -> str:
    """Store ``df`` as a table of its own below ``root``; no reader sees it before the view switches."""
    spark = df.sparkSession
    tag = f"v{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{tag}"
    df.write.mode("errorifexists").format("parquet").partitionBy(partition_col).save(path)
    table = f"{name}__{tag}"
    spark.sql(
        f"CREATE TABLE {_ident(table)} ({_ddl(df, partition_col)}) USING parquet "
        f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {_ident(table)} RECOVER PARTITIONS")
    return table


def _branches(spark: SparkSession, name: str) -> list[dict]:
    if not spark.catalog.tableExists(name):
        return []
    rows = spark.sql(f"SHOW TBLPROPERTIES {_ident(name)}").collect()
    for r in rows:
        if r["key"] == _OWNERS:
            return json.loads(r["value"])
    return []


def _switch_view(spark: SparkSession, name: str, partition_col: str, branches: list[dict], columns: list[str]) -> None:
    cols = ", ".join(f"`{c}`" for c in columns)
    parts = []
    for b in branches:
        where = ""
        if b["exclude"]:
            cond = " OR ".join(f"`{partition_col}` <=> {_sql_literal(v)}" for v in b["exclude"])
            where = f" WHERE NOT ({cond})"
        parts.append(f"SELECT {cols} FROM {_ident(b['table'])}{where}")
    props = json.dumps(branches).replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_ident(name)} TBLPROPERTIES ('{_OWNERS}' = '{props}') AS "
        + " UNION ALL ".join(parts)
    )


def _ensure_database(spark: SparkSession, name: str, location: str | None) -> None:
    if "." in name:
        db = name.rsplit(".", 1)[0]
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(db)}{loc}")


def publish_partitioned(
    df: DataFrame, name: str, root: str, partition_col: str, database_location: str | None = None
) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and make the view ``name`` show exactly it."""
    spark = df.sparkSession
    _ensure_database(spark, name, database_location)
    table = write_version(df, name, root, partition_col)
    columns = [c for c in df.columns if c != partition_col] + [partition_col]
    _switch_view(spark, name, partition_col, [{"table": table, "exclude": []}], columns)
    return spark.table(name)


def refresh_partitions(df: DataFrame, name: str, root: str, partition_col: str) -> DataFrame:
    """Replace the partitions present in ``df`` and keep every other partition as stored.

    ``df`` must hold the complete new rows of each partition value it
    contains.  The set of those values is collected to build the view; it is
    bounded by the number of partitions, not by rows.
    """
    spark = df.sparkSession
    branches = _branches(spark, name)
    if not branches:
        raise ValueError(f"{name} has not been published yet")
    values = [r[0] for r in df.select(partition_col).distinct().collect()]
    table = write_version(df, name, root, partition_col)
    kept = []
    for b in branches:
        stored = {r[0] for r in spark.table(b["table"]).select(partition_col).distinct().collect()}
        gone = stored & (set(b["exclude"]) | set(values))
        if gone != stored:  # versions that show no partition any more leave the view
            kept.append({"table": b["table"], "exclude": sorted(gone, key=str)})
    columns = [c for c in df.columns if c != partition_col] + [partition_col]
    _switch_view(spark, name, partition_col, [{"table": table, "exclude": []}] + kept, columns)
    return spark.table(name)
