"""Access to the named tables of a data folder.

A data folder holds one Parquet dataset per table (``us_cities``,
``presc_drug``, ``presc_registry``, ``rx_fills``, ``drug_catalog``).  Reading
through ``spark.read.parquet`` keeps the scan lazy, so column pruning and
filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
