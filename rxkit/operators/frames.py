"""Projection, filtering and missing-value steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from rxkit.functions import as_col, is_missing


def select_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def add_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def filter_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Keep ``low <= column <= high``; NULL is excluded."""
    return df.where(F.col(column).between(low, high))


def filter_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``; NaN counts as missing for floats."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = None
    for c in columns:
        miss = is_missing(c, types[c])
        cond = miss if cond is None else (cond | miss)
    return df if cond is None else df.where(~cond)


def impute_mean(df: DataFrame, column: str, source: DataFrame | None = None) -> DataFrame:
    """Fill NULL (and NaN for floats) in ``column`` with the mean of its present values.

    The mean is taken over ``source`` (default ``df``) as an uncorrelated scalar
    subquery, so the step stays lazy: Spark computes the mean with a partial
    and final aggregate and folds it into the same projection, and nothing is
    collected to the driver.  An integer column keeps its type, so the mean is
    truncated toward zero (2.7 becomes 2).  With no present value the column is
    left as it is.  Text columns are rejected.
    """
    field = df.schema[column]
    dtype = field.dataType
    if isinstance(dtype, StringType) or not isinstance(dtype, NumericType):
        raise TypeError(f"cannot fill non-numeric column {column!r} with a mean")
    src = df if source is None else source
    present = F.col(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        present = F.when(~F.isnan(present), present)
    mean = src.agg(F.avg(present)).scalar()
    value = mean.cast(dtype)
    current = as_col(column)
    if isinstance(dtype, (DoubleType, FloatType)):
        current = F.when(~F.isnan(current), current)
    return df.withColumn(column, F.coalesce(current, value))
