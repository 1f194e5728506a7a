"""Counting, means, distinct counts and column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxkit.functions import is_missing


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def global_mean(df: DataFrame, column: str) -> Column:
    """Mean of the present values of ``column`` as a lazy scalar-subquery column."""
    return df.agg(F.avg(column)).scalar()


def group_count_distinct(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str,
    sums: dict[str, str] | None = None,
) -> DataFrame:
    """Exact distinct count of ``column`` per group (NULL keys form groups).

    Optional ``sums`` maps output names to columns summed in the same aggregate.
    Spark plans this as a partial de-duplication on (keys, column) before the
    shuffle, so a hot key costs one row per map task.
    """
    aggs = [F.count_distinct(column).alias(name)]
    for out, c in (sums or {}).items():
        aggs.append(F.sum(c).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def missing_counts(df: DataFrame) -> DataFrame:
    """One row holding, per column, the rows where it is NULL (or NaN for floats)."""
    return df.agg(
        *[
            F.count_if(is_missing(f.name, f.dataType)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: position, name, SQL type, row count and missing count.

    All counts come from a single aggregate pass; the wide row is then
    reshaped into one row per column with ``inline``.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(is_missing(f.name, f.dataType)).alias(f"__m{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("row_count"),
            F.col(f"__m{i}").alias("missing_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))
