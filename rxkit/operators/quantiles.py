"""Exact per-group median without gathering a group's values in one buffer.

Spark's exact ``percentile``/``median`` aggregates keep every value of a group
in one aggregation buffer, which fails for a group holding a large share of
the rows.  ``exact_median_by`` instead:

1. sketches each group with ``percentile_approx`` (mergeable, partially
   aggregated on the map side) to get bounds ``lo <= median <= hi`` whose
   ranks lie a few ``1/accuracy`` of the group size apart;
2. counts each distinct value inside ``[lo, hi]``, and all values below ``lo``
   together, in one aggregation; a value that most rows share is one count;
3. adds these few counts up in order and picks the one or two middle values.

A group whose slice misses a middle rank raises an error instead of
returning a wrong value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median_by(
    df: DataFrame, key: str, value: str, name: str = "median", accuracy: int = 10_000
) -> DataFrame:
    """One row per ``key``: the exact median of non-NULL ``value`` (mean of the two middles)."""
    margin = 3.0 / accuracy
    rows = df.select(key, value).where(F.col(value).isNotNull())
    bounds = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias("__b"),
    )
    # A missing slot stands for all values below the slice, and sorts first.
    slot = F.when(F.col(value) >= F.col("__b")[0], F.col(value))
    counts = (
        rows.join(bounds, key)
        .where(F.col(value) <= F.col("__b")[1])
        .groupBy(key, "__n", slot.alias("__slot"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    window = Window.partitionBy(key).orderBy("__slot").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.withColumn("__upto", F.sum("__c").over(window))

    def value_at(rank):
        holds = (F.col("__upto") > rank) & (F.col("__upto") - F.col("__c") <= rank)
        found = F.max(F.when(holds, F.col("__slot")))
        return F.coalesce(found, F.raise_error(F.lit("median slice missed a middle rank")).cast("double"))

    low, high = value_at(F.floor((F.col("__n") - 1) / 2)), value_at(F.floor(F.col("__n") / 2))
    return placed.groupBy(key).agg(((low + high) / 2).alias(name))
