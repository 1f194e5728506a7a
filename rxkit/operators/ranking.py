"""Ranking within groups, top-k and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxkit.functions import as_col


def dense_rank_within(
    df: DataFrame, keys: Sequence[str], column: str, descending: bool = True, name: str = "dense_rank"
) -> DataFrame:
    """Every row with the gap-free rank of its ``column`` value within its group.

    Equal values share a rank and NULL ranks last.  Instead of one window
    over all rows of a group (a single task for the largest group), the
    distinct (group, value) pairs are ranked, a table that grows with the
    number of distinct values rather than rows, and the ranks are joined
    back; the join is broadcast when that table is small and skew-split by
    adaptive execution otherwise.
    """
    value = F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()
    distinct = df.select(*keys, column).distinct()
    ranked = distinct.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(value)))
    ranked = ranked.select(*[F.col(c).alias(f"__r_{c}") for c in [*keys, column]], name)
    cond = None
    for c in [*keys, column]:
        eq = df[c].eqNullSafe(ranked[f"__r_{c}"])
        cond = eq if cond is None else cond & eq
    joined = df.join(ranked, cond, "inner")
    return joined.select(*df.columns, name)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "dense_rank",
    method: str = "dense_rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, all ties kept.

    Comparing the rank with a literal lets Spark plan a ``WindowGroupLimit``:
    each map task keeps only its own top-k rows before the shuffle, so a hot
    group sends k rows (plus ties) per task instead of all its rows.
    """
    rank_fn = {"dense_rank": F.dense_rank, "rank": F.rank, "row_number": F.row_number}[method]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, rank_fn().over(w)).where(F.col(name) <= F.lit(k))


def preview(df: DataFrame, n: int = 20, order: Sequence[str | Column] | None = None) -> DataFrame:
    """First ``n`` rows, in a stated order when given (repeatable).

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: every task
    keeps its own n best rows and only those reach the final merge.
    """
    if order:
        return df.orderBy(*[as_col(c) for c in order]).limit(n)
    return df.limit(n)
