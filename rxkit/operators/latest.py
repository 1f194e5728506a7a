"""Keep-the-latest and exact de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxkit.functions import as_col


def exact_distinct(df: DataFrame) -> DataFrame:
    """Distinct rows: NULL equals NULL, NaN equals NaN, text compares exactly.

    Hash aggregation with a partial step before the shuffle; repeated rows
    collapse on the map side.
    """
    return df.dropDuplicates()


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (ascending sort keys).

    Implemented as ``max(struct(order..., row...))`` per key, a sort-based
    aggregate that merges partially before the shuffle; no window, so a key
    holding a third of all rows still costs one row per map task.  Within the
    struct, NULL compares lowest.  Ties on every ``order`` field are broken by
    the remaining columns, so the result is deterministic.
    """
    order_cols = [as_col(c) for c in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"__o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(c) for c in rest]).alias("__row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.__row.{c}").alias(c) for c in rest]).select(*df.columns)


def merge_latest(
    table: DataFrame | None, changes: DataFrame | None, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame | None:
    """Upsert ``changes`` into ``table`` (one row per key), keeping the row greatest by ``order``.

    Only keys present in ``changes`` are re-decided: rows of ``table`` with
    other keys pass through an anti join, the rest are merged with the
    changes by ``latest_by``.  Spark broadcasts the changes' keys when they are
    small; then a large table is neither shuffled nor sorted.
    Either side may be None (absent).  Key columns must not be NULL.
    """
    if changes is None:
        return table
    if table is None:
        return latest_by(changes, keys, order)
    changed = changes.select(*keys).distinct()
    untouched = table.join(changed, list(keys), "left_anti")
    touched = changes.unionByName(table.join(changed, list(keys), "left_semi"))
    return untouched.unionByName(latest_by(touched, keys, order))
