"""Operators: exact medians, latest-version picks, ranking plans, profiles and fills.

All rows here are made up for the test.
"""

import datetime
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxkit.operators import (
    impute_mean,
    latest_by,
    missing_counts,
    preview,
    profile_columns,
    top_k_per_group,
)
from rxkit.operators.quantiles import exact_median_by
from rxkit.plans.cleaning import clean_cities, clean_claims
from rxkit.plans.reports import city_report


def test_exact_median_where_most_rows_share_a_value(spark):
    values = {"same": [7.5] * 4000 + [1.0, 9.0], "halves": [1.0] * 3000 + [2.0] * 3000, "one": [3.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs] + [("none", None)], "k string, v double")
    got = {r.k: r.m for r in exact_median_by(df, "k", "v", name="m").collect()}
    assert got == {"same": 7.5, "halves": 1.5, "one": 3.0}


def test_exact_median_matches_python_with_a_hot_key(spark):
    rnd = random.Random(3)
    rows = [("hot", float(rnd.randint(0, 500))) for _ in range(30000)]
    rows += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)]
    rows += [("one", 7.5), ("dups", 2.0), ("dups", 2.0), ("dups", 2.0), ("nulls", None), ("nulls", 4.0)]
    rows += [(f"k{i}", float(rnd.random())) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r.m for r in exact_median_by(df, "k", "v", name="m").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        expected[k] = statistics.median(vals)
    assert got == pytest.approx(expected)


def test_latest_by_orders_with_null_lowest_and_is_deterministic(spark):
    rows = [
        (1, 5, "b", "x1"),
        (1, 5, None, "x2"),
        (1, 4, "z", "x3"),
        (2, None, "a", "y1"),
        (2, 1, None, "y2"),
    ]
    df = spark.createDataFrame(rows, "id int, t int, name string, payload string")
    got = sorted(tuple(r) for r in latest_by(df, ["id"], ["t", "name"]).collect())
    assert got == [(1, 5, "b", "x1"), (2, 1, None, "y2")]


def test_top_k_plans_a_partial_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).alias("v"))
    top = top_k_per_group(df, ["g"], [F.col("v").desc()], 2)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert top.groupBy("g").agg(F.max("dense_rank")).collect()[0][1] == 2


def test_city_report_plan_prunes_columns_and_stays_in_the_jvm(spark, sf001):
    from rxkit.plans.cleaning import load_clean_cities, load_clean_claims

    df = city_report(load_clean_cities(spark, sf001), load_clean_claims(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "bene_count" not in plan  # unused claim columns are never read


def test_missing_counts_and_profile_on_mixed_types(spark):
    rows = [
        (1, "NaN", float("nan"), datetime.date(2024, 1, 1), True),
        (None, None, None, None, None),
        (3, "", 2.0, None, False),
    ]
    df = spark.createDataFrame(rows, "a int, s string, d double, dt date, b boolean")
    counts = missing_counts(df).first().asDict()
    assert counts == {"a": 1, "s": 1, "d": 2, "dt": 2, "b": 1}
    prof = {r.column_name: r for r in profile_columns(df).collect()}
    assert prof["d"].missing_count == 2 and prof["d"].data_type == "double"
    assert prof["dt"].position == 4 and prof["dt"].row_count == 3


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=30))
def test_impute_mean_leaves_present_values_alone(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v bigint")
    got = dict((r.i, r.v) for r in impute_mean(df, "v").collect())
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is not None:
            assert got[i] == v
        elif present:
            assert got[i] == int(sum(present) / len(present))
        else:
            assert got[i] is None


def test_impute_mean_rejects_text(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(TypeError):
        impute_mean(df, "s")


def test_preview_is_repeatable(spark):
    df = spark.range(100).select((F.col("id") * 7 % 13).alias("a"), "id").repartition(5)
    first = [tuple(r) for r in preview(df, 5, ["a", "id"]).collect()]
    again = [tuple(r) for r in preview(df.repartition(3), 5, ["a", "id"]).collect()]
    assert first == again and len(first) == 5


def test_report_does_not_depend_on_input_partitioning(spark, sf001):
    from rxkit.sources import load_table

    cities = clean_cities(load_table(spark, sf001, "us_cities"))
    raw = load_table(spark, sf001, "presc_drug")
    a = city_report(cities, clean_claims(raw)).collect()
    b = city_report(cities, clean_claims(raw.repartition(13).union(raw.limit(0)))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


_ROWS = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 4)), st.sampled_from(["a", "b", None])),
    max_size=25,
)


@settings(max_examples=10, deadline=None)
@given(_ROWS, _ROWS)
def test_merge_latest_equals_latest_of_the_union(spark, old, new):
    from rxkit.operators import merge_latest

    ddl = "k int, t int, v string"
    a, b = spark.createDataFrame(old, ddl), spark.createDataFrame(new, ddl)
    merged = merge_latest(latest_by(a, ["k"], ["t"]), b, ["k"], ["t"])
    expected = latest_by(a.unionByName(b), ["k"], ["t"]).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(merged.collect(), key=key) == sorted(expected, key=key)
