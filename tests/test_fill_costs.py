"""Stretches of steady cost against trying every division, and closed months against SQL."""

import datetime as dt
import math
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxkit.plans import fill_costs
from rxkit.sources import load_table

from table_checks import assert_same_rows, duckdb_rows


def penalised(costs, stretches):
    noise = math.log(len(costs)) * (np.diff(costs) ** 2).sum() / (len(costs) - 1)
    return sum(((costs[a : b + 1] - costs[a : b + 1].mean()) ** 2).sum() for a, b in stretches) + noise * len(stretches)


def test_no_other_division_is_better():
    rng = np.random.default_rng(2)
    for n in (8, 14, 25, 40):
        costs = rng.normal(0, 1, n) + 9 * (np.arange(n) > n // 2) - 4 * (np.arange(n) > n - 8)

        @cache
        def least(start):
            ends = [e for e in range(start + 7, n + 1) if e == n or n - e >= 7]
            return min(penalised_tail(start, e) + (least(e) if e < n else 0) for e in ends)

        def penalised_tail(a, e):
            part = costs[a:e]
            return ((part - part.mean()) ** 2).sum() + math.log(n) * (np.diff(costs) ** 2).sum() / (n - 1)

        assert penalised(costs, fill_costs.level_stretches(costs)) == pytest.approx(least(0))


def test_steady_and_short_series_are_one_stretch():
    assert fill_costs.level_stretches(np.full(400, 7.1)) == [(0, 399)]
    assert fill_costs.level_stretches(np.array([1.0])) == [(0, 0)]
    assert fill_costs.level_stretches(np.arange(13.0) ** 5) == [(0, 12)]
    step = np.repeat([3.0, 90.0], [100, 50])
    assert fill_costs.level_stretches(step) == [(0, 99), (100, 149)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stretches_cover_all_days_with_the_daily_means(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    daily = defaultdict(dict)
    for kind, day, cost in duckdb_rows(path, fill_costs.DAILY_CLASS_COST_SQL):
        daily[kind][day] = cost
    first, last = min(map(min, daily.values())), max(map(max, daily.values()))
    found = defaultdict(list)
    for r in fill_costs.cost_change_points_job(spark, path).collect():
        found[r.drug_class].append((r.first_day, r.last_day, r.mean_cost))
    assert found.keys() == daily.keys()
    for kind, stretches in found.items():
        stretches.sort()
        days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
        costs = np.array([daily[kind].get(day, 0.0) for day in days])
        places = [(days.index(a), days.index(b)) for a, b, _ in stretches]
        assert places == fill_costs.level_stretches(costs)
        assert [m for *_, m in stretches] == pytest.approx([costs[a : b + 1].mean() for a, b in places])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_closed_months_equal_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    expected = duckdb_rows(path, fill_costs.CLOSE_MONTH_FILL_COSTS_SQL)
    assert expected
    assert_same_rows(fill_costs.close_month_fill_costs_job(spark, path).collect(), expected)


def test_records_after_the_closed_month_change_nothing(spark, sf001):
    fills = load_table(spark, sf001, "rx_fills")
    close = dt.date(2023, 6, 1)
    known = fills.where(F.col("received_at") < "2023-07-01")
    rows = fill_costs.close_month_fill_costs(fills, close).collect()
    assert len(rows) == 6 and all(r.expected_cost > 0 for r in rows)
    assert_same_rows(rows, fill_costs.close_month_fill_costs(known, close).collect())
