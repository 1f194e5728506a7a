"""Orders of drug classes against counting by hand, and active prescribers against exact sets."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxkit.plans import approx, pathways
from rxkit.sinks import work_path
from rxkit.sources import load_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sequences_equal_brute_force(spark, data_root, folder):
    fills, catalog = (load_table(spark, f"{data_root}/{folder}", t) for t in ("patient_fills", "drug_catalog"))
    classes = {r.drug_name: r.drug_class for r in catalog.collect() if r.drug_class is not None}
    starts = defaultdict(dict)
    for r in fills.where("patient_id IS NOT NULL").collect():
        kind = classes.get((r.drug_name or "").strip().upper())
        if kind:
            day = r.filled_at.date()
            starts[r.patient_id][kind] = min(day, starts[r.patient_id].get(kind, day))
    counts = Counter()
    for begun in starts.values():
        order = sorted((day, kind) for kind, day in begun.items())
        for n in range(2, len(order) + 1):
            for some in combinations(order, n):
                if all(a[0] < b[0] for a, b in zip(some, some[1:])):
                    counts[tuple(kind for _, kind in some)] += 1
    needed = max(10, 0.002 * len(starts))
    got = {tuple(r.classes): (r.patients, round(r.share, 9)) for r in pathways.drug_sequences(fills, catalog).collect()}
    assert got == {s: (n, round(n / len(starts), 9)) for s, n in counts.items() if n >= needed}


def test_active_prescribers_are_estimated_from_stored_months(spark, sf01):
    fills = load_table(spark, sf01, "patient_fills")
    folder = work_path(spark, "months")
    # Months arrive one after another; the fills of stored months aren't there any more.
    for first, last in (("2021-01-01", "2022-06-01"), ("2022-06-01", "2022-07-01"), ("2022-07-01", "2030-01-01")):
        approx.add_month_summaries(fills.where((F.col("filled_at") >= first) & (F.col("filled_at") < last)), folder)
    approx.add_month_summaries(fills, folder)
    active = defaultdict(set)
    for r in fills.where("npi IS NOT NULL").select("npi", "filled_at").collect():
        active[r.filled_at.date().replace(day=1)].add(r.npi)
    rows = approx.prescribers_active_in_both_months(approx.month_summaries(spark, folder)).collect()
    assert sorted((r.month_a, r.month_b) for r in rows) == list(combinations(sorted(active), 2))
    for r in rows:
        a, b = active[r.month_a], active[r.month_b]
        assert abs(r.active_a - len(a)) <= max(1, 0.05 * len(a))
        assert abs(r.active_in_both - len(a & b)) <= max(1, 0.05 * len(a | b))


def test_a_summary_holds_more_prescribers_than_its_size(spark):
    def month(number, first):
        return spark.range(first, first + 300_000).select(F.col("id").alias("npi"), F.lit(dt.datetime(2023, number, 5)).alias("filled_at"))

    folder = work_path(spark, "months")
    approx.add_month_summaries(month(1, 0).union(month(2, 200_000)), folder)
    (row,) = approx.prescribers_active_in_both_months(approx.month_summaries(spark, folder)).collect()
    assert abs(row.active_a - 300_000) < 15_000 and abs(row.active_in_both - 100_000) < 25_000
    assert all(len(r.prescribers) < 600_000 for r in approx.month_summaries(spark, folder).collect())
