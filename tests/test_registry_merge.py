"""Daily registry merge: restart resumes after the last applied day and re-applying changes nothing.

The registry versions below are made up for the test.
"""

import datetime as dt

import pytest

from rxkit.plans.registry import latest_prescriber_profile, merge_registry_daily, registry_target
from rxkit.sinks import work_path

from table_checks import assert_same_rows

DDL = (
    "npi bigint, entity_type string, last_org_name string, first_name string, credential string, gender string,"
    " city string, state string, zip5 string, specialty string, enumeration_date date, last_updated timestamp,"
    " received_at timestamp, deactivation_date date"
)


def _ts(day):
    return dt.datetime(2024, 1, day, 12, tzinfo=dt.timezone.utc)


def _row(npi, name, state, updated, received):
    ts = _ts
    return (npi, "I", name, "ann", "MD", "F", "Alton", state, "10001", "GP", dt.date(2020, 1, 1), ts(updated), ts(received), None)


ROWS = [
    _row(1, "ADAMS", "AA", 1, 1),
    _row(1, "ADAMS", "BB", 3, 3),
    _row(1, "ADAMS", "CC", 2, 5),  # arrives late with an older effect time: never wins
    _row(2, "BAKER", "AA", 2, 2),
    _row(2, "BAKER", "AA", 2, 2),  # exact copy
    _row(2, "BAKER", "DD", 4, 4),
]


def _until(day):
    return [r for r in ROWS if r[12].day <= day]


@pytest.mark.parametrize("compact_every", [1, 2, 128])
def test_merge_resumes_after_the_last_recorded_day(spark, compact_every):
    root = work_path(spark, "merge")
    for day in (2, 3, 5, 5):
        feed = spark.createDataFrame(_until(day), DDL)
        result = merge_registry_daily(spark, feed, root, compact_every)
        assert registry_target(spark, root, feed.columns).last_day() == dt.date(2024, 1, day)
        assert_same_rows(result.collect(), latest_prescriber_profile(feed).collect())


def test_merge_applies_later_rows_of_a_recorded_day(spark):
    root = work_path(spark, "merge-late")
    merge_registry_daily(spark, spark.createDataFrame(_until(4), DDL), root)
    feed = spark.createDataFrame([*_until(4), _row(3, "CLARK", "EE", 4, 4)], DDL)
    assert_same_rows(merge_registry_daily(spark, feed, root).collect(), latest_prescriber_profile(feed).collect())


def test_history_does_not_depend_on_bucket_width(spark, odd_dir):
    from rxkit.plans.registry import PRESCRIBER_HISTORY_SCD2_SQL, prescriber_history_scd2
    from rxkit.sources import load_table

    from table_checks import duckdb_rows

    expected = duckdb_rows(odd_dir, PRESCRIBER_HISTORY_SCD2_SQL)
    registry = load_table(spark, odd_dir, "presc_registry")
    for width in (1, 600, 86_400 * 30, 10**9):
        assert_same_rows(prescriber_history_scd2(registry, bucket_seconds=width).collect(), expected)


def test_history_of_one_prescriber_with_many_versions(spark):
    # One made-up prescriber with 300 versions over 300 hours; the state
    # changes every 7 versions, so runs cross many hour buckets.
    rows = []
    for i in range(300):
        ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i, minutes=(i * 7) % 60)
        state = f"S{i // 7}"
        rows.append((9, "I", "ADAMS", "ann", "MD", "F", "Alton", state, "10001", "GP", dt.date(2020, 1, 1), ts, ts, None))
    from rxkit.plans.registry import prescriber_history_scd2

    got = sorted(prescriber_history_scd2(spark.createDataFrame(rows, DDL)).collect(), key=lambda r: r.version_no)
    assert [r.version_no for r in got] == list(range(1, 44))
    assert [r.state for r in got] == [f"S{i}" for i in range(43)]
    assert all(a.valid_to == b.valid_from for a, b in zip(got, got[1:]))
    assert [r.is_current for r in got] == [False] * 42 + [True]
