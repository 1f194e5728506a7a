"""Fill table upsert: per-batch runs and compaction equal the batch current state.

The fill records below are made up for the test.
"""

import datetime as dt

from rxkit.plans.fills import fills_current_state
from rxkit.sinks import work_path
from rxkit.streaming.fills import current_fill_table, upsert_fills

from table_checks import assert_same_rows

DDL = (
    "fill_id bigint, record_type string, npi bigint, drug_name string, fill_ts timestamp, received_at timestamp,"
    " days_supply int, quantity double, drug_cost double, patient_age int"
)


def _rec(fill_id, kind, hour, cost):
    ts = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    return (fill_id, kind, 7, "ASPIRIN", ts, ts + dt.timedelta(hours=hour), 30, 1.0, cost, 60)


BATCHES = [
    [_rec(1, "O", 1, 10.0), _rec(2, "O", 1, 20.0), _rec(3, "O", 1, 30.0)],
    [_rec(1, "C", 2, 11.0), _rec(2, "D", 2, 0.0)],
    [_rec(2, "O", 1, 20.0), _rec(4, "O", 3, 40.0)],  # late copy of a deleted fill
    [_rec(3, "C", 4, 33.0), _rec(3, "C", 4, 33.0), _rec(5, "O", 4, 50.0)],  # exact copy
    [_rec(1, "C", 5, 12.0)],
]


def test_upsert_runs_and_compaction_equal_batch_state(spark):
    for compact_every in (1, 2, 100):
        root = work_path(spark, "fill-upsert")
        apply = upsert_fills(root, "fills_current_test", compact_every=compact_every)
        seen = []
        for batch_id, rows in enumerate(BATCHES):
            apply(spark.createDataFrame(rows, DDL), batch_id)
            if batch_id == 2:
                # The same batch again, as after a restart before its commit.
                apply(spark.createDataFrame(rows, DDL), batch_id)
            seen += rows
            expected = fills_current_state(spark.createDataFrame(seen, DDL)).collect()
            assert_same_rows(current_fill_table(spark, root).collect(), expected)
        view = spark.table("global_temp.fills_current_test").collect()
        assert_same_rows(view, expected)
        assert sorted(r.fill_id for r in expected) == [1, 3, 4, 5]


def test_batch_numbers_may_start_anew(spark):
    # A new checkpoint numbers its batches from 0 again.
    root, seen = work_path(spark, "fill-upsert-anew"), []
    for rows in BATCHES:
        upsert_fills(root, "fills_anew_test", compact_every=2)(spark.createDataFrame(rows, DDL), 0)
        seen += rows
    expected = fills_current_state(spark.createDataFrame(seen, DDL)).collect()
    assert_same_rows(current_fill_table(spark, root).collect(), expected)
