"""Fill streams that keep their open fills packed, on fills made up for these tests."""

import datetime as dt
import random

import pytest

from rxkit.sinks import work_path
from rxkit.streaming import fills

FILL = "fill_id long, record_type string, npi long, drug_name string, fill_ts timestamp, received_at timestamp, drug_cost double"
START = dt.datetime(2023, 3, 1)


def run_in_turns(spark, compute, turns):
    """Lands the turns one after another, running the stream anew on each, and gives its rows and most state rows."""
    landing, out, checkpoint = (work_path(spark, n) for n in ("landing", "out", "checkpoint"))
    state_rows = 0
    for rows in [*turns, []]:
        spark.createDataFrame(rows, FILL).write.mode("append").parquet(landing)
        query = fills.run_to_parquet(compute(spark.readStream.schema(FILL).parquet(landing)), out, checkpoint)
        query.awaitTermination()
        for progress in query.recentProgress:
            state_rows = max(state_rows, sum(o["numRowsTotal"] for o in progress["stateOperators"]))
    return spark.read.parquet(out).collect(), state_rows


def received(fill_id, kind, days, cost=1.0):
    at = START + dt.timedelta(days=days)
    return (fill_id, kind, 7, "A", at, at, cost)


def test_corrections_find_their_originals_across_restarts(spark):
    tick = 1 / 86400
    turns = [
        [received(1, "O", 0, 5.0), received(1, "O", 0, 5.0), received(2, "O", 0, None), received(3, "O", 0), received(4, "A", 0)],
        [received(1, "A", 20, 7.0), received(1, "A", 20, 7.0), received(4, "O", 20), received(5, "O", 20, float("nan"))],
        [received(1, "D", 45, 0.0), received(2, "A", 45, 2.0), received(3, "D", 45 + tick), received(5, "D", 45, None)],
    ]
    rows, _ = run_in_turns(spark, fills.fill_corrections, turns)
    found = sorted((r.fill_id, r.correction_type, str(r.original_cost), r.corrected_cost, r.cost_change) for r in rows)
    assert found == [
        (1, "A", "5.0", 7.0, 2.0),
        (1, "D", "5.0", 0.0, -5.0),
        (2, "A", "None", 2.0, None),
        (5, "D", "nan", None, None),
    ]


@pytest.mark.parametrize("compute", [fills.fill_corrections, fills.prescriber_fill_sessions])
def test_the_number_of_state_rows_does_not_grow_with_the_fills(spark, compute):
    _, state_rows = run_in_turns(spark, compute, [[received(i, "O", i / 1000) for i in range(3000)]])
    assert 0 < state_rows <= 256


def test_streamed_sessions_equal_those_of_the_whole_table(spark):
    """Made-up fills of 40 days: one prescriber never pauses, copies come a turn late, some costs are missing or no number."""
    draw = random.Random(5)
    turns = [[], [], [], []]
    for i in range(800):
        at = START + dt.timedelta(hours=i * 1.2)
        npi = 1 if i % 10 == 0 else draw.randrange(2, 40)
        cost = draw.choice([None, 1.0, 2.5, 4.0]) if i != 300 else float("nan")
        fill = (i, "O", npi, draw.choice(["A", "a ", "B", "C"]), at, at + dt.timedelta(hours=1), cost)
        turns[i // 200].append(fill)
        if i % 200 > 180 and i < 600:
            turns[i // 200 + 1].append(fill)
    # Exactly the gap apart, and a second more.
    for npi, apart in (50, 86400), (51, 86401):
        for j in range(2):
            at = START + dt.timedelta(seconds=apart * j)
            turns[0].append((1000 * npi + j, "O", npi, "A", at, at, None))
    rows, _ = run_in_turns(spark, fills.prescriber_fill_sessions, turns)
    last = START + dt.timedelta(hours=799 * 1.2)
    whole = fills.prescriber_fill_sessions(spark.createDataFrame(sum(turns, []), FILL)).collect()
    closed = [r for r in whole if r.session_end <= last - dt.timedelta(days=3)]
    assert len(closed) > 200 and max(r.drugs for r in whole) == 3 and 1 not in {r.npi for r in closed}
    assert sorted(map(str, rows)) == sorted(map(str, closed))
