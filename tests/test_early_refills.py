"""Alerts for early refills from a stream that is stopped and started again."""

import datetime as dt

from rxkit.sinks import work_path
from rxkit.streaming.fills import run_to_parquet
from rxkit.streaming.refills import early_refills

START = dt.datetime(2023, 1, 1, 12)
SCHEMA = "dispense_id long, patient_id long, npi long, drug_name string, filled_at timestamp, days_supply int"


def test_alerts_survive_restarts_and_copies(spark):
    def fill(i, patient, drug, day, days, npi=5):
        return (i, patient, npi, drug, START + dt.timedelta(days=day), days)

    batches = [
        [fill(2, 1, " a", 10, 30), fill(1, 1, "A", 0, 30), fill(1, 1, "A", 0, 30), fill(3, 2, "A", 0, 2**31 - 1), fill(4, None, "A", 1, 9)],
        [fill(2, 1, " a", 10, 30), fill(5, 1, "B", 11, 30), fill(6, 1, "A", 33, 30, None), fill(7, 1, "A", 33, None)],
        [fill(8, 1, "A", 55, 4), fill(9, 1, "A", 58, 30), fill(10, 2, "A", 300, 30), fill(11, 1, "B", 300, 30)],
        [],
    ]
    landing, out, checkpoint = (work_path(spark, f"refills-{x}") for x in ("in", "out", "checkpoint"))
    for batch in batches:
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        run_to_parquet(early_refills(stream), out, checkpoint).awaitTermination()
    got = sorted((r.dispense_id, r.patient_id, r.npi, r.drug_name, r.filled_at, r.previous_id, r.days_left) for r in spark.read.parquet(out).collect())

    def alert(i, patient, day, previous, left, npi=5):
        return (i, patient, npi, "A", START + dt.timedelta(days=day), previous, left)

    # After 22 of 30 days a refill is early, after 23 it isn't.
    assert got == [alert(2, 1, 10, 1, 20), alert(8, 1, 55, 6, 8), alert(10, 2, 300, 3, 2**31 - 301)]


def test_patients_that_share_a_state_are_kept_apart(spark):
    """Made-up fills: one group holds all patients, and each is compared with their own fills only."""
    days = {1: [(0, "A"), (5, "B"), (10, "A")], 2: [(3, "A"), (40, "A")], 3: [(4, "B"), (8, "B")]}
    fills = [(10 * p + i, p, None, drug, START + dt.timedelta(days=day), 30) for p, own in days.items() for i, (day, drug) in enumerate(own)]
    landing, out, checkpoint = (work_path(spark, f"shared-{x}") for x in ("in", "out", "checkpoint"))
    for day in (9, 99):
        late = [f for f in fills if (f[4] - START).days < day and (day == 9 or (f[4] - START).days >= 9)]
        spark.createDataFrame(late, SCHEMA).write.mode("append").parquet(landing)
        stream = early_refills(spark.readStream.schema(SCHEMA).parquet(landing), patient_groups=1)
        run_to_parquet(stream, out, checkpoint).awaitTermination()
    assert sorted((r.dispense_id, r.previous_id, r.days_left) for r in spark.read.parquet(out).collect()) == [(12, 10, 20), (31, 30, 26)]
