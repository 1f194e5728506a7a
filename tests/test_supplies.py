"""Eras, time on a drug and supplies held at once, against SQL that follows every single day."""

import datetime as dt

import pytest

from rxkit.plans import patients, supplies

from table_checks import assert_same_rows, duckdb_rows

CASES = {
    "eras": (supplies.drug_eras_job, supplies.DRUG_ERAS_SQL),
    "discontinuation": (supplies.time_to_discontinuation_job, supplies.TIME_TO_DISCONTINUATION_SQL),
    "concurrent": (supplies.concurrent_supplies_job, supplies.CONCURRENT_SUPPLIES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    expected = duckdb_rows(path, sql)
    assert expected
    assert_same_rows(job(spark, path).collect(), expected)


@pytest.fixture()
def fills(spark):
    def make(rows):
        rows = [(i, p, n, d, dt.datetime(2023, 1, 1) + dt.timedelta(days=at), days) for i, (p, n, d, at, days) in enumerate(rows)]
        return spark.createDataFrame(
            rows, "dispense_id long, patient_id long, npi long, drug_name string, filled_at timestamp, days_supply int"
        )

    return make


def test_a_mistyped_supply_of_billions_of_days(spark, fills):
    rows = fills([(1, 7, "A", 0, 2**31 - 1), (1, 8, " a", 5, 10), (1, 8, "B", 5, 3), (2, 7, "A", 0, 30)])
    day = dt.date(2023, 1, 1)
    eras = {(r.patient_id, r.drug_name): (r.era_end, r.fills, r.gap_days) for r in supplies.drug_eras(rows).collect()}
    assert eras[1, "A"] == (dt.date(9999, 12, 31), 2, 0)
    most = {r.patient_id: tuple(r)[1:] for r in supplies.concurrent_supplies(rows).collect()}
    assert most == {1: (3, day + dt.timedelta(days=5), 3, 2), 2: (1, day, 30, 1)}
    assert supplies.time_to_discontinuation(rows).count() == 0
    catalog = spark.createDataFrame([("A", True), ("B", True)], "drug_name string, opioid_flag boolean")
    both = patients.overlapping_opioid_supplies(rows, catalog).collect()
    assert [tuple(r) for r in both] == [(1, day + dt.timedelta(days=5), day + dt.timedelta(days=14), 10, 2)]


def test_patients_whose_end_is_unknown_stay_at_risk(fills):
    # One patient stops after 10 days, one after 20, one is still supplied when the table ends.
    rows = fills([(1, 7, "A", 0, 10), (2, 7, "A", 0, 20), (3, 7, "A", 50, 15), (4, 7, "B", 60, 5)])
    got = {(r.drug_name, r.day): (r.at_risk, r.stopped, round(r.share_on_drug, 6)) for r in supplies.time_to_discontinuation(rows).collect()}
    assert got == {("A", 10): (3, 1, round(2 / 3, 6)), ("A", 20): (1, 1, 0.0)}
    assert supplies.time_to_discontinuation(fills([])).count() == 0
    assert supplies.concurrent_supplies(fills([])).count() == 0
