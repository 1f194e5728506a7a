"""Patient fill jobs against SQL, and specialties predicted from drug mixes."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxkit.plans import patients
from rxkit.sources import load_table

from table_checks import assert_same_rows, duckdb_rows

CASES = {
    "adherence": (patients.patient_adherence_job, patients.PATIENT_ADHERENCE_SQL),
    "overlaps": (patients.overlapping_opioid_supplies_job, patients.OVERLAPPING_OPIOID_SUPPLIES_SQL),
    "as_of": (patients.fill_prescriber_asof_job, patients.FILL_PRESCRIBER_ASOF_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    expected = duckdb_rows(path, sql)
    assert expected
    assert_same_rows(job(spark, path).collect(), expected)


def test_specialties_follow_the_drug_mix(spark, sf01):
    rows = patients.predict_specialty_job(spark, sf01).collect()
    assert len({r.npi for r in rows}) == len(rows)
    assert not any(r.mislabelled and r.predicted == r.specialty for r in rows)
    busy = load_table(spark, sf01, "patient_fills").groupBy("npi").agg(F.count_distinct("dispense_id").alias("n"))
    busy = {r.npi for r in busy.where("n >= 10").collect()}
    busy = [r for r in rows if r.npi in busy]
    commonest = Counter(r.specialty for r in busy).most_common(1)[0][1]
    assert sum(r.predicted == r.specialty for r in busy) >= 2 * commonest
    assert sum(r.mislabelled for r in busy) < len(busy) / 2
