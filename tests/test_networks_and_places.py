"""Name repairs, nearest cities, the warehouse and referral scores against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxkit.plans import nearest, publication, referrals, repair, warehouse
from rxkit.plans.cleaning import load_clean_claims
from rxkit.sinks import work_path

from table_checks import assert_same_rows, duckdb_rows

CASES = {
    "nearest": (nearest.nearest_city_with_prescriber_job, nearest.NEAREST_CITY_WITH_PRESCRIBER_SQL),
    "regions": (nearest.underserved_regions_job, nearest.UNDERSERVED_REGIONS_SQL),
    "publication": (publication.public_totals_job, publication.PUBLIC_TOTALS_SQL),
    "repair": (repair.repair_claim_names_job, repair.REPAIR_CLAIM_NAMES_SQL),
    "warehouse": (warehouse.build_claims_warehouse_job, warehouse.BUILD_CLAIMS_WAREHOUSE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_job_equals_sql(spark, data_root, name, folder):
    job, sql = CASES[name]
    path = f"{data_root}/{folder}"
    expected = duckdb_rows(path, sql)
    assert expected
    assert_same_rows(job(spark, path).collect(), expected)


def test_only_a_single_close_name_repairs_a_text(spark):
    known = spark.createDataFrame([("X", n) for n in ("SALEM", "ALTON", "ELTON", "A", "LEÓN")], "area string, name string")
    texts = ["SALEMM", "SLEM", "SALEN", "SALEM", "LTON", "SLAEM", "", "LEON", "ALTOM", None]
    texts = spark.createDataFrame([("X", t) for t in texts] + [("Y", "SALEN")], "area string, text string")
    got = {(r.area, r.text): r.repaired for r in repair.single_edit_repairs(texts, known).collect()}
    fixed = {"SALEMM": "SALEM", "SLEM": "SALEM", "SALEN": "SALEM", "": "A", "LEON": "LEÓN", "ALTOM": "ALTON"}
    assert got == {("X", t): n for t, n in fixed.items()}


def test_nearest_place_across_the_date_line_and_poles(spark):
    rng = np.random.default_rng(3)
    spots = np.column_stack([np.degrees(np.arcsin(rng.uniform(-1, 1, 400))), rng.uniform(-180, 180, 400)])
    spots[:3] = [[0, 180], [90, 0], [-90, 10]]
    targets, points = spots[200:260], spots[:200]
    t = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(targets)], "city_id long, lat double, lng double")
    p = spark.createDataFrame([tuple(map(float, x)) for x in points], "lat double, lng double")
    got = {(r.lat, r.lng): r.nearest_city_id for r in nearest.nearest_places(p, t).collect()}

    def unit(x):
        a, b = np.radians(x.T)
        return np.column_stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)])

    expected = (unit(points) @ unit(targets).T).argmax(axis=1)
    assert got == {tuple(map(float, x)): e for x, e in zip(points, expected)}


def test_every_warehouse_key_exists_once(spark, sf001):
    root = work_path(spark, "warehouse_test")
    warehouse_rows = warehouse.build_claims_warehouse_job(spark, sf001)
    assert warehouse_rows.count() == load_clean_claims(spark, sf001).count()
    claims = load_clean_claims(spark, sf001)
    empty = spark.createDataFrame([], "npi long, entity_type string, specialty string")
    drugs = spark.createDataFrame([("ASPIRIN",)], "drug_name string")
    cities = spark.createDataFrame([], "city_id long, city string, state_id string, population int")
    tables = warehouse.build_claims_warehouse(claims, empty, drugs, cities, root)
    for name in ("prescriber", "drug", "city"):
        key = f"{name}_key"
        assert tables[name].groupBy(key).count().where("count > 1").isEmpty()
        assert tables["claim"].join(tables[name], key, "left_anti").isEmpty()


def check_scores(rows, links):
    """Solves the equations of the scores directly."""
    ids = sorted({n for a, b, _ in links for n in (a, b)})
    at = {n: i for i, n in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for a, b, weight in links:
        w[at[b], at[a]] = weight
    sums = w.sum(axis=0)
    w = np.where(sums > 0, w / np.where(sums > 0, sums, 1), 1 / len(ids))
    exact = np.linalg.solve(np.eye(len(ids)) - 0.85 * w, np.full(len(ids), 0.15 / len(ids)))
    assert sorted(r.npi for r in rows) == ids
    assert all(abs(r.score / exact[at[r.npi]] - 1) < 1e-3 for r in rows)
    assert abs(sum(r.score for r in rows) - 1) < 1e-9
    assert all(r.leads_to == sum(a == r.npi for a, _, _ in links) for r in rows)
    assert all(r.led_from == sum(b == r.npi for _, b, _ in links) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_referral_scores_solve_their_equations(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    check_scores(referrals.referral_network_rank_job(spark, path).collect(), duckdb_rows(path, referrals.REFERRAL_LINKS_SQL))


def test_referral_scores_of_chains_and_circles(spark):
    # Made-up moves: a chain into a circle of two, and a pair on its own.
    moves = [(1, 2), (2, 3), (3, 4), (4, 3), (8, 9)]
    rows = [(i, n, day) for i, (a, b) in enumerate(moves) for n, day in ((a, 0), (b, 30))]
    fills = spark.createDataFrame(rows, "patient_id long, npi long, day int").withColumn(
        "filled_at", F.timestamp_seconds(F.col("day") * 86400)
    )
    check_scores(referrals.referral_network_rank(fills).collect(), [(a, b, 1) for a, b in moves])
    assert referrals.referral_network_rank(fills.limit(0)).isEmpty()


def test_a_chain_of_cities_is_one_region(spark):
    # 40 km apart along a meridian, a gap, one more; two without a place on the map.
    rows = [(i, "A", f"c{i}", i * 40 / 111.2, 10.0, i) for i in range(9, 0, -1)] + [(20, "A", "far", 30.0, 10.0, None)]
    rows += [(21, "A", "lost", float("nan"), 10.0, 3), (22, "A", "gone", None, 10.0, 4), (23, "A", "Served", 0.5, 10.0, 99)]
    cities = spark.createDataFrame(rows, "city_id long, state_id string, city string, lat double, lng double, population int")
    claims = spark.createDataFrame([("A", "SERVED")], "presc_state string, presc_city string")
    got = {r.city_id: tuple(r)[1:] for r in nearest.underserved_regions(cities, claims).collect()}
    assert got == {i: (1, 9, 45) for i in range(1, 10)} | {20: (20, 1, None), 21: (21, 1, 3), 22: (22, 1, 4)}
