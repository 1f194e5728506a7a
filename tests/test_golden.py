"""Hand-worked cleaning and report results on a few invented rows.

Every name, city and number below is made up for the test.
"""

from rxkit.plans.cleaning import clean_cities, clean_claims
from rxkit.plans.reports import city_report, top_prescribers

from table_checks import assert_same_rows

CITY_DDL = "city string, state_id string, state_name string, county_name string, population int, zips string"
CITY_ROWS = [
    ("Alton", "AA", "Aland", "North", 1000, "10001 10002 10003"),
    ("Alton", "AA", "Aland", "South", 50, "10009"),
    ("Alton", "BB", "Bland", "East", 700, "20001  20002"),
    ("Brook", "AA", "Aland", None, 300, ""),
    ("Cole", "AA", "Aland", "West", 20, "10100"),
    ("Dunn", "BB", "Bland", "East", 90, None),
]

CLAIM_DDL = (
    "npi bigint, nppes_provider_last_org_name string, nppes_provider_first_name string,"
    " nppes_provider_city string, nppes_provider_state string, specialty_description string,"
    " drug_name string, total_claim_count bigint, total_day_supply bigint, total_drug_cost double,"
    " years_of_exp string"
)
CLAIM_ROWS = [
    (1, "ADAMS", "ANN", "ALTON", "AA", "GP", "X", 100, 30, 10.5, "= 20"),
    (1, "ADAMS", "ANN", "ALTON", "AA", "GP", "Y", 90, 30, 9.0, "= 20"),
    (2, "BAKER", None, "ALTON", "AA", "GP", "X", 100, 60, 20.0, "=50"),
    (3, "CRUZ", "CY", "BROOK", "AA", "GP", "X", None, 10, 1.0, "= 50.9"),
    (4, "DIAZ", "DI", "Cole", "AA", "GP", "X", 40, 10, 1.0, "30"),
    (5, "EVANS", "EM", "BROOK", "AA", "GP", "X", 30, 10, 1.0, "= 30"),
    (6, "FOX", "FAY", "BROOK", "AA", "GP", "X", 20, 10, 1.0, "= 30"),
    (7, "GRAY", "GIL", "ALTON", "BB", "GP", "X", 200, 10, 1.0, "= 19"),
    (8, "HILL", "HAL", "DUNN", "BB", "GP", "X", 60, 10, 1.0, "= 51"),
    (9, "IVES", "IO", "DUNN", "BB", "GP", "X", 11, 10, 1.0, "n/a"),
    (10, None, None, None, None, "GP", "X", 6, 10, 1.0, "= 25"),
    (None, "JONES", "JO", "ALTON", "AA", "GP", "X", 9000, 10, 1.0, "= 30"),
    (11, "KIM", "KAY", "ALTON", "AA", "GP", None, 9000, 10, 1.0, "= 30"),
]


def _inputs(spark):
    return spark.createDataFrame(CITY_ROWS, CITY_DDL), spark.createDataFrame(CLAIM_ROWS, CLAIM_DDL)


def test_clean_claims_fills_with_truncated_mean_after_dropping(spark):
    _, claims = _inputs(spark)
    clean = clean_claims(claims)
    assert clean.count() == 11
    cruz = clean.where("presc_id = 3").first()
    assert cruz.tx_cnt == 65  # 657 / 10 = 65.7, truncated
    assert cruz.years_of_exp == 50
    assert clean.where("presc_id = 10").first().presc_fullname == ""
    assert clean.where("presc_id = 2").first().presc_fullname == "BAKER"
    assert clean.columns == [
        "presc_id", "presc_city", "presc_state", "presc_spclt", "drug_name", "tx_cnt",
        "total_day_supply", "total_drug_cost", "years_of_exp", "Country_name", "presc_fullname",
    ]


def test_city_report_golden(spark):
    cities, claims = _inputs(spark)
    got = city_report(clean_cities(cities), clean_claims(claims)).collect()
    expected = [
        ("ALTON", "ALAND", "NORTH", 1000, 3, 2),
        ("ALTON", "ALAND", "SOUTH", 50, 1, 2),
        ("ALTON", "BLAND", "EAST", 700, 3, 1),
        ("BROOK", "ALAND", None, 300, 1, 3),
        ("DUNN", "BLAND", "EAST", 90, None, 2),
    ]
    assert_same_rows(got, expected)


def test_top_prescribers_golden(spark):
    _, claims = _inputs(spark)
    got = top_prescribers(clean_claims(claims)).collect()
    expected = [
        (1, "ADAMS ANN", "AA", "USA", 20, 100, 30, 10.5, 1),
        (2, "BAKER", "AA", "USA", 50, 100, 60, 20.0, 1),
        (1, "ADAMS ANN", "AA", "USA", 20, 90, 30, 9.0, 2),
        (3, "CRUZ CY", "AA", "USA", 50, 65, 10, 1.0, 3),
        (4, "DIAZ DI", "AA", "USA", 30, 40, 10, 1.0, 4),
        (5, "EVANS EM", "AA", "USA", 30, 30, 10, 1.0, 5),
        (10, "", None, "USA", 25, 6, 10, 1.0, 1),
    ]
    assert_same_rows(got, expected)


def test_clean_cities_is_idempotent_and_keeps_rows(spark):
    cities, _ = _inputs(spark)
    once = clean_cities(cities)
    twice = clean_cities(once.select("city", "state_id", "state_name", "county_name", "population", "zips"))
    assert_same_rows(once.collect(), twice.collect())
    assert once.count() == len(CITY_ROWS)


def test_empty_and_all_null_inputs(spark):
    cities, claims = _inputs(spark)
    empty = claims.limit(0)
    assert clean_claims(empty).count() == 0
    assert city_report(clean_cities(cities), clean_claims(empty)).count() == 0
    assert top_prescribers(clean_claims(empty)).count() == 0
    no_counts = claims.withColumn("total_claim_count", claims.total_claim_count.cast("bigint") * None)
    filled = clean_claims(no_counts)
    assert filled.where("tx_cnt IS NOT NULL").count() == 0
    assert filled.count() == 11


def test_reports_do_not_depend_on_ansi_mode(spark, sf001):
    from rxkit.plans.cleaning import load_clean_cities, load_clean_claims

    def run():
        claims = load_clean_claims(spark, sf001)
        return (
            sorted(map(tuple, claims.collect()), key=repr),
            sorted(map(tuple, city_report(load_clean_cities(spark, sf001), claims).collect()), key=repr),
            sorted(map(tuple, top_prescribers(claims).collect()), key=repr),
        )

    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = run()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = run()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert repr(on) == repr(off)
