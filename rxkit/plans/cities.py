"""Reports on the city dimension and how the claims match it.

The dimension has one row per place and stops growing at its full size, so
joins against it are broadcast by Spark's size-based planning; the claim side
is always reduced to one row per (state, city) or per state before a join.
Anti- and semi-joins express "matches no city" / "matches some city" without
duplicating rows on repeated dimension keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import upper_text
from rxkit.plans.cleaning import load_clean_cities, load_clean_claims, with_clean_claims, with_clean_tables
from rxkit.sources import load_table


def unmatched_claim_cities(claims: DataFrame, cities: DataFrame) -> DataFrame:
    pairs = claims.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.count_distinct("presc_id").alias("prescribers")
    )
    keys = cities.select("state_id", "city")
    return pairs.join(
        keys, (pairs.presc_state == keys.state_id) & (pairs.presc_city == keys.city), "left_anti"
    )


def duplicate_city_keys(cities: DataFrame) -> DataFrame:
    grouped = cities.groupBy("state_id", upper_text("city").alias("city")).agg(
        F.count(F.lit(1)).alias("city_rows"),
        F.count_distinct("county_name").alias("counties"),
        F.min("city_id").alias("min_city_id"),
    )
    return grouped.where(F.col("city_rows") >= 2)


def city_zip_index(cities: DataFrame) -> DataFrame:
    """One row per city and distinct postal code of its packed list."""
    pieces = cities.select(
        "city_id", "state_id", F.explode(F.split(F.col("zips"), r"\s+")).alias("zip")
    ).where(F.col("zip") != "")
    return pieces.select("city_id", "zip", "state_id").dropDuplicates(["city_id", "zip"])


def state_coverage_report(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Per dimension state: cities, cities with a prescriber, coverage, prescribers."""
    pairs = claims.select("presc_state", "presc_city").distinct()
    flagged = cities.join(
        pairs.withColumn("__hit", F.lit(True)),
        (cities.state_id == pairs.presc_state) & (cities.city == pairs.presc_city),
        "left",
    )
    per_state = flagged.groupBy("state_id").agg(
        F.count(F.lit(1)).alias("cities"), F.count_if(F.col("__hit").isNotNull()).alias("covered")
    )
    prescribers = claims.groupBy("presc_state").agg(F.count_distinct("presc_id").alias("prescribers"))
    joined = per_state.join(prescribers, per_state.state_id == prescribers.presc_state, "left")
    return joined.select(
        "state_id",
        "cities",
        "covered",
        (F.col("covered") / F.col("cities")).alias("coverage"),
        F.coalesce(F.col("prescribers"), F.lit(0)).alias("prescribers"),
    )


def residents_per_prescriber(raw_cities: DataFrame, claims: DataFrame) -> DataFrame:
    counts = claims.groupBy("presc_state", "presc_city").agg(F.count_distinct("presc_id").alias("prescribers"))
    keyed = raw_cities.select("city_id", "state_id", "population", upper_text("city").alias("__city"))
    joined = keyed.join(
        counts, (keyed.state_id == counts.presc_state) & (keyed.__city == counts.presc_city), "inner"
    )
    return joined.select(
        "city_id",
        "state_id",
        "population",
        "prescribers",
        (F.col("population") / F.col("prescribers")).alias("residents_per_prescriber"),
    )


def claim_state_audit(raw: DataFrame, cities: DataFrame) -> DataFrame:
    per_state = raw.groupBy("nppes_provider_state").agg(
        F.count(F.lit(1)).alias("claim_rows"), F.count_distinct("npi").alias("prescribers")
    )
    states = cities.select("state_id").distinct()
    return per_state.join(states, per_state.nppes_provider_state == states.state_id, "left_anti")


def unmatched_claim_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_claim_cities(load_clean_claims(spark, data_dir), load_clean_cities(spark, data_dir))


def duplicate_city_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_city_keys(load_table(spark, data_dir, "us_cities"))


def city_zip_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_zip_index(load_table(spark, data_dir, "us_cities"))


def state_coverage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_coverage_report(load_clean_cities(spark, data_dir), load_clean_claims(spark, data_dir))


def residents_per_prescriber_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return residents_per_prescriber(load_table(spark, data_dir, "us_cities"), load_clean_claims(spark, data_dir))


def claim_state_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_state_audit(load_table(spark, data_dir, "presc_drug"), load_table(spark, data_dir, "us_cities"))


# Reference SQL (DuckDB).
UNMATCHED_CLAIM_CITIES_SQL = with_clean_tables(
    """
SELECT presc_state, presc_city, count(*) AS claim_rows, count(DISTINCT presc_id) AS prescribers
FROM clean_claims k
WHERE NOT EXISTS (SELECT 1 FROM clean_cities c WHERE c.state_id = k.presc_state AND c.city = k.presc_city)
GROUP BY presc_state, presc_city
"""
)

DUPLICATE_CITY_KEYS_SQL = """
SELECT state_id, upper(city) AS city, count(*) AS city_rows, count(DISTINCT county_name) AS counties,
       min(city_id) AS min_city_id
FROM us_cities GROUP BY 1, 2 HAVING count(*) >= 2
"""

CITY_ZIP_INDEX_SQL = """
SELECT DISTINCT city_id, zip, state_id
FROM (SELECT city_id, state_id, unnest(regexp_split_to_array(zips, '\\s+')) AS zip FROM us_cities)
WHERE zip <> ''
"""

STATE_COVERAGE_REPORT_SQL = with_clean_tables(
    """
, pairs AS (SELECT DISTINCT presc_state, presc_city FROM clean_claims),
cov AS (
  SELECT c.state_id, count(*) AS cities,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.presc_state = c.state_id
                                        AND p.presc_city = c.city)) AS covered
  FROM clean_cities c GROUP BY c.state_id
), pr AS (
  SELECT presc_state, count(DISTINCT presc_id) AS prescribers FROM clean_claims GROUP BY presc_state
)
SELECT cov.state_id, cities, covered, covered / cities AS coverage, coalesce(pr.prescribers, 0) AS prescribers
FROM cov LEFT JOIN pr ON pr.presc_state = cov.state_id
"""
)

RESIDENTS_PER_PRESCRIBER_SQL = with_clean_claims(
    """
, counts AS (
  SELECT presc_state, presc_city, count(DISTINCT presc_id) AS prescribers FROM clean_claims GROUP BY 1, 2
)
SELECT c.city_id, c.state_id, c.population, k.prescribers, c.population / k.prescribers AS residents_per_prescriber
FROM us_cities c JOIN counts k ON k.presc_state = c.state_id AND k.presc_city = upper(c.city)
"""
)

CLAIM_STATE_AUDIT_SQL = """
SELECT nppes_provider_state, count(*) AS claim_rows, count(DISTINCT npi) AS prescribers
FROM presc_drug p
WHERE nppes_provider_state IS NULL
   OR nppes_provider_state NOT IN (SELECT state_id FROM us_cities WHERE state_id IS NOT NULL)
GROUP BY nppes_provider_state
"""
