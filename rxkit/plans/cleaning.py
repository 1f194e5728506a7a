"""Cleaning of the city dimension and the raw claim table.

``clean_cities`` and ``clean_claims`` are the inputs of every report.  Both are
single projections over the scan (plus one filter and one scalar subquery for
the claims), so Catalyst prunes unused columns at the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import full_name, parse_years, upper_text
from rxkit.operators import drop_missing, impute_mean
from rxkit.sources import load_table

CITY_COLUMNS = ["city", "state_id", "state_name", "county_name", "population", "zips"]

# Raw claim column -> clean column name.
CLAIM_RENAMES = {
    "npi": "presc_id",
    "nppes_provider_city": "presc_city",
    "nppes_provider_state": "presc_state",
    "specialty_description": "presc_spclt",
    "total_claim_count": "tx_cnt",
}

CLEAN_CLAIM_COLUMNS = [
    "presc_id",
    "presc_city",
    "presc_state",
    "presc_spclt",
    "drug_name",
    "tx_cnt",
    "total_day_supply",
    "total_drug_cost",
    "years_of_exp",
    "Country_name",
    "presc_fullname",
]


def clean_cities(cities: DataFrame) -> DataFrame:
    """Six dimension columns with city, state and county names upper-cased.

    No row is dropped and nothing is trimmed.
    """
    return cities.select(
        upper_text("city").alias("city"),
        "state_id",
        upper_text("state_name").alias("state_name"),
        upper_text("county_name").alias("county_name"),
        "population",
        "zips",
    )


def clean_claims(claims: DataFrame, country: str = "USA") -> DataFrame:
    """Raw claim rows -> the clean prescriber table.

    Rows lacking ``npi`` or ``drug_name`` are dropped first; the mean used to
    fill missing claim counts is then taken over the kept rows only, truncated
    to the column's integer type.
    """
    kept = drop_missing(claims, ["npi", "drug_name"])
    shaped = kept.select(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_spclt"),
        "drug_name",
        F.col("total_claim_count").alias("tx_cnt"),
        "total_day_supply",
        "total_drug_cost",
        parse_years("years_of_exp").alias("years_of_exp"),
        F.lit(country).alias("Country_name"),
        full_name("nppes_provider_last_org_name", "nppes_provider_first_name").alias("presc_fullname"),
    )
    return impute_mean(shaped, "tx_cnt")


def load_clean_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_cities(load_table(spark, data_dir, "us_cities"))


def load_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_claims(load_table(spark, data_dir, "presc_drug"))


def clean_cities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standardized city dimension of ``data_dir``."""
    return load_clean_cities(spark, data_dir)


def clean_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean prescriber claim table of ``data_dir``."""
    return load_clean_claims(spark, data_dir)


# Reference SQL (DuckDB) for the clean tables, over views named like the tables.
CLEAN_CITIES_SQL = """
SELECT upper(city) AS city, state_id, upper(state_name) AS state_name,
       upper(county_name) AS county_name, population, zips
FROM us_cities
"""

CLEAN_CLAIMS_SQL = """
WITH kept AS (
  SELECT * FROM presc_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL
), parsed AS (
  SELECT *, regexp_replace(regexp_replace(years_of_exp, '^=', ' '), '^\\s+|\\s+$', '', 'g') AS y
  FROM kept
)
SELECT npi AS presc_id,
       nppes_provider_city AS presc_city,
       nppes_provider_state AS presc_state,
       specialty_description AS presc_spclt,
       drug_name,
       CAST(coalesce(total_claim_count,
                     (SELECT trunc(avg(total_claim_count)) FROM kept)) AS BIGINT) AS tx_cnt,
       total_day_supply,
       total_drug_cost,
       CASE WHEN regexp_full_match(y, '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN TRY_CAST(regexp_extract(y, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS years_of_exp,
       'USA' AS Country_name,
       concat_ws(' ', nppes_provider_last_org_name, nppes_provider_first_name) AS presc_fullname
FROM parsed
"""


def with_clean_claims(sql: str) -> str:
    """Prefix a query over ``clean_claims`` with the clean-claims definition."""
    return f"WITH clean_claims AS ({CLEAN_CLAIMS_SQL})\n{sql}"


def with_clean_tables(sql: str) -> str:
    return f"WITH clean_claims AS ({CLEAN_CLAIMS_SQL}), clean_cities AS ({CLEAN_CITIES_SQL})\n{sql}"
