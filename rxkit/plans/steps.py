"""Each single step of the cleaning and reporting job, runnable on its own.

The composed jobs (``clean_claims``, ``city_report``, ...) chain these steps;
here every step is applied by itself to the whole table it works on, so a
data team can run, inspect and time one step at a time.  Every function takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import full_name, is_missing, parse_years, token_count, upper_text
from rxkit.operators import (
    add_constant,
    dense_rank_within,
    drop_missing,
    filter_null,
    filter_range,
    group_count_distinct,
    impute_mean,
    rename_columns,
    select_columns,
)
from rxkit.plans.cleaning import CITY_COLUMNS, CLAIM_RENAMES, load_clean_cities, load_clean_claims, with_clean_claims, with_clean_tables
from rxkit.sources import load_table, scan_parquet, table_path

TABLES = ["us_cities", "presc_drug", "presc_registry", "rx_fills", "drug_catalog"]


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "presc_drug")


def scan_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw claim table as stored."""
    return scan_parquet(spark, table_path(data_dir, "presc_drug"))


def select_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six dimension columns the reports use, in report order."""
    return select_columns(load_table(spark, data_dir, "us_cities"), CITY_COLUMNS)


def rename_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims with the provider columns under their clean names."""
    return rename_columns(_claims(spark, data_dir), CLAIM_RENAMES)


def add_constant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims with the country column added."""
    return add_constant(_claims(spark, data_dir), "Country_name", "USA")


def drop_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims without the two name parts, which the full name replaces."""
    return _claims(spark, data_dir).drop("nppes_provider_last_org_name", "nppes_provider_first_name")


def filter_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean claim rows with 20 to 50 years of experience."""
    return filter_range(load_clean_claims(spark, data_dir), "years_of_exp", 20, 50)


def drop_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows that have both a prescriber id and a drug name."""
    return drop_missing(_claims(spark, data_dir), ["npi", "drug_name"])


def filter_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows without a prescriber id."""
    return filter_null(_claims(spark, data_dir), "npi")


def impute_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claims with missing claim counts filled by the mean of the present ones."""
    return impute_mean(_claims(spark, data_dir), "total_claim_count")


def join_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean city rows joined to per-city prescriber counts on state code and city name."""
    cities = load_clean_cities(spark, data_dir)
    counts = group_count_distinct(load_clean_claims(spark, data_dir), ["presc_state", "presc_city"], "presc_id", "presc_counts")
    return cities.join(counts, (cities.state_id == counts.presc_state) & (cities.city == counts.presc_city), "inner")


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every table."""
    counts = [
        load_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows")
        for t in TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def global_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean claim count over the raw rows that have one."""
    return _claims(spark, data_dir).agg(F.avg("total_claim_count").alias("mean_total_claim_count"))


def group_count_distinct_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prescribers per prescriber state and city."""
    return group_count_distinct(load_clean_claims(spark, data_dir), ["presc_state", "presc_city"], "presc_id", "presc_counts")


def group_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed claim counts per prescriber state and city."""
    return load_clean_claims(spark, data_dir).groupBy("presc_state", "presc_city").agg(F.sum("tx_cnt").alias("tx_counts"))


def dense_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean claim row with its dense rank by claim count within its state."""
    return dense_rank_within(load_clean_claims(spark, data_dir), ["presc_state"], "tx_cnt")


def upper_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, state and county names upper-cased."""
    cities = load_table(spark, data_dir, "us_cities")
    return cities.select(
        "city_id", *[upper_text(c).alias(c) for c in ("city", "state_name", "county_name")]
    )


def replace_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience texts with one leading '=' replaced by a space."""
    return _claims(spark, data_dir).select(
        "npi", "years_of_exp", F.regexp_replace("years_of_exp", "^=", " ").alias("replaced")
    )


def parse_int_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience texts parsed to whole years."""
    return _claims(spark, data_dir).select("npi", "years_of_exp", parse_years("years_of_exp").alias("years"))


def concat_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full prescriber names: last or organisation name, then first name."""
    raw = _claims(spark, data_dir)
    return raw.select("npi", full_name("nppes_provider_last_org_name", "nppes_provider_first_name").alias("presc_fullname"))


def is_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw row, whether the cost and the claim count are missing (NULL, or NaN for cost)."""
    raw = _claims(spark, data_dir)
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.select(
        "npi",
        "drug_name",
        is_missing("total_drug_cost", types["total_drug_cost"]).alias("cost_missing"),
        is_missing("total_claim_count", types["total_claim_count"]).alias("count_missing"),
    )


def token_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of space-separated postal-code pieces per city."""
    cities = load_table(spark, data_dir, "us_cities")
    return cities.select("city_id", "zips", token_count("zips").alias("zipcounts"))


# Reference SQL (DuckDB) for the steps whose result is a plain table.
ROW_COUNT_SQL = " UNION ALL ".join(f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in TABLES)

GLOBAL_MEAN_SQL = "SELECT avg(total_claim_count) AS mean_total_claim_count FROM presc_drug"

FILTER_NULL_SQL = "SELECT * FROM presc_drug WHERE npi IS NULL"

DROP_MISSING_SQL = "SELECT * FROM presc_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL"

TOKEN_COUNT_SQL = "SELECT city_id, zips, CAST(len(string_split(zips, ' ')) AS INTEGER) AS zipcounts FROM us_cities"

CONCAT_COLUMNS_SQL = (
    "SELECT npi, concat_ws(' ', nppes_provider_last_org_name, nppes_provider_first_name) AS presc_fullname"
    " FROM presc_drug"
)

DENSE_RANK_SQL = with_clean_claims(
    """
SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY tx_cnt DESC NULLS LAST) AS INTEGER) AS dense_rank
FROM clean_claims
"""
)

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (nppes_provider_last_org_name, nppes_provider_first_name) FROM presc_drug"

JOIN_INNER_SQL = with_clean_tables(
    """
, counts AS (SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts FROM clean_claims GROUP BY ALL)
SELECT c.*, n.* FROM clean_cities c, counts n WHERE state_id = presc_state AND city = presc_city
"""
)

GROUP_SUM_SQL = with_clean_claims(
    "SELECT presc_state, presc_city, CAST(sum(tx_cnt) AS BIGINT) AS tx_counts FROM clean_claims GROUP BY ALL"
)

REPLACE_PATTERN_SQL = """
SELECT npi, years_of_exp, CASE WHEN starts_with(years_of_exp, '=') THEN ' ' || substr(years_of_exp, 2) ELSE years_of_exp END
FROM presc_drug
"""
