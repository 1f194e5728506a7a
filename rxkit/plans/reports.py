"""The two headline reports: prescriber coverage by city and top prescribers by state.

City report plan: the claims are aggregated to one row per (state, city) with
an exact distinct prescriber count *before* the join, so the join sees at most
one row per claim city; the dimension side is bounded (one row per place) and
adaptive execution broadcasts it when its measured size is under the
broadcast threshold, else falls back to a sort-merge join.

Top prescribers plan: the experience filter runs in the scan stage, then a
dense rank per state compared with a literal k, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle, so a hot state ships only its top
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rxkit.functions import normal_spaces, token_count
from rxkit.operators import filter_range, group_count_distinct, top_k_per_group
from rxkit.plans.cleaning import load_clean_cities, load_clean_claims, with_clean_tables, with_clean_claims
from rxkit.sinks import work_path, write_files

CITY_REPORT_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("state_name", StringType()),
        StructField("county_name", StringType()),
        StructField("population", IntegerType()),
        StructField("zipcounts", IntegerType()),
        StructField("presc_counts", LongType()),
    ]
)

TOP_PRESCRIBERS_SCHEMA = StructType(
    [
        StructField("presc_id", LongType()),
        StructField("presc_fullname", StringType()),
        StructField("presc_state", StringType()),
        StructField("Country_name", StringType()),
        StructField("years_of_exp", IntegerType()),
        StructField("tx_cnt", LongType()),
        StructField("total_day_supply", LongType()),
        StructField("total_drug_cost", DoubleType()),
        StructField("dense_rank", IntegerType()),
    ]
)


def city_prescriber_counts(claims: DataFrame) -> DataFrame:
    """Distinct prescribers and summed claims per (presc_state, presc_city)."""
    return group_count_distinct(
        claims, ["presc_state", "presc_city"], "presc_id", "presc_counts", sums={"tx_counts": "tx_cnt"}
    )


def city_report(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Zip count and distinct prescribers for each clean city row with a match.

    ``cities`` is the clean dimension and ``claims`` the clean claim table.
    Matching is exact on state code and city name; repeated dimension rows
    each get the full count.
    """
    counts = city_prescriber_counts(claims)
    joined = cities.join(
        counts,
        (cities.state_id == counts.presc_state) & (cities.city == counts.presc_city),
        "inner",
    )
    return joined.select(
        cities.city,
        cities.state_name,
        cities.county_name,
        cities.population,
        token_count(cities.zips).alias("zipcounts"),
        counts.presc_counts,
    )


def city_report_normalized(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """City report matching city names and state codes by their normal form.

    Normal form: trimmed, inner white space collapsed, upper-cased.  Accents
    still matter and NULL matches nothing.
    """
    keyed_claims = claims.select(
        normal_spaces("presc_state").alias("k_state"),
        normal_spaces("presc_city").alias("k_city"),
        "presc_id",
    )
    counts = keyed_claims.groupBy("k_state", "k_city").agg(F.count_distinct("presc_id").alias("presc_counts"))
    keyed_cities = cities.select(
        normal_spaces("city").alias("city"),
        normal_spaces("state_id").alias("k_state"),
        "state_name",
        "county_name",
        "population",
        token_count("zips").alias("zipcounts"),
    )
    joined = keyed_cities.join(
        counts,
        (keyed_cities.k_state == counts.k_state) & (keyed_cities.city == counts.k_city),
        "inner",
    )
    return joined.select("city", "state_name", "county_name", "population", "zipcounts", "presc_counts")


def top_prescribers(claims: DataFrame, k: int = 5, min_years: int = 20, max_years: int = 50) -> DataFrame:
    """Per state, the claim rows with the ``k`` highest claim counts (dense rank, ties kept).

    Only rows with ``min_years <= years_of_exp <= max_years`` take part.  Rows
    are ranked, not per-prescriber totals, and no tie-breaker is added.
    """
    eligible = filter_range(claims, "years_of_exp", min_years, max_years).select(
        "presc_id",
        "presc_fullname",
        "presc_state",
        "Country_name",
        "years_of_exp",
        "tx_cnt",
        "total_day_supply",
        "total_drug_cost",
    )
    return top_k_per_group(eligible, ["presc_state"], [F.col("tx_cnt").desc_nulls_last()], k)


def export_csv_report(df: DataFrame, path: str, max_files: int = 5) -> str:
    """Write a report as gzip CSV with a header in at most ``max_files`` files.

    Fails when ``path`` already exists.
    """
    return write_files(df, path, fmt="csv", mode="errorifexists", compression="gzip", max_files=max_files)


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(path)


def export_and_keep(report: DataFrame, path: str) -> DataFrame:
    """Compute ``report`` once, export it as gzip CSV and return the same rows.

    The rows are checkpointed to the session's shared checkpoint folder
    first, so the export and the returned DataFrame read one stored result
    (CSV cannot tell an empty text from a missing one on the way back).
    """
    stored = report.checkpoint(eager=True)
    export_csv_report(stored, path)
    return stored


def city_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city report, export it as gzip CSV and return its rows."""
    report = city_report(load_clean_cities(spark, data_dir), load_clean_claims(spark, data_dir))
    return export_and_keep(report, work_path(spark, "city_report"))


def top_prescribers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top-prescriber report, export it as gzip CSV and return its rows."""
    report = top_prescribers(load_clean_claims(spark, data_dir))
    return export_and_keep(report, work_path(spark, "top_prescribers"))


def city_report_normalized_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_report_normalized(load_clean_cities(spark, data_dir), load_clean_claims(spark, data_dir))


# Reference SQL (DuckDB) for the reports.
CITY_REPORT_SQL = with_clean_tables(
    """
, counts AS (
  SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts
  FROM clean_claims GROUP BY presc_state, presc_city
)
SELECT c.city, c.state_name, c.county_name, c.population,
       CAST(len(string_split(c.zips, ' ')) AS INTEGER) AS zipcounts,
       CAST(k.presc_counts AS BIGINT) AS presc_counts
FROM clean_cities c JOIN counts k ON c.state_id = k.presc_state AND c.city = k.presc_city
"""
)

CITY_REPORT_NORMALIZED_SQL = with_clean_tables(
    """
, counts AS (
  SELECT upper(regexp_replace(regexp_replace(presc_state, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS ks,
         upper(regexp_replace(regexp_replace(presc_city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS kc,
         count(DISTINCT presc_id) AS presc_counts
  FROM clean_claims GROUP BY 1, 2
), cn AS (
  SELECT upper(regexp_replace(regexp_replace(city, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS city,
         upper(regexp_replace(regexp_replace(state_id, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS ks,
         state_name, county_name, population, zips
  FROM clean_cities
)
SELECT cn.city, cn.state_name, cn.county_name, cn.population,
       CAST(len(string_split(cn.zips, ' ')) AS INTEGER) AS zipcounts,
       CAST(k.presc_counts AS BIGINT) AS presc_counts
FROM cn JOIN counts k ON cn.ks = k.ks AND cn.city = k.kc
"""
)

TOP_PRESCRIBERS_SQL = with_clean_claims(
    """
, ranked AS (
  SELECT presc_id, presc_fullname, presc_state, Country_name, years_of_exp, tx_cnt,
         total_day_supply, total_drug_cost,
         CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY tx_cnt DESC NULLS LAST) AS INTEGER)
           AS dense_rank
  FROM clean_claims WHERE years_of_exp BETWEEN 20 AND 50
)
SELECT * FROM ranked WHERE dense_rank <= 5
"""
)
