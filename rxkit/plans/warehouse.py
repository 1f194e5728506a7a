"""The claims as a star schema: prescriber, drug and city tables, and a fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.plans.registry import LATEST_PRESCRIBER_PROFILE_SQL, latest_prescriber_profile
from rxkit.sinks import work_path
from rxkit.sources import load_table

#: Key of the member that stands for drugs and cities missing from their dimension.
UNKNOWN = -1


def _store_dimension(rows: DataFrame, key: str, path: str, unknown_member: bool) -> DataFrame:
    """Write ``rows`` with a key of their own and return them as stored.

    Keys are given while writing and read back from then on, so a task that runs again
    can't give a row another key.
    """
    keyed = rows.select(F.monotonically_increasing_id().alias(key), "*")
    if unknown_member:
        unknown = rows.sparkSession.range(1).select(
            F.lit(UNKNOWN).cast("long").alias(key), *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
        )
        keyed = keyed.unionByName(unknown)
    keyed.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def build_claims_warehouse(
    claims: DataFrame, profiles: DataFrame, catalog: DataFrame, cities: DataFrame, root: str
) -> dict[str, DataFrame]:
    """Write ``prescriber``, ``drug``, ``city`` and ``claim`` tables below ``root`` and return them.

    ``claims`` are clean claim rows and ``profiles`` the current registry entries.  The
    claim table has one row per claim row; each of its keys exists once in its dimension.
    Drugs match by upper-cased name.  Of several cities with a claim's state and name, the
    most populous one counts, then the one with the smallest id.  Fails if a table exists.
    """
    people = claims.select("presc_id").distinct().join(
        profiles.select(F.col("npi").alias("presc_id"), "entity_type", "specialty"), "presc_id", "left"
    )
    prescriber = _store_dimension(people, "prescriber_key", f"{root}/prescriber", False)
    drug = _store_dimension(catalog, "drug_key", f"{root}/drug", True)
    city = _store_dimension(cities, "city_key", f"{root}/city", True)

    drug_keys = drug.where(F.col("drug_key") != UNKNOWN).groupBy(F.col("drug_name").alias("__drug")).agg(F.min("drug_key").alias("drug_key"))
    # Missing populations order below all others.
    largest = F.max(F.struct("population", (-F.col("city_id")).alias("id"), "city_key"))
    city_keys = (
        city.where(F.col("city_key") != UNKNOWN)
        .groupBy(F.col("state_id").alias("presc_state"), F.upper("city").alias("presc_city"))
        .agg(largest.alias("c"))
        .select("presc_state", "presc_city", "c.city_key")
    )
    facts = (
        claims.withColumn("__drug", normal_key("drug_name"))
        .join(drug_keys, "__drug", "left")
        .join(city_keys, ["presc_state", "presc_city"], "left")
        .join(prescriber.select("presc_id", "prescriber_key"), "presc_id")
    )
    facts.select(
        "prescriber_key",
        F.coalesce("drug_key", F.lit(UNKNOWN)).alias("drug_key"),
        F.coalesce("city_key", F.lit(UNKNOWN)).alias("city_key"),
        "tx_cnt",
        "total_day_supply",
        "total_drug_cost",
    ).write.parquet(f"{root}/claim")
    return {"prescriber": prescriber, "drug": drug, "city": city, "claim": claims.sparkSession.read.parquet(f"{root}/claim")}


def claims_of_warehouse(tables: dict[str, DataFrame]) -> DataFrame:
    """The claim table with its keys resolved."""
    return (
        tables["claim"]
        .join(tables["drug"].select("drug_key", F.col("drug_name").alias("catalog_drug")), "drug_key")
        .join(tables["city"].select("city_key", "city_id"), "city_key")
        .join(tables["prescriber"], "prescriber_key")
        .select("presc_id", "entity_type", "specialty", "catalog_drug", "city_id", "tx_cnt", "total_drug_cost")
    )


def build_claims_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in a new folder and return its claims with their keys resolved."""
    tables = build_claims_warehouse(
        load_clean_claims(spark, data_dir),
        latest_prescriber_profile(load_table(spark, data_dir, "presc_registry")),
        load_table(spark, data_dir, "drug_catalog"),
        load_table(spark, data_dir, "us_cities"),
        work_path(spark, "warehouse"),
    )
    return claims_of_warehouse(tables)


BUILD_CLAIMS_WAREHOUSE_SQL = with_clean_claims(
    f"""
, profile AS ({LATEST_PRESCRIBER_PROFILE_SQL}),
place AS (
  SELECT state_id, upper(city) AS name, city_id FROM us_cities
  QUALIFY row_number() OVER (PARTITION BY state_id, upper(city) ORDER BY population DESC NULLS LAST, city_id) = 1
)
SELECT presc_id, entity_type, specialty, d.drug_name AS catalog_drug, city_id, tx_cnt, total_drug_cost
FROM clean_claims c
LEFT JOIN profile p ON p.npi = presc_id
LEFT JOIN drug_catalog d ON d.drug_name = upper(regexp_replace(c.drug_name, '^\\s+|\\s+$', '', 'g'))
LEFT JOIN place ON place.state_id = presc_state AND place.name = presc_city
"""
)
