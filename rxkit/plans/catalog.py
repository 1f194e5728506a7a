"""Reports that join the claims to the drug catalog.

The catalog holds one row per drug and does not grow with the claim volume,
so its join is planned by Spark as a broadcast hash join (its scanned size is
far below the broadcast threshold); were it ever larger, the same plan falls
back to a sort-merge join.  Claims are aggregated by drug key before the join
wherever the report allows, so the join sees one row per drug rather than one
per claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.functions import normal_key
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sources import load_table


def _keyed(claims: DataFrame) -> DataFrame:
    return claims.withColumn("drug_key", normal_key("drug_name"))


def opioid_prescriber_rates(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    per_drug = _keyed(claims).groupBy("presc_id", "drug_key").agg(F.sum("tx_cnt").alias("claims"))
    flags = catalog.select(F.col("drug_name").alias("drug_key"), "opioid_flag")
    joined = per_drug.join(flags, "drug_key", "left")
    agg = joined.groupBy("presc_id").agg(
        F.sum("claims").alias("total_claims"),
        F.coalesce(F.sum(F.when(F.col("opioid_flag"), F.col("claims"))), F.lit(0)).alias("opioid_claims"),
    )
    rate = F.when(F.col("total_claims") != 0, F.col("opioid_claims") / F.col("total_claims"))
    return agg.withColumn("opioid_rate", rate)


def opioid_rate_by_state(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    per_drug = _keyed(claims).groupBy("presc_state", "presc_id", "drug_key").agg(F.sum("tx_cnt").alias("claims"))
    flags = catalog.select(F.col("drug_name").alias("drug_key"), "opioid_flag")
    joined = per_drug.join(flags, "drug_key", "left")
    is_opioid = F.coalesce(F.col("opioid_flag"), F.lit(False))
    agg = joined.groupBy("presc_state").agg(
        F.sum("claims").alias("total_claims"),
        F.coalesce(F.sum(F.when(is_opioid, F.col("claims"))), F.lit(0)).alias("opioid_claims"),
        F.count_distinct(F.when(is_opioid, F.col("presc_id"))).alias("opioid_prescribers"),
    )
    rate = F.when(F.col("total_claims") != 0, F.col("opioid_claims") / F.col("total_claims"))
    return agg.select("presc_state", "total_claims", "opioid_claims", rate.alias("opioid_rate"), "opioid_prescribers")


def brand_generic_share(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    per_drug = _keyed(claims).groupBy("presc_state", "drug_key").agg(F.sum("tx_cnt").alias("claims"))
    brands = catalog.select(F.col("drug_name").alias("drug_key"), F.col("is_brand"), F.lit(True).alias("__known"))
    joined = per_drug.join(brands, "drug_key", "left")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("claims"))), F.lit(0))

    agg = joined.groupBy("presc_state").agg(
        total(F.col("is_brand")).alias("brand_claims"),
        total(~F.col("is_brand")).alias("generic_claims"),
        total(F.col("__known").isNull()).alias("unknown_claims"),
    )
    denom = F.col("brand_claims") + F.col("generic_claims")
    return agg.withColumn("brand_share", F.when(denom != 0, F.col("brand_claims") / denom))


def drug_cost_rank_within_class(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog drugs ranked within their class by cost per claim (rank with gaps)."""
    cost = F.when(~F.isnan("total_drug_cost"), F.col("total_drug_cost"))
    per_drug = _keyed(claims).groupBy("drug_key").agg(
        F.sum("tx_cnt").alias("total_claims"), F.sum(cost).alias("total_cost")
    )
    joined = catalog.select("drug_name", "drug_class").join(
        per_drug, catalog.drug_name == per_drug.drug_key, "inner"
    )
    kept = joined.where(F.col("total_claims") > 0).select(
        "drug_class",
        "drug_name",
        "total_claims",
        (F.col("total_cost") / F.col("total_claims")).alias("cost_per_claim"),
    )
    w = Window.partitionBy("drug_class").orderBy(F.col("cost_per_claim").desc_nulls_last())
    return kept.withColumn("class_rank", F.rank().over(w))


def drug_name_normalization_audit(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    names = raw.where(F.col("drug_name").isNotNull()).groupBy(F.col("drug_name").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("claim_rows")
    )
    names = names.withColumn("normal_name", normal_key("raw_name"))
    known = catalog.select(F.col("drug_name").alias("__cat"))
    by_normal = names.join(known, names.normal_name == known.__cat, "left").withColumn(
        "in_catalog", F.col("__cat").isNotNull()
    ).drop("__cat")
    known_raw = catalog.select(F.col("drug_name").alias("__raw"))
    both = by_normal.join(known_raw, by_normal.raw_name == known_raw.__raw, "left").withColumn(
        "exact_in_catalog", F.col("__raw").isNotNull()
    )
    return both.select("raw_name", "normal_name", "in_catalog", "exact_in_catalog", "claim_rows")


def _inputs(spark: SparkSession, data_dir: str):
    return load_clean_claims(spark, data_dir), load_table(spark, data_dir, "drug_catalog")


def opioid_prescriber_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opioid_prescriber_rates(*_inputs(spark, data_dir))


def opioid_rate_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return opioid_rate_by_state(*_inputs(spark, data_dir))


def brand_generic_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return brand_generic_share(*_inputs(spark, data_dir))


def drug_cost_rank_within_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_cost_rank_within_class(*_inputs(spark, data_dir))


def drug_name_normalization_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_name_normalization_audit(
        load_table(spark, data_dir, "presc_drug"), load_table(spark, data_dir, "drug_catalog")
    )


_KEY = "upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

OPIOID_PRESCRIBER_RATES_SQL = with_clean_claims(
    f"""
, j AS (
  SELECT c.presc_id, c.tx_cnt, d.opioid_flag
  FROM clean_claims c LEFT JOIN drug_catalog d ON d.drug_name = {_KEY.format('c.drug_name')}
)
SELECT presc_id, CAST(sum(tx_cnt) AS BIGINT) AS total_claims,
       CAST(coalesce(sum(CASE WHEN opioid_flag THEN tx_cnt END), 0) AS BIGINT) AS opioid_claims,
       CASE WHEN sum(tx_cnt) <> 0 THEN coalesce(sum(CASE WHEN opioid_flag THEN tx_cnt END), 0) / sum(tx_cnt) END
         AS opioid_rate
FROM j GROUP BY presc_id
"""
)

OPIOID_RATE_BY_STATE_SQL = with_clean_claims(
    f"""
, j AS (
  SELECT c.presc_state, c.presc_id, c.tx_cnt, coalesce(d.opioid_flag, false) AS op
  FROM clean_claims c LEFT JOIN drug_catalog d ON d.drug_name = {_KEY.format('c.drug_name')}
)
SELECT presc_state, CAST(sum(tx_cnt) AS BIGINT) AS total_claims,
       CAST(coalesce(sum(CASE WHEN op THEN tx_cnt END), 0) AS BIGINT) AS opioid_claims,
       CASE WHEN sum(tx_cnt) <> 0 THEN coalesce(sum(CASE WHEN op THEN tx_cnt END), 0) / sum(tx_cnt) END
         AS opioid_rate,
       count(DISTINCT CASE WHEN op THEN presc_id END) AS opioid_prescribers
FROM j GROUP BY presc_state
"""
)

BRAND_GENERIC_SHARE_SQL = with_clean_claims(
    f"""
, j AS (
  SELECT c.presc_state, c.tx_cnt, d.is_brand, d.drug_name AS cat
  FROM clean_claims c LEFT JOIN drug_catalog d ON d.drug_name = {_KEY.format('c.drug_name')}
), a AS (
  SELECT presc_state,
         CAST(coalesce(sum(CASE WHEN is_brand THEN tx_cnt END), 0) AS BIGINT) AS brand_claims,
         CAST(coalesce(sum(CASE WHEN NOT is_brand THEN tx_cnt END), 0) AS BIGINT) AS generic_claims,
         CAST(coalesce(sum(CASE WHEN cat IS NULL THEN tx_cnt END), 0) AS BIGINT) AS unknown_claims
  FROM j GROUP BY presc_state
)
SELECT *, CASE WHEN brand_claims + generic_claims <> 0
               THEN brand_claims / (brand_claims + generic_claims) END AS brand_share
FROM a
"""
)

DRUG_COST_RANK_WITHIN_CLASS_SQL = with_clean_claims(
    f"""
, p AS (
  SELECT {_KEY.format('drug_name')} AS k, sum(tx_cnt) AS total_claims,
         sum(CASE WHEN NOT (lower(CAST(total_drug_cost AS VARCHAR)) = 'nan') THEN total_drug_cost END) AS total_cost
  FROM clean_claims GROUP BY 1
), j AS (
  SELECT d.drug_class, d.drug_name, CAST(p.total_claims AS BIGINT) AS total_claims,
         p.total_cost / p.total_claims AS cost_per_claim
  FROM drug_catalog d JOIN p ON p.k = d.drug_name WHERE p.total_claims > 0
)
SELECT *, CAST(rank() OVER (PARTITION BY drug_class ORDER BY cost_per_claim DESC NULLS LAST) AS INTEGER) AS class_rank
FROM j
"""
)

DRUG_NAME_NORMALIZATION_AUDIT_SQL = f"""
WITH n AS (
  SELECT drug_name AS raw_name, {_KEY.format('drug_name')} AS normal_name, count(*) AS claim_rows
  FROM presc_drug WHERE drug_name IS NOT NULL GROUP BY 1, 2
)
SELECT raw_name, normal_name,
       normal_name IN (SELECT drug_name FROM drug_catalog WHERE drug_name IS NOT NULL) AS in_catalog,
       raw_name IN (SELECT drug_name FROM drug_catalog WHERE drug_name IS NOT NULL) AS exact_in_catalog,
       claim_rows
FROM n
"""
