"""Aggregate reports over the clean claim table.

All of these are hash aggregations keyed by state, city, drug, specialty or
prescriber.  Spark merges partial aggregates on the map side, so hot keys
(the large state, the large organisation, the most common drug) shrink to one
row per task before any shuffle.  Exact distinct counts are planned as a
partial de-duplication on (key, presc_id) followed by a count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key
from rxkit.operators import top_k_per_group
from rxkit.operators.quantiles import exact_median_by
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sources import load_table


def usable_cost(c: str = "total_drug_cost"):
    """Cost with NaN treated as missing, so sums skip it."""
    return F.when(~F.isnan(F.col(c)), F.col(c))


def city_claim_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("presc_state", "presc_city").agg(
        F.count_distinct("presc_id").alias("presc_counts"),
        F.sum("tx_cnt").alias("tx_counts"),
        F.count(F.lit(1)).alias("claim_rows"),
    )


def claims_rollup_state_city(claims: DataFrame) -> DataFrame:
    """Totals per (state, city), per state and overall in one ``ROLLUP``.

    ``grouping_id`` tells a NULL key from a rolled-up one.
    """
    agg = claims.rollup("presc_state", "presc_city").agg(
        F.grouping_id().alias("gid"),
        F.count_distinct("presc_id").alias("prescribers"),
        F.sum("tx_cnt").alias("total_claims"),
    )
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), "presc_state", "presc_city", "prescribers", "total_claims")


def state_claim_summary(claims: DataFrame) -> DataFrame:
    agg = claims.groupBy("presc_state").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("tx_cnt").alias("total_claims"),
        F.sum(usable_cost()).alias("total_cost"),
    )
    per_claim = F.when(F.col("total_claims") != 0, F.col("total_cost") / F.col("total_claims"))
    return agg.withColumn("cost_per_claim", per_claim)


def drug_summary(claims: DataFrame) -> DataFrame:
    agg = claims.groupBy(normal_key("drug_name").alias("drug_name")).agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.sum("tx_cnt").alias("total_claims"),
        F.sum("total_day_supply").alias("total_day_supply"),
        F.sum(usable_cost()).alias("total_cost"),
    )
    per_day = F.when(F.col("total_day_supply") != 0, F.col("total_cost") / F.col("total_day_supply"))
    return agg.withColumn("cost_per_day", per_day)


def top_drugs_by_state(claims: DataFrame, k: int = 10) -> DataFrame:
    """Per state, drugs ranked by summed claims (rank with gaps, ties kept)."""
    totals = claims.groupBy("presc_state", normal_key("drug_name").alias("drug_name")).agg(
        F.sum("tx_cnt").alias("total_claims")
    )
    return top_k_per_group(
        totals, ["presc_state"], [F.col("total_claims").desc_nulls_last()], k, name="rank", method="rank"
    )


def prescriber_totals(claims: DataFrame) -> DataFrame:
    return claims.groupBy("presc_id").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_distinct(normal_key("drug_name")).alias("drugs"),
        F.sum("tx_cnt").alias("total_claims"),
        F.sum("total_day_supply").alias("total_day_supply"),
        F.sum(usable_cost()).alias("total_cost"),
    )


def top_prescribers_by_total(claims: DataFrame, k: int = 5, min_years: int = 20, max_years: int = 50) -> DataFrame:
    """Per state, prescribers dense-ranked by their summed claims, ties kept."""
    totals = (
        claims.where(F.col("years_of_exp").between(min_years, max_years))
        .groupBy("presc_state", "presc_id")
        .agg(F.min("presc_fullname").alias("presc_fullname"), F.sum("tx_cnt").alias("total_claims"))
    )
    ranked = top_k_per_group(totals, ["presc_state"], [F.col("total_claims").desc_nulls_last()], k)
    return ranked.select("presc_state", "presc_id", "presc_fullname", "total_claims", "dense_rank")


def specialty_cost_share(claims: DataFrame) -> DataFrame:
    """Cost per specialty and its share of all cost.

    The overall total is a scalar subquery over the (small) grouped result,
    not a window over the whole table, so no single task sees every row.
    """
    per = claims.groupBy("presc_spclt").agg(
        F.count_distinct("presc_id").alias("prescribers"), F.sum(usable_cost()).alias("total_cost")
    )
    overall = per.agg(F.sum("total_cost")).scalar()
    return per.withColumn("cost_share", F.when(overall != 0, F.col("total_cost") / overall))


def experience_band_summary(claims: DataFrame) -> DataFrame:
    band = (F.floor(F.col("years_of_exp") / 10) * 10).cast("int")
    agg = claims.groupBy(band.alias("band")).agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.count(F.lit(1)).alias("claim_rows"),
        F.sum("tx_cnt").alias("total_claims"),
        F.count("tx_cnt").alias("__n"),
    )
    mean = F.when(F.col("__n") > 0, F.col("total_claims") / F.col("__n"))
    return agg.select("band", "prescribers", "claim_rows", "total_claims", mean.alias("mean_claims"))


def senior_share_by_drug(raw: DataFrame) -> DataFrame:
    used = raw.where(
        F.col("drug_name").isNotNull()
        & F.col("total_claim_count").isNotNull()
        & F.col("total_claim_count_ge65").isNotNull()
    )
    agg = used.groupBy(normal_key("drug_name").alias("drug_name")).agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.sum("total_claim_count").alias("claims"),
        F.sum("total_claim_count_ge65").alias("claims_ge65"),
    )
    return agg.withColumn("senior_share", F.when(F.col("claims") != 0, F.col("claims_ge65") / F.col("claims")))


def cost_outliers(claims: DataFrame, factor: float = 10.0) -> DataFrame:
    """Claim rows whose cost per day exceeds ``factor`` times their drug's median.

    The per-drug median is exact and computed without gathering a drug's
    values in one buffer (see ``exact_median_by``); the medians (one row per
    drug) are then joined back to the rows.
    """
    eligible = claims.where(
        (F.col("total_day_supply") > 0) & F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost")
    ).select(
        "presc_id",
        normal_key("drug_name").alias("drug_name"),
        "total_drug_cost",
        (F.col("total_drug_cost") / F.col("total_day_supply")).alias("cost_per_day"),
    )
    medians = exact_median_by(eligible, "drug_name", "cost_per_day", name="drug_median")
    joined = eligible.join(medians, "drug_name").where(
        (F.col("drug_median") > 0) & (F.col("cost_per_day") > F.lit(factor) * F.col("drug_median"))
    )
    return joined.select(
        "presc_id",
        "drug_name",
        "total_drug_cost",
        "cost_per_day",
        "drug_median",
        (F.col("cost_per_day") / F.col("drug_median")).alias("ratio"),
    )


def prescriber_drug_concentration(claims: DataFrame) -> DataFrame:
    """Top drug, its share and the sum of squared shares per prescriber.

    Two hash aggregations: (prescriber, drug) sums, then per prescriber.  The
    top drug is ``min(struct(-claims, key))``, which breaks ties by the smaller
    key without a sort or window.
    """
    per_drug = claims.groupBy("presc_id", normal_key("drug_name").alias("drug")).agg(
        F.sum("tx_cnt").alias("claims")
    )
    per = per_drug.groupBy("presc_id").agg(
        F.count(F.lit(1)).alias("drugs"),
        F.sum("claims").alias("total"),
        F.sum(F.col("claims").cast("double") * F.col("claims").cast("double")).alias("sq"),
        F.min(F.when(F.col("claims").isNotNull(), F.struct((-F.col("claims")).alias("neg"), F.col("drug").alias("drug")))).alias("top"),
    )
    total = F.col("total").cast("double")
    return per.where(F.col("total") > 0).select(
        "presc_id",
        "drugs",
        F.col("top.drug").alias("top_drug"),
        ((-F.col("top.neg")) / total).alias("top_share"),
        (F.col("sq") / (total * total)).alias("concentration"),
    )


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_clean_claims(spark, data_dir)


def city_claim_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_claim_totals(_clean(spark, data_dir))


def claims_rollup_state_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_rollup_state_city(_clean(spark, data_dir))


def state_claim_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_claim_summary(_clean(spark, data_dir))


def drug_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_summary(_clean(spark, data_dir))


def top_drugs_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_drugs_by_state(_clean(spark, data_dir))


def prescriber_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescriber_totals(_clean(spark, data_dir))


def top_prescribers_by_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_prescribers_by_total(_clean(spark, data_dir))


def specialty_cost_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return specialty_cost_share(_clean(spark, data_dir))


def experience_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_band_summary(_clean(spark, data_dir))


def senior_share_by_drug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return senior_share_by_drug(load_table(spark, data_dir, "presc_drug"))


def cost_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_outliers(_clean(spark, data_dir))


def prescriber_drug_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescriber_drug_concentration(_clean(spark, data_dir))


# Reference SQL (DuckDB).  ``k(x)`` below stands for trim-and-upper-case.
_KEY = "upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"
_COST = "CASE WHEN NOT (lower(CAST(total_drug_cost AS VARCHAR)) = 'nan') THEN total_drug_cost END"

CITY_CLAIM_TOTALS_SQL = with_clean_claims(
    """
SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts,
       CAST(sum(tx_cnt) AS BIGINT) AS tx_counts, count(*) AS claim_rows
FROM clean_claims GROUP BY presc_state, presc_city
"""
)

CLAIMS_ROLLUP_STATE_CITY_SQL = with_clean_claims(
    """
SELECT 'city' AS level, presc_state, presc_city, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(tx_cnt) AS BIGINT) AS total_claims
FROM clean_claims GROUP BY presc_state, presc_city
UNION ALL
SELECT 'state', presc_state, NULL, count(DISTINCT presc_id), CAST(sum(tx_cnt) AS BIGINT)
FROM clean_claims GROUP BY presc_state
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT presc_id), CAST(sum(tx_cnt) AS BIGINT) FROM clean_claims
"""
)

STATE_CLAIM_SUMMARY_SQL = with_clean_claims(
    f"""
SELECT presc_state, count(DISTINCT presc_id) AS prescribers, count(*) AS claim_rows,
       CAST(sum(tx_cnt) AS BIGINT) AS total_claims, sum({_COST}) AS total_cost,
       CASE WHEN sum(tx_cnt) <> 0 THEN sum({_COST}) / sum(tx_cnt) END AS cost_per_claim
FROM clean_claims GROUP BY presc_state
"""
)

DRUG_SUMMARY_SQL = with_clean_claims(
    f"""
SELECT {_KEY.format('drug_name')} AS drug_name, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(tx_cnt) AS BIGINT) AS total_claims, CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply,
       sum({_COST}) AS total_cost,
       CASE WHEN sum(total_day_supply) <> 0 THEN sum({_COST}) / sum(total_day_supply) END AS cost_per_day
FROM clean_claims GROUP BY 1
"""
)

TOP_DRUGS_BY_STATE_SQL = with_clean_claims(
    f"""
, totals AS (
  SELECT presc_state, {_KEY.format('drug_name')} AS drug_name, CAST(sum(tx_cnt) AS BIGINT) AS total_claims
  FROM clean_claims GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY presc_state ORDER BY total_claims DESC NULLS LAST) AS INTEGER) AS rank
  FROM totals
)
SELECT presc_state, drug_name, total_claims, rank FROM ranked WHERE rank <= 10
"""
)

PRESCRIBER_TOTALS_SQL = with_clean_claims(
    f"""
SELECT presc_id, count(*) AS claim_rows, count(DISTINCT {_KEY.format('drug_name')}) AS drugs,
       CAST(sum(tx_cnt) AS BIGINT) AS total_claims, CAST(sum(total_day_supply) AS BIGINT) AS total_day_supply,
       sum({_COST}) AS total_cost
FROM clean_claims GROUP BY presc_id
"""
)

TOP_PRESCRIBERS_BY_TOTAL_SQL = with_clean_claims(
    """
, totals AS (
  SELECT presc_state, presc_id, min(presc_fullname) AS presc_fullname, CAST(sum(tx_cnt) AS BIGINT) AS total_claims
  FROM clean_claims WHERE years_of_exp BETWEEN 20 AND 50 GROUP BY presc_state, presc_id
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY total_claims DESC NULLS LAST) AS INTEGER)
           AS dense_rank
  FROM totals
)
SELECT presc_state, presc_id, presc_fullname, total_claims, dense_rank FROM ranked WHERE dense_rank <= 5
"""
)

SPECIALTY_COST_SHARE_SQL = with_clean_claims(
    f"""
, per AS (
  SELECT presc_spclt, count(DISTINCT presc_id) AS prescribers, sum({_COST}) AS total_cost
  FROM clean_claims GROUP BY presc_spclt
)
SELECT presc_spclt, prescribers, total_cost, total_cost / (SELECT sum(total_cost) FROM per) AS cost_share FROM per
"""
)

EXPERIENCE_BAND_SUMMARY_SQL = with_clean_claims(
    """
SELECT CAST(floor(years_of_exp / 10) * 10 AS INTEGER) AS band, count(DISTINCT presc_id) AS prescribers,
       count(*) AS claim_rows, CAST(sum(tx_cnt) AS BIGINT) AS total_claims,
       sum(tx_cnt) / count(tx_cnt) AS mean_claims
FROM clean_claims GROUP BY 1
"""
)

SENIOR_SHARE_BY_DRUG_SQL = f"""
SELECT {_KEY.format('drug_name')} AS drug_name, count(*) AS rows_used,
       CAST(sum(total_claim_count) AS BIGINT) AS claims, CAST(sum(total_claim_count_ge65) AS BIGINT) AS claims_ge65,
       CASE WHEN sum(total_claim_count) <> 0 THEN sum(total_claim_count_ge65) / sum(total_claim_count) END
         AS senior_share
FROM presc_drug
WHERE drug_name IS NOT NULL AND total_claim_count IS NOT NULL AND total_claim_count_ge65 IS NOT NULL
GROUP BY 1
"""

COST_OUTLIERS_SQL = with_clean_claims(
    f"""
, e AS (
  SELECT presc_id, {_KEY.format('drug_name')} AS drug_name, total_drug_cost,
         total_drug_cost / total_day_supply AS cost_per_day
  FROM clean_claims
  WHERE total_day_supply > 0 AND total_drug_cost IS NOT NULL AND NOT (lower(CAST(total_drug_cost AS VARCHAR)) = 'nan')
), m AS (
  SELECT drug_name, median(cost_per_day) AS drug_median FROM e GROUP BY drug_name
)
SELECT e.presc_id, e.drug_name, e.total_drug_cost, e.cost_per_day, m.drug_median,
       e.cost_per_day / m.drug_median AS ratio
FROM e JOIN m USING (drug_name)
WHERE m.drug_median > 0 AND e.cost_per_day > 10 * m.drug_median
"""
)

PRESCRIBER_DRUG_CONCENTRATION_SQL = with_clean_claims(
    f"""
, pd AS (
  SELECT presc_id, {_KEY.format('drug_name')} AS drug, sum(tx_cnt) AS claims FROM clean_claims GROUP BY 1, 2
), t AS (
  SELECT presc_id, count(*) AS drugs, sum(claims) AS total FROM pd GROUP BY presc_id
), top AS (
  SELECT presc_id, drug, claims,
         row_number() OVER (PARTITION BY presc_id ORDER BY claims DESC, drug ASC) AS rn
  FROM pd WHERE claims IS NOT NULL
)
SELECT t.presc_id, t.drugs, top.drug AS top_drug, top.claims / t.total AS top_share,
       (SELECT sum((pd.claims / t.total) * (pd.claims / t.total)) FROM pd WHERE pd.presc_id = t.presc_id)
         AS concentration
FROM t JOIN top ON t.presc_id = top.presc_id AND top.rn = 1
WHERE t.total > 0
"""
)
