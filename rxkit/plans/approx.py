"""Sketch-based dashboards and sampling over the clean claims.

HyperLogLog++ distinct counts and Greenwald-Khanna quantile summaries are
mergeable, so Spark aggregates them partially on the map side and ships one
small sketch per group and task.  Heavy hitters are found with an exact
per-drug sum, which is itself a partially aggregated hash aggregation with one
row per drug; it meets any error bound a sketch would.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key, utc_month
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sinks import work_path
from rxkit.sources import load_table


def approx_distinct_prescribers_by_city(claims: DataFrame, rsd: float = 0.02) -> DataFrame:
    return claims.groupBy("presc_state", "presc_city").agg(
        F.approx_count_distinct("presc_id", rsd).alias("approx_prescribers"),
        F.count(F.lit(1)).alias("claim_rows"),
    )


def approx_cost_percentiles_by_state(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    usable = claims.where(F.col("total_drug_cost").isNotNull() & ~F.isnan("total_drug_cost"))
    q = usable.groupBy("presc_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("total_drug_cost", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select(
        "presc_state", "rows", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_top_drugs(claims: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drugs holding at least ``min_share`` of all claims, with their claim totals."""
    per = claims.groupBy(normal_key("drug_name").alias("drug_name")).agg(F.sum("tx_cnt").alias("approx_claims"))
    total = per.agg(F.sum("approx_claims")).scalar()
    return per.where(F.col("approx_claims") >= F.lit(min_share) * total)


def sample_claims_by_state(claims: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of each state's rows with probability ``fraction``.

    A row is kept by a seeded hash of its columns, so each state's sample size is
    binomial around ``fraction * n``, and the same rows give the same sample however
    they are split over files and tasks.  Exact copies stay or go together.
    """
    share = F.pmod(F.xxhash64(F.lit(seed), *claims.columns), F.lit(1 << 32)) / F.lit(float(1 << 32))
    picked = claims.where(share < F.lit(fraction))
    return picked.select("presc_id", "presc_state", "drug_name", "tx_cnt")


def add_month_summaries(fills: DataFrame, folder: str, precision: int = 16) -> None:
    """Store a summary of the prescribers of each month in ``folder`` that comes after the months it holds.

    A summary is a theta sketch of at most 2 ** ``precision`` ids, however many
    prescribers there are.  Only fills of the new months are read.
    """
    stored = month_summaries(fills.sparkSession, folder)
    last = None if stored is None else stored.agg(F.max("month")).first()[0]
    new = fills.where(F.col("npi").isNotNull())
    if last is not None:
        # A plain comparison with a timestamp, so that it reaches the file reader.
        until = (last.replace(day=28) + timedelta(days=4)).replace(day=1)
        new = new.where(F.col("filled_at") >= F.timestamp_seconds(F.lit((until - date(1970, 1, 1)).days * 86_400)))
    summaries = new.groupBy(utc_month("filled_at").alias("month")).agg(
        F.theta_sketch_agg("npi", F.lit(precision)).alias("prescribers")
    )
    summaries.repartition(1).write.mode("append").parquet(folder)


def month_summaries(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored summaries (``month, prescribers``), or None if ``folder`` doesn't exist yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return None
    return spark.read.schema("month date, prescribers binary").parquet(folder)


def prescribers_active_in_both_months(summaries: DataFrame) -> DataFrame:
    """For any two months, the estimated number of prescribers active in each and in both.

    The summaries are small and there is one per month, so comparing every two of them
    reads no fills.
    """
    a, b = (summaries.select(F.col("month").alias(f"month_{x}"), F.col("prescribers").alias(x)) for x in "ab")
    pairs = a.join(b, F.col("month_a") < F.col("month_b"))

    def number(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).alias(name)

    return pairs.select(
        "month_a",
        "month_b",
        number(F.col("a"), "active_a"),
        number(F.col("b"), "active_b"),
        number(F.theta_intersection("a", "b"), "active_in_both"),
    )


def prescribers_active_in_both_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarises the months of the table ``patient_fills`` in a new folder and compares them."""
    folder = work_path(spark, "active-prescribers")
    add_month_summaries(load_table(spark, data_dir, "patient_fills"), folder)
    return prescribers_active_in_both_months(month_summaries(spark, folder))


def approx_distinct_prescribers_by_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_prescribers_by_city(load_clean_claims(spark, data_dir))


def approx_cost_percentiles_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cost_percentiles_by_state(load_clean_claims(spark, data_dir))


def approx_top_drugs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_drugs(load_clean_claims(spark, data_dir))


def sample_claims_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_claims_by_state(load_clean_claims(spark, data_dir))


# Reference SQL (DuckDB) for the heavy hitters, whose totals here are exact.
APPROX_TOP_DRUGS_SQL = with_clean_claims(
    """
, per AS (
  SELECT upper(regexp_replace(drug_name, '^\\s+|\\s+$', '', 'g')) AS drug_name, CAST(sum(tx_cnt) AS BIGINT) AS approx_claims
  FROM clean_claims GROUP BY 1
)
SELECT * FROM per WHERE approx_claims >= 0.01 * (SELECT sum(approx_claims) FROM per)
"""
)
