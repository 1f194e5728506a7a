"""Totals fit for publication: no row tells anything about a single prescriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.plans.registry import VERSION_ORDER, latest_prescriber_profile
from rxkit.sinks.workspace import stored
from rxkit.sources import load_table

LEVELS = ["specialty", "state", "city"]


def public_totals(claims: DataFrame, registry: DataFrame, least: int = 11) -> DataFrame:
    """Prescribers, claims and cost by specialty and place, at least ``least`` prescribers a row.

    Groups too small for their city are added up by state, then by specialty, then all
    together, so each prescriber counts in one row; a rest that is still too small is
    withheld.  Prescribers without a registry entry join at the last level.
    """
    cost = F.coalesce(F.nanvl("total_drug_cost", F.lit(0.0)), F.lit(0.0))
    per = claims.groupBy(F.col("presc_id").alias("npi")).agg(F.sum("tx_cnt").alias("claims"), F.sum(cost).alias("cost"))
    profiles = latest_prescriber_profile(registry).select("npi", F.lit(True).alias("known"), *[normal_key(c).alias(c) for c in LEVELS])
    totals = [F.sum(c).alias(c) for c in ("prescribers", "claims", "cost")]
    groups = per.join(profiles, "npi", "left").withColumn("prescribers", F.lit(1)).groupBy("known", *LEVELS).agg(*totals)
    groups = stored(claims.sparkSession, groups, "prescriber-groups")
    enough = F.col("prescribers") >= least
    left, unknown, published = groups.where("known"), groups.where("known IS NULL"), []
    for kept in (3, 2, 1, 0):
        if kept == 0:
            left = left.unionByName(unknown, allowMissingColumns=True)
        left = left.groupBy(*LEVELS[:kept]).agg(*totals)
        named = [F.col(c) if c in LEVELS[:kept] else F.lit(None).cast("string").alias(c) for c in LEVELS]
        published.append(left.where(enough).select(*named, "prescribers", "claims", "cost"))
        left = left.where(~enough)
    first, *others = published
    for other in others:
        first = first.union(other)
    return first


def public_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return public_totals(load_clean_claims(spark, data_dir), load_table(spark, data_dir, "presc_registry"))


# Reference SQL (DuckDB): prescribers one by one, each at the first level where the group is large enough.
def _level(name: str, before: str, columns: list[str]) -> str:
    where = "WHERE known" if columns else ""
    over = f"PARTITION BY {', '.join(columns)}" if columns else ""
    return f"{name} AS (SELECT *, count(*) OVER ({over}) AS n FROM {before} {where})"


_KEY = "upper(regexp_replace({0}, '^\\s+|\\s+$', '', 'g')) AS {0}"
PUBLIC_TOTALS_SQL = with_clean_claims(
    f"""
, per AS (
  SELECT presc_id AS npi, CAST(sum(tx_cnt) AS BIGINT) AS claims,
         sum(CASE WHEN isfinite(total_drug_cost) THEN total_drug_cost ELSE 0 END) AS cost
  FROM clean_claims GROUP BY 1
), latest AS (
  SELECT npi, true AS known, {", ".join(_KEY.format(c) for c in LEVELS)} FROM presc_registry
  QUALIFY row_number() OVER (PARTITION BY npi ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER)}) = 1
), p AS (SELECT per.*, coalesce(known, false) AS known, specialty, state, city FROM per LEFT JOIN latest USING (npi)),
{_level("l3", "p", LEVELS)},
{_level("l2", "(SELECT * EXCLUDE (n) FROM l3 WHERE n < 11)", LEVELS[:2])},
{_level("l1", "(SELECT * EXCLUDE (n) FROM l2 WHERE n < 11)", LEVELS[:1])},
{_level("l0", "(SELECT * EXCLUDE (n) FROM l1 WHERE n < 11 UNION ALL SELECT * FROM p WHERE NOT known)", [])},
u AS (
  SELECT specialty, state, city, claims, cost FROM l3 WHERE n > 10
  UNION ALL SELECT specialty, state, NULL, claims, cost FROM l2 WHERE n > 10
  UNION ALL SELECT specialty, NULL, NULL, claims, cost FROM l1 WHERE n > 10
  UNION ALL SELECT NULL, NULL, NULL, claims, cost FROM l0 WHERE n > 10
)
SELECT specialty, state, city, count(*) AS prescribers, CAST(sum(claims) AS BIGINT) AS claims, sum(cost) AS cost FROM u GROUP BY ALL
"""
)
