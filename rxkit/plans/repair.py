"""Repairs of misspelled drug and city names on the clean claims.

Claims with a misspelled name drop out of every report that joins the drug catalog or
the city dimension.  A name is repaired when exactly one known name is a single
character away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key, normal_spaces
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sources import load_table


def _with_one_left_out(text: Column) -> Column:
    """The text itself and the text without each one of its characters."""
    size = F.length(text)

    def without(i):
        return F.when(i == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, size)))

    return F.array_distinct(F.transform(F.sequence(F.lit(0), size), without))


def single_edit_repairs(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``area, text, repaired`` for each unknown text with one known name a character away.

    ``texts`` has ``area`` and ``text``, ``known`` has ``area`` and ``name``; names count
    within their area only.  Two texts that differ by one inserted, deleted or replaced
    character agree once a character is left out of one or both, so candidates meet in an
    equality join and no text is compared with every name.
    """
    known = known.distinct()
    unknown = texts.distinct().join(known.withColumnRenamed("name", "text"), ["area", "text"], "left_anti")
    left = unknown.select("area", "text", F.explode(_with_one_left_out(F.col("text"))).alias("part"))
    right = known.select("area", "name", F.explode(_with_one_left_out(F.col("name"))).alias("part"))
    close = left.join(right, ["area", "part"]).where(F.levenshtein("text", "name") == 1)
    names = close.groupBy("area", "text").agg(F.min("name").alias("repaired"), F.max("name").alias("__last"))
    return names.where(F.col("repaired") == F.col("__last")).drop("__last")


def repair_claim_names(claims: DataFrame, cities: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every clean claim row with its city and drug name as the dimensions spell them.

    ``city`` and ``drug`` hold the normal form (trimmed, single spaces, upper case), repaired
    where possible.  Cities are looked up in the claim's own state.
    """
    rows = claims.select(
        "presc_id",
        "presc_state",
        "presc_city",
        "drug_name",
        normal_key("presc_state").alias("__state"),
        normal_spaces("presc_city").alias("__city"),
        normal_spaces("drug_name").alias("__drug"),
    )
    city_names = single_edit_repairs(
        rows.select(F.col("__state").alias("area"), F.col("__city").alias("text")),
        cities.select(F.col("state_id").alias("area"), normal_spaces("city").alias("name")),
    ).select(F.col("area").alias("__state"), F.col("text").alias("__city"), F.col("repaired").alias("__new_city"))
    drug_names = single_edit_repairs(
        rows.select(F.lit("").alias("area"), F.col("__drug").alias("text")),
        catalog.select(F.lit("").alias("area"), normal_spaces("drug_name").alias("name")),
    ).select(F.col("text").alias("__drug"), F.col("repaired").alias("__new_drug"))
    repaired = rows.join(city_names, ["__state", "__city"], "left").join(drug_names, "__drug", "left")
    return repaired.select(
        "presc_id",
        "presc_state",
        "presc_city",
        F.coalesce("__new_city", "__city").alias("city"),
        "drug_name",
        F.coalesce("__new_drug", "__drug").alias("drug"),
    )


def repair_claim_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_claim_names(
        load_clean_claims(spark, data_dir),
        load_table(spark, data_dir, "us_cities"),
        load_table(spark, data_dir, "drug_catalog"),
    )


def _normal_sql(column: str) -> str:
    return f"upper(regexp_replace(regexp_replace({column}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))"


# Compares every unknown text with every known name, character by character.
REPAIR_CLAIM_NAMES_SQL = with_clean_claims(
    f"""
, r AS (
  SELECT *, upper(regexp_replace(presc_state, '^\\s+|\\s+$', '', 'g')) AS s,
         {_normal_sql("presc_city")} AS c, {_normal_sql("drug_name")} AS d
  FROM clean_claims
), known AS (
  SELECT DISTINCT state_id AS area, {_normal_sql("city")} AS name FROM us_cities
  UNION SELECT '', {_normal_sql("drug_name")} FROM drug_catalog
), texts AS (
  SELECT s AS area, c AS t FROM r UNION SELECT '', d FROM r
), fixes AS (
  SELECT x.area, t, min(name) AS fixed
  FROM (SELECT * FROM texts WHERE (area, t) NOT IN (SELECT (area, name) FROM known WHERE name IS NOT NULL)) x
  JOIN known k ON k.area = x.area AND abs(length(t) - length(name)) <= 1 AND len(list_filter(
    range(0, greatest(length(t), length(name))),
    lambda i: substr(t, 1, i) = substr(name, 1, i)
      AND substr(t, i + CASE WHEN length(t) < length(name) THEN 1 ELSE 2 END)
        = substr(name, i + CASE WHEN length(name) < length(t) THEN 1 ELSE 2 END))) > 0
  GROUP BY 1, 2 HAVING count(DISTINCT name) = 1
)
SELECT presc_id, presc_state, presc_city, coalesce(fc.fixed, c) AS city, drug_name, coalesce(fd.fixed, d) AS drug
FROM r LEFT JOIN fixes fc ON fc.area = s AND fc.t = c LEFT JOIN fixes fd ON fd.area = '' AND fd.t = d
"""
)
