"""Profiling, validation and audits of the raw claim table.

These jobs read ``presc_drug`` as delivered.  The profile and missing-count
jobs compute every column's counts in one aggregate pass over the scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxkit.functions import parse_years, strip_space
from rxkit.operators import (
    drop_missing,
    exact_distinct,
    filter_null,
    missing_counts,
    preview,
    profile_columns,
)
from rxkit.plans.cleaning import CLEAN_CLAIM_COLUMNS, load_clean_claims, with_clean_claims
from rxkit.sources import load_table

log = logging.getLogger(__name__)


def claims_missing_drug(raw: DataFrame) -> DataFrame:
    return filter_null(raw, "drug_name").select(
        "npi",
        "nppes_provider_last_org_name",
        "nppes_provider_state",
        "generic_name",
        "total_claim_count",
        "total_drug_cost",
    )


def claim_fill_value(raw: DataFrame) -> DataFrame:
    """The mean used to fill missing claim counts, its integer form and the rows it fills."""
    kept = drop_missing(raw, ["npi", "drug_name"])
    agg = kept.agg(
        F.count(F.lit(1)).alias("rows_kept"),
        F.count_if(F.col("total_claim_count").isNull()).alias("rows_imputed"),
        F.avg("total_claim_count").alias("mean_tx_cnt"),
    )
    return agg.withColumn("fill_value", F.col("mean_tx_cnt").cast("bigint"))


def cost_missing_by_state(raw: DataFrame) -> DataFrame:
    return raw.groupBy("nppes_provider_state").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.count_if(F.col("total_drug_cost").isNull() | F.isnan("total_drug_cost")).alias("cost_missing"),
        F.count_if(F.col("total_claim_count").isNull()).alias("count_missing"),
    )


def experience_parse_audit(raw: DataFrame) -> DataFrame:
    return raw.groupBy(F.col("years_of_exp").alias("raw_text")).agg(F.count(F.lit(1)).alias("claim_rows")).select(
        "raw_text", parse_years("raw_text").alias("parsed"), "claim_rows"
    )


def preview_claims(claims: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` clean claim rows in a stated, total order (NULLs first)."""
    first = ["presc_id", "drug_name", "tx_cnt", "total_day_supply", "total_drug_cost"]
    rest = [c for c in CLEAN_CLAIM_COLUMNS if c not in first]
    return preview(claims, n, [F.col(c).asc_nulls_first() for c in first + rest])


QUARANTINE_REASONS = ["missing_npi", "missing_drug", "bad_experience", "bad_cost"]


def failure_reason():
    """First failed check of a raw claim row, or NULL when it passes."""
    cost = F.col("total_drug_cost")
    return (
        F.when(F.col("npi").isNull(), "missing_npi")
        .when(F.col("drug_name").isNull() | (strip_space("drug_name") == ""), "missing_drug")
        .when(parse_years("years_of_exp").isNull(), "bad_experience")
        .when(cost.isNull() | F.isnan(cost) | (cost < 0), "bad_cost")
    )


def split_bad_claims(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows, failing rows with ``reason``) of the raw claims."""
    tagged = raw.withColumn("reason", failure_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "npi", "drug_name", "years_of_exp", "total_drug_cost", "reason"
    )
    return good, bad


def quarantine_bad_claims(raw: DataFrame, good_path: str, bad_path: str) -> DataFrame:
    """Write passing rows to ``good_path`` and failing rows to ``bad_path``.

    The claims are read once for each output; the reason counts logged after
    the write are read from the written quarantine table, not recomputed.
    Returns the quarantined rows as read back.
    """
    good, bad = split_bad_claims(raw)
    good.write.mode("errorifexists").parquet(good_path)
    bad.write.mode("errorifexists").parquet(bad_path)
    written = raw.sparkSession.read.parquet(bad_path)
    counts = written.groupBy("reason").count().collect()  # at most one row per reason
    for row in sorted(counts, key=lambda r: QUARANTINE_REASONS.index(r["reason"])):
        log.info("quarantined %d rows: %s", row["count"], row["reason"])
    return written


def validate_schema(expected: StructType, actual: StructType) -> list[tuple]:
    """Per column name (case-insensitive): expected type, actual type and status."""
    exp = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in expected.fields}
    act = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in actual.fields}
    rows = []
    for key in list(exp) + [k for k in act if k not in exp]:
        e, a = exp.get(key), act.get(key)
        name = (e or a)[0]
        if e and a:
            status = "ok" if e[1] == a[1] else "type_mismatch"
        else:
            status = "missing" if e else "unexpected"
        rows.append((name, e[1] if e else None, a[1] if a else None, status))
    return rows


class SchemaMismatch(ValueError):
    pass


def schema_report(spark: SparkSession, expected: StructType, actual: StructType) -> DataFrame:
    return spark.createDataFrame(
        validate_schema(expected, actual),
        "column_name string, expected_type string, actual_type string, status string",
    )


def check_schema(expected: StructType, actual: StructType) -> None:
    """Fail the load when any column is not 'ok'."""
    bad = [r for r in validate_schema(expected, actual) if r[3] != "ok"]
    if bad:
        raise SchemaMismatch("schema check failed: " + ", ".join(f"{r[0]} {r[3]}" for r in bad))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "presc_drug")


def claims_missing_drug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_missing_drug(_raw(spark, data_dir))


def claim_fill_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_fill_value(_raw(spark, data_dir))


def claim_missing_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_counts(_raw(spark, data_dir))


def claim_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(_raw(spark, data_dir))


def cost_missing_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_missing_by_state(_raw(spark, data_dir))


def experience_parse_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return experience_parse_audit(_raw(spark, data_dir))


def dedupe_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_distinct(_raw(spark, data_dir))


def preview_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_claims(load_clean_claims(spark, data_dir))


# Reference SQL (DuckDB).
_PARSE = (
    "CASE WHEN regexp_full_match(regexp_replace(regexp_replace({0}, '^=', ' '), '^\\s+|\\s+$', '', 'g'),"
    " '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(regexp_extract(regexp_replace(regexp_replace({0}, '^=', ' '),"
    " '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)

CLAIMS_MISSING_DRUG_SQL = """
SELECT npi, nppes_provider_last_org_name, nppes_provider_state, generic_name, total_claim_count, total_drug_cost
FROM presc_drug WHERE drug_name IS NULL
"""

CLAIM_FILL_VALUE_SQL = """
SELECT count(*) AS rows_kept, count(*) - count(total_claim_count) AS rows_imputed,
       avg(total_claim_count) AS mean_tx_cnt, CAST(trunc(avg(total_claim_count)) AS BIGINT) AS fill_value
FROM presc_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL
"""

CLAIM_MISSING_COUNTS_SQL = """
SELECT count(*) - count(npi) AS npi,
       count(*) - count(nppes_provider_last_org_name) AS nppes_provider_last_org_name,
       count(*) - count(nppes_provider_first_name) AS nppes_provider_first_name,
       count(*) - count(nppes_provider_city) AS nppes_provider_city,
       count(*) - count(nppes_provider_state) AS nppes_provider_state,
       count(*) - count(specialty_description) AS specialty_description,
       count(*) - count(description_flag) AS description_flag,
       count(*) - count(drug_name) AS drug_name,
       count(*) - count(generic_name) AS generic_name,
       count(*) - count(bene_count) AS bene_count,
       count(*) - count(total_claim_count) AS total_claim_count,
       count(*) FILTER (WHERE total_30_day_fill_count IS NULL OR (lower(CAST(total_30_day_fill_count AS VARCHAR)) = 'nan'))
         AS total_30_day_fill_count,
       count(*) - count(total_day_supply) AS total_day_supply,
       count(*) FILTER (WHERE total_drug_cost IS NULL OR (lower(CAST(total_drug_cost AS VARCHAR)) = 'nan')) AS total_drug_cost,
       count(*) - count(bene_count_ge65) AS bene_count_ge65,
       count(*) - count(bene_count_ge65_suppress_flag) AS bene_count_ge65_suppress_flag,
       count(*) - count(total_claim_count_ge65) AS total_claim_count_ge65,
       count(*) FILTER (WHERE total_drug_cost_ge65 IS NULL OR (lower(CAST(total_drug_cost_ge65 AS VARCHAR)) = 'nan')) AS total_drug_cost_ge65,
       count(*) - count(years_of_exp) AS years_of_exp
FROM presc_drug
"""

# Column order and SQL types of the raw claim table.
CLAIM_COLUMNS_SQL = """
SELECT * FROM (VALUES
  (1, 'npi', 'bigint'), (2, 'nppes_provider_last_org_name', 'string'),
  (3, 'nppes_provider_first_name', 'string'), (4, 'nppes_provider_city', 'string'),
  (5, 'nppes_provider_state', 'string'), (6, 'specialty_description', 'string'),
  (7, 'description_flag', 'string'), (8, 'drug_name', 'string'), (9, 'generic_name', 'string'),
  (10, 'bene_count', 'bigint'), (11, 'total_claim_count', 'bigint'), (12, 'total_30_day_fill_count', 'double'),
  (13, 'total_day_supply', 'bigint'), (14, 'total_drug_cost', 'double'), (15, 'bene_count_ge65', 'bigint'),
  (16, 'bene_count_ge65_suppress_flag', 'string'), (17, 'total_claim_count_ge65', 'bigint'),
  (18, 'total_drug_cost_ge65', 'double'), (19, 'years_of_exp', 'string')
) AS c(position, column_name, data_type)
"""

CLAIM_PROFILE_SQL = f"""
WITH cols AS ({CLAIM_COLUMNS_SQL}),
m AS (
  UNPIVOT ({CLAIM_MISSING_COUNTS_SQL}) ON COLUMNS(*) INTO NAME column_name VALUE missing_count
)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
       (SELECT count(*) FROM presc_drug) AS row_count, CAST(m.missing_count AS BIGINT) AS missing_count
FROM cols c JOIN m USING (column_name)
"""

COST_MISSING_BY_STATE_SQL = """
SELECT nppes_provider_state, count(*) AS claim_rows,
       count(*) FILTER (WHERE total_drug_cost IS NULL OR (lower(CAST(total_drug_cost AS VARCHAR)) = 'nan')) AS cost_missing,
       count(*) - count(total_claim_count) AS count_missing
FROM presc_drug GROUP BY nppes_provider_state
"""

EXPERIENCE_PARSE_AUDIT_SQL = f"""
SELECT years_of_exp AS raw_text, {_PARSE.format('years_of_exp')} AS parsed, count(*) AS claim_rows
FROM presc_drug GROUP BY years_of_exp
"""

DEDUPE_CLAIMS_SQL = "SELECT DISTINCT * FROM presc_drug"

PREVIEW_CLAIMS_SQL = with_clean_claims(
    """
SELECT * FROM clean_claims
ORDER BY presc_id NULLS FIRST, drug_name NULLS FIRST, tx_cnt NULLS FIRST, total_day_supply NULLS FIRST,
         total_drug_cost NULLS FIRST, presc_city NULLS FIRST, presc_state NULLS FIRST, presc_spclt NULLS FIRST,
         years_of_exp NULLS FIRST, Country_name NULLS FIRST, presc_fullname NULLS FIRST
LIMIT 20
"""
)


def quarantine_bad_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from rxkit.sinks import work_path

    root = work_path(spark, "quarantine")
    return quarantine_bad_claims(_raw(spark, data_dir), f"{root}/clean", f"{root}/quarantine")


QUARANTINE_BAD_CLAIMS_SQL = f"""
WITH t AS (
  SELECT npi, drug_name, years_of_exp, total_drug_cost,
         CASE WHEN npi IS NULL THEN 'missing_npi'
              WHEN drug_name IS NULL OR regexp_replace(drug_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'missing_drug'
              WHEN ({_PARSE.format('years_of_exp')}) IS NULL THEN 'bad_experience'
              WHEN total_drug_cost IS NULL OR lower(CAST(total_drug_cost AS VARCHAR)) = 'nan'
                   OR total_drug_cost < 0 THEN 'bad_cost'
         END AS reason
  FROM presc_drug
)
SELECT * FROM t WHERE reason IS NOT NULL
"""
