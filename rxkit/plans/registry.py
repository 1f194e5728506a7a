"""Prescriber registry: current profiles, history and registry-vs-claims checks.

The registry is a change feed: one row per published version of a record, in
arrival order, with late arrivals and exact copies.  The effective order of a
prescriber's versions is ``last_updated``, then ``received_at``, then a text
tie-break; ``latest_by`` picks the greatest version per prescriber with a
partially aggregated ``max(struct(...))``, which never gathers a prescriber's
versions in one place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.functions import utc_date, utc_month
from rxkit.operators import latest_by
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sinks.latest_table import LatestTable
from rxkit.sources import load_table

# Effective order of registry versions: effect time, arrival time, then text
# columns compared by code point with NULL lowest.
VERSION_ORDER = [
    "last_updated",
    "received_at",
    "last_org_name",
    "first_name",
    "city",
    "state",
    "specialty",
    "credential",
]

TRACKED = ["last_org_name", "first_name", "credential", "city", "state", "specialty"]


def latest_prescriber_profile(registry: DataFrame) -> DataFrame:
    """One row per npi: the version that took effect last."""
    return latest_by(registry, ["npi"], VERSION_ORDER)


def prescriber_history_scd2(registry: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Validity intervals of each prescriber's tracked attributes (type-2 history).

    Versions are ordered per npi by the profile order, and each run of
    consecutive versions with identical tracked attributes merges into its
    first version.

    No window spans all versions of one npi: versions are split into
    (npi, hour of effect time) buckets.  Neighbours are found inside a
    bucket, and the few facts that cross buckets (the last version of the
    previous bucket, how many runs started before, where the next run
    starts) come from a per-bucket summary table, which holds one row per
    bucket rather than per version.  A prescriber with a huge history is
    therefore spread over many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER]
    versions = registry.dropDuplicates().withColumn(
        "__b", F.floor(F.unix_micros("last_updated") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    )
    in_bucket = Window.partitionBy("npi", "__b").orderBy(*order)
    attrs = F.struct(*[F.col(c) for c in TRACKED])
    local = versions.select(
        "*",
        F.lag(attrs).over(in_bucket).alias("__prev"),
        F.row_number().over(in_bucket).alias("__pos"),
    )
    by_bucket = Window.partitionBy("npi").orderBy("__b")
    tails = (
        versions.groupBy("npi", "__b")
        .agg(F.max(F.struct(*[F.col(c) for c in VERSION_ORDER], attrs.alias("a"))).alias("__tail"))
        .select("npi", "__b", F.lag(F.col("__tail.a")).over(by_bucket).alias("__prev_tail"))
    )
    joined = local.join(tails, ["npi", "__b"])
    prev = F.when(F.col("__pos") == 1, F.col("__prev_tail")).otherwise(F.col("__prev"))
    same = None
    for c in TRACKED:
        eq = prev.getField(c).eqNullSafe(F.col(c))
        same = eq if same is None else (same & eq)
    starts = joined.where(prev.isNull() | ~same).select("npi", "__b", *VERSION_ORDER)
    counts = starts.groupBy("npi", "__b").agg(
        F.count(F.lit(1)).alias("__n"), F.min("last_updated").alias("__first")
    )
    counts = counts.select(
        "npi",
        "__b",
        F.coalesce(F.sum("__n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__before"
        ),
        F.first("__first", ignorenulls=True).over(by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias(
            "__next"
        ),
    )
    numbered = starts.select(
        "*",
        F.row_number().over(in_bucket).alias("__k"),
        F.lead("last_updated").over(in_bucket).alias("__lead"),
    ).join(counts, ["npi", "__b"])
    valid_to = F.coalesce(F.col("__lead"), F.col("__next"))
    return numbered.select(
        "npi",
        (F.col("__before") + F.col("__k")).cast("int").alias("version_no"),
        *TRACKED,
        F.col("last_updated").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def prescriber_moves(registry: DataFrame) -> DataFrame:
    """Prescribers whose versions carry two or more states."""
    versions = registry.dropDuplicates()
    order = [F.col(c) for c in VERSION_ORDER]
    per = versions.groupBy("npi").agg(
        F.count_distinct("state").alias("states"),
        F.min(F.struct(*order, F.col("state").alias("__s"))).alias("__first"),
        F.max(F.struct(*order, F.col("state").alias("__s"))).alias("__last"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per.where(F.col("states") >= 2).select(
        "npi",
        "states",
        F.col("__first.__s").alias("first_state"),
        F.col("__last.__s").alias("current_state"),
        "versions",
    )


def deactivated_prescribers_with_claims(profile: DataFrame, claims: DataFrame) -> DataFrame:
    per = claims.groupBy("presc_id").agg(F.count(F.lit(1)).alias("claim_rows"), F.sum("tx_cnt").alias("total_claims"))
    gone = profile.where(F.col("deactivation_date").isNotNull()).select("npi", "deactivation_date")
    joined = gone.join(per, gone.npi == per.presc_id, "inner")
    return joined.select("npi", "deactivation_date", "claim_rows", "total_claims")


def enrich_claims_with_registry(claims: DataFrame, profile: DataFrame) -> DataFrame:
    """Each clean claim row with its prescriber's current registry fields.

    ``profile`` has one row per npi, so the left join never duplicates a row.
    """
    reg = profile.select(
        F.col("npi").alias("__npi"),
        F.col("state").alias("registry_state"),
        "credential",
        "gender",
        "entity_type",
    )
    joined = claims.join(reg, claims.presc_id == reg.__npi, "left")
    return joined.select(
        "presc_id", "drug_name", "tx_cnt", "presc_state", "registry_state", "credential", "gender", "entity_type"
    )


def registry_claim_state_mismatch(claims: DataFrame, profile: DataFrame) -> DataFrame:
    pairs = claims.groupBy("presc_id", "presc_state").agg(F.count(F.lit(1)).alias("claim_rows"))
    reg = profile.select(F.col("npi").alias("__npi"), F.col("state").alias("registry_state"))
    joined = pairs.join(reg, pairs.presc_id == reg.__npi, "inner")
    listed = joined.where(F.col("presc_state").isNull() | (F.col("presc_state") != F.col("registry_state")))
    return listed.select("presc_id", F.col("presc_state").alias("claim_state"), "registry_state", "claim_rows")


def new_prescribers_by_month(profile: DataFrame) -> DataFrame:
    return profile.groupBy(F.trunc("enumeration_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("prescribers"),
        F.count_if(F.col("entity_type") == "I").alias("individuals"),
        F.count_if(F.col("entity_type") == "O").alias("organizations"),
    )


def registry_late_arrivals(registry: DataFrame, late_days: float = 30.0) -> DataFrame:
    versions = registry.dropDuplicates()
    delay_days = (F.unix_micros("received_at") - F.unix_micros("last_updated")) / F.lit(86_400_000_000.0)
    return (
        versions.select(utc_month("received_at").alias("month"), delay_days.alias("__d"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("__d") > late_days).alias("late_versions"),
            F.max("__d").alias("max_delay_days"),
        )
    )


def registry_tie_conflicts(registry: DataFrame) -> DataFrame:
    content = registry.drop("received_at").dropDuplicates()
    per = content.groupBy("npi", "last_updated").agg(
        F.count(F.lit(1)).alias("versions"), F.count_distinct("state").alias("distinct_states")
    )
    return per.where(F.col("versions") >= 2)


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "presc_registry")


def _profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_prescriber_profile(_registry(spark, data_dir))


def latest_prescriber_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir)


def prescriber_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescriber_history_scd2(_registry(spark, data_dir))


def prescriber_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prescriber_moves(_registry(spark, data_dir))


def deactivated_prescribers_with_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deactivated_prescribers_with_claims(_profile(spark, data_dir), load_clean_claims(spark, data_dir))


def enrich_claims_with_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_claims_with_registry(load_clean_claims(spark, data_dir), _profile(spark, data_dir))


def registry_claim_state_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_claim_state_mismatch(load_clean_claims(spark, data_dir), _profile(spark, data_dir))


def new_prescribers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_prescribers_by_month(_profile(spark, data_dir))


def registry_late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_late_arrivals(_registry(spark, data_dir))


def registry_tie_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_tie_conflicts(_registry(spark, data_dir))


# Reference SQL (DuckDB).
_ORDER_SQL = (
    "last_updated DESC, received_at DESC, last_org_name DESC NULLS LAST, first_name DESC NULLS LAST,"
    " city DESC NULLS LAST, state DESC NULLS LAST, specialty DESC NULLS LAST, credential DESC NULLS LAST"
)

PROFILE_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY {_ORDER_SQL}) AS rn FROM presc_registry
) WHERE rn = 1
"""

LATEST_PRESCRIBER_PROFILE_SQL = PROFILE_SQL


def with_profile(sql: str) -> str:
    return f"WITH profile AS ({PROFILE_SQL})\n{sql}"


_ASC = (
    "last_updated, received_at, last_org_name NULLS FIRST, first_name NULLS FIRST, city NULLS FIRST,"
    " state NULLS FIRST, specialty NULLS FIRST, credential NULLS FIRST"
)

PRESCRIBER_HISTORY_SCD2_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM presc_registry),
o AS (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY {_ASC}) AS pos,
         lag(struct_pack(last_org_name, first_name, credential, city, state, specialty))
           OVER (PARTITION BY npi ORDER BY {_ASC}) AS prev
  FROM v
), s AS (
  SELECT * FROM o
  WHERE pos = 1 OR prev IS DISTINCT FROM struct_pack(last_org_name, first_name, credential, city, state, specialty)
)
SELECT npi, CAST(row_number() OVER (PARTITION BY npi ORDER BY pos) AS INTEGER) AS version_no,
       last_org_name, first_name, credential, city, state, specialty,
       last_updated AS valid_from, lead(last_updated) OVER (PARTITION BY npi ORDER BY pos) AS valid_to,
       lead(last_updated) OVER (PARTITION BY npi ORDER BY pos) IS NULL
         AND row_number() OVER (PARTITION BY npi ORDER BY pos DESC) = 1 AS is_current
FROM s
"""

PRESCRIBER_MOVES_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM presc_registry),
o AS (
  SELECT *, row_number() OVER (PARTITION BY npi ORDER BY {_ASC}) AS a,
         row_number() OVER (PARTITION BY npi ORDER BY {_ORDER_SQL}) AS d
  FROM v
)
SELECT npi, count(DISTINCT state) AS states, max(CASE WHEN a = 1 THEN state END) AS first_state,
       max(CASE WHEN d = 1 THEN state END) AS current_state, count(*) AS versions
FROM o GROUP BY npi HAVING count(DISTINCT state) >= 2
"""

DEACTIVATED_PRESCRIBERS_WITH_CLAIMS_SQL = with_clean_claims(
    f"""
, profile AS ({PROFILE_SQL})
SELECT p.npi, p.deactivation_date, count(*) AS claim_rows, CAST(sum(c.tx_cnt) AS BIGINT) AS total_claims
FROM profile p JOIN clean_claims c ON c.presc_id = p.npi
WHERE p.deactivation_date IS NOT NULL
GROUP BY p.npi, p.deactivation_date
"""
)

ENRICH_CLAIMS_WITH_REGISTRY_SQL = with_clean_claims(
    f"""
, profile AS ({PROFILE_SQL})
SELECT c.presc_id, c.drug_name, c.tx_cnt, c.presc_state, p.state AS registry_state, p.credential, p.gender,
       p.entity_type
FROM clean_claims c LEFT JOIN profile p ON p.npi = c.presc_id
"""
)

REGISTRY_CLAIM_STATE_MISMATCH_SQL = with_clean_claims(
    f"""
, profile AS ({PROFILE_SQL})
SELECT c.presc_id, c.presc_state AS claim_state, p.state AS registry_state, count(*) AS claim_rows
FROM clean_claims c JOIN profile p ON p.npi = c.presc_id
WHERE c.presc_state IS NULL OR c.presc_state <> p.state
GROUP BY c.presc_id, c.presc_state, p.state
"""
)

NEW_PRESCRIBERS_BY_MONTH_SQL = with_profile(
    """
SELECT CAST(date_trunc('month', enumeration_date) AS DATE) AS month, count(*) AS prescribers,
       count(*) FILTER (WHERE entity_type = 'I') AS individuals,
       count(*) FILTER (WHERE entity_type = 'O') AS organizations
FROM profile GROUP BY 1
"""
)

REGISTRY_LATE_ARRIVALS_SQL = """
WITH v AS (SELECT DISTINCT * FROM presc_registry)
SELECT CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS versions,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(last_updated) > 30 * 86400000000) AS late_versions,
       max((epoch_us(received_at) - epoch_us(last_updated)) / 86400000000.0) AS max_delay_days
FROM v GROUP BY 1
"""

REGISTRY_TIE_CONFLICTS_SQL = """
WITH v AS (SELECT DISTINCT * EXCLUDE (received_at) FROM presc_registry)
SELECT npi, last_updated, count(*) AS versions, count(DISTINCT state) AS distinct_states
FROM v GROUP BY npi, last_updated HAVING count(*) >= 2
"""


def registry_target(spark: SparkSession, root: str, columns: Sequence[str]) -> LatestTable:
    """The prescriber table that ``merge_registry_daily`` keeps under ``root``."""
    return LatestTable(spark, root, columns, ["npi"], VERSION_ORDER)


def merge_registry_daily(spark: SparkSession, registry: DataFrame, root: str, compact_every: int = 128) -> DataFrame:
    """Upsert the registry feed into the prescriber table under ``root``, one arrival day per batch.

    1. The pending part of the feed is written in one job, reduced to the newest
       version per arrival day and npi, with one folder per day.  It starts with the
       last recorded day, whose later arrivals may still be missing.
    2. Days become part of the table in date order, ``compact_every`` at a time, and
       are then merged into a new snapshot.  A job stopped in between resumes after
       the last recorded group; a day applied twice changes nothing.

    The list of pending days is collected to schedule the batches: it grows with the
    calendar, not with the data.
    """
    target = registry_target(spark, root, registry.columns)
    last = target.last_day()
    feed = registry.withColumn("__day", utc_date("received_at"))
    if last is not None:
        feed = feed.where(F.col("__day") >= F.lit(last))
    staged = f"{root}/staged-{uuid.uuid4().hex}"
    # Range partitioning by (day, npi) before the partitioned write keeps the
    # file count near tasks + days (not tasks x days) and still splits a day
    # holding a large share of the feed over several tasks.
    reduced = latest_by(feed, ["__day", "npi"], VERSION_ORDER)
    reduced.repartitionByRange("__day", "npi").write.partitionBy("__day").parquet(staged)
    days = [r[0] for r in spark.read.schema(feed.schema).parquet(staged).select("__day").distinct().collect()]
    runs = [(f"{staged}/__day={day.isoformat()}", day) for day in sorted(days)]
    for at in range(0, len(runs), compact_every):
        target.add_runs(runs[at : at + compact_every])
        target.compact()
    merged = target.read()
    return spark.createDataFrame([], registry.schema) if merged is None else merged


def merge_registry_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from rxkit.sinks import work_path

    return merge_registry_daily(spark, _registry(spark, data_dir), work_path(spark, "registry_target"))


MERGE_REGISTRY_DAILY_SQL = LATEST_PRESCRIBER_PROFILE_SQL
