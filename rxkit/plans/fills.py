"""Pharmacy fill events: current state, delays, monthly cost, reconciliation, forecast.

The fill feed holds originals, adjustments and deletions keyed by
``fill_id``; exact redeliveries share ``fill_id`` and ``received_at``.  The
current state of a fill is its greatest-``received_at`` record, picked per
fill with a partially aggregated ``max(struct(...))`` (see ``latest_by``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import hours_between, normal_key, utc_date, utc_month
from rxkit.operators import latest_by
from rxkit.plans.cleaning import load_clean_claims, with_clean_claims
from rxkit.sources import load_table

FILL_COLUMNS = [
    "fill_id",
    "record_type",
    "npi",
    "drug_name",
    "fill_ts",
    "received_at",
    "days_supply",
    "quantity",
    "drug_cost",
    "patient_age",
]


def fills_current_state(fills: DataFrame) -> DataFrame:
    """Latest record per fill; fills whose latest record is a deletion are absent."""
    latest = latest_by(fills.select(*FILL_COLUMNS), ["fill_id"], ["received_at"])
    return latest.where(F.col("record_type") != "D")


def original_records(fills: DataFrame) -> DataFrame:
    """Original ('O') records, redelivered copies counted once."""
    return fills.where(F.col("record_type") == "O").dropDuplicates(["fill_id", "received_at"])


def late_fill_audit(fills: DataFrame, late_days: int = 7) -> DataFrame:
    o = original_records(fills)
    delay_h = hours_between("received_at", "fill_ts")
    return (
        o.select(utc_date("received_at").alias("received_day"), delay_h.alias("__h"))
        .groupBy("received_day")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("__h") > late_days * 24).alias("late_records"),
            F.max("__h").alias("max_delay_hours"),
        )
    )


def fill_latency_percentiles(fills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per fill day.

    ``percentile_approx`` is a mergeable sketch, partially aggregated before the
    shuffle; its rank error is at most ``records / accuracy``.
    """
    o = original_records(fills)
    q = o.select(utc_date("fill_ts").alias("day"), hours_between("received_at", "fill_ts").alias("__h")).groupBy(
        "day"
    ).agg(F.count(F.lit(1)).alias("records"), F.percentile_approx("__h", [0.5, 0.95], accuracy).alias("__q"))
    return q.select("day", "records", F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p95_hours"))


def monthly_fill_cost_by_class(current: DataFrame, catalog: DataFrame) -> DataFrame:
    keyed = current.select(utc_month("fill_ts").alias("month"), normal_key("drug_name").alias("__k"), "drug_cost")
    classes = catalog.select(F.col("drug_name").alias("__cat"), "drug_class")
    joined = keyed.join(classes, keyed.__k == classes.__cat, "left")
    return joined.groupBy("month", "drug_class").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("drug_cost").alias("total_cost")
    )


def claims_fills_reconciliation(claims: DataFrame, current: DataFrame) -> DataFrame:
    """Claim totals and current fill counts per (prescriber, drug key), full outer match."""
    c = claims.groupBy(F.col("presc_id").alias("npi"), normal_key("drug_name").alias("drug_name")).agg(
        F.sum("tx_cnt").alias("claim_count"), F.lit(True).alias("__c")
    )
    f = (
        current.where(F.col("npi").isNotNull())
        .groupBy("npi", normal_key("drug_name").alias("drug_name"))
        .agg(F.count(F.lit(1)).alias("fill_count"))
    )
    joined = c.join(f, ["npi", "drug_name"], "full_outer")
    fill_count = F.coalesce(F.col("fill_count"), F.lit(0))
    return joined.select(
        "npi",
        "drug_name",
        "claim_count",
        fill_count.alias("fill_count"),
        (F.col("claim_count") - fill_count).alias("difference"),
    )


def daily_class_fills(fills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily original-fill counts per drug class (unmatched drugs in a NULL class)."""
    o = original_records(fills).select(utc_date("fill_ts").alias("day"), normal_key("drug_name").alias("__k"))
    classes = catalog.select(F.col("drug_name").alias("__cat"), "drug_class")
    joined = o.join(classes, o.__k == classes.__cat, "left")
    return joined.groupBy("drug_class", "day").agg(F.count(F.lit(1)).alias("fills"))


def forecast_daily_fills(fills: DataFrame, catalog: DataFrame, horizon: int = 30) -> DataFrame:
    """Forecast daily original fills per drug class for ``horizon`` days.

    Model per class: a least-squares linear trend over the daily history
    (days without fills count as zero), multiplied by a day-of-week factor
    (mean of actual / trend per weekday).  The trend is fitted from per-class
    sums (n, sum t, sum t^2, sum y, sum t*y), so the fit is one aggregation;
    the calendar of each class spans its first to last observed day.  Slopes and
    weekday factors shrink by the share of them that chance explains, so a class
    without a trend or a weekly rhythm is forecast at its mean.
    """

    def beyond_chance(effect, variance):
        return F.when(effect != 0, effect * F.greatest(F.lit(0.0), 1 - F.coalesce(variance, F.lit(0.0)) / (effect * effect))).otherwise(0.0)

    daily = daily_class_fills(fills, catalog)
    span = daily.groupBy("drug_class").agg(F.min("day").alias("first_day"), F.max("day").alias("__last"))
    last_day = daily.agg(F.max("day")).scalar()
    calendar = span.select(
        "drug_class", "first_day", F.explode(F.sequence("first_day", last_day)).alias("day")
    )
    filled = calendar.join(daily, ["drug_class", "day"], "left").select(
        "drug_class",
        "day",
        F.datediff("day", "first_day").cast("double").alias("t"),
        F.coalesce(F.col("fills"), F.lit(0)).cast("double").alias("y"),
    )
    fit = filled.groupBy("drug_class").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    unexplained = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n") - slope * slope * denom / F.col("n")
    slope = beyond_chance(slope, F.when(F.col("n") > 2, unexplained / (F.col("n") - 2) * F.col("n") / denom))
    fit = fit.select(
        "drug_class", slope.alias("b"), ((F.col("sy") - slope * F.col("st")) / F.col("n")).alias("a")
    )
    trend = F.col("a") + F.col("b") * F.col("t")
    seasonal = (
        filled.join(fit, "drug_class")
        .where(trend > 0)
        .groupBy("drug_class", F.dayofweek("day").alias("dow"))
        .agg((F.avg(F.col("y") / trend) - 1).alias("more"), (F.var_samp(F.col("y") / trend) / F.count(F.lit(1))).alias("chance"))
        .select("drug_class", "dow", (1 + beyond_chance(F.col("more"), F.col("chance"))).alias("factor"))
    )
    future = span.join(fit, "drug_class").select(
        "drug_class",
        "first_day",
        "a",
        "b",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon))).alias("day"),
    )
    future = future.withColumn("t", F.datediff("day", "first_day").cast("double")).withColumn(
        "dow", F.dayofweek("day")
    )
    out = future.join(seasonal, ["drug_class", "dow"], "left")
    value = F.greatest(F.lit(0.0), (F.col("a") + F.col("b") * F.col("t")) * F.coalesce(F.col("factor"), F.lit(1.0)))
    return out.select("drug_class", "day", value.alias("forecast_fills"))


def _fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rx_fills")


def fills_current_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fills_current_state(_fills(spark, data_dir))


def late_fill_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_fill_audit(_fills(spark, data_dir))


def fill_latency_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_latency_percentiles(_fills(spark, data_dir))


def monthly_fill_cost_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_fill_cost_by_class(
        fills_current_state(_fills(spark, data_dir)), load_table(spark, data_dir, "drug_catalog")
    )


def claims_fills_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_fills_reconciliation(load_clean_claims(spark, data_dir), fills_current_state(_fills(spark, data_dir)))


def forecast_daily_fills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_daily_fills(_fills(spark, data_dir), load_table(spark, data_dir, "drug_catalog"))


# Reference SQL (DuckDB).
CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY fill_id ORDER BY received_at DESC) AS rn FROM rx_fills
) WHERE rn = 1 AND record_type <> 'D'
"""

FILLS_CURRENT_STATE_SQL = CURRENT_SQL

_ORIG = "(SELECT DISTINCT * FROM rx_fills WHERE record_type = 'O')"
_KEY = "upper(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

LATE_FILL_AUDIT_SQL = f"""
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(fill_ts) > 7 * 86400000000) AS late_records,
       max((epoch_us(received_at) - epoch_us(fill_ts)) / 3600000000.0) AS max_delay_hours
FROM {_ORIG} GROUP BY 1
"""

MONTHLY_FILL_COST_BY_CLASS_SQL = f"""
WITH cur AS ({CURRENT_SQL})
SELECT CAST(date_trunc('month', c.fill_ts AT TIME ZONE 'UTC') AS DATE) AS month, d.drug_class,
       count(*) AS fills, sum(c.drug_cost) AS total_cost
FROM cur c LEFT JOIN drug_catalog d ON d.drug_name = {_KEY.format('c.drug_name')}
GROUP BY 1, 2
"""

CLAIMS_FILLS_RECONCILIATION_SQL = with_clean_claims(
    f"""
, cur AS ({CURRENT_SQL}),
c AS (SELECT presc_id AS npi, {_KEY.format('drug_name')} AS drug_name, CAST(sum(tx_cnt) AS BIGINT) AS claim_count
      FROM clean_claims GROUP BY 1, 2),
f AS (SELECT npi, {_KEY.format('drug_name')} AS drug_name, count(*) AS fill_count
      FROM cur WHERE npi IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(c.npi, f.npi) AS npi, coalesce(c.drug_name, f.drug_name) AS drug_name, c.claim_count,
       coalesce(f.fill_count, 0) AS fill_count, c.claim_count - coalesce(f.fill_count, 0) AS difference
FROM c FULL OUTER JOIN f ON c.npi = f.npi AND c.drug_name = f.drug_name
"""
)
