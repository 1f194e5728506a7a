"""How long patients hold and keep taking drugs: eras, time on a drug, supplies held at once.

A fill covers as many days as it supplies, from its own date on.  Jobs follow the ends
of these intervals instead of their days, so a fill costs the same however long it lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.functions import normal_key, utc_date
from rxkit.sources import load_table

#: 9999-12-31, the last date there is, in days since 1970-01-01.
LAST_DATE = 2_932_896


def supplies(fills: DataFrame) -> DataFrame:
    """Each fill of a known patient with at least one day of supply, once; ``day`` counts from 1970-01-01."""
    return (
        fills.where(F.col("patient_id").isNotNull() & (F.col("days_supply") >= 1))
        .select(
            "dispense_id",
            "patient_id",
            "npi",
            normal_key("drug_name").alias("drug_name"),
            F.unix_date(utc_date("filled_at")).cast("long").alias("day"),
            F.col("days_supply").cast("long").alias("days"),
        )
        .dropDuplicates(["dispense_id"])
    )


def held_at_once(intervals: DataFrame, key: str) -> DataFrame:
    """``key, day, until, held``: the stretches in which the same number of intervals is open.

    ``intervals`` start on ``day`` and last ``days``; ``until`` is the day after a stretch.
    """
    end = (F.col("day") + F.col("days")).alias("day")
    ends = F.array(F.struct("day", F.lit(1).alias("step")), F.struct(end, F.lit(-1).alias("step")))
    changes = intervals.select(key, F.inline(ends)).groupBy(key, "day").agg(F.sum("step").alias("step"))
    in_order = Window.partitionBy(key).orderBy("day")
    levels = changes.select(
        key, "day", F.lead("day").over(in_order).alias("until"), F.sum("step").over(in_order).alias("held")
    )
    return levels.where("held > 0")


def as_date(days: str) -> Column:
    return F.date_from_unix_date(F.least(F.col(days), F.lit(LAST_DATE)).cast("int"))


def _eras(rows: DataFrame, lapse_days: int) -> DataFrame:
    """``supplies`` merged into eras whose start and end are day numbers."""
    in_order = Window.partitionBy("patient_id", "drug_name").orderBy("day", "dispense_id")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.col("day") + F.col("days") - 1
    rows = rows.withColumns({"end": last, "covered": F.max(last).over(before)})
    opens = F.coalesce(F.col("day") > F.col("covered") + lapse_days, F.lit(True)).cast("long")
    # Days that no earlier fill covers.
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("covered", F.col("day") - 1))
    rows = rows.withColumns({"opens": opens, "added": added}).withColumn("era", F.sum("opens").over(in_order))
    return (
        rows.groupBy("patient_id", "drug_name", "era")
        .agg(
            F.min("day").alias("start"),
            F.max("end").alias("end"),
            F.count(F.lit(1)).alias("fills"),
            F.sum("added").alias("covered"),
        )
        .withColumn("gap_days", F.col("end") - F.col("start") + 1 - F.col("covered"))
    )


def drug_eras(fills: DataFrame, lapse_days: int = 30) -> DataFrame:
    """Continuous treatment of each patient with each drug.

    A fill belongs to the era before it unless more than ``lapse_days`` lie between its
    date and the last day that any earlier fill covers.
    """
    eras = _eras(supplies(fills), lapse_days)
    dates = [as_date("start").alias("era_start"), as_date("end").alias("era_end")]
    return eras.select("patient_id", "drug_name", *dates, "fills", "gap_days")


def time_to_discontinuation(fills: DataFrame, lapse_days: int = 30) -> DataFrame:
    """Share of patients still on a drug after so many days (the Kaplan-Meier estimate).

    A patient's first era counts.  It has ended for good if the table goes on for
    ``lapse_days`` after it; otherwise the patient is known to have stayed until the era or
    the table ends, and leaves the patients at risk then without having stopped.
    """
    rows = supplies(fills)
    last = F.lit(rows.agg(F.max("day")).scalar())
    first = _eras(rows, lapse_days).where("era = 1").withColumn("end", F.least("end", F.lit(LAST_DATE)))
    stopped = F.col("end") + lapse_days <= last
    until = F.when(stopped, F.col("end")).otherwise(F.least("end", last))
    times = (
        first.select("drug_name", (until - F.col("start") + 1).alias("day"), stopped.cast("long").alias("stopped"))
        .groupBy("drug_name", "day")
        .agg(F.count(F.lit(1)).alias("patients"), F.sum("stopped").alias("stopped"))
    )
    by_time = Window.partitionBy("drug_name").orderBy("day")
    from_here = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = times.withColumn("at_risk", F.sum("patients").over(from_here)).where("stopped > 0")
    stay = F.product(1 - F.col("stopped") / F.col("at_risk")).over(by_time)
    return at_risk.select("drug_name", "day", "at_risk", "stopped", stay.alias("share_on_drug"))


def concurrent_supplies(fills: DataFrame) -> DataFrame:
    """The most supplies that each patient held on one day, the first such day and what was held then."""
    rows = supplies(fills)
    held = held_at_once(rows, "patient_id")
    most = held.groupBy("patient_id", "held").agg(
        F.min("day").alias("first"), F.sum(F.col("until") - F.col("day")).alias("days_at_most")
    )
    most = most.groupBy("patient_id").agg(F.max(F.struct("held", "first", "days_at_most")).alias("m"))
    most = most.select("patient_id", F.col("m.held").alias("most_supplies"), "m.first", "m.days_at_most")
    open_then = rows.join(most, "patient_id").where("day <= first AND first < day + days")
    return open_then.groupBy("patient_id", "most_supplies", "first", "days_at_most").agg(
        F.count_distinct("drug_name").alias("drugs")
    ).select("patient_id", "most_supplies", as_date("first").alias("first_day"), "days_at_most", "drugs")


def drug_eras_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_eras(load_table(spark, data_dir, "patient_fills"))


def time_to_discontinuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_discontinuation(load_table(spark, data_dir, "patient_fills"))


def concurrent_supplies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return concurrent_supplies(load_table(spark, data_dir, "patient_fills"))


# Reference SQL (DuckDB): days are followed one by one here, up to ten years per fill.
SUPPLIES_SQL = """
supplies AS (
  SELECT DISTINCT dispense_id, patient_id, npi, upper(regexp_replace(drug_name, '^\\s+|\\s+$', '', 'g')) AS drug_name,
         CAST(filled_at AT TIME ZONE 'UTC' AS DATE) AS day, days_supply AS days
  FROM patient_fills WHERE patient_id IS NOT NULL AND days_supply >= 1
)"""

_HELD = f"""
{SUPPLIES_SQL}, held AS (
  SELECT *, day + CAST(unnest(range(least(days, 3660))) AS INTEGER) AS on_day FROM supplies
)"""

_ERAS = f"""
{_HELD}, days_held AS (SELECT DISTINCT patient_id, drug_name, on_day FROM held),
marked AS (
  SELECT *, coalesce(on_day - lag(on_day) OVER w > 30, true) AS opens
  FROM days_held WINDOW w AS (PARTITION BY patient_id, drug_name ORDER BY on_day)
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY patient_id, drug_name ORDER BY on_day) AS era FROM marked
), eras AS (
  SELECT patient_id, drug_name, min(on_day) AS era_start, max(on_day) AS era_end,
         max(on_day) - min(on_day) + 1 - count(*) AS gap_days
  FROM numbered GROUP BY patient_id, drug_name, era
)"""

DRUG_ERAS_SQL = f"""
WITH {_ERAS}
SELECT e.patient_id, e.drug_name, era_start, era_end, count(*) AS fills, gap_days
FROM eras e JOIN supplies s ON s.patient_id = e.patient_id AND s.drug_name = e.drug_name AND s.day BETWEEN era_start AND era_end
GROUP BY ALL
"""

TIME_TO_DISCONTINUATION_SQL = f"""
WITH {_ERAS},
e AS (SELECT max(day) AS last FROM supplies),
firsts AS (
  SELECT drug_name, era_end + 30 <= last AS has_stopped,
         CASE WHEN era_end + 30 <= last THEN era_end ELSE least(era_end, last) END - era_start + 1 AS t
  FROM eras, e QUALIFY row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY era_start) = 1
), n AS (
  SELECT drug_name, t AS day, count(*) FILTER (has_stopped) AS stopped FROM firsts GROUP BY ALL HAVING stopped > 0
), r AS (
  SELECT n.*, (SELECT count(*) FROM firsts f WHERE f.drug_name = n.drug_name AND f.t >= n.day) AS at_risk FROM n
)
SELECT drug_name, day, at_risk, stopped, product(1 - stopped / at_risk) OVER (PARTITION BY drug_name ORDER BY day) FROM r
"""

CONCURRENT_SUPPLIES_SQL = f"""
WITH {_HELD},
n AS (SELECT patient_id, on_day, count(*) AS n, count(DISTINCT drug_name) AS drugs FROM held GROUP BY ALL)
SELECT patient_id, max(n) AS most_supplies, arg_min(on_day, (-n, on_day)) AS first_day,
       count(*) FILTER (n = most) AS days_at_most, arg_min(drugs, (-n, on_day)) AS drugs
FROM (SELECT *, max(n) OVER (PARTITION BY patient_id) AS most FROM n) GROUP BY patient_id
"""
