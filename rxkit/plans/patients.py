"""Jobs over the fill histories of patients, and fills seen with the registry of their time."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.functions import normal_key
from rxkit.operators import latest_by
from rxkit.plans.fills import CURRENT_SQL, fills_current_state
from rxkit.plans.registry import VERSION_ORDER
from rxkit.plans.supplies import SUPPLIES_SQL, as_date, held_at_once, supplies
from rxkit.sources import load_table


def patient_adherence(fills: DataFrame) -> DataFrame:
    """Share of days with supply in hand per patient and drug; early refills are used up later.

    A refill starts when the supply before it ends, or on its own date if that is
    later.  So supply runs out at the running sum of days plus the largest lead that
    any fill so far had on the sum before it: two running windows, no loop.
    """
    rows = supplies(fills)
    last_day = rows.agg(F.max("day")).scalar()
    so_far = Window.partitionBy("patient_id", "drug_name").orderBy("day", "dispense_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("total", F.sum("days").over(so_far))
    start = F.max(F.col("day") - F.col("total") + F.col("days")).over(so_far) + F.col("total") - F.col("days")
    used = F.greatest(F.lit(0), F.least("days", last_day + 1 - F.col("start")))
    per = rows.withColumn("start", start).groupBy("patient_id", "drug_name").agg(
        F.min("day").alias("first"), F.count(F.lit(1)).alias("fills"), F.sum(used).alias("covered_days")
    )
    per = per.withColumn("period_days", last_day - F.col("first") + 1)
    return per.select(
        "patient_id",
        "drug_name",
        F.date_from_unix_date(F.col("first").cast("int")).alias("first_fill"),
        "fills",
        "period_days",
        "covered_days",
        (F.col("covered_days") / F.col("period_days")).alias("covered_share"),
    )


def overlapping_opioid_supplies(fills: DataFrame, catalog: DataFrame) -> DataFrame:
    """Patients who held opioids from two or more prescribers on the same days."""
    opioids = catalog.where("opioid_flag").select("drug_name").distinct()
    held = supplies(fills).where(F.col("npi").isNotNull()).join(opioids, "drug_name", "left_semi")
    # One interval for each unbroken stretch with supply from the same prescriber.
    holder = F.struct("patient_id", "npi").alias("holder")
    stretches = held_at_once(held.select(holder, "day", "days"), "holder").select(
        "holder.patient_id", "holder.npi", "day", (F.col("until") - F.col("day")).alias("days")
    )
    shared = held_at_once(stretches, "patient_id").where("held > 1").drop("held")
    per = shared.groupBy("patient_id").agg(
        F.min("day").alias("first"), (F.max("until") - 1).alias("last"), F.sum(F.col("until") - F.col("day")).alias("overlap_days")
    )
    began = F.col("began")
    involved = stretches.withColumnRenamed("day", "began").join(shared, "patient_id")
    involved = involved.where((began < F.col("until")) & (F.col("day") < began + F.col("days")))
    per = per.join(involved.groupBy("patient_id").agg(F.count_distinct("npi").alias("prescribers")), "patient_id")
    return per.select(
        "patient_id", as_date("first").alias("first_day"), as_date("last").alias("last_day"), "overlap_days", "prescribers"
    )


def fill_prescriber_asof(fills: DataFrame, registry: DataFrame) -> DataFrame:
    """Every current fill with its prescriber's registry entry as it stood at the fill.

    Versions become intervals first, so a fill meets at most one of them.
    """
    versions = registry.where(F.col("npi").isNotNull() & F.col("last_updated").isNotNull())
    versions = latest_by(versions, ["npi", "last_updated"], VERSION_ORDER[1:])
    until = F.lead("last_updated").over(Window.partitionBy("npi").orderBy("last_updated"))
    entries = versions.select(
        F.col("npi").alias("entry_npi"),
        F.col("last_updated").alias("version_from"),
        until.alias("version_until"),
        "state",
        "specialty",
        "credential",
    )
    current = fills_current_state(fills).select("fill_id", "npi", "fill_ts")
    stood = (
        (F.col("npi") == F.col("entry_npi"))
        & (F.col("version_from") <= F.col("fill_ts"))
        & (F.col("version_until").isNull() | (F.col("fill_ts") < F.col("version_until")))
    )
    return current.join(entries, stood, "left").drop("entry_npi", "version_until")


def predict_specialty(claims: DataFrame, fills: DataFrame, catalog: DataFrame, odds: float = 10.0) -> DataFrame:
    """Each prescriber's stated specialty, the one their drug mix suggests, and whether they clash.

    A naive Bayes model over the drugs of the catalog (names outside it count as one),
    with one added to each count.  What a prescriber adds to the counts of the stated
    specialty is taken off again when that prescriber is scored, so nobody's own label
    speaks for itself.  A label clashes when the suggested specialty is at least
    ``odds`` times as probable.  Prescribers without fills get the most common specialty.
    """
    named = F.when(F.col("specialty_description").isNotNull(), F.struct(-F.col("count"), "specialty_description"))
    stated = (
        claims.where(F.col("npi").isNotNull())
        .groupBy("npi", "specialty_description")
        .count()
        .groupBy("npi")
        .agg(F.min(named)["specialty_description"].alias("specialty"))
    )
    known = catalog.select(F.col("drug_name").alias("drug"), F.col("drug_name").alias("listed")).distinct()
    mix = (
        fills.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
        .select("dispense_id", "npi", normal_key("drug_name").alias("drug"))
        .dropDuplicates(["dispense_id"])
        .groupBy("npi", "drug")
        .agg(F.count(F.lit(1)).alias("own"))
        .join(known, "drug", "left")
        .groupBy("npi", F.coalesce("listed", F.lit("")).alias("drug"))
        .agg(F.sum("own").alias("own"))
        .join(stated, "npi")
    )
    by_drug = mix.where(F.col("specialty").isNotNull()).groupBy("specialty", "drug").agg(F.sum("own").alias("n"))
    width = catalog.agg(F.count_distinct("drug_name")).scalar() + 1
    holders = stated.where(F.col("specialty").isNotNull()).groupBy("specialty").agg(F.count(F.lit(1)).alias("holders"))
    sizes = holders.join(by_drug.groupBy("specialty").agg(F.sum("n").alias("n")), "specialty", "left")
    # One entry per specialty: a controlled vocabulary, whatever the number of prescribers.
    classes = sizes.agg(
        F.collect_list(F.struct(F.col("specialty").alias("s"), "holders", F.coalesce("n", F.lit(0)).alias("n")))
    ).scalar()
    common = holders.agg(F.min(F.struct(-F.col("holders"), "specialty"))["specialty"]).scalar()

    def same(label: str):
        return F.coalesce(F.col(label) == F.col("specialty"), F.lit(False)).cast("long")

    # An unseen drug has a count of one, whose logarithm is zero, so only seen ones are summed.
    seen = (
        mix.join(by_drug.withColumnRenamed("specialty", "s"), "drug")
        .groupBy("npi", "s")
        .agg(F.sum(F.col("own") * F.log1p(F.col("n") - same("s") * F.col("own"))).alias("seen"))
    )
    scored = (
        mix.groupBy("npi", "specialty")
        .agg(F.sum("own").alias("own"))
        .select("*", F.inline(classes))
        .join(seen, ["npi", "s"], "left")
        .withColumn(
            "score",
            F.log1p(F.col("holders") - same("s"))
            + F.coalesce("seen", F.lit(0.0))
            - F.col("own") * F.log(F.col("n") - same("s") * F.col("own") + width),
        )
    )
    best = scored.groupBy("npi").agg(
        F.max(F.struct("score", "s")).alias("best"), F.max(F.when(same("s") == 1, F.col("score"))).alias("stated")
    )
    clash = F.col("best.score") - F.col("stated") >= math.log(odds)
    return stated.join(best, "npi", "left").select(
        "npi",
        "specialty",
        F.coalesce("best.s", common).alias("predicted"),
        F.coalesce(clash, F.lit(False)).alias("mislabelled"),
    )


def patient_adherence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_adherence(load_table(spark, data_dir, "patient_fills"))


def overlapping_opioid_supplies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return overlapping_opioid_supplies(*(load_table(spark, data_dir, t) for t in ("patient_fills", "drug_catalog")))


def fill_prescriber_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_prescriber_asof(*(load_table(spark, data_dir, t) for t in ("rx_fills", "presc_registry")))


def predict_specialty_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_specialty(*(load_table(spark, data_dir, t) for t in ("presc_drug", "patient_fills", "drug_catalog")))


# Reference SQL (DuckDB).  Supply is followed day by day here, without running sums.
PATIENT_ADHERENCE_SQL = f"""
WITH RECURSIVE {SUPPLIES_SQL},
e AS (SELECT max(day) AS last FROM supplies),
o AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, drug_name ORDER BY day, dispense_id) AS i FROM supplies
), run AS (
  SELECT patient_id, drug_name, i, day AS start, day + days AS until FROM o WHERE i = 1
  UNION ALL
  SELECT o.patient_id, o.drug_name, o.i, greatest(o.day, r.until), greatest(o.day, r.until) + o.days
  FROM run r JOIN o ON o.patient_id = r.patient_id AND o.drug_name IS NOT DISTINCT FROM r.drug_name AND o.i = r.i + 1
), c AS (
  SELECT patient_id, drug_name, min(start) AS first_fill, count(*) AS fills,
         CAST(sum(greatest(0, least(until, last + 1) - start)) AS BIGINT) AS covered_days, any_value(last) AS last
  FROM run, e GROUP BY ALL
)
SELECT patient_id, drug_name, first_fill, fills, last - first_fill + 1 AS period_days, covered_days,
       covered_days / (last - first_fill + 1) AS covered_share
FROM c
"""

OVERLAPPING_OPIOID_SUPPLIES_SQL = f"""
WITH {SUPPLIES_SQL},
h AS (
  SELECT DISTINCT patient_id, npi, day + CAST(unnest(range(days)) AS INTEGER) AS day
  FROM supplies WHERE npi IS NOT NULL AND drug_name IN (SELECT drug_name FROM drug_catalog WHERE opioid_flag)
), d AS (SELECT patient_id, day FROM h GROUP BY ALL HAVING count(*) > 1)
SELECT patient_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS overlap_days,
       count(DISTINCT npi) AS prescribers
FROM h JOIN d USING (patient_id, day) GROUP BY patient_id
"""

FILL_PRESCRIBER_ASOF_SQL = f"""
WITH f AS ({CURRENT_SQL})
SELECT f.fill_id, f.npi, f.fill_ts, r.last_updated AS version_from, r.state, r.specialty, r.credential
FROM f LEFT JOIN presc_registry r ON r.npi = f.npi AND r.last_updated <= f.fill_ts
QUALIFY row_number() OVER (
  PARTITION BY f.fill_id ORDER BY {", ".join(f"r.{c} DESC NULLS LAST" for c in VERSION_ORDER)}
) = 1
"""
