"""The orders in which patients move from one class of drugs to the next."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key, utc_date
from rxkit.sources import load_table


def drug_sequences(fills: DataFrame, catalog: DataFrame, least: int = 10, least_share: float = 0.002) -> DataFrame:
    """Sequences of two or more drug classes that at least ``least`` patients and ``least_share`` of all started in order.

    A patient starts a class once, with the first fill in it; other classes may come in
    between.  Classes started on the same day have no order, so they form one step of the
    patient's history, and only sequences with one class per step are returned.
    """
    classes = catalog.where("drug_class IS NOT NULL").select(F.col("drug_name").alias("__drug"), "drug_class")
    known = fills.where("patient_id IS NOT NULL").withColumn("__drug", normal_key("drug_name")).join(classes, "__drug")
    starts = known.groupBy("patient_id", "drug_class").agg(F.min(utc_date("filled_at")).alias("day"))
    steps = starts.groupBy("patient_id", "day").agg(F.sort_array(F.collect_list("drug_class")).alias("step"))
    histories = steps.groupBy("patient_id").agg(F.sort_array(F.collect_list(F.struct("day", "step")))["step"].alias("sequence"))
    patients, longest = histories.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("sequence")), F.lit(0))).first()
    # The exact number needed; half a patient less keeps rounding from asking for one more.
    needed = max(least, math.ceil(round(least_share * patients, 6)))
    search = PrefixSpan(
        minSupport=min(1.0, (needed - 0.5) / max(patients, 1)), maxPatternLength=max(longest, 1), sequenceCol="sequence"
    )
    found = search.findFrequentSequentialPatterns(histories.select("sequence"))
    single = F.forall("sequence", lambda step: F.size(step) == 1) & (F.size("sequence") > 1) & (F.col("freq") >= needed)
    return found.where(single).select(
        F.flatten("sequence").alias("classes"), F.col("freq").alias("patients"), (F.col("freq") / patients).alias("share")
    )


def drug_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_sequences(*(load_table(spark, data_dir, t) for t in ("patient_fills", "drug_catalog")))
