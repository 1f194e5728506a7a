"""Standing of prescribers in the network of patients who move on between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import utc_date
from rxkit.sources import load_table


def referral_links(fills: DataFrame, days: int = 30) -> DataFrame:
    """``a, b, weight``: patients with a fill from ``a`` and one from ``b`` up to ``days`` later.

    Fills meet by patient and stretch of ``days`` days, so even a patient with a very long
    history is spread over many groups.
    """
    visits = (
        fills.where(F.col("patient_id").isNotNull() & F.col("npi").isNotNull())
        .select("patient_id", "npi", F.unix_date(utc_date("filled_at")).alias("day"))
        .distinct()
    )
    stretch = F.floor(F.col("day") / days)
    first = visits.select("patient_id", F.col("npi").alias("a"), F.col("day").alias("from_day"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    later = visits.select("patient_id", F.col("npi").alias("b"), "day", stretch.alias("stretch"))
    moves = first.join(later, ["patient_id", "stretch"]).where(
        (F.col("a") != F.col("b")) & (F.col("day") - F.col("from_day")).between(1, days)
    )
    return moves.select("patient_id", "a", "b").distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))


def referral_network_rank(fills: DataFrame, damping: float = 0.85, accuracy: float = 5e-4, steps: int = 4) -> DataFrame:
    """Prescribers with the links to and from them and their share of the network's standing.

    A prescriber passes ``damping`` of its standing on to those that its patients go on to,
    in proportion to their number, and each prescriber starts with the same amount.  Scores
    add up to 1; what prescribers without onward links would pass on falls to all alike,
    which the final division by the sum takes care of.

    Standing is passed on step by step, and what still flows shrinks by ``damping`` each time.
    The work ends when the last step added less to every score than ``accuracy`` divided by
    the number of steps so far, which bounds all that could follow even where patients
    go in circles.  Every ``steps`` steps the state, one row per prescriber, is checkpointed.
    """
    links = referral_links(fills).checkpoint()
    out = links.groupBy("a").agg(F.count(F.lit(1)).alias("leads_to"), F.sum("weight").alias("total"))
    into = links.groupBy(F.col("b").alias("npi")).agg(F.count(F.lit(1)).alias("led_from"))
    people = out.withColumnRenamed("a", "npi").join(into, "npi", "full").na.fill(0, ["leads_to", "led_from"]).checkpoint()
    onward = links.join(out, "a").select("a", "b", (damping * F.col("weight") / F.col("total")).alias("share"))
    # A link from each prescriber to itself, without a share, carries its state along.
    paths = onward.union(people.select("npi", "npi", F.lit(None).cast("double"))).checkpoint()

    own = F.col("share").isNull()
    state = people.select("npi", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"))
    taken, last = 0, 1.0
    while last * (taken + 1) > accuracy:
        for _ in range(steps):
            passed = state.join(paths, F.col("npi") == F.col("a")).groupBy(F.col("b").alias("npi"))
            gain = F.coalesce(F.sum(F.col("share") * F.col("gain")), F.lit(0.0))
            state = passed.agg((F.max(F.when(own, F.col("score"))) + gain).alias("score"), gain.alias("gain"))
        state, taken = state.checkpoint(), taken + steps
        last = state.agg(F.max(F.col("gain") / F.col("score"))).first()[0] or 0.0
    total = state.agg(F.sum("score")).scalar()
    return people.join(state, "npi").select("npi", "leads_to", "led_from", (F.col("score") / total).alias("score"))


def referral_network_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return referral_network_rank(load_table(spark, data_dir, "patient_fills"))


REFERRAL_LINKS_SQL = """
SELECT x.npi AS a, y.npi AS b, count(DISTINCT x.patient_id) AS weight
FROM patient_fills x JOIN patient_fills y ON x.patient_id = y.patient_id AND x.npi <> y.npi
 AND date_diff('day', CAST(x.filled_at AS DATE), CAST(y.filled_at AS DATE)) BETWEEN 1 AND 30
GROUP BY 1, 2
"""
