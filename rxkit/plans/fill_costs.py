"""Costs of fills over time: shifts to a new level, and months that aren't complete yet."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxkit.functions import normal_key, utc_date
from rxkit.plans.fills import CURRENT_SQL, fills_current_state
from rxkit.sources import load_table


def _cost() -> Column:
    """``drug_cost``, or 0 where it is missing or not finite."""
    return F.when(F.abs("drug_cost") < math.inf, F.col("drug_cost")).otherwise(0.0)


def level_stretches(costs: np.ndarray, least_days: int = 7) -> list[tuple[int, int]]:
    """The division of a series into stretches (first, last) that stay closest to their own means.

    Each stretch adds a penalty that grows with the noise from day to day, so chance
    alone opens none.  The best division up to each day follows from the best ones up to
    earlier days.
    """
    n = len(costs)
    penalty = math.log(n) * (np.diff(costs) ** 2).sum() / (n - 1) if n > 1 else 0.0
    centred = costs - costs.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    total, count, before = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    total[0] = 0.0
    for end in range(min(least_days, n), n + 1):
        starts = np.arange(max(1, end - least_days + 1))
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        whole = total[starts] + np.maximum(spread, 0) + penalty
        equal = np.flatnonzero(whole <= whole.min() + 1e-12 * squares[n])
        best = equal[count[equal].argmin()]
        total[end], count[end], before[end] = whole[best], count[best] + 1, best
    stretches, end = [], n
    while end:
        start = int(before[end])
        stretches.append((start, end - 1))
        end = start
    return stretches[::-1]


def cost_change_points(fills: DataFrame, catalog: DataFrame, least_days: int = 7) -> DataFrame:
    """The stretches of days in which the daily cost of a drug class stayed at one level.

    Fills are added up by day first, so a class is a short series however many fills it has.
    """
    classes = catalog.select(F.col("drug_name").alias("__drug"), "drug_class")
    current = fills_current_state(fills).withColumn("__drug", normal_key("drug_name")).join(classes, "__drug", "left")
    daily = current.groupBy("drug_class", utc_date("fill_ts").alias("day")).agg(F.sum(_cost()).alias("cost"))
    span = {"first": daily.agg(F.min("day")).scalar(), "last": daily.agg(F.max("day")).scalar()}

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows["first"].iloc[0], rows["last"].iloc[0]
        costs = np.zeros((last - first).days + 1)
        costs[[(day - first).days for day in rows["day"]]] = rows["cost"]
        found = [
            (rows["drug_class"].iloc[0], first + timedelta(a), first + timedelta(b), costs[a : b + 1].mean())
            for a, b in level_stretches(costs, least_days)
        ]
        return pd.DataFrame(found, columns=["drug_class", "first_day", "last_day", "mean_cost"])

    schema = "drug_class string, first_day date, last_day date, mean_cost double"
    return daily.withColumns(span).groupBy("drug_class").applyInPandas(divide, schema)


def _month(ts: str) -> Column:
    """Months since year 0."""
    day = utc_date(ts)
    return (F.year(day) * 12 + F.month(day) - 1).cast("int")


def close_month_fill_costs(fills: DataFrame, close: date | None = None) -> DataFrame:
    """Known cost of each fill month at the end of month ``close``, and the cost to expect in the end.

    Records arrive for months after a fill.  The average growth of earlier months at the
    same age is applied to the younger ones (the chain-ladder method).  ``close`` defaults
    to the month of the latest fill.
    """
    records = fills.dropDuplicates(["fill_id", "received_at"])
    closing = F.lit(close.year * 12 + close.month - 1) if close else F.lit(records.agg(F.max(_month("fill_ts"))).scalar())
    # A record counts from the month of its arrival until the next one of the same fill arrives.
    replaced = F.lead(_month("received_at")).over(Window.partitionBy("fill_id").orderBy("received_at"))
    spans = records.withColumns({"from": _month("received_at"), "until": replaced}).where("record_type <> 'D'")
    changes = F.array(
        F.struct(F.col("from").alias("known"), _cost().alias("cost"), F.lit(1).alias("fills")),
        F.struct(F.col("until").alias("known"), (-_cost()).alias("cost"), F.lit(-1).alias("fills")),
    )
    changes = spans.select(_month("fill_ts").alias("month"), F.inline(changes)).where(
        F.col("known").isNotNull() & (F.col("known") <= closing) & (F.col("month") <= closing)
    )
    age = F.greatest(F.lit(0), F.col("known") - F.col("month")).alias("age")
    changes = changes.groupBy("month", age).agg(F.sum("cost").alias("cost"), F.sum("fills").alias("fills"))
    # From here on there is one row per month and age.
    ages = changes.select("month").distinct().select("month", F.explode(F.sequence(F.lit(0), closing - F.col("month"))).alias("age"))
    by_age = Window.partitionBy("month").orderBy("age")
    known = ages.join(changes, ["month", "age"], "left").select(
        "month", "age", F.sum(F.coalesce("cost", F.lit(0.0))).over(by_age).alias("cost"), F.sum("fills").over(by_age).alias("fills")
    )
    later = known.withColumn("next", F.lead("cost").over(by_age)).where("next IS NOT NULL").groupBy("age").agg(
        F.sum("cost").alias("cost"), F.sum("next").alias("next")
    )
    growth = later.select("age", F.when(F.col("cost") != 0, F.col("next") / F.col("cost")).otherwise(1.0).alias("growth"))
    ahead = growth.select("age", F.product("growth").over(Window.orderBy(F.desc("age"))).alias("growth"))
    latest = known.where((F.col("month") + F.col("age") == closing) & (F.col("fills") > 0)).join(ahead, "age", "left")
    return latest.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("fill_month"),
        F.col("cost").alias("known_cost"),
        (F.col("cost") * F.coalesce("growth", F.lit(1.0))).alias("expected_cost"),
    )


def cost_change_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_change_points(*(load_table(spark, data_dir, t) for t in ("rx_fills", "drug_catalog")))


def close_month_fill_costs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_month_fill_costs(load_table(spark, data_dir, "rx_fills"))


# Reference SQL (DuckDB): every month's cost is taken from the records known then.
CLOSE_MONTH_FILL_COSTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (fill_id, received_at) fill_id, received_at, record_type,
         CASE WHEN isfinite(drug_cost) THEN drug_cost ELSE 0 END AS cost,
         date_diff('month', DATE '1970-01-01', CAST(fill_ts AT TIME ZONE 'UTC' AS DATE)) AS f,
         date_diff('month', DATE '1970-01-01', CAST(received_at AT TIME ZONE 'UTC' AS DATE)) AS m
  FROM rx_fills
), last AS (SELECT max(f) AS l FROM r),
ends AS (SELECT unnest(range((SELECT min(f) FROM r), (SELECT l + 1 FROM last))) AS e),
state AS (
  SELECT e, f, record_type, cost FROM ends JOIN r ON m <= e
  QUALIFY row_number() OVER (PARTITION BY e, fill_id ORDER BY received_at DESC) = 1
), c AS (
  SELECT f, e - f AS d, sum(cost) AS cost FROM state WHERE record_type <> 'D' AND f <= e GROUP BY ALL
), g AS (
  SELECT a.d, CASE WHEN sum(a.cost) = 0 THEN 1 ELSE sum(b.cost) / sum(a.cost) END AS g
  FROM c a JOIN c b ON a.f = b.f AND b.d = a.d + 1 GROUP BY a.d
)
SELECT CAST(DATE '1970-01-01' + to_months(CAST(f AS INTEGER)) AS DATE) AS fill_month, cost AS known_cost,
       cost * coalesce((SELECT product(g) FROM g WHERE g.d >= c.d), 1) AS expected_cost
FROM c, last WHERE f + d = l
"""

DAILY_CLASS_COST_SQL = f"""
WITH cur AS ({CURRENT_SQL})
SELECT drug_class, CAST(fill_ts AT TIME ZONE 'UTC' AS DATE) AS day, sum(CASE WHEN isfinite(drug_cost) THEN drug_cost ELSE 0 END)
FROM cur LEFT JOIN drug_catalog c ON c.drug_name = upper(regexp_replace(cur.drug_name, '^\\s+|\\s+$', '', 'g')) GROUP BY ALL
"""
