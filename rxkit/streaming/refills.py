"""Alerts for refills fetched long before the supply in hand runs out, as fills arrive."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxkit.functions import normal_key, utc_date

DAY_MS = 86_400_000
_KEY = ["patient_id", "drug_name"]
_ALERT = "dispense_id long, patient_id long, npi string, drug_name string, filled_us long, previous_id long, days_left long"


def early_refills(
    fills: DataFrame, early_share: float = 0.75, allowance: str = "1 day", patient_groups: int = 256
) -> DataFrame:
    """A row for each refill fetched before ``early_share`` of the previous supply's days have passed.

    ``fills`` arrive in order of ``filled_at``, then ``dispense_id``; within a micro-batch
    any order will do.  A fill is compared with the one before it of the same patient and
    drug.  The state holds one fill per patient and drug, and forgets it as soon as the
    watermark shows that no refill can be early any more.  ``allowance`` keeps the fills of
    the last moments of a micro-batch from counting as late in the next one.

    Patients are dealt to ``patient_groups`` groups that share a state and are compared
    together.  Their number can't change once the stream has a checkpoint.
    """
    rows = (
        fills.withWatermark("filled_at", allowance)
        .where(F.col("patient_id").isNotNull() & (F.col("days_supply") >= 1))
        .select(
            F.pmod(F.xxhash64("patient_id"), F.lit(patient_groups)).alias("patients"),
            "patient_id",
            normal_key("drug_name").alias("drug_name"),
            "filled_at",
            F.unix_micros("filled_at").alias("filled_us"),
            F.unix_date(utc_date("filled_at")).cast("long").alias("day"),
            "dispense_id",
            # Text keeps a missing id apart from a number in pandas.
            F.col("npi").cast("string").alias("npi"),
            F.col("days_supply").cast("long").alias("days"),
        )
    )

    def follow(_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
        seen = pd.concat([*known, *(c.drop(columns=["patients", "filled_at"]).assign(new=True) for c in chunks)])
        seen = seen.sort_values([*_KEY, "new", "filled_us", "dispense_id"], ignore_index=True)
        same = (seen[_KEY] == seen[_KEY].shift()).all(axis=1)
        copy = same & (seen["dispense_id"] == seen["dispense_id"].shift())
        seen, same = seen[~copy].reset_index(drop=True), same[~copy].to_numpy()
        before = np.maximum(np.arange(len(seen)) - 1, 0)
        previous_id, previous_day, previous_days = (seen[c].to_numpy()[before] for c in ("dispense_id", "day", "days"))
        passed = seen["day"].to_numpy() - previous_day
        early = same & (passed < early_share * previous_days)
        alerts = seen.assign(previous_id=previous_id, days_left=previous_days - passed)[early]

        last = seen[np.append(~same[1:], True)].assign(new=False)
        # The day after the last one on which a refill would be early.
        safe_from = (last["day"] + (early_share * last["days"]).astype("int64") + 2) * DAY_MS
        watermark = state.getCurrentWatermarkMs()
        last = last[safe_from > watermark]
        packed = io.BytesIO()
        last.reset_index(drop=True).to_feather(packed)
        state.update((packed.getvalue(),))
        state.setTimeoutTimestamp(max(int(safe_from.max()), watermark + 1))
        if len(alerts):
            yield alerts[["dispense_id", "patient_id", "npi", "drug_name", "filled_us", "previous_id", "days_left"]]

    found = rows.groupBy("patients").applyInPandasWithState(
        follow, _ALERT, "fills binary", "append", GroupStateTimeout.EventTimeTimeout
    )
    return found.select(
        "dispense_id",
        "patient_id",
        F.col("npi").cast("long").alias("npi"),
        "drug_name",
        F.timestamp_micros("filled_us").alias("filled_at"),
        "previous_id",
        "days_left",
    )
