"""Structured Streaming jobs over the pharmacy fill feed.

Every job takes a streaming DataFrame of fill records (any source: files
landing in a folder, a message queue) and a checkpoint folder, so progress,
state and committed output survive restarts and lost executors.

* ``dedup_fills``            drops redelivered copies, state bounded by a watermark
* ``daily_fill_totals``      tumbling one-day windows on fill time, 7-day allowance
* ``sliding_drug_volume``    7-day windows sliding daily per drug, 3-day allowance
* ``prescriber_fill_sessions`` session windows per prescriber closing after a quiet gap
* ``fill_corrections``       adjustments and deletions next to the original they correct
* ``upsert_fills``           keeps a fill table current: per-batch runs, periodic compaction

Windowed results are emitted in append mode, once a window is final.  When a
finite input has been fully read, ``flush_open_windows`` computes the windows
the watermark has not closed yet; no record of such a window can have been
dropped as late, so their totals are exact.
"""

from __future__ import annotations

import io
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rxkit.functions import normal_key, utc_date
from rxkit.plans.fills import FILL_COLUMNS
from rxkit.sinks.latest_table import LatestTable

log = logging.getLogger(__name__)

_PAIR = [
    "fill_id long",
    "deletion_corrected boolean",
    "at_original long",
    "at_corrected long",
    "cost_original double",
    "cost_corrected double",
    "priced_original boolean",
    "priced_corrected boolean",
]


def originals(fills: DataFrame) -> DataFrame:
    return fills.where(F.col("record_type") == "O")


def dedup_fills(fills: DataFrame, allowance: str = "1 day") -> DataFrame:
    """Drop copies (same fill_id and received_at); state expires with the watermark."""
    return fills.withWatermark("received_at", allowance).dropDuplicates(["fill_id", "received_at"])


def daily_fill_totals(fills: DataFrame, allowance: str = "7 days") -> DataFrame:
    """Original fills and their cost per UTC fill day.

    Copies share fill_id, received_at and fill_ts, so de-duplicating on all
    three is bounded by the same fill-time watermark as the window.
    """
    o = originals(fills).withWatermark("fill_ts", allowance).dropDuplicates(["fill_id", "received_at", "fill_ts"])
    agg = o.groupBy(F.window("fill_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("fills"), F.sum("drug_cost").alias("cost")
    )
    return agg.select(utc_date(F.col("w.start")).alias("day"), "fills", "cost")


def sliding_drug_volume(fills: DataFrame, allowance: str = "3 days") -> DataFrame:
    o = originals(fills).withWatermark("fill_ts", allowance).dropDuplicates(["fill_id", "received_at", "fill_ts"])
    agg = o.groupBy(F.window("fill_ts", "7 days", "1 day").alias("w"), normal_key("drug_name").alias("drug_name")).agg(
        F.count(F.lit(1)).alias("fills")
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "drug_name", "fills")


def prescriber_fill_sessions(
    fills: DataFrame, gap: str = "24 hours", allowance: str = "3 days", prescriber_groups: int = 256
) -> DataFrame:
    """Bursts of original fills per prescriber: sessions end after ``gap`` without a fill.

    A stream deals prescribers to ``prescriber_groups`` groups that share a packed state.
    Their number can't change once the stream has a checkpoint.
    """
    o = originals(fills).where(F.col("npi").isNotNull()).withWatermark("fill_ts", allowance)
    if fills.isStreaming:
        return _streamed_sessions(o, gap, prescriber_groups)
    o = o.dropDuplicates(["fill_id", "received_at", "fill_ts"])
    agg = o.groupBy("npi", F.session_window("fill_ts", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct(normal_key("drug_name")).alias("drugs"),
        F.sum("drug_cost").alias("cost"),
        F.max("fill_ts").alias("last_fill"),
    )
    # The end is taken from the last fill: a filter on the window itself would reach
    # the single fills before they are merged into sessions, and cut sessions short.
    end = (F.col("last_fill") + F.expr(f"INTERVAL '{gap}'")).alias("session_end")
    return agg.select("npi", F.col("s.start").alias("session_start"), end, "fills", "drugs", "cost")


def _streamed_sessions(fills: DataFrame, gap: str, groups: int) -> DataFrame:
    """Sessions of a stream, each given once the watermark has passed its end.

    The state holds the keys of fills whose copies may still come, and a row for each drug
    of an open session: a prescriber who never pauses doesn't make it grow with the fills.
    """
    cost = F.col("drug_cost").cast("double")
    odd = F.isnan(cost)
    rows = fills.select(
        F.pmod(F.xxhash64("npi"), F.lit(groups)).alias("prescribers"),
        "fill_ts",
        F.col("npi").cast("long").alias("npi"),
        F.col("fill_id").cast("long").alias("fill_id"),
        F.unix_micros("received_at").alias("received"),
        F.unix_micros("fill_ts").alias("at"),
        F.when(F.col("drug_name").isNull(), 0).otherwise(F.xxhash64(normal_key("drug_name"))).alias("drug"),
        # pandas has one sign for a missing cost and one that is not a number, so both are counted.
        F.when(cost.isNull() | odd, 0.0).otherwise(cost).alias("cost"),
        cost.isNotNull().cast("long").alias("priced"),
        F.coalesce(odd, F.lit(False)).cast("long").alias("odd"),
    )
    quiet = pd.Timedelta(gap) // pd.Timedelta(microseconds=1)
    key, sums = ["fill_id", "received", "at"], ["fills", "cost", "priced", "odd"]
    merged = {"npi": "first", "first": "min", "last": "max", **dict.fromkeys(sums, "sum")}

    def merge(_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        keys, parts = [], []
        if state.exists:
            keys, parts = ([pd.read_feather(io.BytesIO(packed))] for packed in state.get)
        if not state.hasTimedOut:
            new = pd.concat(list(chunks), ignore_index=True)
            known = pd.concat([*keys, new[key]], ignore_index=True)
            copies = known.duplicated().to_numpy()
            keys, new = [known[~copies]], new[~copies[len(known) - len(new) :]]
            parts.append(new.assign(first=new["at"], last=new["at"], fills=1)[["npi", "drug", "first", "last", *sums]])

        seen = pd.concat(parts).sort_values(["npi", "first"], ignore_index=True)
        reach = seen.groupby("npi")["last"].cummax() + quiet
        begins = (seen["npi"] != seen["npi"].shift()) | (seen["first"] > reach.shift())
        seen = seen.groupby([begins.cumsum().rename("session"), "drug"]).agg(merged).reset_index()
        sessions = seen.assign(drugs=(seen["drug"] != 0).astype("int64")).groupby("session").agg({**merged, "drugs": "sum"})

        # Whatever comes later was filled after the watermark.
        watermark = state.getCurrentWatermarkMs() * 1000
        closed = sessions["last"] + quiet <= watermark
        keys = keys[0][keys[0]["at"] > watermark]
        if closed.all():
            state.remove()
        else:
            tables = keys, seen[~seen["session"].map(closed)].drop(columns="session")
            packed = [io.BytesIO() for _ in tables]
            for table, file in zip(tables, packed, strict=True):
                table.reset_index(drop=True).to_feather(file)
            state.update(tuple(file.getvalue() for file in packed))
            # A state times out when the watermark is past this moment, so one before the first end.
            state.setTimeoutTimestamp(-(-int((sessions["last"][~closed] + quiet).min()) // 1000) - 1)
        if closed.any():
            yield sessions.loc[closed, ["npi", "first", "last", "drugs", *sums]]

    sessions = rows.groupBy("prescribers").applyInPandasWithState(
        merge,
        "npi long, first long, last long, drugs long, fills long, cost double, priced long, odd long",
        "keys binary, parts binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    return sessions.select(
        "npi",
        F.timestamp_micros("first").alias("session_start"),
        F.timestamp_micros(F.col("last") + quiet).alias("session_end"),
        "fills",
        "drugs",
        F.when(F.col("odd") > 0, float("nan")).when(F.col("priced") > 0, F.col("cost")).alias("cost"),
    )


def fill_corrections(
    fills: DataFrame, max_days: int = 45, allowance: str = "1 day", fill_groups: int = 256
) -> DataFrame:
    """Each adjustment or deletion with the original it corrects, and the change in cost.

    An original can be corrected for ``max_days`` times 24 hours after it arrived.  The
    feed comes in order of arrival, so the watermark on ``received_at`` lets the state
    forget originals after that, and corrections as soon as nothing can precede them any more.

    Fills are dealt by id to ``fill_groups`` groups that share a state: a packed table
    takes a few dozen bytes a fill, where a state row of its own takes hundreds.  Their
    number can't change once the stream has a checkpoint.
    """
    cost = F.col("drug_cost").cast("double")
    rows = (
        fills.withWatermark("received_at", allowance)
        .where(F.col("record_type").isin("O", "A", "D") & F.col("fill_id").isNotNull())
        .select(
            F.pmod(F.xxhash64("fill_id"), F.lit(fill_groups)).alias("fills"),
            "received_at",
            F.col("fill_id").cast("long").alias("fill_id"),
            F.unix_micros("received_at").alias("at"),
            (F.col("record_type") == "O").alias("original"),
            (F.col("record_type") == "D").alias("deletion"),
            # pandas has one sign for a missing cost and one that is not a number.
            cost.alias("cost"),
            cost.isNotNull().alias("priced"),
        )
    )
    longest = max_days * 86_400_000_000

    def match(_key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        known = [pd.read_feather(io.BytesIO(state.get[0]))] if state.exists else []
        seen = pd.concat([*known, *(c.drop(columns=["fills", "received_at"]).assign(new=True) for c in chunks)])
        seen = seen.drop_duplicates(["fill_id", "at", "original"])
        first, later = seen[seen["original"]], seen[~seen["original"]]
        pairs = first.merge(later, on="fill_id", suffixes=("_original", "_corrected"))
        apart = pairs["at_corrected"] - pairs["at_original"]
        pairs = pairs[(apart > 0) & (apart <= longest) & (pairs["new_original"] | pairs["new_corrected"])]

        # Whatever comes later was received after the watermark.
        watermark = state.getCurrentWatermarkMs()
        useful_until = seen["at"] + longest * seen["original"]
        open_ones = useful_until > watermark * 1000
        if open_ones.any():
            packed = io.BytesIO()
            seen[open_ones].assign(new=False).reset_index(drop=True).to_feather(packed)
            state.update((packed.getvalue(),))
            state.setTimeoutTimestamp(int(useful_until.max()) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(pairs):
            yield pairs[[c.split()[0] for c in _PAIR]]

    pairs = rows.groupBy("fills").applyInPandasWithState(
        match, ", ".join(_PAIR), "fills binary", "append", GroupStateTimeout.EventTimeTimeout
    )

    def cost_of(side: str) -> Column:
        return F.when(F.col(f"priced_{side}"), F.coalesce(f"cost_{side}", F.lit(float("nan"))))

    return pairs.select(
        "fill_id",
        F.when(F.col("deletion_corrected"), "D").otherwise("A").alias("correction_type"),
        F.timestamp_micros("at_original").alias("original_at"),
        F.timestamp_micros("at_corrected").alias("corrected_at"),
        cost_of("original").alias("original_cost"),
        cost_of("corrected").alias("corrected_cost"),
        (cost_of("corrected") - cost_of("original")).alias("cost_change"),
    )


def run_to_parquet(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream's rows to a Parquet folder; the checkpoint makes output exactly-once."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def final_watermark(query: StreamingQuery) -> str | None:
    """The highest event-time watermark a finished query reported (ISO text, UTC)."""
    marks = [
        p.get("eventTime", {}).get("watermark")
        for p in query.recentProgress
        if p.get("eventTime", {}).get("watermark")
    ]
    return max(marks) if marks else None


def flush_open_windows(
    batch_input: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    end_col: str,
    watermark: str | None,
    emitted: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Windows of a finite input that the watermark left open, computed in batch.

    ``compute`` is the same transformation the stream applies; on a batch
    DataFrame ``withWatermark`` is a no-op, so every record is counted.
    Only windows ending after ``watermark`` are returned, and none whose ``keys``
    the stream has already ``emitted``: a restart without new data reports no
    watermark, and must not return a window twice.
    """
    result = compute(batch_input)
    if watermark is not None:
        result = result.where(F.col(end_col) > F.to_timestamp(F.lit(watermark)))
    if emitted is not None:
        done = emitted.select([F.col(k).alias(f"__{k}") for k in keys]).distinct()
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
        result = result.join(done, same, "left_anti")
    return result


def fill_table(spark: SparkSession, root: str) -> LatestTable:
    """The table that ``upsert_fills`` keeps under ``root``, deleted fills included."""
    return LatestTable(spark, root, FILL_COLUMNS, ["fill_id"], ["received_at"])


def upsert_fills(target_root: str, view: str, compact_every: int = 8) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping a current fill table under ``target_root``.

    A micro-batch writes only its own records; every ``compact_every`` batches the
    table is merged into a new snapshot.  Deletion records stay as tombstones, so a
    late copy cannot revive a deleted fill.  A batch that runs again after a restart
    changes nothing.

    After every batch the global temporary view ``global_temp.<view>`` shows the
    current table of this application; others read it with ``current_fill_table``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        table = fill_table(batch.sparkSession, target_root)
        table.add(batch)
        table.compact(compact_every)
        current_fill_table(batch.sparkSession, target_root).createOrReplaceGlobalTempView(view)
        log.info("fill table holds batch %d", batch_id)

    return apply


def current_fill_table(spark: SparkSession, target_root: str) -> DataFrame:
    """The fill table as of the last committed batch (deleted fills left out)."""
    table = fill_table(spark, target_root).read()
    if table is None:
        raise ValueError(f"no committed fill table under {target_root}")
    return table.where(F.col("record_type") != "D")


def start_upsert(stream: DataFrame, target_root: str, checkpoint: str, view: str | None = None) -> StreamingQuery:
    view = view or f"fills_current_{uuid.uuid4().hex[:8]}"
    return (
        stream.writeStream.foreachBatch(upsert_fills(target_root, view))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
