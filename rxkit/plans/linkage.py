"""Finding the prescriber behind claim rows that lack an id.

Records are compared field by field with what the claims and the registry say of every
known prescriber.  How much an agreement is worth isn't set by hand: the share of
agreements among true and among false pairs is estimated from the pairs themselves, by
expectation maximisation over the counts of agreement patterns (the Fellegi-Sunter
model).  A record has at most one true partner, so its candidates share one probability.

Pairs grow faster than the tables, so they are never rows of their own: a task compares
the records of a block as arrays of hashes and passes on counts of patterns or sums of odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.functions import normal_key, parse_years
from rxkit.sinks.workspace import stored
from rxkit.sources import load_table

#: What is compared: the fields of a holder, and how the two tables call them.
CLAIM_FIELDS = {
    "last": "nppes_provider_last_org_name",
    "first": "nppes_provider_first_name",
    "city": "nppes_provider_city",
    "state": "nppes_provider_state",
    "specialty": "specialty_description",
}
REGISTRY_FIELDS = {"last": "last_org_name", "first": "first_name", "city": "city", "state": "state", "specialty": "specialty"}
FIELDS = [*CLAIM_FIELDS, "years"]
#: Number of keys that a holder has, and of patterns: two bits for each field.
KEYS, PATTERNS = 3, 4 ** len(FIELDS)
#: Tasks compare about so many pairs at a time.
PAIRS_AT_ONCE = 1 << 18
_REPORTED = [*CLAIM_FIELDS.values(), "drug_name"]


def _holder(fields: dict[str, str], years: Column) -> Column:
    return F.struct(*[normal_key(c).alias(f) for f, c in fields.items()], years.cast("int").alias("years"))


def _keys(holder: str) -> Column:
    """Keys under which similar holders meet: half of the last name within a state, or the whole name.

    One wrong letter leaves one half of the last name intact.
    """
    last, half = F.col(f"{holder}.last"), F.floor(F.length(f"{holder}.last") / 2).cast("int")
    return F.array(
        F.concat(F.lit("<"), f"{holder}.state", F.lit("|"), F.substring(last, F.lit(1), half)),
        F.concat(F.lit(">"), f"{holder}.state", F.lit("|"), F.substring(last, half + 1, F.length(last))),
        F.concat(F.lit("="), last, F.lit("|"), F.coalesce(f"{holder}.first", F.lit(""))),
    )


def _codes(holder: str) -> Column:
    """Hashes of a holder's keys and fields, which are equal where the texts are; 0 for a missing one."""

    def code(text: Column) -> Column:
        return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))

    # Organisations have no first name: two of them agree in that.
    fields = [F.xxhash64(f"{holder}.{f}") if f == "first" else code(F.col(f"{holder}.{f}")) for f in FIELDS]
    return F.concat(F.transform(_keys(holder), code), F.array(*fields))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each text of ``a`` and each of ``b``, which differ, whether one inserted, deleted or replaced letter is all."""

    def agreeing(a: list[str], b: list[str]) -> np.ndarray:
        width = max(map(len, [*a, *b])) + 1
        left, right = (np.array(t, f"U{width}").view(np.uint32).reshape(-1, width) for t in (a, b))
        return (left[:, None] != right).argmax(axis=2)

    long, short = np.array([len(t) for t in a])[:, None], np.array([len(t) for t in b])
    same = agreeing([*a], [*b]) + agreeing([t[::-1] for t in a], [t[::-1] for t in b])
    return (abs(long - short) <= 1) & (same >= np.maximum(long, short) - 1)


@dataclass
class Records:
    """Holders (one record each) or npis (a record for all that is known of each)."""

    ids: np.ndarray
    first: np.ndarray  # place of each one's first record
    codes: np.ndarray  # record by key and field
    last: np.ndarray

    def part(self, a: int, b: int) -> Records:
        ends = np.append(self.first, len(self.codes))
        own = slice(ends[a], ends[b])
        return Records(self.ids[a:b], self.first[a:b] - ends[a], self.codes[own], self.last[own])


def _patterns(holders: Records, known: Records, block: int) -> np.ndarray:
    """By record of ``known`` and holder, two bits for each field: missing, different, equal, or one edit apart.

    0 stands for records without a common key, and for npis that meet the holder under
    an earlier key, too: each pair counts once.
    """
    a, b = known.codes.T[:, :, None], holders.codes.T
    shared = [(a[k] == b[k]) & (b[k] != 0) for k in range(KEYS)]
    met = np.zeros(shared[0].shape, np.uint16)
    for place in range(len(FIELDS)):
        x, y = a[KEYS + place], b[KEYS + place]
        level = (x == y).astype(np.uint16) + np.uint16(1)
        if place == 0:
            (_, i, to_x), (_, j, to_y) = (np.unique(v.ravel(), return_index=True, return_inverse=True) for v in (x, y))
            near = one_edit(known.last[i], holders.last[j])[to_x[:, None], to_y]
            level[near & (level == 1)] = 3
        met |= level * ((x != 0) & (y != 0)) << np.uint16(2 * place)
    here = (b[:KEYS] == block).argmax(axis=0)
    before = (shared[0] & (here > 0)) | (shared[1] & (here > 1))
    before = np.logical_or.reduceat(before, known.first, axis=0)
    sizes = np.diff(np.append(known.first, len(known.codes)))
    return met * ((shared[0] | shared[1] | shared[2]) & ~np.repeat(before, sizes, axis=0))


def _count(patterns: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many pairs of holder and npi show each pattern."""
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(patterns))))
    again = np.zeros(patterns.shape, bool)
    for back in range(1, len(patterns)):
        rows = np.flatnonzero(owner[back:] == owner[:-back]) + back
        if not len(rows):
            break
        again[rows] |= patterns[rows] == patterns[rows - back]
    return np.bincount(patterns[~again], minlength=PATTERNS)


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Records, Records, np.ndarray]]:
    """Some holders and npis of one block at a time, and their patterns."""
    block, holders = None, []
    for batch in batches:
        blocks, ids, known = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "id", "known"))
        last, codes = batch.column("last"), batch.column("codes").flatten().to_numpy().reshape(-1, KEYS + len(FIELDS))
        first = last.offsets.to_numpy()[:-1].astype(np.int64) - last.offsets[0].as_py()
        rows = Records(ids, first, codes, last.flatten().to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (known[1:] != known[:-1])) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(blocks)]):
            if a == b or (known[a] and blocks[a] != block):
                continue  # no holder has this key
            if not known[a]:
                holders = [*(holders if blocks[a] == block else []), rows.part(a, b)]
                block = blocks[a]
                continue
            npis = rows.part(a, b)
            step = max(1, PAIRS_AT_ONCE // len(npis.codes))
            for some in holders:
                for at in range(0, len(some.ids), step):
                    few = some.part(at, min(at + step, len(some.ids)))
                    yield few, npis, _patterns(few, npis, block)


def match_weights(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """Log odds that each level of each field adds, and those that a pair starts with.

    ``patterns`` has a row for each combination of levels (-1: missing), seen ``counts``
    times.  Estimates start from matches that mostly agree and end when they settle.
    """
    levels = patterns.max(initial=1) + 1
    seen = patterns[:, :, None] == np.arange(levels)  # pattern, field, level
    true = np.full((patterns.shape[1], levels), 0.1)
    false = np.full((patterns.shape[1], levels), 0.9)
    true[:, 1:], false[:, 1:] = 0.9, 0.1
    share = 0.5
    for _ in range(steps):
        weights, start = np.log(true / false), np.log(share / (1 - share))
        matched = 1 / (1 + np.exp(-np.clip((seen * weights).sum((1, 2)) + start, -500, 500)))
        before = share
        share = (matched @ counts + 1) / (counts.sum() + 2)
        for table, part in ((true, matched), (false, 1 - matched)):
            table[:] = np.einsum("p,pfl->fl", part * counts, seen) + 0.1
            table /= table.sum(1, keepdims=True)
        if abs(share - before) < 1e-9:
            break
    return np.log(true / false), float(np.log(share / (1 - share)))


def link_holders(holders: DataFrame, known: DataFrame) -> DataFrame:
    """``holder, npi, probability``: the likeliest npi of each of ``holders``, if there is a candidate.

    ``known`` lists what is known of each npi, in any number of rows (``npi, known``).
    Tasks compare all holders and npis of a block and pass on figures, never pairs.
    """
    spark = holders.sparkSession
    holders = stored(spark, holders.select("holder", F.monotonically_increasing_id().alias("id")), "holders")
    sides = [
        holders.select("id", F.lit(False).alias("known"), F.array(_codes("holder")).alias("codes"), F.array("holder.last").alias("last")),
        known.groupBy(F.col("npi").alias("id"), F.lit(True).alias("known")).agg(
            F.collect_list(F.struct(_codes("known").alias("codes"), F.col("known.last").alias("last"))).alias("all")
        ).select("id", "known", "all.codes", "all.last"),
    ]
    keys = F.array_distinct(F.flatten(F.transform("codes", lambda c: F.slice(c, 1, KEYS))))
    rows = sides[0].union(sides[1]).select(
        F.explode(F.filter(keys, lambda k: k != 0)).alias("block"), "id", "known", F.flatten("codes").alias("codes"),
        F.transform("last", lambda t: F.coalesce(t, F.lit(""))).alias("last"),
    )
    blocks = stored(spark, rows, "holder-blocks").repartition("block").sortWithinPartitions("block", "known")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PATTERNS, np.int64)
        for _, npis, patterns in _meetings(batches):
            counts += _count(patterns, npis.first)
        counts[0] = 0
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"pattern": seen, "n": counts[seen]})

    # Bounded: three or four levels for each of six fields.
    counts = blocks.mapInArrow(count, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    levels = (counts["pattern"].to_numpy(np.int64)[:, None] >> 2 * np.arange(len(FIELDS)) & 3) - 1
    weights, start = match_weights(levels, counts["n"].to_numpy(float))
    gains = np.zeros((len(FIELDS), 4))  # a missing field adds nothing
    gains[:, 1 : 1 + weights.shape[1]] = weights
    digits = np.arange(PATTERNS)[:, None] >> 2 * np.arange(len(FIELDS)) & 3
    odds = np.exp(start + gains[np.arange(len(FIELDS)), digits].sum(axis=1))
    odds[0] = 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, npis, patterns in _meetings(batches):
            each = np.maximum.reduceat(odds[patterns], npis.first, axis=0)  # npi by holder
            most = each.max(axis=0)
            npi = np.where(each == most, npis.ids[:, None], np.iinfo(np.int64).max).min(axis=0)
            found = most > 0
            columns = {"id": some.ids, "all": each.sum(axis=0), "odds": most, "npi": npi}
            yield pa.RecordBatch.from_pydict({c: v[found] for c, v in columns.items()})

    # Sums of odds over all candidates, and 1 for none of them.
    scored = blocks.mapInArrow(score, "id long, all double, odds double, npi long")
    best = scored.groupBy("id").agg(F.sum("all").alias("all"), F.max(F.struct("odds", -F.col("npi"))).alias("best"))
    return best.join(holders, "id").select(
        "holder", (-F.col("best.col2")).alias("npi"), (F.col("best.odds") / (1 + F.col("all"))).alias("probability")
    )


def link_claims_without_npi(claims: DataFrame, registry: DataFrame, least: float = 0.9) -> DataFrame:
    """Every claim row without an id, with the prescriber who made it by at least ``least`` probability."""
    own = _holder(CLAIM_FIELDS, parse_years("years_of_exp"))
    missing = claims.where("npi IS NULL").select(*_REPORTED, own.alias("holder"))
    known = claims.where("npi IS NOT NULL").select("npi", own.alias("known"))
    known = known.union(registry.where("npi IS NOT NULL").select("npi", _holder(REGISTRY_FIELDS, F.lit(None))))
    links = link_holders(missing.select("holder").distinct(), known.distinct())
    linked = F.when(F.col("probability") >= least, F.col("npi")).alias("linked_npi")
    return missing.join(links, "holder", "left").select(*_REPORTED, linked, "probability")


def link_claims_without_npi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_claims_without_npi(*(load_table(spark, data_dir, t) for t in ("presc_drug", "presc_registry")))
