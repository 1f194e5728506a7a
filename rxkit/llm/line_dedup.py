"""Removing lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower
case.  A long key found in several documents is boilerplate or a copied passage:
it stays in the document with the largest ``doc_id`` and goes from all others.

Keys are handled as 128-bit hashes.  Those found often enough go into an index of
many shards.  In a shard, a minimal perfect hash gives each key its own place in
three arrays: a fingerprint, by which foreign lines are told apart, the number of
documents and the document that keeps the line.  Nothing else is stored per line,
neither texts nor hash tables, and documents probe the arrays.  The few keys that
make up more than a thousandth of all probes each have an index of their own, sent
to every task, so no shard receives more than its share.

Defined results for odd input: a null or empty text is one empty line and stays as
it is; rows that share a ``doc_id`` are one document, each row losing the lines it
holds; a row without ``doc_id`` isn't counted and stays as it is; an empty table
gives an empty result.  Columns named ``n_lines`` or ``n_dropped`` are replaced.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import WORD_SPACE, map_batches
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

#: A key with more than this share of all probes goes into the index that every task gets.
HEAD_SHARE = 1 / 1024
#: Average number of probes that one shard of the index answers.
PROBES_PER_SHARD = 20_000


def line_hashes(lines: list[str], min_chars: int) -> np.ndarray:
    """The key hashes of lines as rows (high, low) of unsigned integers; zeros where a key is too short."""
    keys = [line.strip(WORD_SPACE) for line in lines]
    digests = [xxhash.xxh3_128_digest(k.encode().lower()) if len(k) >= min_chars else bytes(16) for k in keys]
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


class LineIndex:
    """A minimal perfect hash over keys, with a fingerprint, a count and a keeper for each.

    Level by level, the keys left over are hashed to twice as many bits as there
    are keys; those alone on their bit are settled.  A key's place is the number of
    set bits before its own.
    """

    def __init__(self, keys: np.ndarray, n_docs: np.ndarray, keeper: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []  # bits, words, set bits before each word
        left, settled = keys, 0
        while len(left):
            size = 64 * (len(left) // 32 + 1)
            at = self._bit(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            before = settled + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before))
            settled += int(alone.sum())
            left = left[~alone[at]]
        place = self._place(keys)
        self.fingerprint, self.n_docs, self.keeper = (np.zeros(len(keys), t) for t in (np.uint64, np.int64, np.int64))
        self.fingerprint[place], self.n_docs[place], self.keeper[place] = keys[:, 1], n_docs, keeper

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] + np.uint64(level) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        place = np.full(len(keys), -1)
        for level, (size, words, before) in enumerate(self.levels):
            todo = np.flatnonzero(place < 0)
            at = self._bit(keys[todo], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            there = (word >> bit & np.uint64(1)) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            place[todo[there]] = before[at[there] >> 6] + below[there]
        return place

    def drops(self, keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Whether each key is indexed and kept by another document than the given one."""
        if not len(self.fingerprint) or not len(keys):
            return np.zeros(len(keys), bool)
        place = self._place(keys)
        return (place >= 0) & (self.fingerprint[place] == keys[:, 1]) & (self.keeper[place] != doc_ids)

    @classmethod
    def of(cls, rows: pd.DataFrame) -> LineIndex:
        keys = rows[["high", "low"]].to_numpy(np.int64).view(np.uint64)
        return cls(np.ascontiguousarray(keys), rows["n_docs"].to_numpy(np.int64), rows["keeper"].to_numpy(np.int64))


def _document_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, high, low``: the distinct long keys of each row of ``docs``."""

    def keys(batch):
        ids, found = [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            hashes = np.unique(line_hashes(text.as_py().split("\n"), min_chars), axis=0)
            hashes = hashes[hashes.any(axis=1)]
            ids.append(np.full(len(hashes), doc_id))
            found.append(hashes)
        if found:
            both = np.concatenate(found).view(np.int64)
            yield {"doc_id": np.concatenate(ids), "high": both[:, 0], "low": both[:, 1]}

    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, keys, "doc_id long, high long, low long")


def _probe(index: DataFrame, probes: DataFrame) -> DataFrame:
    """``doc_id, high`` for the probes whose line goes.

    Both sides meet in one stream per partition, sorted so that each shard's index
    comes first; a task holds one shard and one batch at a time.
    """

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, current = None, None
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                if number != shard:
                    shard, current = number, None
                built = rows["index"].dropna()
                if len(built):
                    current = pickle.loads(built.iloc[0])
                    rows = rows[rows["index"].isna()]
                if current is not None and len(rows):
                    keys = np.ascontiguousarray(rows[["high", "low"]].to_numpy(np.int64)).view(np.uint64)
                    yield rows.loc[current.drops(keys, rows["doc_id"].to_numpy(np.int64)), ["doc_id", "high"]]

    zero = F.lit(0).cast("long")
    both = index.select("shard", "index", zero.alias("doc_id"), zero.alias("high"), zero.alias("low")).union(
        probes.select("shard", F.lit(None).cast("binary"), "doc_id", "high", "low")
    )
    sorted_rows = both.repartition("shard").sortWithinPartitions("shard", F.col("index").isNull())
    return sorted_rows.mapInPandas(answer, "doc_id long, high long")


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` without lines kept elsewhere, and ``n_lines`` (before) and ``n_dropped``.

    Lines go if their key has at least ``min_chars`` characters and is found in at
    least ``min_docs`` documents, except in the one with the largest ``doc_id``.
    """
    spark = docs.sparkSession
    keys = stored(spark, _document_keys(docs, min_chars), "line-keys")
    shared = keys.groupBy("high", "low").agg(
        F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
    shared = stored(spark, shared.where(F.col("n_docs") >= min_docs), "shared-lines")

    total = keys.count()
    shards = total // PROBES_PER_SHARD + 1
    # At most 1 / HEAD_SHARE keys can have so large a share.
    head = shared.where(F.col("n_docs") > F.lit(total * HEAD_SHARE)).toPandas()
    head_index = LineIndex.of(head)
    tail = shared.where(F.col("n_docs") <= F.lit(total * HEAD_SHARE))
    shard = F.pmod("high", F.lit(shards)).alias("shard")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": [key[0]], "index": [pickle.dumps(LineIndex.of(rows))]})

    index = tail.select("*", shard).groupBy("shard").applyInPandas(build, "shard long, index binary")
    probes = keys
    if len(head):
        head_keys = spark.createDataFrame(head[["high", "low"]])
        probes = keys.join(F.broadcast(head_keys), ["high", "low"], "left_anti")
    gone = _probe(index, probes.select("*", shard))
    gone = gone.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("high").alias("__gone"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def rest(doc_id: pd.Series, text: pd.Series, lines_gone: pd.Series) -> pd.DataFrame:
        out = []
        for doc, whole, drop in zip(doc_id, text, lines_gone, strict=True):
            lines = (whole or "").split("\n")
            kept = lines
            if whole and not pd.isna(doc) and (drop is not None or len(head)):
                hashes = line_hashes(lines, min_chars)
                out_of = head_index.drops(hashes, np.full(len(lines), int(doc)))
                if drop is not None:
                    out_of |= np.isin(hashes[:, 0].view(np.int64), drop)
                kept = [line for line, is_gone in zip(lines, out_of.tolist(), strict=True) if not is_gone]
            out.append((whole if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(gone, F.col("doc_id") == F.col("__doc"), "left")
    joined = joined.withColumn("__rest", rest(F.col("doc_id").cast("long"), "text", "__gone"))
    return joined.withColumns({c: F.col(f"__rest.{c}") for c in ("text", "n_lines", "n_dropped")}).drop(
        "__doc", "__gone", "__rest"
    )


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped per document, with a digest of the text that is left."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
