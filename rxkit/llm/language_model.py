"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context has a restaurant: each word that follows the context is a customer,
who joins a table serving that word or opens a new one.  A new table sends a
customer to the restaurant that all contexts share, so words that follow many
different contexts are likely after new ones, too.  The context of a word is the word
before it.  Previous words are dealt to ``CONTEXTS`` restaurants by hash: a frequent one
shares its restaurant with rare ones at most, and the totals that tie all restaurants
together stay small however large the corpus is.

How many tables serve a word is unknown; Gibbs sweeps sample it, and the predictive
probabilities of several sweeps are averaged.  In a sweep, every word's customers
leave and are seated anew, given the totals of the sweep before.  Sweeps are seeded
by shard and repeated where needed instead of being stored.

Words are known by 48-bit hashes.  Tasks count the pairs of word and context of a batch
and send them, packed and sorted, to the shards of the vocabulary.  To score, they
look the most frequent pairs up in a small table that every task has and send the
others to the shards, which answer with sums per document.

Defined results for odd input: a null or empty text is the end mark alone; all words
that learning didn't meet count as one; repeated rows are learned and scored once
each; rows without ``doc_id`` are learned; an empty table gives an empty result, and
without any text to learn from every score is 0.  Documents should come from stored
files, whose rows keep their order when a lost task is run again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import held_out
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

#: Previous words share this many restaurants, by hash.
CONTEXTS = 1 << 16
_CONTEXT, _CONTEXT_BITS = np.uint64(CONTEXTS - 1), np.uint64(16)
END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
#: No more pairs than this can each make up more than 1 / HEAD of all tokens.
HEAD = 100_000
BYTES_PER_SHARD = 8 << 20
#: Tasks turn about this many characters into keys at once, however large the batches are.
CHARS_AT_ONCE = 2 << 20
STRENGTH = 1.0


def text_keys(text: str | None) -> np.ndarray:
    """One number per token: 48 bits for the word, 16 for the word before it (the end mark, at the start)."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and the six ASCII white-space characters only
    keys = np.empty(len(words) + 1, np.uint64)
    keys[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    keys[-1] = END
    return (keys & ~_CONTEXT) | (np.roll(keys, 1) & _CONTEXT)


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in portions of ``CHARS_AT_ONCE`` characters and at most one text more."""
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch["text"]])
        for _, portion in batch.groupby(ends // CHARS_AT_ONCE):
            yield portion


def shard_starts(shards: int) -> np.ndarray:
    """The first key of each shard but the first; shards are equal ranges of hashes."""
    return np.array([(s << 64) // shards for s in range(1, shards)], np.uint64)


@dataclass
class Totals:
    """What ties the shards together: customers by context, and tables after each sweep."""

    customers: np.ndarray
    words: int
    discounts: tuple[float, float]  # of the shared restaurant and of the others
    tables: list[np.ndarray] = field(default_factory=list)

    @property
    def tokens(self) -> int:
        return int(self.customers.sum())

    def passed_on(self, sweep: int) -> np.ndarray:
        """By context, the probability that a word comes from the shared restaurant."""
        return (STRENGTH + self.discounts[1] * self.tables[sweep]) / (STRENGTH + self.customers)

    def shared(self, tables: np.ndarray, sweep: int) -> np.ndarray:
        """Probability in the shared restaurant of words with so many ``tables`` elsewhere."""
        return (tables - self.discounts[0]) / (STRENGTH + self.tables[sweep].sum())

    def unknown(self, sweep: int) -> float:
        return (STRENGTH + self.discounts[0] * self.words) / (STRENGTH + self.tables[sweep].sum())


class Shard:
    """The sorted pairs of one shard and how often each was met."""

    def __init__(self, number: int, keys: np.ndarray, counts: np.ndarray):
        self.number, self.keys, self.counts = number, keys, counts
        self.context = (keys & _CONTEXT).astype(np.int64)
        words = keys >> _CONTEXT_BITS
        self.first = np.flatnonzero(np.append(True, words[1:] != words[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.words = words[self.first]
        self.word = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(keys))))

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first) if len(self.first) else np.zeros(0, np.int64)

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, CONTEXTS)

    def sweep(self, tables: np.ndarray, totals: Totals, number: int) -> np.ndarray:
        """Seats all customers anew, given the tables of sweep ``number`` - 1."""
        random = np.random.default_rng([self.number, number])
        discount = totals.discounts[1]
        shared = totals.shared(self.by_word(tables), number - 1)[self.word]
        opening = (STRENGTH + discount * totals.tables[number - 1][self.context]) * shared
        order = np.argsort(-self.counts, kind="stable")
        counts, opening, new = self.counts[order], opening[order], np.ones(len(order), np.int64)
        seated = 1
        while (active := int(np.searchsorted(-counts, -seated))) > 0:
            # One by one at first; later, when tables are rare, an eighth of those seated at a time.
            group = np.minimum(max(1, seated // 8), counts[:active] - seated)
            chance = opening[:active] / (opening[:active] + seated - discount * new[:active])
            new[:active] += random.binomial(group, chance)
            seated += max(1, seated // 8)
        out = np.empty_like(new)
        out[order] = new
        return out

    def sample(self, totals: Totals) -> list[np.ndarray]:
        """The tables after each sweep that ``totals`` knows the state before of."""
        tables = [np.ones(len(self.keys), np.int64)]
        for number in range(1, len(totals.tables) + 1):
            tables.append(self.sweep(tables[-1], totals, number))
        return tables


class Predictor:
    """Averaged predictive probabilities of a shard's pairs, and the unigram baseline."""

    def __init__(self, shard: Shard, totals: Totals, burn_in: int):
        self.shard = shard
        kept = range(burn_in + 1, len(totals.tables))
        tables = shard.sample(Totals(totals.customers, totals.words, totals.discounts, totals.tables[:-1]))
        self.passed_on = np.array([totals.passed_on(s) for s in kept]).T  # context by sweep
        self.shared = np.array([totals.shared(shard.by_word(tables[s]), s) for s in kept]).T  # word by sweep
        seated = shard.counts - totals.discounts[1] * np.mean([tables[s] for s in kept], axis=0)
        self.pairs = np.log10(
            seated / (STRENGTH + totals.customers[shard.context])
            + (self.passed_on[shard.context] * self.shared[shard.word]).mean(axis=1)
        )
        self.unknown = np.log10((self.passed_on * [totals.unknown(s) for s in kept]).mean(axis=1))
        scale = totals.tokens + 0.5 * (totals.words + 1)
        self.base = np.log10((shard.by_word(shard.counts) + 0.5) / scale)
        self.base_unknown = np.log10(0.5 / scale)

    def predict(self, keys: np.ndarray) -> np.ndarray:
        """Rows of (model's log10, baseline's log10, is the word known)."""
        context = (keys & _CONTEXT).astype(np.int64)
        out = np.stack([self.unknown[context], np.full(len(keys), self.base_unknown), np.zeros(len(keys))], axis=1)
        if len(self.shard.keys):
            words = keys >> _CONTEXT_BITS
            word = np.minimum(np.searchsorted(self.shard.words, words), len(self.shard.words) - 1)
            known = self.shard.words[word] == words
            word = word[known]
            out[known, 0] = np.log10((self.passed_on[context[known]] * self.shared[word]).mean(axis=1))
            out[known, 1] = self.base[word]
            out[known, 2] = 1
            pair = np.minimum(np.searchsorted(self.shard.keys, keys), len(self.shard.keys) - 1)
            met = self.shard.keys[pair] == keys
            out[met, 0] = self.pairs[pair[met]]
        return out


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The stored shards one after another, without copying their bytes."""
    for batch in batches:
        for number, keys, counts in zip(*(batch.column(c) for c in ("shard", "keys", "counts")), strict=True):
            yield Shard(number.as_py(), np.frombuffer(keys.as_buffer(), np.uint64), np.frombuffer(counts.as_buffer(), np.int64))


class PitmanYorModel:
    """``pairs`` has one row per shard: the packed keys and counts of its pairs."""

    def __init__(self, pairs: DataFrame, shards: int, sweeps: int = 4, burn_in: int = 1):
        self.pairs, self.shards, self.burn_in = pairs, shards, burn_in

        def start(shard: Shard) -> np.ndarray:
            counts = (shard.by_word(shard.counts), shard.counts)
            once, twice = ([(c == n).sum() for c in counts] for n in (1, 2))
            customers, tables = shard.by_context(shard.counts), shard.by_context(np.ones(len(shard.keys)))
            return np.concatenate([customers, tables, [len(shard.words)], once, twice])

        first = self._sums(start)
        once, twice = first[-4:-2], first[-2:]
        low, high = 0.05, 0.95
        discounts = tuple(float(np.clip(a / max(a + 2 * b, 1), low, high)) for a, b in zip(once, twice, strict=True))
        self.totals = Totals(first[:CONTEXTS], int(first[2 * CONTEXTS]), discounts, [first[CONTEXTS : 2 * CONTEXTS]])
        for _ in range(sweeps):
            totals = self.totals

            def seat(shard: Shard, totals: Totals = totals) -> np.ndarray:
                return shard.by_context(shard.sample(totals)[-1])

            self.totals = Totals(totals.customers, totals.words, totals.discounts, [*totals.tables, self._sums(seat)])

    def _sums(self, figures: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Adds up the figures of all shards, in each task first; their number doesn't grow with the corpus."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(map(figures, _shards(batches)), start=np.float64(0))
            if total.ndim:
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

        rows = self.pairs.mapInArrow(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
        found = rows.toPandas().sort_values("place")["value"].to_numpy()
        return found if len(found) else np.zeros(2 * CONTEXTS + 5)

    def _head(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and predictions of the pairs that make up more than 1 / HEAD of all tokens each."""
        totals, burn_in = self.totals, self.burn_in

        def frequent(batches):
            for shard in _shards(batches):
                keys = shard.keys[shard.counts * HEAD > totals.tokens]
                model, base, _ = Predictor(shard, totals, burn_in).predict(keys).T
                yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "model": model, "base": base})

        found = self.pairs.mapInArrow(frequent, "key long, model double, base double").toPandas()
        keys = found["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        return keys[order], found[["model", "base"]].assign(known=1.0).to_numpy(np.float64)[order]

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``."""
        shards, totals, burn_in = self.shards, self.totals, self.burn_in
        head = docs.sparkSession.sparkContext.broadcast(self._head())

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            head_keys, head_values = head.value
            part = TaskContext.get().partitionId() << 32
            for number, batch in enumerate(_portions(batches)):
                sums, lengths, keys, owners = np.zeros((len(batch), 3)), [], [], []
                for row, text in enumerate(batch["text"]):
                    own = text_keys(text)
                    lengths.append(len(own))
                    if len(head_keys):
                        at = np.minimum(np.searchsorted(head_keys, own), len(head_keys) - 1)
                        found = head_keys[at] == own
                        sums[row] = head_values[at[found]].sum(axis=0)
                        own = own[~found]
                    keys.append(own)
                    owners.append(np.full(len(own), row, np.uint32))
                keys, owners = np.concatenate(keys), np.concatenate(owners)
                shard = np.searchsorted(shard_starts(shards), keys, side="right")
                order = np.argsort(shard, kind="stable")  # by shard, in it by document
                keys, owners = keys[order], owners[order]
                edges = np.searchsorted(shard[order], np.arange(shards + 1))
                rows = []
                for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    who, first = np.unique(owners[a:b], return_index=True)
                    if b > a:
                        rows.append((s, part + number, keys[a:b].tobytes(), who.tobytes(), first.astype(np.uint32).tobytes(), None, None))
                ids = batch["doc_id"].astype("Int64")
                known_ids = np.stack([ids.fillna(0).to_numpy(np.int64), ids.isna().to_numpy(np.int64), np.array(lengths)])
                rows.append((number % shards, part + number, None, None, None, known_ids.tobytes(), sums.tobytes()))
                yield pd.DataFrame(rows, columns=["shard", "batch", "keys", "who", "first", "ids", "sums"])

        def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            number, predictor = None, None
            for batch in batches:
                rows = []
                for row in batch.itertuples():
                    if row.counts is not None:
                        shard = Shard(row.shard, np.frombuffer(row.keys, np.uint64), np.frombuffer(row.counts, np.int64))
                        number, predictor = row.shard, Predictor(shard, totals, burn_in)
                        continue
                    if row.ids is not None:  # a batch's own figures pass through
                        rows.append((row.batch, None, row.ids, row.sums))
                        continue
                    if number != row.shard:  # no pair of this shard was learned
                        empty = Shard(row.shard, np.zeros(0, np.uint64), np.zeros(0, np.int64))
                        number, predictor = row.shard, Predictor(empty, totals, burn_in)
                    found = predictor.predict(np.frombuffer(row.keys, np.uint64))
                    sums = np.add.reduceat(found, np.frombuffer(row.first, np.uint32).astype(np.int64))
                    rows.append((row.batch, row.who, None, sums.tobytes()))
                yield pd.DataFrame(rows, columns=["batch", "who", "ids", "sums"])

        def total(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            own = group[group["ids"].notna()].iloc[0]
            ids, missing, lengths = np.frombuffer(own["ids"], np.int64).reshape(3, -1)
            sums = np.frombuffer(own["sums"], np.float64).reshape(-1, 3).copy()
            for row in group[group["ids"].isna()].itertuples():
                sums[np.frombuffer(row.who, np.uint32)] += np.frombuffer(row.sums, np.float64).reshape(-1, 3)
            doc_id = pd.Series(ids, dtype="Int64").mask(missing.astype(bool))
            known = np.rint(sums[:, 2]).astype(np.int64)
            return pd.DataFrame(
                {"doc_id": doc_id, "n_tokens": lengths, "n_known": known, "base_score": sums[:, 1], "score": sums[:, 0]}
            )

        asked = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
            ask, "shard int, batch long, keys binary, who binary, first binary, ids binary, sums binary"
        )
        nothing = F.lit(None).cast("binary")
        learned = self.pairs.select(
            "shard", F.lit(0).cast("long").alias("batch"), "keys", *[nothing.alias(c) for c in ("who", "first", "ids", "sums")], "counts"
        )
        both = learned.union(asked.select("*", nothing.alias("counts")))
        answers = (
            both.repartitionById(shards, "shard")  # a task holds one shard and what is asked of it
            .sortWithinPartitions("shard", F.col("counts").isNull())
            .mapInPandas(answer, "batch long, who binary, ids binary, sums binary")
        )
        return answers.groupBy("batch").applyInPandas(
            total, "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )


def fit_language_model(docs: DataFrame, sweeps: int = 4, burn_in: int = 1) -> PitmanYorModel:
    """Learns from every text of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // BYTES_PER_SHARD + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _portions(batches):
            keys, counts = np.unique(np.concatenate([text_keys(t) for t in batch["text"]]), return_counts=True)
            edges = np.concatenate([[0], np.searchsorted(keys, shard_starts(shards)), [len(keys)]])
            parts = [(s, a, b) for s, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if b > a]
            yield pd.DataFrame(
                [(s, keys[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes()) for s, a, b in parts],
                columns=["shard", "keys", "counts"],
            )

    def merge(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in group["keys"]])
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in group["counts"]])
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        summed = np.add.reduceat(counts, first, dtype=np.int64)
        return pd.DataFrame({"shard": [key[0]], "keys": [keys[first].tobytes()], "counts": [summed.tobytes()]})

    packed = "shard int, keys binary, counts binary"
    pairs = docs.select("text").mapInPandas(count, packed).groupBy("shard").applyInPandas(merge, packed)
    return PitmanYorModel(stored(docs.sparkSession, pairs, "word-pairs"), shards, sweeps, burn_in)


def score_documents(docs: DataFrame, unseen: Column) -> DataFrame:
    """Learns from the documents that aren't ``unseen`` and scores all of them."""
    model = fit_language_model(docs.where(~unseen))
    return model.score(docs).withColumns({"held_out": unseen, "train_tokens": F.lit(model.totals.tokens).cast("long")})


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents; a fixed fifth of them is held out from learning."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(docs, held_out(F.col("doc_id"), 5, 1)).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
