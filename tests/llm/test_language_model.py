"""The language model against direct counting, and on texts in which each word tells the next.  All texts are made up."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxkit.llm import language_model
from rxkit.llm.language_model import BYTES_PER_SHARD, Predictor, Shard, Totals, score_documents
from rxkit.llm.texts import held_out

rng = random.Random(21)
WORDS = [f"{a}{b}a" for a in ("k", "Meg", "gi", "té", "#") for b in ("il", "or", "un", "ex")]


def tokens(text):
    return (text or "").encode().lower().split() + [b"\n"]


def test_counts_and_baseline_equal_direct_counting(text_docs):
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\x1ckila   KILA\x0bkila"), (203, "never\nmet"), (7, "twice"), (None, "no id")]
    seen = Counter(w for i, t in rows if i is None or not unseen(i) for w in tokens(t))
    whole, different = seen.total(), len(seen)

    def base(word):
        return math.log10((seen[word] + 0.5) / (whole + 0.5 * (different + 1)))

    expected = sorted((i or -1, len(tokens(t)), sum(w in seen for w in tokens(t)), sum(map(base, tokens(t)))) for i, t in rows)
    scored = score_documents(text_docs(rows), held_out(F.col("doc_id"), 5, 1)).collect()
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in scored)
    assert [x[:3] for x in got] == [x[:3] for x in expected]
    assert [x[3] for x in got] == pytest.approx([x[3] for x in expected])
    assert {r.train_tokens for r in scored} == {whole}
    assert all(r.score < 0 and math.isfinite(r.score) for r in scored)


def unseen(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 1


def test_the_word_before_tells_the_next(text_docs):
    # All words end alike, and each is followed by one of two others.
    def text():
        at, words = rng.randrange(len(WORDS)), []
        for _ in range(60):
            words.append(WORDS[at])
            at = (at * 3 + rng.randint(1, 2)) % len(WORDS)
        return " ".join(words)

    rows = [(i, text()) for i in range(300)]
    fresh = [r for r in score_documents(text_docs(rows), held_out(F.col("doc_id"), 5, 1)).collect() if r.held_out]
    per_token = sum(r.score for r in fresh) / sum(r.n_tokens for r in fresh)
    assert math.log10(1 / 2) - 0.12 < per_token < math.log10(1 / 2) + 0.05
    assert sum(r.base_score for r in fresh) / sum(r.n_tokens for r in fresh) < -1


def test_a_full_shard_needs_little_memory():
    """Made-up pairs, one for every ten bytes of text."""
    random = np.random.default_rng(1)
    keys = np.unique(random.integers(0, 2**63, BYTES_PER_SHARD // 10, dtype=np.uint64))
    counts = random.geometric(0.5, len(keys))
    tracemalloc.start()
    shard = Shard(0, keys, counts)
    totals = Totals(shard.by_context(counts), len(shard.words), (0.7, 0.7), [shard.by_context(np.ones(len(keys)))] * 5)
    Predictor(shard, totals, burn_in=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_a_scoring_task_holds_one_shard(text_docs, monkeypatch, capsys):
    monkeypatch.setattr(language_model, "BYTES_PER_SHARD", 100)
    docs = text_docs([(i, " ".join(rng.choices(WORDS, k=20))) for i in range(60)])
    model = language_model.fit_language_model(docs)
    assert model.shards > 50
    model.score(docs).explain()
    dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange" in line and "shard" in line]
    assert any(f", {model.shards})" in line for line in dealt), dealt
