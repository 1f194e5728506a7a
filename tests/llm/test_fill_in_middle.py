"""Texts cut and rearranged for filling in the middle, against a plain version in Python."""

import hashlib
import random

import numpy as np

from rxkit.llm.fill_in_middle import CharacterIndex, fill_in_middle, restored

rng = random.Random(3)


def some_text(n: int) -> str:
    return "".join(rng.choices("ab é漢\n<S>M𝄞P", k=n))


def expected(doc_id, text):
    draws = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(draws[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text or "")
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h4 % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, a, b - a, out, text


def test_rearranged_texts_equal_brute_force_and_are_restored(text_docs):
    rows = [(1, None), (2, ""), (3, "a"), (4, "<P> stays"), (5, "<"), (None, "no id"), (6, "x" * 100_000)]
    rows += [(7, some_text(300_000)), (8, "twice"), (8, "twice")] + [(i, some_text(rng.randint(1, 60))) for i in range(10, 400)]
    made = fill_in_middle(text_docs(rows))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "rearranged"]
    got = made.select(*columns, restored("rearranged", "form").alias("restored")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(repr(expected(i, t)) for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert made.columns[:6] == text_docs(rows).columns[:6]
    assert fill_in_middle(text_docs([])).count() == 0


def test_index_finds_every_character():
    for text in ("", "plain", "é" * 5000 + "a" * 9000 + "𝄞" * 7000, some_text(50_000)):
        index = CharacterIndex(np.frombuffer(text.encode(), np.uint8), bound=3)
        ends = np.cumsum([0] + [len(c.encode()) for c in text])
        assert np.array_equal(index.offsets(np.arange(len(text) + 1)), ends)
        assert np.abs(index.correction).max() <= 3
