"""Spelling variants against pairwise comparison, on words made for the test."""

import random
import re
from collections import Counter

from rxkit.llm.spelling import near_words, spelling_variants

rng = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def edited(word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("aböß")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def made_words(n: int) -> list[str]:
    words = ["".join(rng.choices("abcéÿ", k=rng.randint(5, 9))) for _ in range(n)]
    return words + [edited(w) for w in words] + [edited(edited(w)) for w in words]


def expected(texts: list[str]) -> set[tuple]:
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_brute_force(text_docs):
    texts = [None, "", " \n", "Straße STRASSE straße " * 3, "É éclair Éclair éclair éclair " * 2, "x" * 3000 + " " + "x" * 3001]
    texts += ["x" * 3000 + " " + "x" * 3001] * 2 + ["tiled tiles tiler tiled tiles tiler"] * 3
    # Ever more frequent neighbours: each is the form of the one before.
    texts += [" ".join(["chain" + "s" * i] * 3 * 2**i) for i in range(7)]
    words = made_words(250)
    texts += [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(40)]
    got = [tuple(r) for r in spelling_variants(text_docs(list(enumerate(texts)))).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(texts)
    assert spelling_variants(text_docs([])).count() == 0


def test_sliced_blocks_find_the_same_pairs(spark):
    words = sorted(set(made_words(150)))
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    pairs = {(a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b)}
    for block_letters in (400, 100_000):
        got = [tuple(r) for r in near_words(table, block_letters).collect()]
        assert len(got) == len(pairs)
        assert set(got) == pairs
