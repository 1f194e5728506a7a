"""Verdicts follow what is usual for a source, within what its language allows.  The texts are made up."""

import random

from rxkit.llm.quality_rules import judge_quality, text_counts

rng = random.Random(6)


def text(symbol_share: float) -> str:
    """80 different words; some of their five characters are symbols."""
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(80)]
    letters = list(" ".join(words))
    for at in rng.sample([i for i, c in enumerate(letters) if c != " "], round(symbol_share * 400)):
        letters[at] = rng.choice("#*$%&|<>")
    return "".join(letters)


def test_thresholds_follow_the_source(spark):
    rows = []

    def add(source, n, low, high):
        first = len(rows)
        rows.extend((first + i, text(rng.uniform(low, high)), "en", source) for i in range(n))
        return range(first, len(rows))

    prose = [add(f"prose{i}", 300, 0, 0) for i in range(4)]
    spoiled = add("prose0", 20, 0.08, 0.12)
    code = add("code", 400, 0.04, 0.12)
    spoiled_code = add("code", 20, 0.6, 0.7)
    junk = add("junk", 300, 0.4, 0.6)
    tiny = add("tiny", 3, 0.4, 0.6)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in judge_quality(docs).collect() if r.kept}
    assert all(i in kept for part in prose for i in part)
    # The same rate is junk in prose and usual in code, so no fixed cutoff gives these verdicts.
    assert not kept.intersection(spoiled)
    assert len(kept.intersection(code)) >= 0.95 * len(code)
    assert not kept.intersection(spoiled_code)
    assert not kept.intersection(junk)
    assert not kept.intersection(tiny)


def test_missing_kinds_and_texts(spark):
    good = text(0)
    rows = [(1, good, None, None), (1, good, None, None), (None, good, "en", None), (2, None, None, None), (3, "", "en", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = sorted((r.doc_id or 0, r.n_words, r.n_repeat_words, r.kept) for r in judge_quality(docs).collect())
    assert judged == [(0, 80, 0, True), (1, 80, 0, True), (1, 80, 0, True), (2, 0, 0, False), (3, 0, 0, False)]


def test_windows_are_sorted_once_for_each_text(text_docs):
    counts = text_counts(text_docs([(1, text(0))]), ["doc_id"])
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(transform(") == 1
