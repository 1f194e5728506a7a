"""The stages in a row, on texts made for the test."""

import random

import pytest

import corpus_pipeline
from rxkit.llm.texts import tokenizer_file
from rxkit.sinks import work_path

rng = random.Random(12)
WORDS = "river stone light walks under quiet morning bridge window garden letter music paper winter forest".split()


def prose(n: int) -> str:
    return " ".join("".join(rng.choices(WORDS, k=2)) for _ in range(n))


def test_a_shared_passage_stays_in_the_corpus(spark):
    passage, body = prose(12), prose(900)
    rows = [(1, f"{prose(300)}\n{passage}"), (2, f"{prose(300)}\n{passage}"), (5, f"{body}\n{passage}"), (9, body)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.remove_shared_lines(spark, docs, "")
    docs = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {1, 2, 5}
    assert [i for i, text in left.items() if passage in text] == [5]


@pytest.fixture()
def corpus(spark, vocabulary):
    """Writes the tables that the pipeline reads."""
    vocabulary("word_bpe_49k.json")

    def make(rows):
        folder = work_path(spark, "corpus")
        schema = "doc_id long, text string, lang string, source string, n_chars int, __row string"
        docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in rows], schema)
        docs.write.parquet(f"{folder}/documents.parquet")
        labels = [(i, 1, int("vilefool" in (t or ""))) for i, t in rows if i is not None]
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return make


def test_all_stages_take_odd_rows(spark, corpus):
    from tokenizers import Tokenizer

    clean = [(i, prose(120)) for i in range(80)]
    toxic = [(100 + i, f"you vilefool {prose(20)} you vilefool vilefool {prose(5)}") for i in range(40)]
    odd = [(200, None), (201, ""), (202, " \n\t"), (None, prose(150)), (None, None), (203, prose(30_000)), (204, "write to ann.lee@mail.example.com " + prose(90))]
    folder = corpus(clean + toxic + odd + clean[:5])
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert ids >= {i for i, _ in clean} | {203, 204}
    assert len(ids & {i for i, _ in toxic}) <= 4
    assert sum(r.doc_id == 0 for r in packed) == 1
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    length = {i: len(library.encode(t, add_special_tokens=False).ids) + 1 for i, t in [*clean, odd[5]]}
    assert all(sum(r.length for r in packed if r.doc_id == i) == n for i, n in length.items())


def test_an_empty_table_gives_no_sequence(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
