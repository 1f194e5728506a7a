"""Each text operator against the library it follows or a brute-force version, on rows made for the test."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_near_duplicates, remove_shared_lines
from rxkit.llm import top_k
from rxkit.llm.byte_bpe import SPLIT_PATTERN, byte_bpe, decode_documents, encode_documents
from rxkit.llm.language_model import score_documents
from rxkit.llm.line_dedup import LineIndex, drop_shared_lines
from rxkit.llm.packing import cut_pieces, pack_documents, place, word_ids
from rxkit.llm.pseudonyms import pseudonym, pseudonymize
from rxkit.llm.quality_rules import judge_quality
from rxkit.llm.simhash import covering_masks, link_fingerprints, near_duplicates, simhash
from rxkit.llm.texts import held_out
from rxkit.llm.token_counts import count_tokens
from rxkit.llm.top_k import exact_top_k
from rxkit.llm.toxicity import fit_toxicity
from rxkit.sinks.workspace import work_path

rng = random.Random(5)
WORDS = ["the", "of", "river", "Stone", "walks", "über", "maß", "light", "co-op", "it's", "3,5", "漢字"]


def sentence(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


#: Nulls, empty and long texts, repeated rows, odd white space and marks that tokenizers treat specially.
ODD = [
    (1, None), (2, ""), (3, " "), (4, "a  b   c "), (5, "\n\n x\t y \n"), (5, "\n\n x\t y \n"), (6, "▁a ▁"),
    (7, "x\x1cy <|endoftext|> <s>"), (8, "ab" * 30_000), (9, sentence(6000)), (None, "no id here"), (10, "É é́ ΣΑΣ"),
]
ROWS = ODD + [(100 + i, "\n".join(sentence(rng.randint(3, 40)) for _ in range(4))) for i in range(60)]


def test_token_counts_equal_the_library_and_are_cached(spark, text_docs, vocabulary):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    cache = work_path(spark, "test-cache")
    expected = Counter((i, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 4096) for i, t in ROWS)
    assert Counter(map(tuple, count_tokens(text_docs(ROWS), path, cache).collect())) == expected
    stored = spark.read.parquet(cache).count()
    assert Counter(map(tuple, count_tokens(text_docs(ROWS), path, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == stored
    assert count_tokens(text_docs([]), path, cache).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(text_docs, vocabulary):
    import tiktoken

    path = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {token: rank for rank, token in byte_bpe(path).tokens.items()}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_documents(text_docs(ROWS), path)
    got = Counter((r.doc_id, bytes(r.ids)) for r in encoded.collect())
    assert got == Counter((i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes()) for i, t in ROWS)
    assert Counter((r.doc_id, bytes(r.decoded).decode()) for r in decode_documents(encoded, path).collect()) == Counter(
        (i, t or "") for i, t in ROWS
    )


def test_merging_buckets_at_once_equals_one_by_one(vocabulary):
    merges = byte_bpe(vocabulary("byte_bpe_50k.tiktoken")).merges
    pieces = list({"".join(rng.choices("abinthe ", k=rng.randint(1, 40))).encode() for _ in range(3000)} | {b"a" * 99})
    assert merges.encode(pieces) == merges.encode(pieces, one_by_one=True)


def test_line_dedup_equals_brute_force(text_docs):
    shared = ["This line is licensed to everybody. ", "  THIS LINE IS LICENSED TO EVERYBODY.", "Subscribe to our letter today"]
    rows = ODD + [(50 + i, "\n".join([sentence(8), shared[i % 3], shared[2], "short"])) for i in range(12)]

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n") if i is not None else []:
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    expected = Counter()
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i, None if t is None else "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = drop_shared_lines(text_docs(rows)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == expected
    assert drop_shared_lines(text_docs([])).count() == 0


def test_line_index_places_every_key_once():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    index = LineIndex(keys, np.full(5000, 3), np.arange(5000))
    assert sorted(index._place(keys)) == list(range(5000))
    assert index.drops(keys, np.full(5000, 7)).sum() == 4999
    assert not index.drops(keys ^ np.uint64(1), np.full(5000, 7)).any()


def test_quality_counts_equal_brute_force(text_docs):
    rows = ROWS + [(300, "go on and " * 40), (301, sentence(60) + " ### $$$ %%% &&& *** |||" * 20)]
    expected = Counter()
    for i, t in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        repeated = len({p for at, w in enumerate(windows) if often[w] > 1 for p in (at, at + 1, at + 2)})
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = sum(map(t.count, "#*$%&|<>"))
        expected[i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, failed] += 1
    judged = judge_quality(text_docs(rows)).collect()
    assert Counter(tuple(r)[:7] for r in judged) == expected
    kept = {r.doc_id: r.kept for r in judged}
    assert not kept[300] and not kept[301]
    assert judge_quality(text_docs([])).count() == 0


def test_packing_leaves_no_words_in_worker_processes(spark, text_docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    cut_pieces(text_docs([(i, f"word{i} and others{i}") for i in range(100)]), path).collect()

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"words": [len(word_ids(path).word)]})

    assert {r.words for r in spark.range(0, 100, 1, 8).mapInArrow(kept, "words long").collect()} == {0}


def test_packing_keeps_all_tokens_and_wastes_little(text_docs, vocabulary):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    packed = pack_documents(text_docs(ROWS), path, size=512).collect()
    expected = Counter()
    for i, t in ROWS:
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = [ids[at : at + 512] for at in range(0, len(ids), 512)]
        expected.update((i, p, 512 * p, len(part), zlib.crc32(part.tobytes())) for p, part in enumerate(pieces))
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512
    lengths = -np.sort(-np.minimum(4096, np.random.default_rng(2).lognormal(6, 1.2, 3000).astype(int) + 1))
    even = -np.sort(-np.random.default_rng(3).integers(1, 4097, 20_000))
    for some in (lengths, even):
        assert place(some, 4096)[0].max() + 1 <= 1.01 * some.sum() / 4096


def test_near_duplicates_equal_all_pairs(text_docs):
    base = sentence(300)
    rows = ROWS + [(400 + i, base + " " + sentence(i % 3)) for i in range(12)]
    bits = [(i, simhash(t or "", 3)) for i, t in rows if i is not None]
    component = {i: i for i, _ in bits}
    for _ in bits:
        for i, a in bits:
            for j, b in bits:
                if (a ^ b).bit_count() <= 3:
                    component[i] = component[j] = min(component[i], component[j])
    got = near_duplicates(text_docs(rows)).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == component.get(r.doc_id) for r in got)
    assert near_duplicates(text_docs([])).count() == 0


def test_one_document_of_each_group_stays_with_its_shared_lines(spark, text_docs):
    passage = "A passage that several documents share, word for word."
    # A few words more can change too many bits of a random text: one is taken that stays a near duplicate.
    body = next(b for b in iter(lambda: sentence(400), "") if (simhash(b, 3) ^ simhash(f"{b}\n{passage}", 3)).bit_count() <= 3)
    other = sentence(300)
    rows = [(i, f"{body}\n{passage}") for i in (1, 2, 3)] + [(7, other), (7, other), (7, sentence(200)), (None, "no id"), (None, "no id")]
    docs = remove_shared_lines(spark, text_docs(rows), "")
    # The lines of a copy are gone already, so copies are made anew here: near ones, with and without the passage.
    left = docs.where("doc_id = 3 OR doc_id = 7 OR doc_id IS NULL").unionByName(text_docs([(1, body), (2, body)]))
    got = Counter((r.doc_id, r.text) for r in remove_near_duplicates(spark, left, "").collect())
    assert got == Counter({rows[2]: 1, rows[3]: 1, rows[5]: 1, rows[6]: 1})


def test_masks_cover_the_radius_and_crowded_buckets_lose_no_link(spark):
    masks = covering_masks(3)
    for _ in range(2000):
        difference = sum(1 << i for i in rng.sample(range(64), 3))
        assert any(not difference & mask for mask in masks)
    words = {rng.getrandbits(64) for _ in range(3)}
    for word in list(words):
        words |= {word ^ sum(1 << i for i in rng.sample(range(20), 2)) for _ in range(60)}
    nodes = [(n, w - (1 << 64) if w >> 63 else w) for n, w in enumerate(sorted(words))]
    found = link_fingerprints(spark.createDataFrame(nodes, "node long, bits long"), 3, bucket_limit=8).collect()

    def groups(links):
        parent = {n: n for n, _ in nodes}
        for _ in range(12):
            for a, b in links:
                parent[a] = parent[b] = min(parent[a], parent[b])
        return parent

    close = [(a, b) for a, x in nodes for b, y in nodes if a < b and ((x ^ y) & (2**64 - 1)).bit_count() <= 3]
    assert groups([(r.a, r.b) for r in found]) == groups(close)


def test_language_model_beats_its_baseline_on_unseen_texts(text_docs):
    # Two made-up languages whose words hardly follow each other.
    rows = [(i, " ".join(rng.choices([f"{w}{'ab'[i % 2]}" for w in "kilo mega giga tera".split()], k=50))) for i in range(200)]
    scored = score_documents(text_docs(ODD + [(1000 + i, t) for i, t in rows]), held_out(F.col("doc_id"), 5, 1)).collect()
    assert len(scored) == len(ODD) + len(rows)
    unseen = [r for r in scored if r.held_out and r.doc_id >= 1000]
    assert unseen and sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    assert {r.n_tokens for r in scored if r.doc_id in (1, 2, 3)} == {1}
    assert score_documents(text_docs([]), F.lit(False)).count() == 0


@pytest.mark.parametrize(("shard", "block"), [(20_000, 256), (150, 3)])
def test_top_k_equals_brute_force(spark, monkeypatch, shard, block):
    monkeypatch.setattr(top_k, "VECTORS_PER_SHARD", shard)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", block)
    random_rows = np.random.default_rng(3).normal(size=(700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(random_rows)]
    rows += [(700, rows[0][1]), (701, None), (702, [1.0, None]), (703, [float("nan")] * 8), (None, rows[1][1]), (5, rows[5][1])]
    rows += [(800, [1.0, 2.0])]  # alone with its length
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(1024 * random_rows.astype(np.float32).astype(np.float64)).astype(np.int64)
    whole = np.vstack([whole, whole[:1]])
    expected = set()
    for q in range(0, 701, 100):
        scores = whole @ whole[q]
        best = [int(j) for j in np.lexsort((np.arange(701), -scores)) if j != q][:10]
        expected |= {(q, n + 1, j, int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in exact_top_k(table, F.col("vec_id") % 100 == 0).collect()} == expected
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_on_unseen_documents(spark, text_docs):
    # The insults are made up for the test.
    def text(toxic):
        return sentence(40) + (" you " + rng.choice(["zorkel", "Zorkling", "blargh!"]) + " you blargh" if toxic else "")

    rows = [(i, text(i % 4 == 0)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (9999, 1)], "doc_id long, toxic int")
    scored = fit_toxicity(text_docs(rows), labels).score(text_docs(rows + ODD)).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == len(rows) + len(ODD)
    right = [(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in scored if r.doc_id is not None and 300 <= r.doc_id < 400]
    assert np.mean(right) > 0.95
    assert fit_toxicity(text_docs([]), labels).score(text_docs([])).count() == 0


@pytest.mark.parametrize(
    ("value", "shape"),
    [
        # All values are made up; the card and account numbers only pass their checks.
        ("4111 1111 1111 1111", r"4\d{3} \d{4} \d{4} \d{4}"),
        ("+1 (212) 555-0147", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
        ("+1 (017) 555-7713", r"\+1 \([01]\d\d\) [2-9]\d\d-\d{4}"),
        ("415 555 2671", r"[2-9]\d\d [2-9]\d\d \d{4}"),
        ("4155552671", r"[2-9]\d\d[2-9]\d{6}"),
        ("415-555-2671x12", r"[2-9]\d\d-[2-9]\d\d-\d{4}x12"),
        ("DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
        ("GB82WEST12345698765432", r"GB\d\dWEST\d{14}"),
        ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
        ("10.20.30.40", r"\d+\.\d+\.\d+\.\d+"),
        ("1987-06-05", r"\d{4}-[01]\d-[0-3]\d"),
        ("1987-06-05T10:00:00Z", r"\d{4}-[01]\d-[0-3]\dT10:00:00Z"),
        ("Sept 5, 1987", r"[A-Z][a-z][a-z] [1-3]?\d, \d{4}"),
        ("25/12/1987", r"[0-3]\d/[01]\d/\d{4}"),
        ("12/25/1987", r"[01]\d/(1[3-9]|[23]\d)/\d{4}"),
        ("5.6.1987", r"[1-3]?\d\.1?\d\.\d{4}"),
        ("5/6/87", r"[1-3]?\d/1?\d/\d\d"),
        ("5 Jun 1987", r"[1-3]?\d [A-Z][a-z]+ \d{4}"),
        ("June 5, 1987", r"[A-Z][a-z]+ [1-3]?\d, \d{4}"),
        ("jo.doe@mail.example.com", r"u\w+@d\w+\.example"),
        ("password=hunter2hunter2", r"password=[0-9a-f]{14}"),
    ],
)
def test_pseudonyms_keep_format_and_links(text_docs, value, shape):
    rows = [(1, f"Ask {value} now"), (2, f"{value}\n{value}"), (3, "4111111111111112 or 999.1.1.1"), (4, None), (5, "")]
    got = {r.doc_id: r for r in pseudonymize(text_docs(rows), "a key").collect()}
    new = got[1].text[4:-4]
    assert new != value and re.fullmatch(shape, new)
    assert got[2].text == f"{new}\n{new}" and got[2].n_private == 2
    assert [(got[i].text, got[i].n_private) for i in (3, 4, 5)] == [(rows[2][1], 0), (None, 0), ("", 0)]


def test_cards_and_telephones_next_to_other_numbers(text_docs):
    # All numbers are made up; the card numbers only pass the check digit.
    card, phone = "4111 1111 1111 1111", "415-555-2671"
    around = ["{} 123", "{} 12/27", "{} 1227", "1234 {}", "123456 {} 12", "12 {} and 7"]
    texts = [card, phone, *[a.format(x) for x in (card, phone) for a in around], f"{phone} {card} {card}", "411111 1111111111 1227"]
    got = [r.text for r in pseudonymize(text_docs(list(enumerate(texts))), "a key").orderBy("doc_id").collect()]
    new_card, new_phone = got[:2]
    assert new_card != card and new_phone != phone
    assert got[2:-1] == [t.replace(card, new_card).replace(phone, new_phone) for t in texts[2:-1]]
    assert "1111111111" not in got[-1]


def test_pseudonyms_are_one_to_one_and_valid(spark):
    days = spark.range(146_097).select(F.date_add(F.lit("1800-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    new = days.sample(0.05, 1).select("v", pseudonym(F.col("v"), "k").alias("p"))
    n, distinct, valid = new.agg(F.count("*"), F.count_distinct("p"), F.count(F.expr("try_to_date(p)"))).first()
    assert n == distinct == valid
    for form in ("dd/MM/yyyy", "MM/dd/yyyy"):
        written = days.sample(0.02, 1).select(F.date_format(F.col("v").cast("date"), form).alias("v")).distinct()
        n, distinct = written.select(pseudonym(F.col("v"), "k").alias("p")).agg(F.count("*"), F.count_distinct("p")).first()
        assert n == distinct
    cards = spark.range(300).select(F.concat(F.lit("41111111111"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("v")).where("luhn_check(v)")
    new = cards.select(pseudonym(F.col("v"), "k").alias("p"))
    assert new.where("luhn_check(p)").distinct().count() == cards.count() > 20


def test_account_numbers_stay_valid_and_distinct(spark, text_docs):
    def valid(number):
        return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1

    # Made-up accounts of one bank with the check number that belongs to them.
    bodies = [f"WEST123456{i:08d}" for i in range(300)]
    checks = [98 - int("".join(str(int(c, 36)) for c in b + "GB00")) % 97 for b in bodies]
    old = [f"GB{c:02d}{b}" for c, b in zip(checks, bodies, strict=True)]
    new = [r.text for r in pseudonymize(text_docs(list(enumerate(old))), "a key").collect()]
    assert all(map(valid, old + new)) and len(set(new)) == 300 and not set(new) & set(old)
    # A wrong check number leaves the text, but not a card in it.
    odd = ["DE88 3704 0044 0532 0130 00", "NO12 4111 1111 111", "DE12 4111 1111 1111 1111 99"]
    got = [r.text for r in pseudonymize(text_docs(list(enumerate(odd))), "a key").orderBy("doc_id").collect()]
    assert got[:2] == odd[:2] and got[2] != odd[2] and got[2].startswith("DE12 4")


def test_values_are_looked_for_where_words_begin(text_docs):
    """All values are made up."""
    texts = [
        None, "", "é2021-03-04", "e2021-03-04", "_2021-03-04", "(May 4, 2021)", "may 4, 2021", "+1 212 555 0143",
        "x10.1.2.3", "ü10.1.2.3", "漢me@site.example", "-078-05-1120",
    ]
    found = pseudonymize(text_docs([*enumerate(texts), (2, texts[2])]), "key")
    numbers = Counter((r.doc_id, r.n_private) for r in found.collect())
    assert numbers == Counter([*enumerate([0, 0, 1, 0, 0, 1, 0, 1, 0, 1, 1, 0]), (2, 1)])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RLIKE\(text#\d+, \(\?<!\\w\)\(\?:", plan)


def test_a_card_is_permuted_once(text_docs):
    plan = text_docs([(1, "")]).select(pseudonym(F.col("text"), "k", ["card"]))._jdf.queryExecution().optimizedPlan().toString()
    # What is done for each possible last digit must only add it.
    assert re.search(r"transform\(\[0,1,2,3,4,5,6,7,8,9\], lambdafunction\(concat\(lambda \w+#\d+, lambda \w+#\d+\)", plan)
