"""Grouping the spelling variants of words.

Words are runs of Latin letters, with A-Z in lower case.  Two are near if they differ
by one letter too many, too few or replaced.  A rare word next to a much more frequent
one is taken for a variant of it.

Comparing every word with every other is avoided by blocks.  Where a word of ``m``
letters is near one of ``m`` or ``m + 1``, the two share their first ``m // 2`` letters
or else their last ``m - m // 2``, so they meet in one of two blocks.  Within a block,
an index holds a bit set over its words for each position and letter.  A word is looked
up letter by letter: one set holds the words that agree with it so far, two others
those with one letter replaced or one too many, and each step works on 64 words at a
time.  Blocks that are too large for one task are sliced, and every two slices meet.

Defined results for odd input: null and empty texts have no words; rows that share a
``doc_id`` count like any others, and words may be of any length; an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxkit.llm.texts import map_batches
from rxkit.sinks.workspace import stored

#: A word: a run of letters of the Latin-1 range (which has two signs among its letters).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: One task compares words of about this many letters in all.
BLOCK_LETTERS = 40_000
#: Bit-set words (of 64 bits) handled in one step of a look-up.
STEP_WORDS = 1 << 15


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``word, n``: how often each word occurs in all texts, without short and rare words."""
    find = re.compile(LETTERS).findall

    def count(batch):
        counts: Counter[str] = Counter()
        for text in batch.column("text"):
            # Bytes have only A-Z to lower.
            counts.update(find((text.as_py() or "").encode().lower().decode()))
        words = [w for w in counts if len(w) >= min_letters]
        yield {"word": words, "n": [counts[w] for w in words]}

    counted = map_batches(docs.select("text"), count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """For each position and letter, the words with that letter there, as bits.

    All words have ``length`` or ``length + 1`` letters.
    """

    def __init__(self, words: list[str], length: int):
        self.length, self.words = length, len(words)
        codes = np.frombuffer("".join(w.ljust(length + 1, "\0") for w in words).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(codes, return_inverse=True)
        self.codes = codes.reshape(len(words), length + 1)
        self.width = -(-len(words) // 64)
        self.bits = np.stack([self._pack(self.codes[:, at]) for at in range(length + 1)])
        self.short = self._bit_set(np.array([len(w) == length for w in words]))

    def _bit_set(self, members: np.ndarray) -> np.ndarray:
        padded = np.zeros((*members.shape[:-1], self.width * 64), bool)
        padded[..., : self.words] = members
        return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

    def _pack(self, codes: np.ndarray) -> np.ndarray:
        return np.stack([self._bit_set(codes == letter) for letter in range(len(self.letters))])

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a word near it; ``queries`` are places of words with ``length`` letters."""
        found = []
        for at in range(0, len(queries), max(1, STEP_WORDS // self.width)):
            some = queries[at : at + max(1, STEP_WORDS // self.width)]
            agree = np.full((len(some), self.width), ~np.uint64(0))
            replaced, longer = np.zeros_like(agree), np.zeros_like(agree)
            for position in range(self.length):
                letter = self.codes[some, position]
                here, next_one = self.bits[position, letter], self.bits[position + 1, letter]
                longer = (longer | agree) & next_one
                replaced = (replaced & here) | (agree & ~here)
                agree &= here
            near = (replaced & self.short) | ((longer | agree) & ~self.short)
            query, word = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=self.words, bitorder="little"))
            found.append((some[query], word))
        return tuple(np.concatenate(side) for side in zip(*found, strict=True)) if found else (queries, queries)


def _near_in_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Both directions of every near pair of one group of words."""
    length, _, low, high = key
    rows = rows.drop_duplicates("word")
    index = PositionIndex(rows["word"].tolist(), length)
    a, b = index.near(np.flatnonzero(rows["word"].str.len() == length))
    part = rows["part"].to_numpy()
    if low != high:  # each slice meets itself in a group of its own
        a, b = a[part[a] != part[b]], b[part[a] != part[b]]
    words, n = rows["word"].to_numpy(), rows["n"].to_numpy()
    one_way = pd.DataFrame({"word": words[a], "near": words[b], "near_n": n[b]})
    return pd.concat([one_way, pd.DataFrame({"word": words[b], "near": words[a], "near_n": n[a]})])


def near_words(words: DataFrame, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """``word, near, near_n`` for all pairs of ``words`` (``word, n``) that are one edit apart, both ways."""
    letters = F.length("word")
    # As the shorter word (or one of two equally long) and as the longer one.
    placed = words.select("*", F.explode(F.array(letters, letters - 1)).alias("length")).where("length > 0")
    half = F.floor(F.col("length") / 2).cast("int")
    head = F.substring("word", F.lit(1), half)
    tail = F.right("word", F.col("length") - half)
    placed = placed.select(
        "*", F.explode(F.array(F.concat(F.lit("<"), head), F.concat(F.lit(">"), tail))).alias("block")
    )
    sizes = placed.groupBy("length", "block").agg(F.sum(letters).alias("size"), F.min(letters).alias("shortest"))
    sizes = sizes.where((F.col("size") > F.col("shortest")) & (F.col("shortest") == F.col("length")))
    sizes = sizes.withColumn("slices", F.ceil(F.col("size") / block_letters))
    # Small blocks of the same length share groups; there are as many of these as their letters fill.
    small = F.when(F.col("slices") == 1, F.col("size"))
    groups = sizes.groupBy("length").agg(F.ceil(F.coalesce(F.sum(small), F.lit(1)) / block_letters).alias("groups"))
    member = placed.join(sizes.join(groups, "length"), ["length", "block"])
    code = F.xxhash64("block")
    member = member.withColumn("part", F.pmod(F.xxhash64("word"), "slices")).select(
        "word",
        "n",
        "length",
        "part",
        F.when(F.col("slices") == 1, F.pmod(code, "groups")).otherwise(code).alias("group"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"),
    )
    member = member.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # The rows are few and the work is large, so the number of tasks goes by the latter.
    tasks = 1 + 4 * (words.agg(F.sum(letters)).first()[0] or 0) // block_letters
    group = ["length", "group", "low", "high"]
    pairs = member.repartition(tasks, *group).groupBy(*group).applyInPandas(
        _near_in_block, "word string, near string, near_n long"
    )
    return pairs.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``): where following the forms ends.

    Every round doubles the number of forms followed, so a few rounds are enough.
    """
    spark = forms.sparkSession
    roots = stored(spark, forms.withColumnRenamed("form", "root"), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ahead = stored(spark, roots.join(further, "root", "left"), "roots")
        roots = ahead.select("word", F.coalesce("further", "root").alias("root"))
        if ahead.where("further IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Every word of ``docs`` with its more frequent form, if it has one.

    ``form`` is the most frequent near word (of equals the first in code-point order)
    if it occurs at least ``ratio`` times as often, ``root`` the word at which following
    forms ends, ``n_near`` the number of near words.
    """
    spark = docs.sparkSession
    words = stored(spark, count_words(docs, min_letters, min_count), "words")
    first = F.min(F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), first.alias("best"))
    near_n = -F.col("best.col1")
    is_form = near_n >= F.col("n") * ratio
    judged = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, near_n).alias("form_n"),
    )
    judged = stored(spark, judged, "forms")
    roots = _roots(judged.where("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
