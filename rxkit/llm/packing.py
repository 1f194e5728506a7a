"""Packing documents into training sequences by the sum-of-squares rule.

Documents become token ids with an end mark and, where longer than a sequence,
are cut into pieces.  Pieces are then placed whole.  The rule looks at how many
open sequences there are for each number of free places and puts a piece where the
sum of the squares of these counts becomes smallest.  That keeps gaps of all sizes
at hand, so nearly every later piece finds a gap that it fills exactly.  A new sequence
is opened only for a piece that fits into none.

Only ids, lengths and positions of pieces are shuffled, never texts or tokens.
Pieces are dealt to tasks at random, a fixed number to each, and every task packs
its own sequences; what a task leaves half empty doesn't grow with its input.

Defined results for odd input: a null or empty text is a document of the end mark
alone; repeated rows are packed once each; rows without ``doc_id`` are packed like
any other; an empty table gives no piece.
"""

from __future__ import annotations

import functools
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import Memo, map_batches, tokenizer_file
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts under a ``tokenizers`` vocabulary in which white space only separates words.

    Words are encoded once and remembered until ``forget``.  Words of plain Latin letters go
    straight to the merge model, after a check of every such letter that the
    other steps do no more than lower its case and rename its bytes.
    """

    _letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞß"
    #: Control characters that Python takes for white space and the vocabulary doesn't.
    _controls = re.compile("[\x1c-\x1f]")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if self._whole("ab  cd,\n e") != b"".join(map(self._whole, ["ab", "cd,", "e"])):
            raise ValueError(f"white space is part of tokens in {path}")
        # Byte-level vocabularies write a byte that has no printable form as the next free character from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self._shown = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        plain = [c for c in self._letters + self._letters.lower() if self._merged(c.lower()) == self._whole(c)]
        self._plain = re.compile(f"([{''.join(plain)}]+)([.,;:!?]*)") if plain else None
        self._run = Memo(self._merged, 800_000)
        self.word = Memo(self._word, 800_000)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, run: str) -> bytes:
        shown = run if run.isascii() else "".join([self._shown[b] for b in run.encode()])
        return np.array([t.id for t in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if self._plain and (match := self._plain.fullmatch(word)):
            letters, marks = match.groups()
            return self._run[letters.lower()] + (self._run[marks] if marks else b"")
        return self._whole(word)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self.special) or self._controls.search(text):
            return self._whole(text)
        return b"".join(map(self.word.__getitem__, text.split()))

    def forget(self) -> None:
        """Frees the words met so far: most are rare, and the worker process goes on to other work."""
        self._run.clear()
        self.word.clear()


@functools.cache
def word_ids(path: str) -> WordIds:
    """One encoder per worker process and file."""
    return WordIds(path)


def cut_pieces(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's tokens, cut after each ``size``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch):
        encoder = word_ids(tokenizer_path)
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            ids = encoder.encode(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * size)):
                part = ids[at : at + 4 * size]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        if rows:
            yield dict(zip(["doc_id", "piece", "start", "length", "ids_crc32"], zip(*rows, strict=True), strict=True))

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES, end=lambda: word_ids(tokenizer_path).forget())


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order."""
    count = np.zeros(size + 1, np.int64)  # open sequences by free places
    open_at: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for i, length in enumerate(lengths.tolist()):
        if length == size:
            sequence[i], used = used, used + 1
            continue
        # One sequence less with gap g, and one more with g - length unless that is full.
        change = np.where(count[length:] > 0, 1 - 2 * count[length:], 2 * size + 2 * used + 2)
        change[1:] += 2 * count[1 : size - length + 1] + 1
        best = int(change.argmin())
        # A new sequence is opened only if the piece fits into none.
        if count[length + best]:
            gap = length + best
            count[gap] -= 1
            sequence[i] = open_at[gap].pop()
        else:
            gap = size
            sequence[i], used = used, used + 1
        offset[i] = size - gap
        count[gap - length] += gap > length
        if gap > length:
            open_at[gap - length].append(int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, size: int = 4096, pieces_per_task: int = 100_000) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens each."""
    tasks = -(-pieces.count() // pieces_per_task) or 1
    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)))

    def pack_task(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Long pieces first: the short ones at the end fill what is left.
        rows = rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True])
        sequence, offset = place(rows["length"].to_numpy(), size)
        return rows.drop(columns="task").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    return dealt.groupBy("task").applyInPandas(pack_task, PACKED)


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenizes, cuts and packs ``docs``; one row per piece."""
    return pack(stored(docs.sparkSession, cut_pieces(docs, tokenizer_path, size, end_id), "pieces"), size)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of 4096 tokens of the 49k-word-piece vocabulary."""
    return pack_documents(load_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
