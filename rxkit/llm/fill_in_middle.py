"""Rearranging texts so that a model learns to fill in their middle.

A text is cut twice, at places drawn from its ``doc_id``.  The middle moves to the end,
behind marks that name the three parts: ``psm`` writes prefix, suffix, middle, ``spm``
writes suffix, prefix, middle.  Some texts stay plain.

Cuts count characters, but texts are stored as UTF-8, where a character takes one to
four bytes.  A learned index over a block of texts gives the byte at which any
character starts: a few straight lines predict it, and a one-byte correction stored
for each character makes the prediction exact.

Defined results for odd input: a null text is null and plain, with 0 characters; an
empty text, and one that holds a mark itself, stays plain; a missing ``doc_id`` counts
as empty text in the draw; rows that repeat a ``doc_id`` are cut alike if their texts
are equally long; an empty table gives an empty result.  Columns named like a result
are replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rxkit.sources.tables import load_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are indexed together up to this number of bytes; a longer text is indexed alone.
BLOCK_BYTES = 1 << 22


class CharacterIndex:
    """The byte offset of every character of UTF-8 text, and of the text's end, by rank.

    Lines start out ``span`` characters long.  One that is wrong by more than ``bound``
    bytes somewhere is halved until none is, so that every correction fits into a byte.
    """

    def __init__(self, text: np.ndarray, bound: int = 127, span: int = 4096):
        offsets = np.append(np.flatnonzero(text & 0xC0 != 0x80), len(text))
        self.first = np.arange(0, len(offsets), span)
        while True:
            steps = np.diff(self.first, append=len(offsets)) - 1
            self.start = offsets[self.first]
            self.slope = (offsets[self.first + steps] - self.start) / np.maximum(steps, 1)
            wrong = offsets - self._predict(np.arange(len(offsets)))
            wide = np.maximum.reduceat(np.abs(wrong), self.first) > bound
            if not wide.any():
                break
            self.first = np.sort(np.append(self.first, (self.first + (steps + 1) // 2)[wide]))
        self.correction = wrong.astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.start[line] + np.rint(self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.correction[ranks]


def _rearrange_block(texts: list[bytes], lengths: np.ndarray, cuts: np.ndarray, forms: list[str]) -> list[bytes]:
    """``texts`` of ``lengths`` characters, cut at the two columns of ``cuts``."""
    whole = b"".join(texts)
    index = CharacterIndex(np.frombuffer(whole, np.uint8))
    starts = np.cumsum(lengths) - lengths
    bounds = index.offsets(np.column_stack([starts, starts + cuts[:, 0], starts + cuts[:, 1], starts + lengths]))
    out = []
    for text, form, (a, b, c, d) in zip(texts, forms, bounds.tolist(), strict=True):
        prefix, suffix = PREFIX.encode() + whole[a:b], SUFFIX.encode() + whole[c:d]
        ends = [prefix, suffix] if form == "psm" else [suffix, prefix]
        out.append(text if form == "plain" else b"".join([*ends, MIDDLE.encode(), whole[b:c]]))
    return out


@F.arrow_udf(StringType())
def _rearranged(text: pa.Array, n: pa.Array, low: pa.Array, high: pa.Array, form: pa.Array) -> pa.Array:
    texts, forms = text.cast(pa.binary()).to_pylist(), form.to_pylist()
    lengths, cuts = n.to_numpy(), np.column_stack([low.to_numpy(), high.to_numpy()])
    blocks = np.cumsum([len(t or b"") for t in texts]) // BLOCK_BYTES
    out: list[bytes | None] = []
    for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(blocks)) + 1):
        if len(rows):
            block = slice(rows[0], rows[-1] + 1)
            out += _rearrange_block([t or b"" for t in texts[block]], lengths[block], cuts[block], forms[block])
    return pa.array([None if t is None else o for t, o in zip(texts, out, strict=True)], pa.string())


def fill_in_middle(docs: DataFrame, seed: str = "1", percent: int = 90, spm_percent: int = 20) -> DataFrame:
    """``docs`` with ``rearranged``, the rearranged text, and how it was made.

    ``n`` is the number of characters, ``form`` is ``plain``, ``psm`` or ``spm``, and
    ``prefix_chars`` and ``middle_chars`` are the lengths of two parts (null if plain).
    About ``percent`` of the texts are rearranged, ``spm_percent`` of them as ``spm``.
    The draw depends on ``seed`` and ``doc_id`` alone.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    n = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (n == 0) | marked | (draws[2] % 100 >= percent)
    form = F.when(plain, "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    cuts = [draws[0] % (n + 1), draws[1] % (n + 1)]
    drawn = docs.withColumns({"n": n, "form": form, "__low": F.least(*cuts), "__high": F.greatest(*cuts)})
    cut = F.col("form") != "plain"
    return drawn.withColumns(
        {
            "prefix_chars": F.when(cut, F.col("__low")),
            "middle_chars": F.when(cut, F.col("__high") - F.col("__low")),
            "rearranged": _rearranged("text", "n", "__low", "__high", "form"),
        }
    ).drop("__low", "__high")


def restored(rearranged: str | Column, form: str | Column) -> Column:
    """The original text.  A rearranged text holds each mark once, so the marks tell its parts."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (rearranged, form))

    def between(left: str, right: str) -> Column:
        return F.split_part(F.split_part(text, F.lit(left), F.lit(2)), F.lit(right), F.lit(1))

    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(text)
    )


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part lengths of every document, with digests of the rearranged and the restored text."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    made = fill_in_middle(docs)

    def digest(text: Column) -> Column:
        return F.sha2(F.coalesce(text, F.lit("")), 256)

    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("rearranged")).alias("output_sha256"),
        digest(restored("rearranged", "form")).alias("restored_sha256"),
    )
