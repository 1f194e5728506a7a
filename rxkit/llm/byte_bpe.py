"""Byte-level BPE encoding and decoding with a bitmap-indexed rank queue.

The distinct pre-tokens of a batch lie behind each other in one linked list of
bytes, with a wall after each.  Every neighbouring pair that the vocabulary can
merge lies in the bucket of its merge rank, and a two-level bitmap over the ranks
tells the lowest bucket in use by find-first-set.  A bucket is merged at once; each
merge changes two pairs, whose old entries stay behind and are skipped when they
come up.  The cost is close to linear in the number of bytes, where the usual scan
for the lowest pair is quadratic in the length of a pre-token, so runs of megabytes
without a space are no problem.

Defined results for odd input: a null text is the empty text (no tokens);
repeated rows and rows without ``doc_id`` are encoded like any other; an empty
table gives an empty result.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import map_batches, tokenizer_file
from rxkit.sources.tables import load_table

#: The split pattern that the 50k byte-level vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue:
    """Lists of positions by merge rank; the lowest rank comes first."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words: dict[int, int] = {}  # bit b of word w: the bucket of rank 256 * w + b is in use
        self.top = 0  # bit w: words[w] has a bit set

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        edges = [*starts.tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts].tolist(), edges, edges[1:], strict=False):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            word = rank >> 8
            self.words[word] = self.words.get(word, 0) | 1 << (rank & 255)
            self.top |= 1 << word

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions, in order; call only while ``top`` isn't zero."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word << 8 | (bits & -bits).bit_length() - 1
        self.words[word] = bits & (bits - 1)
        if not self.words[word]:
            self.top &= self.top - 1
        return rank, np.unique(np.concatenate(self.buckets.pop(rank)))


class Merges:
    """The merge table of a vocabulary: which two tokens make which third one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        made = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.pairs = np.array(sorted(made), np.int64)
        self.made = np.array([made[p] for p in self.pairs.tolist()], np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, -1 for none; a wall is the token -1."""
        pairs = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.made[at], np.int32(-1))

    def encode(self, pieces: list[bytes], one_by_one: bool = False) -> list[bytes]:
        """The ids of each pre-token, packed as little-endian 32-bit integers.

        The rule is: merge the lowest pair, of equals the leftmost.  Merging a
        whole bucket breaks it only when a merge makes a pair of the same or a
        lower rank, as next in line.  Such pre-tokens are done again with one merge
        at a time in each.
        """
        token = self.of_byte[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
        walls = np.cumsum([len(p) + 1 for p in pieces]) - 1
        token[walls] = -1
        n = len(token)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        pair = np.append(self.ranks(token[:-1], token[1:]), np.int32(-1))
        gone = np.zeros(n, bool)
        queue, disputed = RankQueue(), []
        start = np.flatnonzero(pair >= 0)
        queue.push(pair[start], start)
        while queue.top:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # the others are stale
            if not at.size:
                continue
            if one_by_one:
                _, first = np.unique(np.searchsorted(walls, at), return_index=True)
                later = np.delete(at, first)
                queue.push(np.full(later.size, rank), later)
                at = at[first]
            elif at.size > 1 and (touching := after[at[:-1]] == at[1:]).any():
                # Of pairs that share a token, every second one merges, counted from the left.
                run = np.append(True, ~touching)
                place = np.arange(at.size)
                at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            second = after[at]
            end = after[second]
            after[at], before[end] = end, at
            gone[second], pair[second], token[at] = True, -1, rank
            left = before[at]
            pair[at] = self.ranks(token[at], token[end])
            pair[left] = self.ranks(token[left], token[at])
            changed = np.concatenate([at, left])
            changed = changed[pair[changed] >= 0]
            queue.push(pair[changed], changed)
            if not one_by_one:
                disputed.append(changed[pair[changed] <= rank])
        kept = token[~gone]
        ids = kept.astype("<u4").tobytes()
        ends = np.flatnonzero(kept < 0).tolist()
        out = [ids[4 * a : 4 * b] for a, b in zip([0] + [e + 1 for e in ends[:-1]], ends, strict=True)]
        if disputed and (again := np.unique(np.searchsorted(walls, np.concatenate(disputed)))).size:
            for i, redone in zip(again, self.encode([pieces[i] for i in again], one_by_one=True), strict=True):
                out[i] = redone
        return out


class ByteBpe:
    """Encoder and decoder for a rank file (base64 token and rank on each line)."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN, remembered: int = 600_000):
        import regex

        with open(path, "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.merges = Merges(ranks)
        self.remembered = remembered
        self.after_space: dict[str, bytes] = {}  # ids of a space and the word behind it
        self._split = regex.compile(pattern).findall
        self._chunks = regex.compile(r"\s*\S+|\s+$").findall

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each part, whose distinct pre-tokens are merged together."""
        encoded = {}
        for at in range(0, len(parts), 250_000):  # bounds the memory that the linked lists take
            group = parts[at : at + 250_000]
            split = list(map(self._split, group))
            pieces = list({piece for each in split for piece in each})
            ids = dict(zip(pieces, self.merges.encode([p.encode() for p in pieces]), strict=True)) if pieces else {}
            encoded.update((part, b"".join(map(ids.__getitem__, each))) for part, each in zip(group, split, strict=True))
        return encoded

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        No pre-token reaches over a space that follows something else, so texts are
        cut in front of such spaces, and each distinct part is encoded once.  Runs of
        spaces belong to one pre-token or two; texts with such runs are cut in front
        of all white space instead.
        """
        if len(self.after_space) > self.remembered:
            self.after_space = {}
        words, others = set(), set()
        for text in texts:
            if "  " in text:
                others.update(self._chunks(text))
            else:
                first, *rest = text.split(" ")
                others.add(first)
                words.update(rest)
        words.difference_update(self.after_space)
        new = self._encode_parts([" " + word for word in words] + list(others))
        self.after_space.update((word, new[" " + word]) for word in words)
        encoded = []
        for text in texts:
            if "  " in text:
                encoded.append(b"".join(map(new.__getitem__, self._chunks(text))))
            else:
                first, *rest = text.split(" ")
                encoded.append(new[first] + b"".join(map(self.after_space.__getitem__, rest)))
        for word in words:
            if len(word) > 64:  # long words hardly come again
                del self.after_space[word]
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process and file."""
    return ByteBpe(path)


def encode_documents(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids``: the token ids of every text, packed as little-endian 32-bit integers.

    With ``decode`` there is a third column, ``decoded``: the bytes that the ids
    stand for, to verify them where they are made.
    """

    def encode(batch):
        bpe = byte_bpe(ranks_path)
        ids = bpe.encode([t or "" for t in batch.column("text").to_pylist()])
        yield {"doc_id": batch.column("doc_id"), "ids": ids} | ({"decoded": [bpe.decode(i) for i in ids]} if decode else {})

    schema = "doc_id long, ids binary" + ", decoded binary" * decode
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, decoded``: the bytes that packed ids stand for."""

    def decode(batch):
        bpe = byte_bpe(ranks_path)
        yield {"doc_id": batch.column("doc_id"), "decoded": [bpe.decode(i.as_py()) for i in batch.column("ids")]}

    return map_batches(encoded.select("doc_id", "ids"), decode, "doc_id long, decoded binary")


def byte_bpe_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents with the 50k byte-level vocabulary and decodes the ids again.

    Returns per document the number of tokens and the SHA-256 of both sides, by
    which an export can be verified without storing it.
    """
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    both = encode_documents(load_table(spark, data_dir, "documents"), path, decode=True)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
