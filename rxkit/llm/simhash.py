"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and linked documents form one component.

Candidates come from masks that cover the radius: every bit position gets a
non-zero vector of ``radius + 1`` bits, and each of the ``2^(radius + 1) - 1``
masks keeps the positions whose vector has an odd product with the mask's own
number.  The vectors of any ``radius`` positions leave one such number free, so
under that mask the two fingerprints agree: no pair within the radius is ever
missed, and about half of all bits must agree for two to meet.

Only distinct fingerprints are compared.  A bucket with too many of them is cut by
more bits: its open positions fall into ``radius + 1`` parts, of which close pairs
agree in at least one.  In a bucket all members that close pairs connect are linked
to the smallest one of them; pairs are compared there and never written.

Defined results for odd input: texts without words (null ones, too) have the
fingerprint zero and are linked like any other; repeated rows get the same
result each; rows without ``doc_id`` get a fingerprint and no component; an empty
table gives an empty result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import map_batches
from rxkit.operators.components import connected_components
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

ALL_BITS = (1 << 64) - 1


def simhash(text: str, words_per_shingle: int, seed: int = 42) -> int:
    """The fingerprint of one text, as an unsigned 64-bit integer."""
    words = text.encode().lower().split()  # bytes: A-Z and the six ASCII white-space characters only
    if not words:
        return 0
    size = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", total)
    for at in range(0, total, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed 64-bit integer."""

    def hashed(batch):
        bits = [simhash(t.as_py() or "", words_per_shingle) for t in batch.column("text")]
        yield {"doc_id": batch.column("doc_id"), "bits": np.array(bits, np.uint64).view(np.int64)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), hashed, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks of 64 bits such that any two words within ``radius`` agree under one of them."""
    numbers = range(1, 2 ** (radius + 1))
    vectors = [1 + i % len(numbers) for i in range(64)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & number).bit_count() % 2) for number in numbers]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(mask: int, radius: int) -> list[int]:
    """``mask`` with each of ``radius + 1`` parts of its open positions added."""
    mask &= ALL_BITS
    free = [i for i in range(64) if not mask >> i & 1]
    return [_signed(mask | sum(1 << i for i in free[part :: radius + 1])) for part in range(radius + 1)]


def stars(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (as two arrays of places) from the first member of each group to its others.

    A group is what pairs within ``radius`` connect.
    """
    left = np.arange(len(bits))
    member, first = [], []
    while left.size:
        root, todo, left = left[0], [left[0]], left[1:]
        while todo and left.size:
            near = np.bitwise_count(bits[left] ^ bits[todo.pop()]) <= radius
            found, left = left[near], left[~near]
            todo.extend(found)
            member.extend(found)
            first.extend(repeat(root, found.size))
    return np.array(member, np.int64), np.array(first, np.int64)


def link_fingerprints(nodes: DataFrame, radius: int = 3, bucket_limit: int = 2048) -> DataFrame:
    """Links ``a, b`` that connect what pairs of fingerprints within ``radius`` connect.

    ``nodes`` has one row ``node, bits`` per distinct fingerprint.  A link may come
    more than once, and may join two nodes that are close only by way of others.
    """
    spark = nodes.sparkSession
    masks = F.array(*[F.lit(_signed(m)) for m in covering_masks(radius)])
    rows = nodes.select("node", "bits", F.explode(masks).alias("mask"))

    def link(batches):
        held = pd.DataFrame()
        for last, rows in _with_end(batches):
            rows = pd.concat([held, rows], ignore_index=True)
            if rows.empty:
                continue
            key, mask = rows["key"].to_numpy(), rows["mask"].to_numpy()
            starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])))
            ends = np.append(starts[1:], len(rows))
            if not last:  # the last bucket may go on in the next batch
                held = rows.iloc[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            bits, node = rows["bits"].to_numpy().view(np.uint64), rows["node"].to_numpy()
            pairs = [
                (node[a + member], node[a + first])
                for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
                if b - a > 1
                for member, first in [stars(bits[a:b], radius)]
            ]
            if pairs:
                yield pd.DataFrame({"a": np.concatenate([p[0] for p in pairs]), "b": np.concatenate([p[1] for p in pairs])})

    found = None
    while True:
        rows = rows.withColumn("key", F.col("bits").bitwiseAND(F.col("mask")))
        crowded = stored(spark, rows.groupBy("mask", "key").count().where(F.col("count") > bucket_limit), "buckets")
        sparse = rows.join(crowded, ["mask", "key"], "left_anti")
        links = (
            sparse.select("mask", "key", "node", "bits")
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "node")  # so groups hang on to their smallest node
            .mapInPandas(link, "a long, b long")
        )
        found = links if found is None else found.union(links)
        crowded_masks = [r["mask"] for r in crowded.select("mask").distinct().collect()]
        if not crowded_masks:
            return found
        # One row per mask; there are few masks however large the data is.
        finer = F.create_map(*[x for m in crowded_masks for x in (F.lit(m), F.array(*map(F.lit, _finer(m, radius))))])
        rows = (
            rows.join(crowded, ["mask", "key"], "left_semi")
            .select("node", "bits", F.explode(finer[F.col("mask")]).alias("mask"))
            .distinct()
        )


def _with_end(batches):
    """Pairs (is it the last, batch); an empty batch closes the row."""
    for batch in batches:
        yield False, batch
    yield True, pd.DataFrame()


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.
    """
    spark = docs.sparkSession
    hashed = stored(spark, fingerprints(docs, words_per_shingle), "fingerprints")
    nodes = hashed.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node"))
    nodes = stored(spark, nodes, "nodes")
    components = connected_components(link_fingerprints(nodes, radius))
    resolved = nodes.join(components, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(resolved, "bits", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of near-duplicate documents: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(load_table(spark, data_dir, "documents"))
