"""Turns a document table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a table, which is written
before the next stage reads it.  All stages but the last return the columns of
``docs``; ``n_chars`` follows the text where a stage changes it.  Rows without
``doc_id`` or with a repeated one are documents like any other; an empty table gives
no sequence.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.line_dedup import drop_shared_lines
from rxkit.llm.packing import pack_documents
from rxkit.llm.pseudonyms import pseudonymize
from rxkit.llm.simhash import near_duplicates
from rxkit.llm.texts import held_out, tokenizer_file
from rxkit.llm.toxicity import fit_toxicity
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

#: Documents with at least this probability of being toxic go.
TOXIC_FROM = 0.3


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that a model of the table ``labels`` doesn't find toxic."""
    labels = load_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"), 4, 2))
    scored = fit_toxicity(docs, labels).score(docs, "__toxic")
    return scored.where(F.col("__toxic") < TOXIC_FROM).select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out lines that stay in another document; a document may become empty."""
    return _same_columns(drop_shared_lines(docs), docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the longest document of each group of near duplicates; of equals, the one with the largest ``doc_id``.

    The stage before leaves a shared line in one document only.  Where that document has
    near duplicates without the line, it is the longer one, so the line stays with it.
    Rows are told apart by a number of their own, since a ``doc_id`` may be missing or
    come more than once.
    """
    rows = stored(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("__row"), "component_id"
    )
    best = F.max(F.struct("__size", "doc_id", "__row")).alias("best")  # a missing doc_id is the smallest
    sizes = rows.select("__row", "doc_id", F.length("text").alias("__size"))
    kept = sizes.join(groups, "__row").groupBy("component_id").agg(best)
    return rows.join(kept.select("best.__row"), "__row", "left_semi").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms under the key in ``spark.rxkit.pseudonymKey``, or a new one."""
    key = spark.conf.get("spark.rxkit.pseudonymKey", None) or secrets.token_hex(32)
    return _same_columns(pseudonymize(docs, key), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs what is left into sequences of 4096 tokens; one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name)
    return docs
