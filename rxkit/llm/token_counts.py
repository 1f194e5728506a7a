"""Token counts of documents, kept in a cache keyed by content.

Tokenizing is the expensive part of sizing a corpus, and most of a corpus does
not change between two runs.  The cache is a Parquet folder with one row per
(tokenizer digest, content digest).  A run digests every text inside Spark,
looks the digests up, encodes one text for each digest that is missing, appends
the new counts and reads all counts from the cache.

Defined results for odd input: a null text counts as the empty text (0 tokens);
repeated rows each get their own row; a row without ``doc_id`` is counted like
any other; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import Memo, map_batches, tokenizer_file
from rxkit.sinks.workspace import work_path
from rxkit.sources.tables import load_table

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


@functools.cache
def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


class PieceCounter:
    """Counts sentencepiece tokens word by word.

    The library writes a space as ``▁``.  When no piece of the vocabulary holds
    that mark behind another character, no token can reach from one word into
    the next, so the count of a text is the sum over its words, and frequent
    words are encoded once.  Other vocabularies encode whole texts.
    """

    _word = re.compile("▁+[^▁]*")

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.vocab_size()))
        probe = "".join(self.model.encode(" a  b ", out_type=str))
        self.by_word = probe == "▁▁a▁▁b▁" and not any("▁" in p.lstrip("▁") for p in pieces)
        self.memo = Memo(lambda word: len(self.model.encode(word)))
        if self.by_word:  # a lone mark at the end of a text, which the library drops from an empty one
            self.memo[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def count(self, text: str) -> int:
        if not text:
            return 0
        if not self.by_word:
            return len(self.model.encode(text))
        if "  " in text or "▁" in text or text[0] == " " or text[-1] == " ":
            marked = "▁" + text.replace(" ", "▁")
            words = [w[1:].replace("▁", " ") for w in self._word.findall(marked)]
        else:
            words = text.split(" ")
        if "" in words and "" not in self.memo:
            self.memo[""] = len(self.model.encode("a ")) - len(self.model.encode("a"))
        return sum(map(self.memo.__getitem__, words))


class JsonCounter:
    """Counts tokens with a ``tokenizers`` vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.no_truncation()
        self.model.no_padding()

    def count(self, text: str) -> int:
        return len(self.model.encode(text, add_special_tokens=False).ids)


@functools.cache
def token_counter(path: str) -> PieceCounter | JsonCounter:
    """One counter per worker process and file."""
    return JsonCounter(path) if path.endswith(".json") else PieceCounter(path)


def _cached(spark: SparkSession, cache_dir: str, tokenizer: str) -> DataFrame:
    try:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], CACHE_SCHEMA)
    # Two runs at once may both append a digest; they agree on its count.
    return rows.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    ``cache_dir`` is a folder on shared storage; it is made when missing and
    grows by one row per new text.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer_digest(tokenizer_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content", F.unhex(F.sha2("text", 256))
    )
    # One document stands for each distinct text, chosen from ids alone, so that only missing texts travel.
    chosen = texts.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    missing = chosen.join(_cached(spark, cache_dir, tokenizer), "content", "left_anti").alias("m")
    to_encode = texts.alias("t").join(
        missing,
        (F.col("t.content") == F.col("m.content")) & F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")),
        "left_semi",
    )

    def encode(batch):
        counter = token_counter(tokenizer_path)
        yield {
            "tokenizer": [tokenizer] * batch.num_rows,
            "content": batch.column("content"),
            "n_tokens": [counter.count(t.as_py()) for t in batch.column("text")],
        }

    map_batches(to_encode.select("content", "text"), encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)

    sized = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content")
    return sized.join(_cached(spark, cache_dir, tokenizer), "content", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32k-piece vocabulary, through a new cache."""
    return count_tokens(
        load_table(spark, data_dir, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        work_path(spark, "token-counts"),
    )
