"""Quality rules whose thresholds follow the data.

Fixed cutoffs suit one language or source and fail the next.  Here every document
gets a few rates, each language and source gets a quantile sketch of each rate, and
a document fails where one of its rates lies far outside of what is usual for its
kind.  Usual is what lies below the first wide gap between the upper quantiles; without
such a gap, all of it.  Sketches merge, so partial ones are built next to the data, and
the merged sketch of a language backs its sources: the fewer documents one has, the more
it goes by the language, and none may stray too far from it, so a source that is mostly
junk doesn't set its own standard.  All of it runs as built-in expressions.

Defined results for odd input: null and empty texts have no words, all counts are 0
and they fail; a null language or source is a kind of its own; repeated rows get
equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import WORD, WORD_SPACE
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

#: The rates, and for each a step small enough to mean nothing.  Ratios between rates are taken after adding it.
SMALL_STEP = {"symbol_rate": 0.03, "shout_rate": 0.2, "repeat_rate": 0.3, "dup_line_rate": 0.5}
#: Quantiles among which a gap is looked for.
UPPER_RANKS = [0.5 + i / 100 for i in range(51)]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _hash(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def _repeat_words(rows: DataFrame, size: int = 3) -> DataFrame:
    """Adds ``n_repeat_words``, the words that lie in a window of three found twice or more, given the hashes ``__windows``.

    Each array is a column of its own: within array functions Spark computes an expression
    again wherever it is named.
    """
    at = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    rows = rows.select("*", F.when(repeats, F.sort_array(at)).alias("__ordered"))
    both = F.zip_with(
        "__ordered", F.slice("__ordered", 2, F.greatest(F.size("__ordered"), F.lit(1))),
        lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
    )
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(both, lambda x: x.isNotNull()))))
    rows = rows.select("*", starts.alias("__starts"))
    # A window adds the words that the next one doesn't begin with.
    new = F.zip_with(
        "__starts", F.slice("__starts", 2, F.greatest(F.size("__starts"), F.lit(1))),
        lambda a, b: F.least(F.lit(size), F.coalesce(b - a, F.lit(size))),
    )
    return rows.select("*", F.coalesce(_total(new), F.lit(0)).cast("long").alias("n_repeat_words"))


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts of every text."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        *keep,
        # Only the first and the last piece can be empty.
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("__words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("__lines"),
        F.length(F.translate(text, WORD_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, "!", ""))).cast("long").alias("n_shouts"),
    )
    windows = F.greatest(F.size("__words") - 2, F.lit(0))
    first, second, third = (F.slice("__words", F.lit(i), windows) for i in (1, 2, 3))
    hashes = F.zip_with(F.zip_with(first, second, _hash), third, _hash)
    rows = rows.select(
        *keep,
        F.size("__words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        "n_shouts",
        F.size("__lines").alias("n_text_lines"),
        hashes.alias("__windows"),
    )
    return _repeat_words(rows).select(*keep, *COUNTS, "n_shouts", "n_text_lines")


def _limit(sketch: str, step: float, spread: float) -> Column:
    """``spread`` times the highest usual rate of a sketch, with ``step`` added to all rates."""
    values = F.kll_sketch_get_quantile_double(sketch, F.array(*map(F.lit, UPPER_RANKS)))
    values = F.transform(values, lambda v: v + step)
    below_gaps = F.zip_with(
        F.slice(values, 1, len(UPPER_RANKS) - 1), F.slice(values, 2, len(UPPER_RANKS) - 1),
        lambda below, above: F.when(above >= spread * below, below),
    )
    return spread * F.coalesce(F.array_min(below_gaps), F.element_at(values, -1))


def kind_thresholds(rated: DataFrame, few_docs: int = 200, spread: float = 2.0, apart: float = 3.0) -> DataFrame:
    """``lang, source`` and the highest acceptable value of each rate.

    A source of ``few_docs`` documents goes half by its own limit and half by that of its
    language, and no source may exceed the latter more than ``apart`` times.
    """
    rates = list(SMALL_STEP)
    own = rated.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in rates]
    )
    whole = own.groupBy(F.col("lang").alias("whole_lang")).agg(*[F.kll_merge_agg_double(r).alias(r) for r in rates])
    limits = [own.select("lang", "source", "n", *[_limit(r, SMALL_STEP[r], spread).alias(r) for r in rates])]
    limits.append(whole.select("whole_lang", *[_limit(r, SMALL_STEP[r], spread).alias(f"whole_{r}") for r in rates]))
    both = limits[0].join(limits[1], F.col("lang").eqNullSafe(F.col("whole_lang")))
    weight = F.col("n") / (F.col("n") + few_docs)

    def most(rate: str) -> Column:
        language = F.col(f"whole_{rate}")
        blended = F.pow(rate, weight) * F.pow(language, 1 - weight)
        return (F.least(blended, apart * language) - SMALL_STEP[rate]).alias(f"most_{rate}")

    return both.select(F.col("lang").alias("__lang"), F.col("source").alias("__source"), *map(most, rates))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of them in repeated windows.  Of the others, those
    with no unusual rate for their ``lang`` and ``source`` are kept; what the base
    rules reject doesn't count for what is usual.
    """

    def rate(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    counted = text_counts(docs, ["doc_id", "lang", "source"]).withColumns(
        {
            "base_failed": (F.col("n_words") < least_words)
            | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")),
            "symbol_rate": rate("n_symbols", "word_chars"),
            "shout_rate": rate("n_shouts", "n_words"),
            "repeat_rate": rate("n_repeat_words", "n_words"),
            "dup_line_rate": rate("n_dup_lines", "n_text_lines"),
        }
    )
    counted = stored(docs.sparkSession, counted, "text-counts")
    usual = kind_thresholds(counted.where(~F.col("base_failed")))
    same_kind = F.col("lang").eqNullSafe(F.col("__lang")) & F.col("source").eqNullSafe(F.col("__source"))
    fine = ~F.col("base_failed")
    for r in SMALL_STEP:
        fine &= F.col(r) <= F.col(f"most_{r}")
    judged = counted.join(usual, same_kind, "left")
    return judged.select("doc_id", *COUNTS, "base_failed", F.coalesce(fine, F.lit(False)).alias("kept"), *SMALL_STEP)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return judge_quality(load_table(spark, data_dir, "documents"))
