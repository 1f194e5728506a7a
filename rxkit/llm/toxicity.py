"""Toxicity scores from boosted trees over a few dense features.

The features are rates of a text: words of a learned lexicon, plain and in
disguise, how close they stand to a second-person pronoun, capitals, exclamation
and question marks, and words that mix letters with digits or signs.  Gradient
boosted trees turn them into a margin, and isotonic regression on documents that
the trees haven't seen turns the margin into a probability.

Only the model is fitted on a sample, of at most ``max_labels`` labelled documents;
scoring reads every text once and shuffles nothing.

Defined results for odd input: null and empty texts have features of zero and get
the score of such texts; repeated rows get equal scores; labels that are null or
have no document are ignored, and of several labels for a document the toxic one
counts; without labels of both kinds every score is the mean label, or 0 without
any; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.llm.texts import Memo, held_out, map_batches
from rxkit.sinks.workspace import stored
from rxkit.sources.tables import load_table

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u du dich dir dein deine euch tu te toi ton ta tes vous votre ti tú usted ustedes".split()
)
#: Signs that stand in for letters.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
EDGE = ".,;:!?\"'()[]{}<>«»„“”…-–*_"
#: Lengths of the stems that the lexicon may hold, for languages that inflect their insults.
STEMS = (4, 5, 6)
LEXICON, DISGUISED, PERSON, MIXED = 1, 2, 4, 8


def plain(word: str) -> str:
    return word.lower().strip(EDGE)


def undisguised(word: str) -> str:
    """The letters that a word is meant to be read as: ``1d.i0t`` gives ``idiot``."""
    return "".join(c for c in word.lower().strip(EDGE).translate(DISGUISES) if c.isalpha())


def entries(bare: str) -> list[str]:
    """The lexicon entries that cover a word: the word, and stems of it such as ``idio*``."""
    return [bare, *[bare[:n] + "*" for n in STEMS if n < len(bare)]]


def word_marks(word: str, lexicon: frozenset[str]) -> int:
    bare = plain(word)
    marks = LEXICON * (not lexicon.isdisjoint(entries(bare))) + PERSON * (bare in SECOND_PERSON)
    if bare and not bare.isalpha():
        marks += MIXED * any(c.isalpha() for c in bare)
        marks += DISGUISED * (not lexicon.isdisjoint(entries(undisguised(word))))
    return marks


def text_features(text: str, marks_of: Memo, near: int = 5) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * 9
    marks = np.fromiter(map(marks_of.__getitem__, words), np.uint8, len(words))
    hits = np.flatnonzero(marks & (LEXICON | DISGUISED))
    persons = np.flatnonzero(marks & PERSON)
    close = 0
    if hits.size and persons.size:
        at = np.searchsorted(persons, hits)
        before, behind = persons[np.maximum(at - 1, 0)], persons[np.minimum(at, persons.size - 1)]
        close = int((np.minimum(abs(hits - before), abs(behind - hits)) <= near).sum())
    data = np.frombuffer(text.encode(), np.uint8)
    capitals = np.count_nonzero((data >= 65) & (data <= 90))
    disguised = np.count_nonzero(marks & DISGUISED)
    return [
        hits.size / len(words),
        np.log1p(hits.size),
        len({plain(words[i]) for i in hits}),
        disguised / len(words),
        close / len(words),
        capitals / len(data),
        (text.count("!") + text.count("?")) / len(words),
        np.count_nonzero(marks & MIXED) / len(words),
        np.log1p(len(words)),
    ]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        marks_of = Memo(lambda word: word_marks(word, lexicon), 400_000)
        return pd.Series([text_features(t or "", marks_of) for t in texts])

    return compute(text)


def learn_lexicon(labelled: DataFrame, size: int = 400, min_share: float = 0.01, min_ratio: float = 20) -> frozenset[str]:
    """Words and stems that toxic documents hold at least ``min_ratio`` times as often as others.

    At least ``min_share`` of the toxic documents must hold one; those that tell
    most come first, up to ``size``.
    """

    def count(batch):
        found: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            words = {plain(w) for w in (text.as_py() or "").split()}
            found[toxic].update({e for w in words if w for e in entries(w)} | {""})
        for toxic, words in found.items():
            yield {"word": list(words), "toxic": [toxic] * len(words), "n": list(words.values())}

    counts = (
        map_batches(labelled.select("text", F.col("toxic").cast("int")), count, "word string, toxic int, n long")
        .groupBy("word")
        .agg(*[F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)).alias(f"n{t}") for t in (0, 1)])
    )
    total = counts.where("word = ''").first()  # each document counts once for the empty word
    share, other = F.col("n1") / total["n1"], (F.col("n0") + 0.5) / (total["n0"] + 1)
    chosen = counts.where((F.col("word") != "") & (share >= min_share) & (share >= min_ratio * other))
    return frozenset(r["word"] for r in chosen.orderBy((share * F.log(share / other)).desc(), "word").limit(size).collect())


class ToxicityModel:
    """A fitted scorer; ``score`` adds a probability to any table with texts."""

    def __init__(
        self,
        lexicon: frozenset[str] = frozenset(),
        trees: GBTClassificationModel | None = None,
        calibration: IsotonicRegressionModel | None = None,
        mean: float = 0.0,
    ):
        self.lexicon, self.trees, self.calibration, self.mean = lexicon, trees, calibration, mean

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        if self.trees is None or self.calibration is None:
            return docs.withColumn(name, F.lit(self.mean))
        rows = docs.withColumn("__features", array_to_vector(features(F.col("text"), self.lexicon)))
        rows = self.calibration.transform(_margin(self.trees, rows))
        score = F.least(F.greatest("__score", F.lit(0.0)), F.lit(1.0))
        return rows.withColumn(name, score).drop("__features", "__margin", "__score")


def _margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    scored = trees.transform(rows).withColumn("__margin", vector_to_array("__probability")[1])
    return scored.drop("__raw", "__probability", "__prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, seed: int = 7) -> ToxicityModel:
    """Fits on documents whose ``labels.toxic`` (0 or 1) is known.

    At most ``max_labels`` labels are used, chosen by a hash of ``doc_id``; a third
    of them calibrates the scores.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed))
    chosen = known.select(F.col("doc_id").alias("__doc"), "toxic", F.pmod(order, F.lit(3)).alias("part"))
    chosen = chosen.orderBy(order, "__doc").limit(max_labels)  # small by its limit, so that no text is shuffled
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__doc"))
    labelled = stored(docs.sparkSession, texts.select("text", "toxic", "part"), "labelled-texts")

    kinds = labelled.agg(F.avg("toxic"), F.count_distinct("toxic", F.col("part") == 0)).first()
    if kinds[1] < 4:
        return ToxicityModel(mean=float(kinds[0] or 0.0))
    lexicon = learn_lexicon(labelled)
    rows = labelled.select(
        array_to_vector(features(F.col("text"), lexicon)).alias("__features"), F.col("toxic").cast("double"), "part"
    )
    rows = stored(docs.sparkSession, rows, "toxicity-features").coalesce(4)
    trees = GBTClassifier(
        featuresCol="__features", labelCol="toxic", predictionCol="__prediction",
        maxIter=20, maxDepth=3, stepSize=0.3, subsamplingRate=0.8, seed=seed,
    )
    trees = trees.setRawPredictionCol("__raw").setProbabilityCol("__probability").fit(rows.where("part > 0"))
    calibration = IsotonicRegression(featuresCol="__margin", labelCol="toxic", predictionCol="__score")
    return ToxicityModel(lexicon, trees, calibration.fit(_margin(trees, rows.where("part = 0"))))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents; a fixed quarter of them is held out from learning."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    unseen = held_out(F.col("doc_id"), 4, 2)
    model = fit_toxicity(docs, labels.where(~unseen))
    return model.score(docs.select("doc_id", "text")).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
