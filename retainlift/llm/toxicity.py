"""Toxicity from two language models with Kneser-Ney smoothing, one per label.

Both models predict the characters of a word from the ones before them.  What a
label's own rows have seen too rarely is filled in from lower orders, whose
counts both labels share; so rare expressions say nothing for either side,
while new forms of known insults still count.  A text's score compares its two
log-likelihoods, divided by its number of words.

The models are a table with a ratio for each character sequence.  Workers get it
whole if it is small, and else its most frequent part; the rest is joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .shared import small_side, stored
from .token_counts import WordTable

ORDER = 4
DISCOUNT = 0.75
# Character sequences whose ratios are sent to every worker, at most.  Texts get
# the ratios of all others by a join, so this changes the speed, never a score.
MOST_GRAMS = 400_000
START, END = "\x02", "\x03"


def grams(word: str) -> list[str]:
    """The character sequences of length ``ORDER`` that end at each letter of a word."""
    padded = START * (ORDER - 1) + word + END
    return [padded[i:i + ORDER] for i in range(len(word) + 1)]


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


class SentRatios:
    """Log-likelihood ratios of words, from those of the character sequences that workers get.

    If these are ``whole``, a sequence without a ratio has the one of its
    context, and 0 if no label has seen that.
    """

    def __init__(self, ratios: dict[str, float], whole: bool):
        self.ratios, self.whole = ratios, whole
        self.of_words = WordTable({}, self._word_ratio)
        self.unsent = WordTable({}, self._unsent_grams)

    def _word_ratio(self, word: str) -> float:
        if self.whole:
            return sum(self.ratios.get(g, self.ratios.get(g[:-1], 0.0)) for g in grams(word))
        return sum(self.ratios.get(g, 0.0) for g in grams(word))

    def _unsent_grams(self, word: str) -> list[str]:
        return [g for g in grams(word) if g not in self.ratios]

    def ratio(self, text: str | None) -> float:
        """How much likelier a text is as a toxic one, as a logarithm per word; 0 for an empty one."""
        words = words_of(text)
        return sum(map(self.of_words.__getitem__, words)) / max(1, len(words))

    def rest(self, text: str) -> dict[str, float]:
        """The character sequences that ``ratio`` leaves out, with their number per word."""
        words = words_of(text)
        found = Counter(g for w in words for g in self.unsent[w])
        return {g: n / len(words) for g, n in found.items()}


def fold_of(doc_id: Column | str) -> Column:
    """One of five folds, by the id alone."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def label_counts(labelled: DataFrame) -> DataFrame:
    """``(gram, ordinary, toxic)``: counts of all character sequences in ``labelled(text, toxic)``."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words[int(toxic)].update(words_of(text))
            if sum(map(len, words)) > 100_000:
                yield counted(words)
                words = Counter(), Counter()
        if any(words):
            yield counted(words)

    def counted(words: tuple[Counter, Counter]) -> pd.DataFrame:
        found = Counter(), Counter()
        for label in (0, 1):
            for word, n in words[label].items():
                for gram in grams(word):
                    found[label][gram] += n
        every = list(found[0].keys() | found[1].keys())
        return pd.DataFrame({"gram": every, "ordinary": [found[0][g] for g in every],
                             "toxic": [found[1][g] for g in every]})

    return labelled.select("text", "toxic").mapInPandas(rows, "gram string, ordinary long, toxic long") \
        .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _smoothed(n: Column, total: Column, kinds: Column, rest: Column) -> Column:
    return (F.greatest(n - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * rest) / total


def gram_ratios(counts: DataFrame) -> DataFrame:
    """``(gram, ratio, n)``: log-likelihood ratios, toxic to ordinary, from all of ``label_counts``.

    Besides the sequences seen, ``n`` times, there is a row for each of their
    contexts, with ``n`` null: the ratio of any other letter after it.  For such
    a letter the lower orders are the same factor on both sides.

    A window or join key is a sequence without its first or last letter, so it
    has as many rows as there are letters at most.
    """
    def without_first(gram: str) -> Column:
        return F.expr(f"substring({gram}, 2)")

    def context(length: int) -> Column:
        return F.substring("gram", 1, length - 1)

    # lower orders count in how many ways a sequence goes on to the left, whatever the label
    levels = [counts.select("gram")]
    for _ in range(ORDER - 1):
        levels.append(stored(levels[-1].groupBy(without_first("gram").alias("gram")).agg(F.count("*").alias("n")),
                             "lower-order"))
    total, letters = levels[-1].agg(F.sum("n"), F.count("*")).first()
    rest = levels[-1].select("gram", _smoothed(F.col("n"), F.lit(total), F.lit(letters), F.lit(1 / (letters + 1)))
                             .alias("rest"))
    for length in range(2, ORDER):
        same = Window.partitionBy(context(length))
        level = levels[ORDER - length].select(
            "gram", "n", F.sum("n").over(same).alias("total"), F.count("*").over(same).alias("kinds"))
        rest = level.join(rest.withColumnRenamed("gram", "end"), without_first("gram") == F.col("end")).select(
            "gram", _smoothed(F.col("n"), F.col("total"), F.col("kinds"), F.col("rest")).alias("rest"))

    contexts = counts.groupBy(context(ORDER).alias("context")).agg(*[c for label in ("ordinary", "toxic") for c in (
        F.sum(label).alias(f"{label}_total"), F.count_if(F.col(label) > 0).alias(f"{label}_kinds"))])

    def likelihood(label: str, n: Column, rest: Column) -> Column:
        total = F.col(f"{label}_total")
        return F.when(total > 0, _smoothed(n, total, F.col(f"{label}_kinds"), rest)).otherwise(rest)

    seen = (counts.withColumn("context", context(ORDER)).join(contexts, "context")
            .join(rest.withColumnRenamed("gram", "end"), without_first("gram") == F.col("end"))
            .select("gram", F.log(likelihood("toxic", F.col("toxic"), F.col("rest"))
                                  / likelihood("ordinary", F.col("ordinary"), F.col("rest"))).alias("ratio"),
                    (F.col("ordinary") + F.col("toxic")).alias("n")))
    unseen = contexts.select(F.col("context").alias("gram"), F.log(
        likelihood("toxic", F.lit(0), F.lit(1.0)) / likelihood("ordinary", F.lit(0), F.lit(1.0))).alias("ratio"),
        F.lit(None).cast("long").alias("n"))
    return seen.union(unseen)


def with_ratio(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """``docs`` with ``_ratio``: how much likelier its text is as a toxic one, as a logarithm per word.

    ``ratios`` is the stored table of ``gram_ratios``.
    """
    whole = ratios.count() <= MOST_GRAMS
    sent = ratios if whole else ratios.where("n is not null").orderBy(F.desc("n"), "gram").limit(MOST_GRAMS)
    models = docs.sparkSession.sparkContext.broadcast(
        SentRatios({r.gram: r.ratio for r in sent.select("gram", "ratio").toLocalIterator()}, whole))
    if whole:
        @F.pandas_udf("double")
        def ratio(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield texts.map(models.value.ratio).astype(float)

        return docs.withColumn("_ratio", ratio("text"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["_text_key"], batch["text"]):
                rest = models.value.rest(text)
                # the first row has the part known here; its key meets no sequence, and no other text's row
                yield pd.DataFrame({"_text_key": key, "gram": [key, *rest], "times": [0.0, *rest.values()],
                                    "known": [models.value.ratio(text)] + [0.0] * len(rest)})

    keyed = docs.withColumn("_text_key", F.sha2(F.col("text").cast("binary"), 256))
    parts = keyed.where("text is not null").select("_text_key", "text").dropDuplicates(["_text_key"]).mapInPandas(
        rows, "_text_key string, gram string, times double, known double")
    seen = ratios.where("n is not null").select("gram", F.col("ratio").alias("of_gram"))
    unseen = ratios.where("n is null").select(F.col("gram").alias("context"), F.col("ratio").alias("of_context"))
    found = (parts.join(seen, "gram", "left")
             .join(unseen, F.substring("gram", 1, ORDER - 1) == F.col("context"), "left")
             .groupBy("_text_key").agg(F.sum(F.col("known") + F.col("times") * F.coalesce(
                 "of_gram", "of_context", F.lit(0.0))).alias("_ratio")))
    return (keyed.join(found, "_text_key", "left").drop("_text_key")
            .withColumn("_ratio", F.coalesce("_ratio", F.lit(0.0))))


def dividing_line(ratios: DataFrame) -> tuple[float, float]:
    """The ratio that divides labelled rows with the fewest errors, and a scale for distances from it.

    ``ratios(ratio, toxic)`` is summed up in steps of 0.001 before it leaves Spark.
    """
    steps = ratios.groupBy(F.round("ratio", 3).alias("ratio")).agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("ratio").toPandas()
    toxic, ordinary = steps["toxic"].to_numpy(), (steps["n"] - steps["toxic"]).to_numpy()
    if not toxic.sum() or not ordinary.sum():
        return 0.0, 1.0
    x = steps["ratio"].to_numpy()
    errors = np.append(0, np.cumsum(toxic)) + ordinary.sum() - np.append(0, np.cumsum(ordinary))
    at = int(np.argmin(errors))
    line = (x[max(at - 1, 0)] + x[min(at, len(x) - 1)]) / 2
    apart = np.average(x, weights=toxic) - np.average(x, weights=ordinary)
    return float(line), float(max(apart, 0.01) / 6)


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``_score``, the toxicity of its text as learned from ``labels(doc_id, toxic)``.

    One fold of five, by ``crc32`` of the id, is held out: its labels are never
    read.  One draws the line between the models' ratios; the other three, with
    all their rows, train the models.  Labels other than 0 and 1 and those
    without a document are ignored; without toxic or without ordinary rows to
    learn from, every score is 0.
    """
    known = stored(labels.where("toxic in (0, 1) and doc_id is not null").where(fold_of("doc_id") != 0)
                   .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    labelled = docs.select("doc_id", "text").join(small_side(known), "doc_id").withColumn("fold", fold_of("doc_id"))
    counts = stored(label_counts(labelled.where("fold > 1")), "gram-counts")
    if not all(counts.agg(F.sum("ordinary"), F.sum("toxic")).first()):
        return docs.withColumn("_score", F.lit(0.0))
    ratios = stored(gram_ratios(counts), "gram-ratios")
    line, scale = dividing_line(with_ratio(labelled.where("fold = 1"), ratios).select(
        F.col("_ratio").alias("ratio"), "toxic"))
    return with_ratio(docs, ratios).withColumn(
        "_score", 1 / (1 + F.exp((F.lit(line) - F.col("_ratio")) / scale))).drop("_ratio")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` for toxicity, as ``labels(doc_id, toxic)`` marks it.

    Only the text enters a score; see ``with_toxicity`` for what is learned.
    Returns one row per input row: ``doc_id``, ``held_out`` (its label was not
    read), ``score`` (0 to 1, higher for toxic; a null text scores like an
    empty one) and ``predicted`` (1 from a score of 0.5).
    """
    return with_toxicity(docs.select("doc_id", "text"), labels).select(
        "doc_id", F.coalesce(fold_of("doc_id") == 0, F.lit(False)).alias("held_out"),
        F.col("_score").alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, whose text does not count as toxic."""
    return with_toxicity(docs, labels).where("_score < 0.5").select(docs.columns)
