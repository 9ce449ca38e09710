"""Text quality by weak supervision: rules vote, and their accuracies are learned without labels.

Each rule looks at one property of a text and votes for good or bad, or
abstains.  Expectation-maximisation over the counts of all vote patterns
estimates how often each rule is right; a text stays if it is then more likely
good than bad.  DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import stored

BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"
# Enough for the words of any text that fits in a row.
PLACE_BITS = 30


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in a run of three words that occurs twice or more."""
    def run(i: Column) -> Column:
        return F.xxhash64(words[i], words[i + 1], words[i + 2])

    def alike(rows: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(rows, lambda row, i: same(row, F.get(rows, i + 1)) | same(row, F.get(rows, i - 1)))

    def starts(keys: Column) -> Column:
        maybe = alike(keys, lambda a, b: F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS))
        runs = F.transform(F.transform(maybe, lambda key: key.bitwiseAND(2 ** PLACE_BITS - 1).cast("int")),
                           lambda i: F.struct(run(i).alias("hash"), F.slice(words, i + 1, 3).alias("words"), i.alias("at")))
        same = _let(F.sort_array(runs), lambda rows: alike(
            rows, lambda a, b: (a["hash"] == b["hash"]) & (a["words"] == b["words"])))
        return F.sort_array(F.transform(same, lambda row: row["at"]))

    # One long per run: the front of its hash, then its place.  Sorting puts equal runs side by
    # side, with a few others whose hashes only start alike; just these are compared in full.
    keys = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                       lambda i: run(i).bitwiseAND(-2 ** PLACE_BITS).bitwiseOR(i.cast("long")))
    covered = _let(_let(F.sort_array(keys), starts), lambda at: F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, new: total + new))
    return F.when(F.size(words) < 3, 0).otherwise(covered)


def text_measures(text: Column) -> Column:
    """What the rules look at, as one struct of structs; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def ended(line: Column) -> Column:
        return F.substring(F.rtrim(line, F.lit(" \t\r\"')]»”’")), -1, 1).isin(*".!?:;…。！？")

    return F.struct(
        # one part more than there are blanks
        _let(F.split(text, BLANKS), lambda parts: _let(F.filter(parts, lambda part: part != ""), lambda words: F.struct(
            F.size(words).alias("n_words"), (F.length(text) - F.size(parts) + 1).alias("word_chars"),
            F.size(F.filter(words, lambda word: F.length(word) == 1)).alias("n_single_chars"),
            repeated_words(words).alias("n_repeat_words")))).alias("words"),
        _let(lines, lambda held: F.struct(
            F.size(held).alias("n_lines"), (F.size(held) - F.size(F.array_distinct(held))).alias("n_dup_lines"),
            F.size(F.filter(held, ended)).alias("n_ended_lines"))).alias("lines"),
        # digits and punctuation, few enough to look through again
        _let(F.regexp_replace(text, r"[a-zA-Z\s\x80-\x{10ffff}]+", ""), lambda marks: F.struct(
            F.length(marks).alias("n_marks"),
            F.length(F.regexp_replace(marks, "[^#*$%&|<>]+", "")).alias("n_symbols"))).alias("marks"))


# Each rule: its name, when it votes for good, and when for bad; otherwise it abstains.
RULES = {
    "length": ("n_words >= 100", "n_words < 50"),
    "word_length": ("word_chars between 3.5 * n_words and 7 * n_words", "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "marks": ("10 * n_marks <= word_chars", "4 * n_marks > word_chars"),
    "single_chars": ("10 * n_single_chars <= n_words", "4 * n_single_chars > n_words"),
    "line_ends": ("10 * n_ended_lines >= 9 * n_lines", "10 * n_ended_lines < 7 * n_lines"),
    "repeated_lines": ("n_lines > 1 and 20 * n_dup_lines <= n_lines", "5 * n_dup_lines > n_lines"),
    "repeated_words": ("10 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
}

# What is expected of a rule before any text is seen: good texts rarely fail
# one, while bad texts fail some and pass the others.
RIGHT_ON_GOOD, RIGHT_ON_BAD = 0.995, 0.3


# How likely a text with ``votes`` is good, by Bayes' rule.
POSTERIOR = """
1 / (1 + exp(-aggregate(sequence(1, {rules}), ln(model.share_good / (1 - model.share_good)), (odds, i) -> odds + CASE
    substring({votes}, i, 1) WHEN '+' THEN ln(model.right_on_good[i - 1] / (1 - model.right_on_bad[i - 1]))
                             WHEN '-' THEN ln((1 - model.right_on_good[i - 1]) / model.right_on_bad[i - 1]) ELSE 0 END)))"""

# One round: judge every pattern with the model so far, then learn from that.
# The array of one element around the judged patterns makes them be computed once.
ROUND = """
transform(array(transform(rows, p -> named_struct('votes', p.votes, 'good', p.n * {posterior}, 'n', p.n))), judged -> named_struct(
    'share_good', (aggregate(judged, 1D, (t, p) -> t + p.good) / aggregate(judged, 2D, (t, p) -> t + p.n)),
    'right_on_good', transform(sequence(1, {rules}), i ->
        aggregate(judged, {good} * {weight}, (t, p) -> t + if(substring(p.votes, i, 1) = '+', p.good, 0D))
        / aggregate(judged, {weight}, (t, p) -> t + if(substring(p.votes, i, 1) <> '.', p.good, 0D))),
    'right_on_bad', transform(sequence(1, {rules}), i ->
        aggregate(judged, {bad} * {weight}, (t, p) -> t + if(substring(p.votes, i, 1) = '-', p.n - p.good, 0D))
        / aggregate(judged, {weight}, (t, p) -> t + if(substring(p.votes, i, 1) <> '.', p.n - p.good, 0D)))))[0]"""


def pattern_posteriors(patterns: DataFrame, rules: int, rounds: int = 30, prior_votes: int = 20) -> DataFrame:
    """``votes`` and ``quality`` for each distinct pattern of votes.

    ``patterns`` has ``votes``, one of ``+``, ``-`` and ``.`` per rule, and ``n``, the
    number of texts.  There are ``3 ** rules`` patterns at most whatever the
    number of texts, so one row holds them all and each round is one step of an
    ``aggregate`` over it.  What is expected of a rule counts as much as ``prior_votes``
    votes, and says which of the two classes is the good one.
    """
    names = {"rules": rules, "good": f"{RIGHT_ON_GOOD}D", "bad": f"{RIGHT_ON_BAD}D", "weight": f"{prior_votes}D"}
    step = ROUND.format(posterior=POSTERIOR.format(votes="p.votes", **names), **names)
    start = "named_struct('share_good', 0.8D, 'right_on_good', array_repeat({good}, {rules}), 'right_on_bad', array_repeat({bad}, {rules}))"
    # sorted, so that sums don't depend on the order of arrival
    return patterns.agg(F.sort_array(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n")))).alias("rows")) \
        .selectExpr("rows", f"aggregate(sequence(1, {rounds}), {start.format(**names)}, (model, i) -> {step}) AS model") \
        .selectExpr("model", "explode(rows.votes) AS votes") \
        .selectExpr("votes", f"{POSTERIOR.format(votes='votes', **names)} AS quality")


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Judge each text of ``docs`` (``doc_id``, ``text``) by the votes of ``rules`` (default ``RULES``).

    Returns one row per input row:

    * ``doc_id``, ``n_words`` and the counts ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
      runs of three that occur twice or more)
    * ``base_failed``: under 50 words, or over half of them repeated
    * ``votes``: ``+``, ``-`` or ``.`` (abstained) for each rule in turn
    * ``quality``: how likely the text is good, given all votes
    * ``kept``: quality of 0.5 or more, and not ``base_failed``

    A null or empty text has no words and fails.  Repeated rows and null ids are
    judged like any others and count as often as they occur; other columns are
    ignored.  A text is measured within its row, so memory follows the longest text.
    """
    rules = RULES if rules is None else rules
    measured = stored(docs.select("doc_id", text_measures(F.col("text")).alias("m")), "text-measures") \
        .select("doc_id", "m.words.*", "m.lines.*", "m.marks.*")
    voted = measured.withColumn("votes", F.concat(*[
        F.when(F.expr(bad), "-").when(F.expr(good), "+").otherwise(".") for good, bad in rules.values()]))
    quality = pattern_posteriors(voted.groupBy("votes").agg(F.count("*").alias("n")), len(rules))
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    # a row per pattern
    counts = [F.col(c).cast("long") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return voted.join(F.broadcast(quality), "votes").withColumn("base_failed", failed).select(
        "doc_id", *counts, "base_failed", "votes", "quality",
        (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"))
