"""Counts against plain loops, learned accuracies against a plain EM, verdicts against labels."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retainlift.llm import quality_votes
from retainlift.llm.quality_votes import judge_quality, pattern_posteriors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


TEXTS = [None, "", " \n\t", "one", "one two", "a b c a b c", "a a a a", "a a a", "x y z x y z", "a b c d a b c\n" * 40,
         "line\nline\nline \n\n\nline\r\n", "# * $ % & | < > ###", "naïve \U0001f600 über\x0bs\x0cfoo\rbar", "b a b a b a b",
         " ".join(str(i % 500) for i in range(30_000)), " ".join(map(str, range(5_000)))]


def test_counts_match_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, "v") for i, t in enumerate(TEXTS)] + [(None, "a b", "v"), (0, None, "v")],
                                 "doc_id long, text string, votes string")
    found = judge_quality(docs).collect()
    assert len(found) == len(TEXTS) + 2
    for row in found:
        counts = plain_counts("a b" if row.doc_id is None else TEXTS[row.doc_id])
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[4] > counts[0])
        assert not (row.kept and row.base_failed)
    assert judge_quality(docs.limit(0)).count() == 0


def test_learned_accuracies_match_a_plain_loop(spark):
    patterns = {"++.": 60, "+++": 500, "-++": 9, "--.": 30, "---": 25, ".-+": 14, "...": 3}
    share, good, bad = 0.8, [quality_votes.RIGHT_ON_GOOD] * 3, [quality_votes.RIGHT_ON_BAD] * 3

    def posterior(votes):
        odds = share / (1 - share)
        for v, g, b in zip(votes, good, bad):
            odds *= {"+": g / (1 - b), "-": (1 - g) / b, ".": 1}[v]
        return odds / (1 + odds)

    for _ in range(12):
        p = {v: posterior(v) for v in patterns}
        share = (sum(n * p[v] for v, n in patterns.items()) + 1) / (sum(patterns.values()) + 2)

        def right(i, sign, start, weight):
            cast = sum(n * weight(v) for v, n in patterns.items() if v[i] != ".")
            return (sum(n * weight(v) for v, n in patterns.items() if v[i] == sign) + 20 * start) / (cast + 20)

        good, bad = ([right(i, "+", quality_votes.RIGHT_ON_GOOD, lambda v: p[v]) for i in range(3)],
                     [right(i, "-", quality_votes.RIGHT_ON_BAD, lambda v: 1 - p[v]) for i in range(3)])
    found = pattern_posteriors(spark.createDataFrame(list(patterns.items()), "votes string, n long"), 3, rounds=12)
    assert {r.votes: r.quality for r in found.collect()} == pytest.approx({v: posterior(v) for v in patterns})
    assert math.isclose(posterior("..."), share)


def test_verdicts_agree_with_labels_never_seen(spark, tiny_dir):
    base = tiny_dir.replace("sf0.001", "sf0.01")
    judged = judge_quality(spark.read.parquet(f"{base}/documents.parquet")).where("not base_failed").drop("quality")
    labels = spark.read.parquet(f"{base}/labels.parquet").where("quality is not null")
    right = {r.quality: r.right for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.when(F.col("kept") == (F.col("quality") == 1), 1).otherwise(0)).alias("right")).collect()}
    assert right[1] > 0.97 and right[0] > 0.9
