"""Fits that keep a text feature's coefficients in a table agree with the dense solver."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlift.operators import level_effects
from retainlift.operators.level_effects import fit_with_levels
from retainlift.operators.logistic import fit_logistic


def made_up_rows(spark, n, levels, seed=5):
    rng = np.random.default_rng(seed)
    place = np.arange(n)  # every level occurs, and one holds many rows
    level = np.where((rng.random(n) < 0.4) & (place >= levels), 0, place % levels)
    x = rng.normal(size=(n, 2))
    margin = 0.3 + x @ [0.8, -0.5] + np.sin(level)
    rows = zip(level.tolist(), *x.T.tolist(), (rng.random(n) < 1 / (1 + np.exp(-margin))).astype(int).tolist(),
               rng.uniform(0.5, 3, n).tolist())
    return spark.createDataFrame([(f"level {i:06d}", *rest) for i, *rest in rows],
                                 "tier string, a double, b double, y int, w double")


def test_coefficients_match_the_dense_solver(spark):
    df = made_up_rows(spark, 3_000, 40)
    columns = [F.col("a"), F.col("b")]
    levels = sorted(r.tier for r in df.select("tier").distinct().collect())[1:]
    dense = fit_logistic(df, columns, ["a", "b"], F.col("y"), F.col("w"), categorical=[("tier", levels)])
    fit, effects = fit_with_levels(df, columns, ["a", "b"], F.col("y"), F.col("w"), "tier")
    found = {r.level: r.coefficient for r in effects.collect()}
    assert fit.intercept == pytest.approx(dense.intercept, abs=1e-7)
    assert fit.coefficients == pytest.approx(dense.coefficients[:2], abs=1e-7)
    assert [found[level] for level in levels] == pytest.approx(dense.coefficients[2:], abs=1e-7)
    assert len(found) == len(levels) and fit.weight_sum == pytest.approx(dense.weight_sum)


def test_a_hundred_thousand_levels(spark):
    """At the optimum the penalized gradient of every level is zero."""
    df = made_up_rows(spark, 250_000, 100_000).cache()
    fit, effects = fit_with_levels(df, [F.col("a"), F.col("b")], ["a", "b"], F.col("y"), F.col("w"), "tier")
    assert effects.count() == 99_999 and len(fit.coefficients) == 2
    margin = fit.intercept + fit.coefficients[0] * F.col("a") + fit.coefficients[1] * F.col("b") + F.col("coefficient")
    gradient = F.sum(F.col("w") * (1 / (1 + F.exp(-margin)) - F.col("y"))) + F.first("coefficient")
    worst = df.join(effects, df["tier"] == effects["level"]).groupBy("tier").agg(F.abs(gradient).alias("g")).agg(F.max("g")).first()[0]
    assert worst < 1e-6


def test_passes_send_no_texts(spark, monkeypatch):
    sent, usual = [], level_effects._level_sums

    def watched(rows, effects, *rest):
        sent.append({kind for _, kind in rows.dtypes + effects.dtypes})
        return usual(rows, effects, *rest)

    monkeypatch.setattr(level_effects, "_level_sums", watched)
    df = made_up_rows(spark, 300, 5)
    _, effects = fit_with_levels(df, [F.col("a")], ["a"], F.col("y"), F.col("w"), "tier")
    assert sent and set().union(*sent) == {"bigint", "double", "boolean"}
    assert sorted(r.level for r in effects.collect()) == [f"level {i:06d}" for i in range(1, 5)]
