"""Logistic regression with a text feature of any number of levels.

A row has one level of the feature, so in Newton's system the levels' own
part is diagonal: given the other coefficients, each level's step follows from
that level's sums alone.  Those steps are eliminated where the sums are, in
Spark, and the driver solves only what is left, a system of the numeric columns
and small text features.  The levels' coefficients stay in a table.  While fitting,
a hash that no two levels share stands for each level, so that long texts aren't sent on every pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from ..sources.tables import read_table, write_table
from .logistic import LogisticFit


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "level-sums")
    write_table(df, path)
    return read_table(df.sparkSession, path)


def _pairs(names: list[str]) -> dict[tuple[int, int], tuple[int, int] | None]:
    """Which sum holds the curvature of two columns; None where it is zero.

    ``names`` has one entry per column, the intercept first.  Indicators, called
    ``feature=level``, are 0 or 1, and two of one feature are never 1 together.
    """
    def of(i: int, j: int) -> tuple[int, int] | None:
        if i == j and "=" in names[i]:
            return 0, i
        same = "=" in names[i] and "=" in names[j] and names[i].split("=")[0] == names[j].split("=")[0]
        return None if same and i != j else (i, j)

    return {(i, j): of(i, j) for i in range(len(names)) for j in range(i, len(names))}


def _own_seed(levels: DataFrame) -> int:
    """A seed with which no two of ``levels`` have the same hash."""
    seed = 0
    while not levels.groupBy(F.xxhash64(F.lit(seed), "level")).agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        seed += 1
    return seed


def _level_sums(rows: DataFrame, effects: DataFrame, b: np.ndarray, held: list[tuple[int, int]]) -> DataFrame:
    """Per level: its coefficient ``u``, loss, gradient ``g*`` and curvature ``h*`` with the other coefficients ``b``."""
    # those travel as a row, so that every pass runs the same compiled plan
    k, others = len(b), rows.sparkSession.createDataFrame([(b.tolist(),)], "b array<double>")
    margin = " + ".join(["u", *(f"b[{i}] * x{i}" for i in range(k))])
    at = (rows.join(effects, "key").crossJoin(F.broadcast(others)).selectExpr("*", f"{margin} AS m").selectExpr("*", "1D / (1D + exp(-m)) AS s")
          .selectExpr("*", "w * s * (1D - s) AS h", "w * (s - t) AS g"))
    sums = {"weight": "w", "loss": "w * (log1p(exp(-abs(m))) + greatest(m, 0D) - t * m)",
            **{f"g{i}": f"g * x{i}" for i in range(k)}, **{f"h{i}_{j}": f"h * x{i} * x{j}" for i, j in held}}
    return _stored(at.groupBy("key").agg(F.first("u").alias("u"), F.first("baseline").alias("baseline"),
                                           *[F.expr(f"sum({value})").alias(name) for name, value in sums.items()]))


def fit_with_levels(df: DataFrame, design: list[Column], names: list[str], label: Column, weight: Column,
                    level: str, C: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> tuple[LogisticFit, DataFrame]:
    """Fit ``label ~ design + levels of level`` with row weights and the penalty ``|coefficients|^2 / (2 C)``.

    Returns the fit of ``design`` (columns called ``names``) with its intercept, and
    a table ``level, coefficient``.  The first level in code-point order is the
    baseline and has no row there.  Rows with a null level are left out.

    Each pass reads the rows once, pre-aggregated by level; a level that holds many rows costs
    one row per task.  The driver's work depends on the number of ``design`` columns only.
    """
    k, penalty, pairs = len(design) + 1, 1.0 / C, _pairs(["", *names])
    held = sorted({pair for pair in pairs.values() if pair})
    levels = _stored(df.select(F.col(level).alias("level")).where("level is not null").distinct())
    first = levels.agg(F.min("level")).first()[0]
    if first is None:
        raise ValueError("cannot fit a model on no rows")
    seed = _own_seed(levels)
    levels = levels.withColumn("key", F.xxhash64(F.lit(seed), "level"))
    rows = df.where(F.col(level).isNotNull()).select(F.xxhash64(F.lit(seed), level).alias("key"), F.lit(1.0).alias("x0"),
                     *[x.cast("double").alias(f"x{i}") for i, x in enumerate(design, 1)],
                     label.cast("double").alias("t"), weight.cast("double").alias("w"))
    b = np.zeros(k)
    sums = _level_sums(rows, _stored(levels.select("key", F.lit(0.0).alias("u"), (F.col("level") == first).alias("baseline"))),
                       b, held)
    # what a level's coefficient adds to the penalized gradient, and the inverse of its curvature
    own = {"gu": f"g0 + {penalty}D * u", "inverse": f"if(baseline, 0D, 1D / (h0_0 + {penalty}D))"}
    left = {"weight": "weight", "loss": f"loss + {penalty / 2}D * u * u", "decrement": "gu * gu * inverse",
            **{f"g{i}": f"g{i} - h0_{i} * gu * inverse" for i in range(k)},
            **{f"h{i}_{j}": f"{'h{}_{}'.format(*pair) if pair else '0D'} - h0_{i} * h0_{j} * inverse"
               for (i, j), pair in pairs.items()}}
    ridge = np.r_[0.0, np.full(k - 1, penalty)]

    def reduced(sums: DataFrame, b: np.ndarray):
        row = sums.selectExpr("*", *[f"{value} AS {name}" for name, value in own.items()]).agg(
            *[F.expr(f"sum({value})").alias(name) for name, value in left.items()]).first()
        H = np.zeros((k, k))
        for i, j in pairs:
            H[i, j] = H[j, i] = row[f"h{i}_{j}"]
        g = np.array([row[f"g{i}"] for i in range(k)]) + ridge * b
        step = np.linalg.lstsq(H + np.diag(ridge), g, rcond=None)[0]
        return row["loss"] + 0.5 * float(ridge @ (b * b)), step, row["decrement"] + float(g @ step), row["weight"]

    def moved(sums: DataFrame, step: np.ndarray, share: float) -> DataFrame:
        known = " + ".join(f"h0_{i} * {float(x)!r}D" for i, x in enumerate(step))
        return sums.selectExpr("*", *[f"{value} AS {name}" for name, value in own.items()]).select(
            "key", F.expr(f"u - {share}D * inverse * (gu - ({known}))").alias("u"), "baseline")

    loss, step, decrement, total = reduced(sums, b)
    if total <= 0:
        raise ValueError("cannot fit a model on rows with zero total weight")
    for passes in range(1, max_iter + 1):
        # a step shorter than this is followed by one below tol, as Newton's method converges quadratically
        last = decrement * C < tol
        share, effects = 1.0, moved(sums, step, 1.0)
        if last:
            b = b - step
            break
        while True:
            new = _level_sums(rows, effects, b - share * step, held)
            new_loss, new_step, decrement, _ = reduced(new, b - share * step)
            if new_loss <= loss + 1e-12 * max(1.0, abs(loss)) or share < 1e-6:
                break
            share /= 2
            effects = moved(sums, step, share)
        b, sums, loss, step = b - share * step, new, new_loss, new_step
    else:
        raise ValueError(f"the logistic fit has not converged after {max_iter} passes")
    if not np.isfinite(b).all():
        raise ValueError("logistic fit diverged (separable or degenerate data)")
    fit = LogisticFit(list(names), b[1:].tolist(), float(b[0]), passes, float(total), penalty / total)
    return fit, _stored(levels.join(effects.where("not baseline"), "key").select("level", F.col("u").alias("coefficient")))
