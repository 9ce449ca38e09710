"""Weighted, L2-penalized logistic regression as Spark aggregations.

The objective is ``sum_i w_i * logloss_i + ||beta||^2 / (2 C)`` with an
unpenalized intercept, on numeric features the caller has already scaled and
one-hot indicators of categorical features.  Labels may be soft (in [0, 1]).

The default solver is Newton's method.  One iteration is one distributed
aggregation: rows are grouped by their categorical values and each group sums
``h = w s (1 - s)``, ``h z`` and ``h z z'`` over the numeric columns ``z``,
together with the gradient terms and the loss.  Because indicators of one
feature are mutually exclusive, these per-group sums give the full Hessian
exactly; the driver assembles it and solves a (p+1)-square system.  Partial
aggregation runs before the shuffle, the number of groups is bounded by the
level combinations, and a penalized problem converges in a handful of passes
to the optimum (not merely near it).  Step halving guards against overshoot.

``solver="lbfgs"`` uses MLlib's ``LogisticRegression`` on the same objective
(``regParam = 1 / (C * sum w)``, no elastic net, no internal standardization).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LogisticFit:
    names: list[str]
    coefficients: list[float]
    intercept: float
    iterations: int = 0
    weight_sum: float = 0.0
    reg_param: float = 0.0

    def margin(self, numeric: list[Column]) -> Column:
        """``intercept + z . beta + indicator terms`` as one column expression.

        ``numeric`` are the scaled numeric columns in fit order; indicator
        coefficients are looked up per categorical value (unseen -> 0).  No
        UDF and no shuffle.
        """
        k = len(numeric)
        m = F.lit(float(self.intercept))
        for b, x in zip(self.coefficients[:k], numeric):
            if b != 0.0:
                m = m + F.lit(float(b)) * x
        by_feature: dict[str, list] = {}
        for name, b in zip(self.names[k:], self.coefficients[k:]):
            feature, level = name.split("=", 1)
            by_feature.setdefault(feature, []).extend([F.lit(level), F.lit(float(b))])
        for feature, pairs in by_feature.items():
            m = m + F.coalesce(F.create_map(*pairs)[F.col(feature)], F.lit(0.0))
        return m

    def to_dict(self) -> dict:
        return {"names": self.names, "coefficients": self.coefficients, "intercept": self.intercept,
                "iterations": self.iterations, "weight_sum": self.weight_sum,
                "reg_param": self.reg_param}

    @classmethod
    def from_dict(cls, d: dict) -> "LogisticFit":
        return cls(d["names"], d["coefficients"], d["intercept"], d.get("iterations", 0),
                   d.get("weight_sum", 0.0), d.get("reg_param", 0.0))


def _lbfgs(df, design, names, label, weight, C, max_iter, tol, weight_sum) -> LogisticFit:
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector
    w = weight if weight is not None else F.lit(1.0)
    data = df.select(array_to_vector(F.array(*design)).alias("features"),
                     label.cast("double").alias("label"), w.cast("double").alias("weight"))
    if weight_sum is None and C is not None:
        weight_sum = float(data.agg(F.sum("weight")).first()[0] or 0.0)
    reg = 0.0 if C is None else 1.0 / (C * weight_sum)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                            regParam=reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, maxIter=max_iter, tol=tol, family="binomial")
    model = lr.fit(data)
    iters = model.summary.totalIterations if model.hasSummary else 0
    return LogisticFit(list(names), [float(v) for v in model.coefficients.toArray()],
                       float(model.intercept), int(iters), float(weight_sum or 0.0), reg)


def fit_logistic(df: DataFrame, numeric: list[Column], numeric_names: list[str], label: Column,
                 weight: Column | None = None, C: float | None = 1.0, *,
                 categorical: list[tuple[str, list[str]]] = (), max_iter: int = 100,
                 tol: float = 1e-10, solver: str = "newton",
                 weight_sum: float | None = None) -> LogisticFit:
    """Fit ``label ~ numeric + indicators(categorical)`` with row weights.

    ``categorical`` lists ``(column, levels)``: one indicator per listed level
    (the baseline and unseen values get none).  ``C=None`` means no penalty.
    Coefficients follow the order numeric names, then indicators.
    """
    names = list(numeric_names) + [f"{c}={lv}" for c, levels in categorical for lv in levels]
    if solver == "lbfgs":
        design = list(numeric) + [F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0))
                                  for c, levels in categorical for lv in levels]
        return _lbfgs(df, design, names, label, weight, C, max(max_iter, 1000), 1e-12, weight_sum)
    if solver != "newton":
        raise ValueError("solver must be 'newton' or 'lbfgs'")
    return _newton(df, list(numeric), names, label, weight, C, list(categorical), max_iter, tol)


def _newton(df, numeric, names, label, weight, C, categorical, max_iter, tol) -> LogisticFit:
    k = len(numeric)
    n_cat = len(categorical)
    w = (weight if weight is not None else F.lit(1.0)).cast("double")
    # Each categorical value becomes a 1-based index into its coefficient
    # array: 1 is the baseline or an unseen value (coefficient 0).
    idx_cols = []
    for i, (c, levels) in enumerate(categorical):
        pos = F.array_position(F.array(*[F.lit(lv) for lv in levels]), F.col(c)) if levels else F.lit(0)
        idx_cols.append((F.coalesce(pos, F.lit(0)) + F.lit(1)).cast("int").alias(f"_i{i}"))
    base = df.select(*[x.cast("double").alias(f"_z{j}") for j, x in enumerate(numeric)],
                     *idx_cols, label.cast("double").alias("_t"), w.alias("_w"),
                     F.lit(1).alias("_one"))
    offsets = [1 + k]
    for _, levels in categorical:
        offsets.append(offsets[-1] + len(levels))
    p = offsets[-1]
    groups = [f"_i{i}" for i in range(n_cat)]
    zs = [f"_z{j}" for j in range(k)]
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    agg_sql = (["sum(_h) as h", "sum(_r) as r", "sum(_loss) as loss", "sum(_w) as sw"]
               + [f"sum(_h * {z}) as hz{j}" for j, z in enumerate(zs)]
               + [f"sum(_r * {z}) as rz{j}" for j, z in enumerate(zs)]
               + [f"sum(_h * {zs[a]} * {zs[b]}) as hzz{a}_{b}" for a, b in pairs])
    agg_exprs = [F.expr(e) for e in agg_sql]
    lam = 0.0 if C is None else 1.0 / C
    # The coefficients of a pass travel as one broadcast row (its size is the
    # model dimension), so every pass runs the same compiled plan.
    terms = ["_nb[0]"] + [f"_nb[{1 + j}] * {z}" for j, z in enumerate(zs)]
    terms += [f"element_at(_cb{i}, _i{i})" for i in range(n_cat)]
    margin = " + ".join(terms)
    keep = groups + zs + ["_w"]
    coef_schema = ", ".join(["_one int", "_nb array<double>"]
                            + [f"_cb{i} array<double>" for i in range(n_cat)])
    spark = df.sparkSession

    def evaluate(th):
        row = [1, [float(v) for v in th[:1 + k]]]
        row += [[0.0] + [float(v) for v in th[offsets[i]:offsets[i + 1]]] for i in range(n_cat)]
        coef = spark.createDataFrame([tuple(row)], coef_schema)
        step1 = base.join(F.broadcast(coef), "_one").selectExpr(*keep, "_t", f"{margin} as _m")
        step2 = step1.selectExpr(*keep, "_t", "_m", "1D / (1D + exp(-_m)) as _s")
        frame = step2.selectExpr(
            *keep, "_w * _s * (1D - _s) as _h", "_w * (_s - _t) as _r",
            "_w * (log1p(exp(-abs(_m))) + greatest(_m, 0D) - _t * _m) as _loss")
        agg = frame.groupBy(*groups).agg(*agg_exprs) if groups else frame.agg(*agg_exprs)
        rows = [r.asDict() for r in agg.collect() if r["h"] is not None]
        H = np.zeros((p, p))
        g = np.zeros(p)
        total = sum(r["loss"] for r in rows)
        sw = sum(r["sw"] for r in rows)
        iu = np.triu_indices(k)
        for r in rows:
            const = [0] + [offsets[i] + r[f"_i{i}"] - 2 for i in range(n_cat) if r[f"_i{i}"] > 1]
            hz = np.array([r[f"hz{j}"] for j in range(k)])
            rz = np.array([r[f"rz{j}"] for j in range(k)])
            cc = np.array(const)
            H[np.ix_(cc, cc)] += r["h"]
            H[np.ix_(cc, np.arange(1, 1 + k))] += hz
            H[np.ix_(np.arange(1, 1 + k), cc)] += hz[:, None]
            g[cc] += r["r"]
            g[1:1 + k] += rz
            if k:
                block = np.zeros((k, k))
                block[iu] = [r[f"hzz{a}_{b}"] for a, b in pairs]
                block = block + block.T - np.diag(np.diag(block))
                H[1:1 + k, 1:1 + k] += block
        pen = np.full(p, lam)
        pen[0] = 0.0
        total += 0.5 * float(np.sum(pen * th * th))
        g += pen * th
        H[np.diag_indices(p)] += pen
        return total, g, H, sw

    theta = np.zeros(p)
    loss, g, H, sw = evaluate(theta)
    if sw <= 0:
        raise ValueError("cannot fit a model on rows with zero total weight")
    iters = 0
    for iters in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(H, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(H, g, rcond=None)[0]
        if np.max(np.abs(step)) < math.sqrt(tol):
            # Newton converges quadratically: the step after this one is
            # below tol, so take it without another pass.
            theta = theta - step
            break
        scale = 1.0
        while True:
            cand = theta - scale * step
            c_loss, c_g, c_H, _ = evaluate(cand)
            if c_loss <= loss + 1e-12 * max(1.0, abs(loss)) or scale < 1e-6:
                break
            scale *= 0.5
        theta, loss, g, H = cand, c_loss, c_g, c_H
        if np.max(np.abs(scale * step)) < tol:
            break
    else:
        raise ValueError(f"the logistic fit has not converged after {max_iter} passes")
    if not all(math.isfinite(v) for v in theta):
        raise ValueError("logistic fit diverged (separable or degenerate data)")
    reg = 0.0 if C is None else 1.0 / (C * sw)
    return LogisticFit(names, [float(v) for v in theta[1:]], float(theta[0]), iters, float(sw), reg)


def platt_calibrate(df: DataFrame, margin: Column, label: Column, max_iter: int = 100,
                    tol: float = 1e-10, solver: str = "newton") -> tuple[float, float, int, int]:
    """Sigmoid calibration ``P(y=1) = 1 / (1 + exp(-(a * margin + c)))``.

    Targets are smoothed as in Platt (1999): with ``n1`` positives and ``n0``
    negatives, a positive row aims at ``(n1 + 1) / (n1 + 2)`` and a negative
    one at ``1 / (n0 + 2)``.  The fit is unpenalized and the slope may be
    negative.  Returns ``(slope, offset, n_rows, n_positive)``.
    """
    rows = df.select(margin.cast("double").alias("m"), label.cast("int").alias("y"))
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("n1")).first()
    n, n1 = int(counts["n"]), int(counts["n1"] or 0)
    if n == 0:
        raise ValueError("cannot calibrate on zero rows")
    n0 = n - n1
    hi = (n1 + 1.0) / (n1 + 2.0)
    lo = 1.0 / (n0 + 2.0)
    t = F.when(F.col("y") == 1, F.lit(hi)).otherwise(F.lit(lo))
    if solver == "lbfgs":
        soft = rows.select("m", F.explode(F.array(
            F.struct(F.lit(1.0).alias("label"), t.alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.lit(1.0) - t).alias("weight")))).alias("e"))
        fit = fit_logistic(soft, [F.col("m")], ["margin"], F.col("e.label"), F.col("e.weight"),
                           C=None, solver="lbfgs")
    else:
        fit = fit_logistic(rows, [F.col("m")], ["margin"], t, None, C=None,
                           max_iter=max_iter, tol=tol)
    return fit.coefficients[0], fit.intercept, n, n1
