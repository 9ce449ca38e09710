"""Scoring expressions: logistic link, clipping, quadrant labels, value gate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..columns import LOST_CAUSE, PERSUADABLE, SLEEPING_DOG, SURE_THING


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def calibrated(margin: Column, slope: float, offset: float) -> Column:
    """Platt-scaled probability of a margin."""
    return sigmoid(F.lit(float(slope)) * margin + F.lit(float(offset)))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Bound to [lo, hi]; null stays null and NaN stays NaN (never a bound)."""
    return (F.when(c.isNull() | F.isnan(c), c)
            .otherwise(F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi)))))


def inverse_weight(treated: Column, e: Column) -> Column:
    """1/e for treated rows, 1/(1-e) for control rows."""
    return F.when(treated == 1, F.lit(1.0) / e).otherwise(F.lit(1.0) / (F.lit(1.0) - e))


def quadrant(p0: Column, cate: Column, risk_threshold: float = 0.5,
             uplift_threshold: float = 0.1) -> Column:
    """Four action quadrants by untreated churn risk and uplift.

    Equality counts as high; negative uplift is low uplift; a null score gives
    a null label.  Comparisons are in doubles.
    """
    r = F.lit(float(risk_threshold))
    u = F.lit(float(uplift_threshold))
    high_risk = p0 >= r
    high_lift = cate >= u
    return (F.when(high_risk & high_lift, F.lit(PERSUADABLE))
            .when(high_risk & ~high_lift, F.lit(LOST_CAUSE))
            .when(~high_risk & ~high_lift, F.lit(SURE_THING))
            .when(~high_risk & high_lift, F.lit(SLEEPING_DOG)))


def clears(value: Column, threshold: Column) -> Column:
    """value >= threshold; null or NaN never clears (Spark orders NaN highest)."""
    return F.coalesce(~F.isnan(value) & (value >= threshold), F.lit(False))
