"""Summaries for the dashboard and for checking the experiment.

Every report is one aggregation (or a few sharing one scan) whose result has
a fixed, small number of rows: per quadrant, per cohort and arm, per segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import FEATURES, NUMERIC_FEATURES
from ..functions.casts import is_flag
from .mart import MART_CTE, USABLE_SQL_CONDITION
from .quality import usable_row

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]
QUARTILES = [0.25, 0.5, 0.75]


def cohort_label() -> F.Column:
    return (F.when(F.col("is_pilot") == 0, F.lit("bulk"))
            .when(F.col("is_pilot") == 1, F.lit("pilot")))


def arm_label() -> F.Column:
    return (F.when(F.col("is_treated") == 0, F.lit("control"))
            .when(F.col("is_treated") == 1, F.lit("treated")))


def cohort_split(mart: DataFrame) -> DataFrame:
    """Label each mart row with its cohort and arm (null outside 0 and 1)."""
    return mart.select("account_id", cohort_label().alias("cohort"), arm_label().alias("arm"))


def mean_pilot_uplift(scored: DataFrame, cate_col: str = "cate") -> DataFrame:
    """Mean predicted uplift over pilot rows, also as text with 4 decimals."""
    rows = scored.where((F.col("is_pilot") == 1) & F.col(cate_col).isNotNull())
    agg = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(cate_col).cast("double")).alias("mean_cate"))
    return agg.select("n_rows", "mean_cate",
                      F.round(F.col("mean_cate"), 4).cast("decimal(38,4)").cast("string")
                      .alias("mean_cate_text"))


def quadrant_shares(scored: DataFrame) -> DataFrame:
    """Percent of pilot rows per quadrant, largest first.

    The share is rounded to 3 decimals, ties to even, before scaling to a
    percent, so 1/16 gives 6.2.  The total is a window over at most four rows.
    """
    counts = (scored.where((F.col("is_pilot") == 1) & F.col("quadrant").isNotNull())
              .groupBy("quadrant").agg(F.count(F.lit(1)).alias("n_rows")))
    total = F.sum("n_rows").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("percent", F.bround(F.col("n_rows") / total, 3) * F.lit(100.0))
            .orderBy(F.desc("n_rows"), F.asc("quadrant")))


def quadrant_revenue(scored: DataFrame) -> DataFrame:
    """Accounts, revenue and expected value per quadrant and plan tier."""
    arr = F.col("arr").cast("double")
    cate = F.col("cate").cast("double")
    return (scored.where(F.col("quadrant").isNotNull())
            .groupBy("quadrant", "plan_tier")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(arr).alias("arr_total"),
                 F.coalesce(F.sum(arr * cate), F.lit(0.0)).alias("value_total"),
                 F.avg(cate).alias("mean_cate")))


def _quantiles(long: DataFrame, group: list[str], qs: list[float], accuracy: int,
               with_n: bool = False) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch (no global sort)."""
    agg = (long.where(F.col("value").isNotNull()).groupBy(*group)
           .agg(F.count(F.lit(1)).alias("n"),
                F.percentile_approx("value", qs, accuracy).alias("values")))
    out = agg.select(*group, "n", F.posexplode("values").alias("i", "value"))
    out = out.withColumn("q", F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1))
    cols = [*group, "q"] + (["n"] if with_n else []) + ["value"]
    return out.select(*cols)


def cate_quantiles(scored: DataFrame, qs: list[float] = DECILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of uplift per cohort (rank error about 1/accuracy)."""
    long = scored.select(cohort_label().alias("cohort"), F.col("cate").cast("double").alias("value"))
    return _quantiles(long.where(F.col("cohort").isNotNull()), ["cohort"], qs, accuracy)


def approx_feature_quantiles(mart: DataFrame, qs: list[float] = QUARTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of each numeric feature per cohort."""
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in NUMERIC_FEATURES)
    long = (mart.select(cohort_label().alias("cohort"), *NUMERIC_FEATURES)
            .where(F.col("cohort").isNotNull())
            .selectExpr("cohort", f"stack({len(NUMERIC_FEATURES)}, {stack}) as (feature, value)"))
    return _quantiles(long, ["cohort", "feature"], qs, accuracy, with_n=True)


def cohort_summary(mart: DataFrame) -> DataFrame:
    """Rows, pilot size, treatment rate per cohort and churn rate (valid flags)."""
    rows = mart.where(is_flag("is_treated") & is_flag("is_pilot") & is_flag("is_churned"))
    t = F.col("is_treated").cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_pilot") == 1, 1)).alias("n_pilot"),
        F.avg(F.when(F.col("is_pilot") == 0, t)).alias("bulk_treated_rate"),
        F.avg(F.when(F.col("is_pilot") == 1, t)).alias("pilot_treated_rate"),
        F.avg(F.col("is_churned").cast("double")).alias("churn_rate"))


def _arm_outcomes(rows: DataFrame, group: list[str]) -> DataFrame:
    y = F.col("is_churned").cast("double")
    return rows.groupBy(*group).agg(
        F.count(F.when(F.col("is_treated") == 0, 1)).alias("n_control"),
        F.count(F.when(F.col("is_treated") == 1, 1)).alias("n_treated"),
        F.avg(F.when(F.col("is_treated") == 0, y)).alias("churn_control"),
        F.avg(F.when(F.col("is_treated") == 1, y)).alias("churn_treated"))


def effect_estimates(mart: DataFrame) -> DataFrame:
    """Naive bulk churn difference (confounded) beside the randomized pilot one."""
    rows = mart.where(usable_row()).withColumn("estimate", F.when(F.col("is_pilot") == 0, "naive_bulk")
                                               .otherwise("pilot"))
    agg = _arm_outcomes(rows, ["estimate"])
    frame = mart.sparkSession.createDataFrame([("naive_bulk", True), ("pilot", False)],
                                              "estimate string, confounded boolean")
    out = frame.join(agg, "estimate", "left")
    return out.select("estimate",
                      F.coalesce("n_control", F.lit(0)).cast("bigint").alias("n_control"),
                      F.coalesce("n_treated", F.lit(0)).cast("bigint").alias("n_treated"),
                      "churn_control", "churn_treated",
                      (F.col("churn_control") - F.col("churn_treated")).alias("effect"),
                      "confounded")


def pilot_uplift_by_segment(mart: DataFrame) -> DataFrame:
    """Randomized churn reduction within each plan tier and billing interval."""
    rows = mart.where((F.col("is_pilot") == 1) & is_flag("is_treated") & is_flag("is_churned"))
    agg = _arm_outcomes(rows, ["plan_tier", "billing_interval"])
    return agg.withColumn("uplift", F.col("churn_control") - F.col("churn_treated"))


def covariate_balance(mart: DataFrame, weight_col: str | None = None) -> DataFrame:
    """Standardized mean difference of each feature between arms, per cohort.

    With ``weight_col`` the means and (population) variances are weighted.
    Cohorts lacking an arm are left out; ``smd`` is null when the pooled
    deviation is 0.
    """
    rows = mart.where(usable_row()).withColumn("cohort", cohort_label())
    aggs = []
    if weight_col is None:
        for c in NUMERIC_FEATURES:
            x = F.col(c).cast("double")
            aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}")]
    else:
        w = F.col(weight_col).cast("double")
        aggs.append(F.sum(w).alias("sw"))
        for c in NUMERIC_FEATURES:
            x = F.col(c).cast("double")
            aggs += [F.sum(w * x).alias(f"s1_{c}"), F.sum(w * x * x).alias(f"s2_{c}")]
    g = rows.groupBy("cohort", "is_treated").agg(*aggs)
    if weight_col is not None:
        for c in NUMERIC_FEATURES:
            mean = F.col(f"s1_{c}") / F.col("sw")
            g = g.withColumn(f"m_{c}", mean).withColumn(
                f"v_{c}", F.greatest(F.col(f"s2_{c}") / F.col("sw") - mean * mean, F.lit(0.0)))
    # both arms come from one aggregation, so that the rows are read once
    values = F.struct(*[f"{p}_{c}" for c in NUMERIC_FEATURES for p in "mv"])
    both = g.groupBy("cohort").agg(*[F.max(F.when(F.col("is_treated") == arm, values)).alias(name)
                                     for arm, name in enumerate("ct")]).where("c is not null and t is not null")
    features = []
    for c in NUMERIC_FEATURES:
        mc, mt = F.col(f"c.m_{c}"), F.col(f"t.m_{c}")
        root = F.sqrt((F.col(f"t.v_{c}") + F.col(f"c.v_{c}")) / 2)
        features.append(F.struct(F.lit(c).alias("feature"), mc.alias("mean_control"), mt.alias("mean_treated"),
                                 F.when(root > 0, (mt - mc) / root).alias("smd")))
    return both.select("cohort", F.inline(F.array(*features)))


def cohort_arm_outcomes(mart: DataFrame) -> DataFrame:
    """Rows and churned rows per cohort and arm, including rows missing features."""
    rows = mart.where(is_flag("is_pilot") & is_flag("is_treated"))
    return rows.groupBy("is_pilot", "is_treated").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_churned") == 1, 1)).alias("n_churned"),
        F.count(F.when(~is_flag("is_churned"), 1)).alias("n_unknown_outcome"),
        F.sum("arr").cast("decimal(20,2)").alias("sum_arr"))


def gate_quadrant_crosstab(gated: DataFrame) -> DataFrame:
    """Quadrant against the gate decision: which do-not-touch rows still pass."""
    return gated.groupBy("quadrant", "should_intervene").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("arr").cast("double")).alias("arr_total"))


GROUPS = [("bulk", "control", 0, 0), ("bulk", "treated", 0, 1),
          ("pilot", "control", 1, 0), ("pilot", "treated", 1, 1)]


def training_data_validation(mart: DataFrame, features=FEATURES) -> DataFrame:
    """Rows and churned rows of each cohort and arm that have all ``features``, always four rows.

    ``usable`` needs rows of both outcomes in each bulk arm (an arm model is
    fitted there) and at least one row in each pilot arm (a calibrator is
    fitted there).
    """
    rows = mart.where(usable_row(features))
    aggs = []
    for cohort, arm, p, t in GROUPS:
        g = (F.col("is_pilot") == p) & (F.col("is_treated") == t)
        aggs += [F.count(F.when(g, 1)).alias(f"n_{cohort}_{arm}"),
                 F.count(F.when(g & (F.col("is_churned") == 1), 1)).alias(f"c_{cohort}_{arm}")]
    entries = ", ".join(f"'{c}', '{a}', n_{c}_{a}, c_{c}_{a}" for c, a, _, _ in GROUPS)
    out = rows.agg(*aggs).selectExpr(f"stack(4, {entries}) as (cohort, arm, n_rows, n_churned)")
    usable = F.when(F.col("cohort") == "bulk",
                    (F.col("n_rows") > 0) & (F.col("n_churned") > 0) & (F.col("n_churned") < F.col("n_rows"))
                    ).otherwise(F.col("n_rows") > 0)
    return out.select("cohort", "arm", F.col("n_rows").cast("bigint"),
                      F.col("n_churned").cast("bigint"), usable.alias("usable"))


def assert_trainable(validation: DataFrame) -> None:
    """Raise a clear error naming each group that cannot be fitted."""
    bad = [r for r in validation.collect() if not r["usable"]]
    if bad:
        names = ", ".join(f"{r['cohort']} {r['arm']} ({r['n_rows']} rows, {r['n_churned']} churned)"
                          for r in bad)
        raise ValueError(f"training data is not usable: {names}")


def ipw_effect(bulk: DataFrame) -> DataFrame:
    """Average effect of outreach on churn from inverse propensity weights.

    Needs ``is_treated``, ``is_churned`` and ``ipw`` (from clipped
    propensities).  Rows: ``naive`` (unweighted arm difference, confounded),
    ``ipw_horvitz_thompson`` (weighted sums over n) and ``ipw_hajek``
    (weights normalized per arm).  ``effect = churn_control - churn_treated``,
    positive when the touch lowers churn.
    """
    t = F.col("is_treated") == 1
    c = F.col("is_treated") == 0
    y = F.col("is_churned").cast("double")
    w = F.col("ipw")
    a = bulk.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(c, 1)).alias("n_control"), F.count(F.when(t, 1)).alias("n_treated"),
        F.avg(F.when(c, y)).alias("naive_c"), F.avg(F.when(t, y)).alias("naive_t"),
        F.sum(F.when(c, w * y)).alias("swy_c"), F.sum(F.when(t, w * y)).alias("swy_t"),
        F.sum(F.when(c, w)).alias("sw_c"), F.sum(F.when(t, w)).alias("sw_t"))
    est = a.selectExpr(
        "n", "n_control", "n_treated",
        "stack(3, 'naive', naive_c, naive_t, true, "
        "'ipw_horvitz_thompson', swy_c / n, swy_t / n, false, "
        "'ipw_hajek', swy_c / sw_c, swy_t / sw_t, false) "
        "as (estimator, churn_control, churn_treated, confounded)")
    return est.select("estimator", F.col("n").cast("bigint").alias("n_rows"),
                      F.col("n_control").cast("bigint"), F.col("n_treated").cast("bigint"),
                      "churn_control", "churn_treated",
                      (F.col("churn_control") - F.col("churn_treated")).alias("effect"), "confounded")


def propensity_overlap(bulk: DataFrame, lo: float = 0.05, hi: float = 0.95,
                       weak_share: float = 0.1) -> DataFrame:
    """Per plan tier: how many bulk propensities fall outside the clip bounds.

    ``weak_overlap`` flags tiers where at least ``weak_share`` of the rows
    hit a bound, i.e. where the weights rest on extrapolation.
    """
    e = F.col("propensity")
    g = bulk.groupBy("plan_tier").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(e < lo, 1)).alias("n_below"),
        F.count(F.when(e > hi, 1)).alias("n_above"),
        F.min(e).alias("min_propensity"), F.max(e).alias("max_propensity"),
        F.max("ipw").alias("max_ipw"))
    share = (F.col("n_below") + F.col("n_above")) / F.col("n_rows")
    return g.withColumn("clipped_share", share).withColumn("weak_overlap", share >= F.lit(weak_share))


def arm_auc(pilot_scored: DataFrame, num_bins: int = 0) -> DataFrame:
    """Area under the ROC curve of each calibrated arm model on its pilot rows.

    The control model's ``p0`` is judged on control pilot rows and the
    treated model's ``p1`` on treated pilot rows.  MLlib computes the curve
    distributedly; ``num_bins=0`` keeps every distinct score (exact).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    spark = pilot_scored.sparkSession
    rows = []
    for arm, score in [(0, "p0"), (1, "p1")]:
        part = pilot_scored.where(F.col("is_treated") == arm).select(
            F.col(score).alias("score"), F.col("is_churned").cast("double").alias("label"))
        counts = part.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("n1")).first()
        n, n1 = int(counts["n"]), int(counts["n1"] or 0)
        auc = None
        if 0 < n1 < n:
            ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                               metricName="areaUnderROC", numBins=num_bins)
            auc = float(ev.evaluate(part))
        rows.append(("control" if arm == 0 else "treated", score, n, n1, auc))
    return spark.createDataFrame(rows, "arm string, score string, n_rows bigint, n_churned bigint, "
                                       "auc double")


# Reference SQL (DuckDB dialect) for the reports with a fixed answer.
USABLE_CTE = MART_CTE + """, usable as (select * from mart where """ + USABLE_SQL_CONDITION + """)"""

COHORT_SPLIT_SQL = "with " + MART_CTE + """
select account_id,
       case when is_pilot = 0 then 'bulk' when is_pilot = 1 then 'pilot' end as cohort,
       case when is_treated = 0 then 'control' when is_treated = 1 then 'treated' end as arm
from mart
"""

COHORT_SUMMARY_SQL = "with " + MART_CTE + """
select count(*) as n_rows, count(*) filter (where is_pilot = 1) as n_pilot,
       avg(cast(is_treated as double)) filter (where is_pilot = 0) as bulk_treated_rate,
       avg(cast(is_treated as double)) filter (where is_pilot = 1) as pilot_treated_rate,
       avg(cast(is_churned as double)) as churn_rate
from mart where is_treated in (0, 1) and is_pilot in (0, 1) and is_churned in (0, 1)
"""

EFFECT_ESTIMATES_SQL = "with " + USABLE_CTE + """, g as (
    select case when is_pilot = 0 then 'naive_bulk' else 'pilot' end as estimate,
           count(*) filter (where is_treated = 0) as n_control,
           count(*) filter (where is_treated = 1) as n_treated,
           avg(cast(is_churned as double)) filter (where is_treated = 0) as churn_control,
           avg(cast(is_churned as double)) filter (where is_treated = 1) as churn_treated
    from usable group by 1
), e as (select * from (values ('naive_bulk', true), ('pilot', false)) v(estimate, confounded))
select e.estimate, coalesce(n_control, 0) as n_control, coalesce(n_treated, 0) as n_treated,
       churn_control, churn_treated, churn_control - churn_treated as effect, confounded
from e left join g using (estimate)
"""

PILOT_UPLIFT_BY_SEGMENT_SQL = "with " + MART_CTE + """
select plan_tier, billing_interval,
       count(*) filter (where is_treated = 0) as n_control,
       count(*) filter (where is_treated = 1) as n_treated,
       avg(cast(is_churned as double)) filter (where is_treated = 0) as churn_control,
       avg(cast(is_churned as double)) filter (where is_treated = 1) as churn_treated,
       avg(cast(is_churned as double)) filter (where is_treated = 0)
         - avg(cast(is_churned as double)) filter (where is_treated = 1) as uplift
from mart where is_pilot = 1 and is_treated in (0, 1) and is_churned in (0, 1)
group by plan_tier, billing_interval
"""

COVARIATE_BALANCE_SQL = "with " + USABLE_CTE + """, long as (
    select case when is_pilot = 0 then 'bulk' else 'pilot' end as cohort, is_treated, f.feature, f.value
    from usable, lateral (select unnest(['arr', 'seats', 'login_frequency', 'feature_adoption',
                                         'session_depth', 'ticket_volume', 'severe_tickets']) as feature,
                                 unnest([cast(arr as double), cast(seats as double),
                                         cast(login_frequency as double), cast(feature_adoption as double),
                                         cast(session_depth as double), cast(ticket_volume as double),
                                         cast(severe_tickets as double)]) as value) f
), m as (
    select cohort, feature,
           avg(value) filter (where is_treated = 0) as mean_control,
           avg(value) filter (where is_treated = 1) as mean_treated,
           var_pop(value) filter (where is_treated = 0) as v0,
           var_pop(value) filter (where is_treated = 1) as v1,
           count(*) filter (where is_treated = 0) as n0, count(*) filter (where is_treated = 1) as n1
    from long group by cohort, feature
)
select cohort, feature, mean_control, mean_treated,
       case when sqrt((v1 + v0) / 2) > 0 then (mean_treated - mean_control) / sqrt((v1 + v0) / 2) end as smd
from m where n0 > 0 and n1 > 0
"""

COHORT_ARM_OUTCOMES_SQL = "with " + MART_CTE + """
select is_pilot, is_treated, count(*) as n_rows, count(*) filter (where is_churned = 1) as n_churned,
       count(*) filter (where not coalesce(is_churned in (0, 1), false)) as n_unknown_outcome,
       cast(sum(arr) as decimal(20, 2)) as sum_arr
from mart where is_pilot in (0, 1) and is_treated in (0, 1) group by is_pilot, is_treated
"""

TRAINING_DATA_VALIDATION_SQL = "with " + USABLE_CTE + """, groups as (
    select * from (values ('bulk', 'control', 0, 0), ('bulk', 'treated', 0, 1),
                          ('pilot', 'control', 1, 0), ('pilot', 'treated', 1, 1)) v(cohort, arm, p, t)
), c as (
    select g.cohort, g.arm, count(u.is_pilot) as n_rows,
           count(*) filter (where u.is_churned = 1) as n_churned
    from groups g left join usable u on u.is_pilot = g.p and u.is_treated = g.t
    group by g.cohort, g.arm
)
select cohort, arm, n_rows, n_churned,
       case when cohort = 'bulk' then n_rows > 0 and n_churned > 0 and n_churned < n_rows
            else n_rows > 0 end as usable
from c
"""
