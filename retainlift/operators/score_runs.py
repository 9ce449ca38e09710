"""Reports on stored scoring runs: what changed between two, and whether scores hold up.

A run's table has one row per scored account: ``account_id``, ``is_pilot``,
``p0``, ``cate`` and ``quadrant``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..columns import KEY, PERSUADABLE
from ..session import checkpoint_root


def target_list_changes(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Accounts to add to or drop from the persuadable list of the previous run.

    An account is on a list if any of its rows is persuadable.
    ``scored_in_both`` is false for accounts that only one run knows.
    """
    def listed(run: DataFrame, name: str) -> DataFrame:
        return run.where(F.col(KEY).isNotNull()).select(
            KEY, F.lit(name).alias("run"), F.coalesce(F.col("quadrant") == PERSUADABLE, F.lit(False)).alias("on"))

    def on_list(name: str):
        return F.coalesce(F.max(F.when(F.col("run") == name, F.col("on"))), F.lit(False))

    accounts = listed(previous, "previous").unionByName(listed(latest, "latest")).groupBy(KEY).agg(
        on_list("previous").alias("before"), on_list("latest").alias("now"),
        (F.min("run") != F.max("run")).alias("scored_in_both"))
    return accounts.where("before <> now").select(
        KEY, F.when(F.col("now"), "added").otherwise("dropped").alias("change"), "scored_in_both")


def score_drift(previous: DataFrame, latest: DataFrame) -> DataFrame:
    """Change of the mean churn risk and mean uplift, per cohort and quadrant.

    Each run is grouped by its own cohorts and quadrants; rows without either
    are left out.
    """
    runs = previous.select("is_pilot", "quadrant", "p0", "cate", F.lit(False).alias("now")).unionByName(
        latest.select("is_pilot", "quadrant", "p0", "cate", F.lit(True).alias("now")))

    def change(c: str):
        return F.avg(F.when(F.col("now"), F.col(c))) - F.avg(F.when(~F.col("now"), F.col(c)))

    return (runs.where(F.col("is_pilot").isin(0, 1) & F.col("quadrant").isNotNull())
            .groupBy(F.when(F.col("is_pilot") == 1, "pilot").otherwise("bulk").alias("cohort"), "quadrant")
            .agg(F.count_if(~F.col("now")).alias("n_previous"), F.count_if("now").alias("n_latest"),
                 change("p0").alias("p0_change"), change("cate").alias("cate_change")))


def pilot_uplift_curve(subscriptions: DataFrame, touches: DataFrame, scores: DataFrame) -> DataFrame:
    """Churn reduction seen in the pilot among the accounts scored highest, at every cut-off.

    Takes staged ``subscriptions`` and ``touches``.  One row per distinct score;
    its counts cover all rows scored at or above it.  Scores are range
    partitioned, so that the running counts need no single task: each part adds
    up its own rows and starts from the totals of the parts above it.
    """
    counts = ["n_control", "n_treated", "churned_control", "churned_treated"]
    treated, churned = F.col("is_treated") == 1, F.col("is_churned") == 1
    rows = (subscriptions.where(F.col("is_churned").isin(0, 1)).select(KEY, "is_churned")
            .join(touches.where("is_pilot = 1 and is_treated in (0, 1)").select(KEY, "is_treated"), KEY)
            .join(scores.where("cate is not null and not isnan(cate)").select(KEY, "cate"), KEY))
    # adding 0.0 turns -0.0 into 0.0
    by_score = rows.groupBy((F.col("cate") + F.lit(0.0)).alias("cate")).agg(
        F.count_if(~treated).alias("n_control"), F.count_if(treated).alias("n_treated"),
        F.count_if(~treated & churned).alias("churned_control"), F.count_if(treated & churned).alias("churned_treated"))
    checkpoint_root(scores.sparkSession)
    # range bounds come from a sample: written once, so that every later read sees the same parts
    parts = by_score.repartitionByRange(F.desc("cate")).withColumn("part", F.spark_partition_id()).checkpoint()
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    starts = parts.groupBy("part").agg(*[F.sum(c).alias(c) for c in counts]).select(
        "part", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in counts])
    within = Window.partitionBy("part").orderBy(F.desc("cate")).rowsBetween(Window.unboundedPreceding, 0)
    curve = parts.select("part", "cate", *[F.sum(c).over(within).alias(c) for c in counts]).join(starts, "part").select(
        "cate", *[(F.col(c) + F.col(f"{c}_above")).alias(c) for c in counts])
    uplift = F.try_divide("churned_control", "n_control") - F.try_divide("churned_treated", "n_treated")
    return curve.withColumn("uplift", uplift).withColumn("saved", F.col("uplift") * F.col("n_treated"))


def contact_policy_value(subscriptions: DataFrame, touches: DataFrame, scores: DataFrame, cost: float = 50.0,
                         roi_multiple: float = 3.0) -> DataFrame:
    """Revenue that each way of choosing accounts for outreach would save, by the pilot's outcomes.

    Takes staged ``subscriptions`` and ``touches``.  Among the pilot rows that a
    policy chooses, ``saved`` is the mean revenue lost without outreach less
    that with it, times the rows; ``net`` takes off ``cost`` for each.  Both are
    null if a policy's rows lack either arm.  One aggregation covers all policies.
    """
    rows = (subscriptions.where("is_churned in (0, 1) and arr is not null").select(KEY, "is_churned", F.col("arr").cast("double").alias("arr"))
            .join(touches.where("is_pilot = 1 and is_treated in (0, 1)").select(KEY, "is_treated"), KEY)
            .join(scores.where("cate is not null and not isnan(cate) and quadrant is not null").select(KEY, "cate", "quadrant"), KEY))
    persuadable = F.col("quadrant") == PERSUADABLE
    worth_it = F.col("arr") * F.col("cate") >= cost * roi_multiple
    policies = {"everyone": F.lit(True), "persuadable": persuadable, "value_gate": worth_it, "both": persuadable & worth_it}
    loss = F.when(F.col("is_churned") == 1, F.col("arr")).otherwise(0.0)

    def sums(chosen):
        arms = [chosen & (F.col("is_treated") == arm) for arm in (0, 1)]
        return [f(arm) for f in (F.count_if, lambda arm: F.avg(F.when(arm, loss))) for arm in arms]

    names = ["n_control", "n_treated", "lost_control", "lost_treated"]
    totals = rows.agg(*[s.alias(f"{p}_{n}") for p, chosen in policies.items() for n, s in zip(names, sums(chosen))])
    chosen = F.col("n_control") + F.col("n_treated")
    return (totals.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("policy"), *[F.col(f"{p}_{n}").alias(n) for n in names]) for p in policies])))
        .select("policy", "n_control", "n_treated", ((F.col("lost_control") - F.col("lost_treated")) * chosen).alias("saved"),
                (cost * chosen).alias("cost"))
        .withColumn("net", F.col("saved") - F.col("cost")))


# Reference SQL (DuckDB dialect) over the raw tables and two runs' scores.
CONTACT_POLICY_VALUE_SQL = """
with kept as (
    select cast(cast(b.arr as decimal(10,2)) as double) as arr, b.churned as y, t.received_cs_touch as w, s.cate, s.quadrant
    from subscriptions b join cs_touches t using (account_id) join scores_previous s using (account_id)
    where t.is_pilot = 1 and t.received_cs_touch in (0, 1) and b.churned in (0, 1) and b.arr is not null
      and s.cate is not null and not isnan(s.cate) and s.quadrant is not null
), policies as (select unnest(['everyone', 'persuadable', 'value_gate', 'both']) as policy),
chosen as (
    select policy, w, case when y = 1 then arr else 0 end as loss from policies, kept
    where (policy not in ('persuadable', 'both') or quadrant = 'Persuadable')
      and (policy not in ('value_gate', 'both') or arr * cate >= 150.0)
), sums as (
    select policy, count(*) filter (w = 0) as n_control, count(*) filter (w = 1) as n_treated,
           (avg(loss) filter (w = 0) - avg(loss) filter (w = 1)) * count(*) as saved
    from chosen group by policy
)
select policy, coalesce(n_control, 0), coalesce(n_treated, 0), saved, 50.0 * coalesce(n_control + n_treated, 0) as cost,
       saved - 50.0 * (n_control + n_treated) as net
from policies left join sums using (policy)
"""
TARGET_LIST_CHANGES_SQL = """
with before as (select distinct account_id from scores_previous where quadrant = 'Persuadable'),
     now as (select distinct account_id from scores_latest where quadrant = 'Persuadable'),
     moved as (select account_id, 'added' as change from now where account_id not in (select account_id from before where account_id is not null)
               union all
               select account_id, 'dropped' from before where account_id not in (select account_id from now where account_id is not null))
select account_id, change,
       account_id in (select account_id from scores_previous where account_id is not null)
       and account_id in (select account_id from scores_latest where account_id is not null) as scored_in_both
from moved where account_id is not null
"""

SCORE_DRIFT_SQL = """
with p as (select is_pilot, quadrant, count(*) as n, avg(p0) as p0, avg(cate) as cate from scores_previous
           where is_pilot in (0, 1) and quadrant is not null group by all),
     l as (select is_pilot, quadrant, count(*) as n, avg(p0) as p0, avg(cate) as cate from scores_latest
           where is_pilot in (0, 1) and quadrant is not null group by all)
select case is_pilot when 1 then 'pilot' else 'bulk' end as cohort, quadrant, coalesce(p.n, 0) as n_previous,
       coalesce(l.n, 0) as n_latest, l.p0 - p.p0 as p0_change, l.cate - p.cate as cate_change
from p full join l using (is_pilot, quadrant)
"""

PILOT_UPLIFT_CURVE_SQL = """
with kept as (
    select s.cate + 0.0 as cate, t.received_cs_touch as w, b.churned as y
    from subscriptions b join cs_touches t using (account_id) join scores_previous s using (account_id)
    where t.is_pilot = 1 and t.received_cs_touch in (0, 1) and b.churned in (0, 1)
      and s.cate is not null and not isnan(s.cate)
), curve as (
    select distinct cate, count(*) filter (w = 0) over up as n_control, count(*) filter (w = 1) over up as n_treated,
           count(*) filter (w = 0 and y = 1) over up as churned_control,
           count(*) filter (w = 1 and y = 1) over up as churned_treated
    from kept window up as (order by cate desc range unbounded preceding)
)
select *, churned_control / nullif(n_control, 0) - churned_treated / nullif(n_treated, 0) as uplift,
       (churned_control / nullif(n_control, 0) - churned_treated / nullif(n_treated, 0)) * n_treated as saved
from curve
"""
