"""Feature preparation: usable rows, cohorts, scaling and one-hot encoding.

* Numeric features are standardized with the mean and the *population*
  standard deviation of the fit rows (divide by n); a constant column gets
  scale 1.  Statistics are unweighted.
* Each categorical feature gets one indicator per level seen in the fit
  rows, in code-point order, except the first (the baseline).  An unseen
  level encodes as all zeros, like the baseline.  Text is compared exactly.

Statistics are small (two numbers per feature and the level lists), are
computed by one distributed aggregation and travel to the driver; scaling and
encoding are then plain column expressions, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..columns import CATEGORICAL_FEATURES, FEATURES, KEY, NUMERIC_FEATURES
from ..session import checkpoint_root
from .joins import hot_key_counts, salted_left_join
from .mart import MART_CTE, USABLE_SQL_CONDITION
from .quality import usable_row

FIT_SETS = [("bulk", None), ("bulk_control", 0), ("bulk_treated", 1)]


def usable_rows(mart: DataFrame, features=FEATURES) -> DataFrame:
    """Rows with all ``features`` present and every flag 0 or 1."""
    return mart.where(usable_row(features))


def model_frame(mart: DataFrame, cohort: int | None = 0, numeric=NUMERIC_FEATURES,
                categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Key, numeric features as doubles, categorical text, ``y`` and ``w``.

    ``cohort=0`` gives the bulk (observational) rows, ``1`` the pilot rows and
    ``None`` both.  Rows that are not usable are left out.
    """
    rows = usable_rows(mart, [*numeric, *categorical])
    extra = []
    if cohort is not None:
        rows = rows.where(F.col("is_pilot") == cohort)
    else:
        extra = [F.col("is_pilot").cast("int").alias("_pilot")]
    return rows.select(KEY, *[F.col(c).cast("double").alias(c) for c in numeric],
                       *[F.col(c) for c in categorical],
                       F.col("is_churned").cast("int").alias("y"),
                       F.col("is_treated").cast("int").alias("w"), *extra)


def arm_level_mismatches(frame: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Levels that only one arm of a model frame has: ``feature, level, arm, n_rows``."""
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in categorical]))
    return (frame.select(levels.alias("at"), "w").groupBy("at.feature", "at.level")
            .agg(F.min("w").alias("first"), F.max("w").alias("last"), F.count("*").alias("n_rows"))
            .where("first = last")
            .select("feature", "level", F.when(F.col("first") == 1, "treated").otherwise("control").alias("arm"), "n_rows"))


@dataclass
class FeatureStats:
    """Fitted scaling and encoding for one model."""
    numeric: list[str]
    categorical: list[str]
    n: int
    means: dict[str, float]
    sds: dict[str, float]
    levels: dict[str, list[str]] = field(default_factory=dict)

    def scale(self, c: str) -> float:
        sd = self.sds[c]
        return sd if sd and sd > 0 else 1.0

    def z(self, c: str) -> Column:
        return (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scale(c))

    def numeric_columns(self) -> list[Column]:
        return [self.z(c) for c in self.numeric]

    def encoded_levels(self) -> list[tuple[str, list[str]]]:
        """Each categorical feature with its non-baseline levels."""
        return [(c, list(self.levels[c][1:])) for c in self.categorical]

    def indicator_names(self) -> list[tuple[str, str]]:
        return [(c, level) for c in self.categorical for level in self.levels[c][1:]]

    def indicator(self, c: str, level: str) -> Column:
        return F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0))

    def design_columns(self) -> list[Column]:
        """Standardized numerics, then non-baseline indicators, in order."""
        return ([self.z(c) for c in self.numeric]
                + [self.indicator(c, lv) for c, lv in self.indicator_names()])

    def design_names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c, lv in self.indicator_names()]

    def to_dict(self) -> dict:
        return {"numeric": self.numeric, "categorical": self.categorical, "n": self.n,
                "means": self.means, "sds": self.sds, "levels": self.levels}

    @classmethod
    def from_dict(cls, d: dict) -> "FeatureStats":
        return cls(d["numeric"], d["categorical"], d["n"], d["means"], d["sds"], d["levels"])


def fit_feature_stats(frame: DataFrame, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES,
                      by_arm: bool = True) -> dict[str, FeatureStats]:
    """Statistics for the fit sets ``bulk``, ``bulk_control`` and ``bulk_treated``.

    One aggregation over grouping sets reads the rows once and yields both
    the moments of each arm and of all rows (Spark's stable streaming
    moments) and the levels of each categorical feature per arm and overall,
    with partial aggregation before the shuffle.  Categorical values are
    stacked to ``(feature, level)`` rows; moments are taken on the first
    stacked copy of a row only, so each row counts once.  Levels are read for
    ``categorical`` only, since each one is a model column: scaling alone needs
    none.  Without any row, ``bulk`` has no levels and ``n`` 0.
    """
    numeric, categorical = list(numeric), list(categorical)
    w = F.col("w") if by_arm else F.lit(None).cast("int")
    if categorical:
        stack = ", ".join(f"'{c}', `{c}`" for c in categorical)
        rows = frame.select(w.alias("w"), *numeric, *categorical).selectExpr(
            "w", *[f"`{c}`" for c in numeric], f"stack({len(categorical)}, {stack}) as (feature, level)")
        once = F.col("feature") == F.lit(categorical[0])
    else:
        rows = frame.select(w.alias("w"), *numeric, F.lit(None).cast("string").alias("feature"),
                            F.lit(None).cast("string").alias("level"))
        once = F.lit(True)
    aggs = [F.count(F.when(once, F.lit(1))).alias("n")]
    for c in numeric:
        v = F.when(once, F.col(c))
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_pop(v).alias(f"s_{c}")]
    # grouping_id over (w, feature, level): 3 = moments per arm, 7 = moments
    # of all rows, 0 = levels per arm, 4 = levels of all rows.
    sets = [["w"], ["w", "feature", "level"]] + ([[], ["feature", "level"]] if by_arm else [])
    grouped = (rows.groupingSets(sets, "w", "feature", "level").agg(F.grouping_id().alias("_g"), *aggs)
               .where(F.col("_g").isin(3, 7) | (F.col("feature").isNotNull() & F.col("level").isNotNull())))
    collected = grouped.select("_g", "w", "feature", "level", "n",
                               *[f"{p}_{c}" for c in numeric for p in ("m", "s")]).toLocalIterator()
    moments: dict = {}
    levels: dict = {}
    for r in collected:
        arm = r["w"] if r["_g"] in (0, 3) else None
        if r["_g"] in (3, 7):
            if r["_g"] == 3 and by_arm and arm is None:
                continue
            moments[arm] = r
        else:
            levels.setdefault(arm, {}).setdefault(r["feature"], []).append(r["level"])
    out = {}
    for name, arm in FIT_SETS if by_arm else [("bulk", None)]:
        m = moments.get(arm)
        if m is None or m["n"] == 0:
            if name == "bulk":
                out[name] = FeatureStats(numeric, categorical, 0, dict.fromkeys(numeric, 0.0),
                                         dict.fromkeys(numeric, 0.0), {c: [] for c in categorical})
            continue
        lv = {c: sorted(set(levels.get(arm, {}).get(c, []))) for c in categorical}
        out[name] = FeatureStats(numeric, categorical, int(m["n"]),
                                 {c: float(m[f"m_{c}"]) for c in numeric},
                                 {c: float(m[f"s_{c}"]) for c in numeric}, lv)
    return out


def feature_statistics(stats: dict[str, FeatureStats], spark) -> DataFrame:
    """Table of ``(fit_set, feature, n, mean, sd, scale)``."""
    rows = [(name, c, s.n, s.means[c], s.sds[c], s.scale(c))
            for name, s in stats.items() if s.n for c in s.numeric]
    return spark.createDataFrame(rows, "fit_set string, feature string, n bigint, mean double, "
                                       "sd double, scale double")


def standardize(frame: DataFrame, stats: FeatureStats) -> DataFrame:
    """``account_id`` and ``z_<feature>`` for each numeric feature."""
    return frame.select(KEY, *[stats.z(c).alias(f"z_{c}") for c in stats.numeric])


def feature_levels(frame: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """Levels per categorical feature with position and baseline flag, in code-point order.

    Levels are range partitioned, so that a feature with many needs no single
    task: each part numbers its own and starts from the counts of earlier parts.
    """
    seen = frame.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in categorical])).alias("s")) \
        .select("s.*").where("level is not null").distinct()
    checkpoint_root(frame.sparkSession)
    # range bounds come from a sample: written once, so that every later read sees the same parts
    parts = seen.repartitionByRange("feature", "level").withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part
    starts = parts.groupBy("feature", "part").agg(F.count("*").alias("n")).select(
        "feature", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("feature", "part").orderBy("level")) - 1
    return (parts.withColumn("within", within).join(starts, ["feature", "part"])
            .select("feature", "level", (F.col("start") + F.col("within")).cast("int").alias("position"))
            .withColumn("is_baseline", F.col("position") == 0))


def one_hot(frame: DataFrame, stats: FeatureStats) -> DataFrame:
    """Long form: one row per input row and non-baseline level.

    The levels are joined as a table, so the plan doesn't grow with them.
    """
    spark = frame.sparkSession
    levels = spark.createDataFrame(stats.indicator_names(), "feature string, level string")
    own = F.lit(None).cast("string")
    for c in stats.categorical:
        own = F.when(F.col("feature") == c, F.col(f"_own_{c}")).otherwise(own)
    # few rows become many: Spark would join small partitions before it sees how much comes out
    rows = frame.select(KEY, *[F.col(c).alias(f"_own_{c}") for c in stats.categorical]).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.crossJoin(F.broadcast(levels)).select(
        KEY, "feature", "level", F.coalesce((own == F.col("level")).cast("double"), F.lit(0.0)).alias("indicator"))


def sparse_one_hot(frame: DataFrame, levels: DataFrame, categorical=CATEGORICAL_FEATURES) -> DataFrame:
    """``account_id``, ``size`` and ``positions``: the indicators of each row that are 1, by number.

    ``levels`` comes from ``feature_levels``.  Its levels but the baselines are
    numbered from 0, feature by feature, and joined to the rows: neither the
    plan nor the output grows with the levels.  Baselines and unknown levels add no number.
    """
    counts = {r["feature"]: r["n"] for r in levels.where("not is_baseline").groupBy("feature").agg(F.count("*").alias("n")).collect()}
    start, numbers = 0, []
    for c in categorical:
        number = f"_number_{c}"
        own = levels.where((F.col("feature") == c) & ~F.col("is_baseline")).select(
            F.col("level").alias(c), (F.col("position") - 1 + start).cast("int").alias(number))
        # a usual level holds a large share of the rows
        common = hot_key_counts({c: frame}, c)[c]
        frame = salted_left_join(frame, own, c, split_left=common)
        start += counts.get(c, 0)
        numbers.append(number)
    return frame.select(KEY, F.lit(start).cast("int").alias("size"), F.array_sort(F.array_compact(F.array(*numbers))).alias("positions"))


def design_matrix(frame: DataFrame, stats: FeatureStats, as_vector: bool = False) -> DataFrame:
    """``account_id`` and ``features``: the model input for each row.

    Each level's place is joined to the rows, so the plan doesn't grow with the levels.
    """
    parts = [F.array(*stats.numeric_columns()).cast("array<double>")]
    for c in stats.categorical:
        others, at = stats.levels[c][1:], f"_at_{c}"
        places = frame.sparkSession.createDataFrame(list(zip(others, range(len(others)))), f"`{c}` string, {at} int")
        frame = frame.join(F.broadcast(places), c, "left")
        none = F.array_repeat(F.lit(0.0), len(others))
        parts.append(F.when(F.col(at).isNull(), none).otherwise(F.concat(
            F.array_repeat(F.lit(0.0), F.col(at)), F.array(F.lit(1.0)),
            F.array_repeat(F.lit(0.0), F.lit(len(others) - 1) - F.col(at)))))
    arr = F.concat(*parts)
    if as_vector:
        from pyspark.ml.functions import array_to_vector
        arr = array_to_vector(arr)
    return frame.select(KEY, arr.alias("features"))


def class_weights(frame: DataFrame, label: str = "w") -> DataFrame:
    """Balanced weight ``n / (2 * n_arm)`` per arm of ``label``."""
    counts = frame.groupBy(label).agg(F.count(F.lit(1)).alias("n_arm"))
    total = frame.agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(label).cast("int").alias("is_treated"), "n_arm",
                         (total.scalar() / (F.lit(2.0) * F.col("n_arm"))).alias("weight"))


# Reference SQL (DuckDB dialect).  BULK_CTE holds the usable bulk rows with
# numeric features as doubles; BULK_STATS_CTE their mean and population sd.
BULK_CTE = MART_CTE + """, usable as (
    select * from mart where """ + USABLE_SQL_CONDITION + """
), bulk as (
    select account_id, cast(arr as double) as arr, cast(seats as double) as seats,
           cast(login_frequency as double) as login_frequency,
           cast(feature_adoption as double) as feature_adoption,
           cast(session_depth as double) as session_depth,
           cast(ticket_volume as double) as ticket_volume,
           cast(severe_tickets as double) as severe_tickets,
           plan_tier, billing_interval, is_churned as y, is_treated as w
    from usable where is_pilot = 0
)"""

MODEL_FRAME_SQL = "with " + BULK_CTE + " select * from bulk"

_FEATURE_LONG = """
    select fit_set, f.feature, f.value from (
        select 'bulk' as fit_set, * from bulk
        union all select 'bulk_control', * from bulk where w = 0
        union all select 'bulk_treated', * from bulk where w = 1
    ) b, lateral (select unnest(['arr', 'seats', 'login_frequency', 'feature_adoption',
                                 'session_depth', 'ticket_volume', 'severe_tickets']) as feature,
                         unnest([arr, seats, login_frequency, feature_adoption, session_depth,
                                 ticket_volume, severe_tickets]) as value) f
"""

FEATURE_STATISTICS_SQL = "with " + BULK_CTE + ", long as (" + _FEATURE_LONG + """)
select fit_set, feature, count(*) as n, avg(value) as mean, stddev_pop(value) as sd,
       case when stddev_pop(value) = 0 then 1.0e0 else stddev_pop(value) end as scale
from long group by fit_set, feature
"""

BULK_STATS_CTE = BULK_CTE + """, stats as (
    select avg(arr) m_arr, stddev_pop(arr) s_arr, avg(seats) m_seats, stddev_pop(seats) s_seats,
           avg(login_frequency) m_lf, stddev_pop(login_frequency) s_lf,
           avg(feature_adoption) m_fa, stddev_pop(feature_adoption) s_fa,
           avg(session_depth) m_sd, stddev_pop(session_depth) s_sd,
           avg(ticket_volume) m_tv, stddev_pop(ticket_volume) s_tv,
           avg(severe_tickets) m_st, stddev_pop(severe_tickets) s_st
    from bulk
), z as (
    select account_id, plan_tier, billing_interval,
           (arr - m_arr) / (case when s_arr > 0 then s_arr else 1 end) as z_arr,
           (seats - m_seats) / (case when s_seats > 0 then s_seats else 1 end) as z_seats,
           (login_frequency - m_lf) / (case when s_lf > 0 then s_lf else 1 end) as z_login_frequency,
           (feature_adoption - m_fa) / (case when s_fa > 0 then s_fa else 1 end) as z_feature_adoption,
           (session_depth - m_sd) / (case when s_sd > 0 then s_sd else 1 end) as z_session_depth,
           (ticket_volume - m_tv) / (case when s_tv > 0 then s_tv else 1 end) as z_ticket_volume,
           (severe_tickets - m_st) / (case when s_st > 0 then s_st else 1 end) as z_severe_tickets
    from bulk, stats
), levels as (
    select feature, level, cast(row_number() over (partition by feature order by level) - 1 as integer) as position
    from (select distinct 'plan_tier' as feature, plan_tier as level from bulk
          union select distinct 'billing_interval', billing_interval from bulk)
)"""

STANDARDIZE_FEATURES_SQL = "with " + BULK_STATS_CTE + """
select account_id, z_arr, z_seats, z_login_frequency, z_feature_adoption, z_session_depth,
       z_ticket_volume, z_severe_tickets from z
"""

FEATURE_LEVELS_SQL = "with " + BULK_STATS_CTE + """
select feature, level, position, position = 0 as is_baseline from levels
"""

ONE_HOT_FEATURES_SQL = "with " + BULK_STATS_CTE + """
select u.account_id, l.feature, l.level,
       case when (l.feature = 'plan_tier' and u.plan_tier = l.level)
              or (l.feature = 'billing_interval' and u.billing_interval = l.level) then 1.0e0 else 0.0e0 end as indicator
from usable u join levels l on l.position > 0
"""

SPARSE_ONE_HOT_SQL = "with " + BULK_STATS_CTE + """, numbered as (
    select feature, level, cast(row_number() over (order by feature desc, level) - 1 as integer) as number
    from levels where position > 0
)
select u.account_id, cast((select count(*) from numbered) as integer) as size,
       list_sort(list_filter([p.number, b.number], lambda x: x is not null)) as positions
from usable u left join numbered p on p.feature = 'plan_tier' and p.level = u.plan_tier
left join numbered b on b.feature = 'billing_interval' and b.level = u.billing_interval
"""

DESIGN_MATRIX_SQL = "with " + BULK_STATS_CTE + """
select z.account_id,
       [z_arr, z_seats, z_login_frequency, z_feature_adoption, z_session_depth, z_ticket_volume, z_severe_tickets]
       || coalesce((select list(case when z.plan_tier = l.level then 1.0e0 else 0.0e0 end order by l.level)
                    from levels l where l.feature = 'plan_tier' and l.position > 0), [])
       || coalesce((select list(case when z.billing_interval = l.level then 1.0e0 else 0.0e0 end order by l.level)
                    from levels l where l.feature = 'billing_interval' and l.position > 0), []) as features
from z
"""

CLASS_WEIGHTS_SQL = "with " + BULK_CTE + """
select w as is_treated, count(*) as n_arm, (select count(*) from bulk) / (2.0e0 * count(*)) as weight
from bulk group by w
"""
