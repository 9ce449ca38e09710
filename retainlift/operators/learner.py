"""The propensity-weighted two-model (T-) learner, calibrated on a pilot.

Fitting, on the *bulk* rows where outreach was chosen by managers:

1. a class-balanced, L2-penalized treatment model gives propensities ``e``;
2. ``e`` is clipped to ``[0.05, 0.95]`` and turned into inverse weights
   (``1/e`` treated, ``1/(1-e)`` control);
3. one weighted, L2-penalized churn model per arm.

Then, on the randomized *pilot* rows, each arm model gets a sigmoid (Platt)
calibrator fitted on that arm's pilot rows.  Without pilot rows the arm
models are used as they are.  Scoring any row gives ``p0`` (churn risk
without a touch), ``p1`` (with one) and ``cate = p0 - p1``: positive means the
touch lowers churn.

By default each model keeps the scaling and encoding fitted on its own
training rows.  ``shared_preprocessor=True`` instead scores and calibrates
every model with the numeric statistics fitted last (the treated arm's), the
behaviour of a single preprocessor object refitted in place; it refuses arms
that saw different levels unless ``allow_level_mismatches`` is set.  Indicator
coefficients always follow their level by name, so a level one arm never saw
simply contributes nothing to that arm's model.

A text feature whose levels may grow with the data, such as one that holds free
text, can be named as ``tabled``.  Beyond ``most_listed`` levels its coefficients are
fitted, kept and joined as a table; fewer are quicker to fit as a list.

The training frame is persisted while fitting and released afterwards.  All
fits are distributed; the driver only holds statistics and coefficients.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from ..functions.scoring import calibrated, clip, inverse_weight, quadrant, sigmoid
from ..sources.tables import read_table, write_table
from .features import FeatureStats, arm_level_mismatches, fit_feature_stats, model_frame
from .level_effects import fit_with_levels
from .logistic import LogisticFit, fit_logistic, platt_calibrate
from .quality import usable_row
from .reports import assert_trainable, training_data_validation


@dataclass
class Calibrator:
    slope: float = 1.0
    offset: float = 0.0
    n_rows: int = 0
    n_churned: int = 0
    fitted: bool = False


MODELS = ["propensity", "control", "treated"]
EFFECTS = "_effects"


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text).cast("binary"), 256))


@dataclass
class UpliftModel:
    """A fitted learner: statistics, three regressions and two calibrators."""
    stats: dict[str, FeatureStats]
    propensity: LogisticFit
    control: LogisticFit
    treated: LogisticFit
    calibrators: dict[int, Calibrator]
    clip_bounds: tuple[float, float] = (0.05, 0.95)
    shared_preprocessor: bool = False
    risk_threshold: float = 0.5
    uplift_threshold: float = 0.1
    info: dict = field(default_factory=dict)
    features: list[str] = field(default_factory=lambda: list(FEATURES))
    # the tabled feature, and its levels' coefficients in each of MODELS (null where a model has none)
    tabled: str | None = None
    effects: DataFrame | None = None

    def with_effects(self, df: DataFrame) -> DataFrame:
        """``df`` with what the tabled feature adds to each margin, which the columns below need."""
        if self.effects is None:
            return df
        # levels may be long texts, so their digests are joined
        effects = self.effects.select(_digest("level").alias("_level"), F.struct(*MODELS).alias(EFFECTS))
        return df.join(effects, _digest(self.tabled) == F.col("_level"), "left").select(*df.columns, EFFECTS)

    def _effect(self, name: str) -> Column:
        return F.lit(0.0) if self.effects is None else F.coalesce(F.col(EFFECTS)[name], F.lit(0.0))

    # -- which statistics each model scores with --------------------------------
    def scoring_stats(self, arm: int) -> FeatureStats:
        if self.shared_preprocessor:
            return self.stats["bulk_treated"]
        return self.stats["bulk_control" if arm == 0 else "bulk_treated"]

    def margin(self, arm: int) -> Column:
        fit = self.control if arm == 0 else self.treated
        return fit.margin(self.scoring_stats(arm).numeric_columns()) + self._effect(MODELS[1 + arm])

    def propensity_margin(self) -> Column:
        return self.propensity.margin(self.stats["bulk"].numeric_columns()) + self._effect("propensity")

    def risk(self, arm: int, calibrate: bool = True) -> Column:
        cal = self.calibrators.get(arm)
        m = self.margin(arm)
        if calibrate and cal is not None and cal.fitted:
            return calibrated(m, cal.slope, cal.offset)
        return sigmoid(m)

    # -- scoring ------------------------------------------------------------------
    def transform(self, df: DataFrame, calibrate: bool = True, with_quadrant: bool = True,
                  with_margins: bool = False) -> DataFrame:
        """Append ``p0``, ``p1``, ``cate`` (and ``quadrant``) to every row.

        Rows that cannot be scored (a missing feature or an invalid flag) get
        nulls.  This is a projection: no shuffle and no Python on the rows.  Only a
        tabled feature takes a join with its coefficients.
        """
        ok = usable_row(self.features)
        m0, m1 = self.margin(0), self.margin(1)
        out = self.with_effects(df)
        if with_margins:
            out = out.withColumn("m0", F.when(ok, m0)).withColumn("m1", F.when(ok, m1))
        out = (out.withColumn("p0", F.when(ok, self.risk(0, calibrate)))
               .withColumn("p1", F.when(ok, self.risk(1, calibrate)))
               .withColumn("cate", F.col("p0") - F.col("p1")))
        if with_quadrant:
            out = out.withColumn("quadrant", quadrant(F.col("p0"), F.col("cate"),
                                                      self.risk_threshold, self.uplift_threshold))
        return out.drop(EFFECTS)

    def propensity_scores(self, df: DataFrame) -> DataFrame:
        """Append ``propensity``, ``clipped`` and ``ipw`` (needs ``is_treated``)."""
        lo, hi = self.clip_bounds
        ok = usable_row(self.features)
        return (self.with_effects(df).withColumn("propensity", F.when(ok, sigmoid(self.propensity_margin())))
                .withColumn("clipped", clip(F.col("propensity"), lo, hi))
                .withColumn("ipw", inverse_weight(F.col("is_treated"), F.col("clipped"))).drop(EFFECTS))

    # -- persistence ----------------------------------------------------------------
    def to_dict(self) -> dict:
        return {
            "stats": {k: v.to_dict() for k, v in self.stats.items()},
            "propensity": self.propensity.to_dict(), "control": self.control.to_dict(),
            "treated": self.treated.to_dict(),
            "calibrators": {str(k): vars(v) for k, v in self.calibrators.items()},
            "clip_bounds": list(self.clip_bounds), "shared_preprocessor": self.shared_preprocessor,
            "risk_threshold": self.risk_threshold, "uplift_threshold": self.uplift_threshold,
            "info": self.info, "features": self.features, "tabled": self.tabled,
        }

    @classmethod
    def from_dict(cls, d: dict, effects: DataFrame | None = None) -> "UpliftModel":
        """A model from ``to_dict`` and, if it has a tabled feature, that one's ``effects``."""
        return cls({k: FeatureStats.from_dict(v) for k, v in d["stats"].items()},
                   LogisticFit.from_dict(d["propensity"]), LogisticFit.from_dict(d["control"]),
                   LogisticFit.from_dict(d["treated"]),
                   {int(k): Calibrator(**v) for k, v in d["calibrators"].items()},
                   tuple(d["clip_bounds"]), d["shared_preprocessor"], d["risk_threshold"],
                   d["uplift_threshold"], d.get("info", {}), d.get("features", list(FEATURES)),
                   d.get("tabled"), effects)

    def save(self, spark: SparkSession, path: str) -> None:
        """Store below ``path``, replacing any earlier model there.

        The numbers go last, so that a model is only found once it is whole.
        """
        if self.effects is not None:
            write_table(self.effects, f"{path}/effects")
        spark.createDataFrame([(json.dumps(self.to_dict()),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/numbers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UpliftModel":
        numbers = json.loads(spark.read.text(f"{path}/numbers").first()[0])
        return cls.from_dict(numbers, read_table(spark, f"{path}/effects") if numbers.get("tabled") else None)

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Long table of every model's coefficients and the calibrators."""
        rows = []
        for name in MODELS:
            fit = getattr(self, name)
            rows.append((name, "(intercept)", fit.intercept))
            rows += [(name, n, b) for n, b in zip(fit.names, fit.coefficients)]
        for arm, cal in self.calibrators.items():
            label = "control_calibrator" if arm == 0 else "treated_calibrator"
            rows += [(label, "slope", cal.slope), (label, "offset", cal.offset)]
        table = spark.createDataFrame(rows, "model string, term string, value double")
        if self.effects is None:
            return table
        each = ", ".join(f"'{name}', {name}" for name in MODELS)
        return table.union(self.effects.selectExpr("level", f"stack({len(MODELS)}, {each}) AS (model, value)")
                           .where("value is not null")
                           .select("model", F.concat(F.lit(f"{self.tabled}="), "level"), "value"))


class UpliftLearner:
    """Fits an :class:`UpliftModel` from an account mart."""

    def __init__(self, numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES, C: float = 1.0,
                 clip_bounds=(0.05, 0.95), class_balanced: bool = True,
                 shared_preprocessor: bool = False, calibrate: bool = True,
                 handle_invalid: str = "skip", max_iter: int = 100, tol: float = 1e-10,
                 risk_threshold: float = 0.5, uplift_threshold: float = 0.1,
                 solver: str = "newton", allow_level_mismatches: bool = False, tabled: str | None = None,
                 most_listed: int = 500):
        if handle_invalid not in ("skip", "error"):
            raise ValueError("handle_invalid must be 'skip' or 'error'")
        if tabled and (tabled not in categorical or solver != "newton"):
            raise ValueError("a tabled feature must be one of the text features, fitted by Newton's method")
        self.numeric, self.categorical = list(numeric), list(categorical)
        self.free_text, self.most_listed, self.tabled = tabled, most_listed, None
        self.C, self.clip_bounds = C, tuple(clip_bounds)
        self.class_balanced, self.shared_preprocessor = class_balanced, shared_preprocessor
        self.calibrate, self.handle_invalid = calibrate, handle_invalid
        self.max_iter, self.tol, self.solver = max_iter, tol, solver
        self.risk_threshold, self.uplift_threshold = risk_threshold, uplift_threshold
        self.allow_level_mismatches = allow_level_mismatches

    def _validate(self, mart: DataFrame, frame: DataFrame) -> None:
        if self.handle_invalid == "error":
            bad = mart.where(~usable_row([*self.numeric, *self.categorical])).limit(1).collect()
            if bad:
                raise ValueError(f"a row cannot enter fitting (missing feature or invalid flag): "
                                 f"account {bad[0]['account_id']}")
        validation = training_data_validation(frame, [*self.numeric, *self.categorical])
        if self.calibrate:
            assert_trainable(validation)
        else:
            assert_trainable(validation.where(F.col("cohort") == "bulk"))
        if self.shared_preprocessor and not self.allow_level_mismatches and self.categorical:
            odd = arm_level_mismatches(frame.where("is_pilot = 0"), self.categorical).first()
            if odd:
                raise ValueError(f"models can't share statistics: only the {odd.arm} arm has {odd.feature} = {odd.level!r}")

    def fit(self, mart: DataFrame) -> UpliftModel:
        """Fit on the usable rows of ``mart`` (bulk to train, pilot to calibrate).

        The usable rows are projected to the model columns and persisted once;
        validation, the three fits and calibration all read that copy.
        """
        return self._fit(mart)

    def recalibrate(self, mart: DataFrame, model: UpliftModel) -> UpliftModel:
        """As ``fit``, with the regressions of ``model``, whose learner differs in ``shared_preprocessor`` or thresholds only.

        These matter after the three fits on the same ``mart``, so only the calibration is done anew.
        """
        return self._fit(mart, model)

    def _fit(self, mart: DataFrame, regressions: UpliftModel | None = None) -> UpliftModel:
        missing = [c for c in [*self.numeric, *self.categorical] if c not in mart.columns]
        if missing:
            raise ValueError(f"the table lacks these features: {', '.join(missing)}")
        frame = (model_frame(mart, None, self.numeric, self.categorical)
                 .withColumn("is_pilot", F.col("_pilot")).drop("_pilot")
                 .withColumn("is_treated", F.col("w")).withColumn("is_churned", F.col("y"))
                 .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            self._validate(mart, frame)
            self._pilot = frame.where(F.col("is_pilot") == 1)
            if regressions is not None:
                return self._calibrated(replace(regressions, calibrators={}, shared_preprocessor=self.shared_preprocessor,
                                                risk_threshold=self.risk_threshold, uplift_threshold=self.uplift_threshold))
            many = self.free_text and frame.select(self.free_text).distinct().count() > self.most_listed
            self.tabled = self.free_text if many else None
            return self._calibrated(self._regressions(frame.where(F.col("is_pilot") == 0)))
        finally:
            frame.unpersist()

    def _regressions(self, bulk: DataFrame) -> UpliftModel:
        stats = fit_feature_stats(bulk, self.numeric, [c for c in self.categorical if c != self.tabled])
        for arm in ("bulk_control", "bulk_treated"):
            if arm not in stats:
                raise ValueError(f"training data is not usable: {arm} has no rows")
        n = stats["bulk"].n
        n_arm = {0: stats["bulk_control"].n, 1: stats["bulk_treated"].n}

        # 1. propensity, class-balanced: weights n / (2 n_arm) sum to n.
        sb = stats["bulk"]
        if self.class_balanced:
            cw = F.when(F.col("w") == 1, F.lit(n / (2.0 * n_arm[1]))).otherwise(F.lit(n / (2.0 * n_arm[0])))
            cw_sum = float(n)
        else:
            cw, cw_sum = F.lit(1.0), float(n)
        model = UpliftModel(stats, None, None, None, {}, self.clip_bounds, self.shared_preprocessor,
                            self.risk_threshold, self.uplift_threshold,
                            info={"n_bulk": n, "n_control": n_arm[0], "n_treated": n_arm[1]},
                            features=[*self.numeric, *self.categorical], tabled=self.tabled)
        self._fit_one(model, "propensity", bulk, sb, F.col("w"), cw, cw_sum)

        # 2. clipped inverse weights on the same rows (no cross-fitting).
        e = clip(sigmoid(model.propensity_margin()), *self.clip_bounds)
        weighted = model.with_effects(bulk).withColumn("ipw", inverse_weight(F.col("w"), e)).drop(EFFECTS)
        if self.tabled:
            weighted = weighted.persist(StorageLevel.MEMORY_AND_DISK)  # joined once, not on every pass
        try:
            sums = {r["w"]: float(r["s"]) for r in weighted.groupBy("w").agg(F.sum("ipw").alias("s")).collect()}

            # 3. one churn model per arm, each on its own statistics.
            for arm, name in enumerate(MODELS[1:]):
                self._fit_one(model, name, weighted.where(F.col("w") == arm), stats[f"bulk_{name}"], F.col("y"),
                              F.col("ipw"), sums.get(arm))
        finally:
            weighted.unpersist()
        return model

    def _calibrated(self, model: UpliftModel) -> UpliftModel:
        # 4. Platt calibration of each arm model on that arm's pilot rows.
        if self.calibrate:
            own = F.when(F.col("w") == 0, model.margin(0)).otherwise(model.margin(1))
            pilot = model.with_effects(self._pilot).select("w", "y", own.alias("m")).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for arm in (0, 1):
                    a, c, nr, n1 = platt_calibrate(pilot.where(F.col("w") == arm), F.col("m"), F.col("y"),
                                                   self.max_iter, self.tol, self.solver)
                    model.calibrators[arm] = Calibrator(a, c, nr, n1, True)
            finally:
                pilot.unpersist()
        return model

    def _fit_one(self, model: UpliftModel, name: str, rows: DataFrame, stats: FeatureStats, label: Column,
                 weight: Column, weight_sum: float | None) -> None:
        if not self.tabled:
            setattr(model, name, fit_logistic(
                rows, stats.numeric_columns(), stats.numeric, label, weight, C=self.C,
                categorical=stats.encoded_levels(), max_iter=self.max_iter, tol=self.tol, solver=self.solver,
                weight_sum=weight_sum))
            return
        fit, effects = fit_with_levels(rows, stats.design_columns(), stats.design_names(), label, weight, self.tabled,
                                       self.C, self.max_iter, self.tol)
        setattr(model, name, fit)
        effects = effects.withColumnRenamed("coefficient", name)
        if model.effects is None:
            model.effects = effects.withColumns({m: F.lit(None).cast("double") for m in MODELS if m != name})
        else:
            model.effects = model.effects.drop(name).join(effects, "level", "full").select("level", *MODELS)


def fit_uplift_model(mart: DataFrame, **kwargs) -> UpliftModel:
    return UpliftLearner(**kwargs).fit(mart)


# --- building blocks usable with propensities, margins or coefficients from elsewhere ---

def clipped_weights(df: DataFrame, e_col: str = "e", treat_col: str = "is_treated",
                    clip_bounds=(0.05, 0.95)) -> DataFrame:
    """Clip propensities to the overlap bounds and add inverse weights.

    Rows whose treatment flag is not 0 or 1 are left out; a null propensity
    gives null ``clipped`` and ``ipw`` (never a bound).  ``ipw`` lies in
    ``[1/hi, 1/lo]``.
    """
    lo, hi = clip_bounds
    rows = df.where(F.col(treat_col).isin(0, 1))
    return (rows.withColumn("clipped", clip(F.col(e_col).cast("double"), lo, hi))
            .withColumn("ipw", inverse_weight(F.col(treat_col), F.col("clipped"))))


def calibrate_arms(pilot: DataFrame, margin_col: str, treat_col: str = "is_treated",
                   outcome_col: str = "is_churned") -> DataFrame:
    """One Platt calibrator per arm on pilot rows: ``(is_treated, n_rows, n_churned, slope, offset)``."""
    spark = pilot.sparkSession
    rows = []
    # every pass of the fits reads these
    kept = pilot.select(F.col(treat_col).alias("w"), F.col(margin_col).alias("m"), F.col(outcome_col).alias("y")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for arm in (0, 1):
            part = kept.where(F.col("w") == arm)
            if part.limit(1).count() == 0:
                continue
            a, c, n, n1 = platt_calibrate(part, F.col("m"), F.col("y"))
            rows.append((arm, n, n1, a, c))
    finally:
        kept.unpersist()
    return spark.createDataFrame(rows, "is_treated int, n_rows bigint, n_churned bigint, "
                                       "slope double, offset double")


def calibrated_scores(df: DataFrame, m0_col: str, m1_col: str, control: Calibrator,
                      treated: Calibrator) -> DataFrame:
    """``p0``, ``p1`` and ``cate = p0 - p1`` from margins and fitted calibrators."""
    return (df.withColumn("p0", calibrated(F.col(m0_col).cast("double"), control.slope, control.offset))
            .withColumn("p1", calibrated(F.col(m1_col).cast("double"), treated.slope, treated.offset))
            .withColumn("cate", F.col("p0") - F.col("p1")))


def model_from_coefficients(stats: FeatureStats, control: dict[str, float], treated: dict[str, float],
                            calibrators: dict[int, Calibrator], propensity: dict[str, float] | None = None,
                            **kwargs) -> UpliftModel:
    """An :class:`UpliftModel` from given coefficients.

    Each dict maps ``"(intercept)"``, numeric feature names and
    ``"feature=level"`` indicator names to coefficients; both arm models score
    with ``stats``.  Used to score with a learner fitted elsewhere.
    """
    def fit(d):
        names = [n for n in d if n != "(intercept)"]
        numeric = [n for n in stats.numeric]
        ordered = numeric + [n for n in names if n not in numeric]
        return LogisticFit(ordered, [float(d.get(n, 0.0)) for n in ordered], float(d.get("(intercept)", 0.0)))
    all_stats = {"bulk": stats, "bulk_control": stats, "bulk_treated": stats}
    prop = fit(propensity or {"(intercept)": 0.0})
    return UpliftModel(all_stats, prop, fit(control), fit(treated), calibrators, **kwargs)


# A published treatment model whose coefficients stay fixed, to compare fits with.
REFERENCE_PROPENSITY = {
    "(intercept)": -0.10, "arr": 0.02, "seats": 0.01, "login_frequency": 0.25, "feature_adoption": 0.20,
    "session_depth": 0.15, "ticket_volume": -0.12, "severe_tickets": -0.08,
    "plan_tier=Professional": 0.05, "plan_tier=Starter": 0.03, "billing_interval=monthly": -0.04,
}


def propensity_against_reference(bulk: DataFrame, model: UpliftModel) -> DataFrame:
    """Each bulk row's propensity under the published model and under ``model``."""
    published = model_from_coefficients(model.stats["bulk"], {}, {}, {}, REFERENCE_PROPENSITY)
    return model.with_effects(bulk).select("account_id", "is_treated", sigmoid(published.propensity_margin()).alias("reference"),
                       sigmoid(model.propensity_margin()).alias("fitted")).withColumn(
        "difference", F.col("fitted") - F.col("reference"))


def holdout_validation(mart: DataFrame, **params) -> DataFrame:
    """Errors of the calibrated churn models on pilot rows that calibrated nothing.

    Accounts whose id ends in an even digit calibrate; all other pilot rows are
    predicted by their own arm's model.  ``base_brier`` is the error of
    predicting the churn rate for everyone.
    """
    calibrates = F.coalesce(F.col("account_id").rlike("[02468]\\z"), F.lit(False))
    model = UpliftLearner(**params).fit(mart.where((F.col("is_pilot") == 0) | calibrates))
    held_out = model.transform(mart.where((F.col("is_pilot") == 1) & ~calibrates)).where("cate is not null")
    predicted = F.when(F.col("is_treated") == 1, F.col("p1")).otherwise(F.col("p0"))
    rate = F.avg("is_churned")
    return held_out.withColumn("predicted", predicted).groupBy("is_treated").agg(
        F.count("*").alias("n_rows"), rate.alias("churn_rate"), F.avg("predicted").alias("mean_predicted"),
        F.avg(F.pow(F.col("predicted") - F.col("is_churned"), 2)).alias("brier"),
        (rate * (1 - rate)).alias("base_brier"))
