"""The uplift learner end to end on the smallest tables, plus its guards."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retainlift.operators.learner import UpliftLearner, UpliftModel, calibrate_arms, clipped_weights
from retainlift.operators.mart import build_account_mart
from retainlift.operators.quality import usable_row
from retainlift.operators.staging import stage_all
from retainlift.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def mart(spark, tiny_dir):
    return build_account_mart(stage_all(read_raw_tables(spark, tiny_dir))).cache()


@pytest.fixture(scope="module")
def model(mart):
    return UpliftLearner().fit(mart)


def test_scores_are_consistent(mart, model):
    scored = model.transform(mart).collect()
    usable = {i for i, r in enumerate(mart.withColumn("_ok", usable_row()).collect()) if r["_ok"]}
    assert len(scored) == mart.count()
    for r in scored:
        if r.p0 is None:
            assert r.cate is None and r.quadrant is None
        else:
            assert 0 < r.p0 < 1 and 0 < r.p1 < 1 and abs(r.cate - (r.p0 - r.p1)) < 1e-12
    assert sum(r.p0 is not None for r in scored) == len(usable)
    assert set(model.calibrators) == {0, 1}


def test_weights_stay_in_bounds(mart, model):
    bulk = model.propensity_scores(mart.where(usable_row() & (F.col("is_pilot") == 0)))
    w = np.array([r.ipw for r in bulk.select("ipw").collect()])
    assert w.min() >= 1 / 0.95 - 1e-12 and w.max() <= 20 + 1e-9


def test_model_round_trips_through_storage(spark, mart, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    again = UpliftModel.load(spark, str(tmp_path / "model"))
    a = model.transform(mart).select("cate").collect()
    b = again.transform(mart).select("cate").collect()
    assert a == b


def test_scoring_plan_has_no_exchange_or_python(mart, model):
    plan = model.transform(mart.where("false"))._jdf.queryExecution().executedPlan().toString()
    scoring_only = model.transform(mart.sparkSession.createDataFrame(mart.limit(0).collect(), mart.schema))
    text = scoring_only._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text and "Python" not in text and "ArrowEval" not in text
    assert plan


def test_clipping_edges(spark):
    rows = [("a", 1, 0.01), ("b", 0, 0.5), ("c", 1, 0.99), ("d", 1, None), ("e", 2, 0.5)]
    df = spark.createDataFrame(rows, "account_id string, is_treated int, e double")
    got = {r.account_id: r.ipw for r in clipped_weights(df).collect()}
    assert got["a"] == pytest.approx(20) and got["b"] == pytest.approx(2)
    assert got["c"] == pytest.approx(1 / 0.95) and got["d"] is None and "e" not in got


def test_fit_refuses_unusable_training_data(spark, mart):
    one_class = mart.withColumn("is_churned", F.lit(1))
    with pytest.raises(ValueError, match="bulk"):
        UpliftLearner().fit(one_class)
    no_treated = mart.where("is_treated = 0")
    with pytest.raises(ValueError):
        UpliftLearner().fit(no_treated)
    with pytest.raises(ValueError, match="cannot enter fitting"):
        UpliftLearner(handle_invalid="error").fit(mart)


def test_uncalibrated_scores_use_raw_models(mart, model):
    a = model.transform(mart, calibrate=False).where("p0 is not null").select("p0").first()[0]
    assert 0 < a < 1


def test_calibration_computes_margins_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def margin(i):
        computed.add(1)
        return i % 7 - 3.0

    rows = spark.range(200).select(margin("id").alias("m"), (F.col("id") % 2).alias("is_treated"),
                                   (F.col("id") % 5 < 2).cast("int").alias("is_churned"))
    assert [(r.is_treated, r.n_rows) for r in calibrate_arms(rows, "m").collect()] == [(0, 100), (1, 100)]
    assert computed.value == 200
