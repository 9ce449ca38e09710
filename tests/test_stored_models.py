"""Fitted learners are kept, found again for the same input, and fitted anew when it changes."""

import pytest
from pyspark.sql import functions as F

from retainlift.columns import FEATURES, RAW_TABLES
from retainlift.operators.learner import UpliftLearner
from retainlift.operators.mart import account_mart
from retainlift.operators.quality import usable_row
from retainlift.plans import training
from retainlift.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def base(spark, tiny_dir, tmp_path_factory):
    """A copy of the raw tables that the test may add to."""
    path = str(tmp_path_factory.mktemp("raw"))
    for table in RAW_TABLES:
        spark.read.parquet(f"{tiny_dir}/{table}.parquet").write.parquet(f"{path}/{table}.parquet")
    return path


def test_same_input_loads_and_changed_input_refits(spark, base, monkeypatch):
    fits, fit = [], UpliftLearner.fit
    monkeypatch.setattr(UpliftLearner, "fit", lambda self, mart: fits.append(1) or fit(self, mart))
    first, again = (training.fitted_model(spark, base, most_listed=0) for _ in range(2))
    assert len(fits) == 1 and again.to_dict() == first.to_dict()
    assert again.effects.exceptAll(first.effects).isEmpty()
    spark.read.parquet(f"{base}/subscriptions.parquet").limit(50).write.mode("append").parquet(f"{base}/subscriptions.parquet")
    assert training.fitted_model(spark, base).to_dict() != first.to_dict() and len(fits) == 2
    training.fitted_model(spark, base, calibrate=False)
    assert len(fits) == 3


def test_shared_statistics_need_no_new_regressions(spark, base, monkeypatch):
    own = training.fitted_model(spark, base)
    fits, fit = [], UpliftLearner._fit_one
    monkeypatch.setattr(UpliftLearner, "_fit_one", lambda self, *args: fits.append(1) or fit(self, *args))
    shared = training.fitted_model(spark, base, shared_preprocessor=True, allow_level_mismatches=True)
    assert not fits and shared.shared_preprocessor and not own.shared_preprocessor
    alone = UpliftLearner(shared_preprocessor=True, allow_level_mismatches=True).fit(training.account_mart_from_dir(spark, base))
    assert len(fits) == 3 and shared.control.coefficients == pytest.approx(alone.control.coefficients, abs=1e-9)
    for arm in (0, 1):
        a, b = shared.calibrators[arm], alone.calibrators[arm]
        assert (a.slope, a.offset, a.n_rows) == pytest.approx((b.slope, b.offset, b.n_rows), abs=1e-7)


def test_new_accounts_are_scored_by_the_learner_of_the_past(spark, tiny_dir, monkeypatch):
    fits, fit = [], UpliftLearner.fit
    monkeypatch.setattr(UpliftLearner, "fit", lambda self, mart: fits.append(1) or fit(self, mart))
    since, raw = "2026-07-01 00:00:00", read_raw_tables(spark, tiny_dir)
    early = F.col("synced_at") < F.lit(since).cast("timestamp")
    scores = training.score_new_accounts(raw, since)
    known = {r[0] for r in raw["subscriptions"].where(early).select("account_id").distinct().collect()}
    rows = scores.collect()
    mart = account_mart(raw).where(~F.col("account_id").isin([k for k in known if k]))
    assert len(rows) == mart.count() > 0 and not known & {r.account_id for r in rows} and len(fits) == 1
    complete = " and ".join(f"{c} is not null" for c in FEATURES)
    assert sum(r.cate is not None for r in rows) == mart.where(complete).count() > 0
    # later rows cause no new fit and change no other account; a changed past does cause one
    later = raw["subscriptions"].where(~early).limit(1).withColumn("account_id", F.lit("another"))
    more = training.score_new_accounts(raw | {"subscriptions": raw["subscriptions"].union(later)}, since)
    assert len(fits) == 1 and sorted(map(str, more.where("account_id <> 'another'").collect())) == sorted(map(str, rows))
    touches = raw["cs_touches"]
    training.score_new_accounts(raw | {"cs_touches": touches.union(touches.where(early).limit(1))}, since)
    assert len(fits) == 2


def test_a_model_cut_short_is_not_found(spark, tmp_path):
    assert training.stored_model(spark, str(tmp_path / "none")) is None
    (tmp_path / "half" / "numbers").mkdir(parents=True)
    assert training.stored_model(spark, str(tmp_path / "half")) is None


def test_tabled_and_listed_coefficients_score_alike(spark, base):
    mart = training.account_mart_from_dir(spark, base).cache()
    listed, tabled = (UpliftLearner(tabled="plan_tier", most_listed=n).fit(mart) for n in (500, 0))
    assert listed.tabled is None and tabled.tabled == "plan_tier"
    columns = ["account_id", "p0", "p1", "cate"]
    sums = [m.transform(mart).select(*columns).agg(F.sum("p0"), F.sum("p1"), F.sum(F.abs("cate"))).first() for m in (listed, tabled)]
    assert tuple(sums[0]) == pytest.approx(tuple(sums[1]), abs=1e-5)
    a, b = ({(r.model, r.term): r.value for r in m.coefficient_table(spark).collect()} for m in (listed, tabled))
    assert a.keys() == b.keys() and list(a.values()) == pytest.approx([b[k] for k in a], abs=1e-6)


def test_a_table_that_lacks_the_other_features(spark, base, tmp_path):
    chosen = ["login_frequency", "ticket_volume", "plan_tier"]
    flags = ["is_treated", "is_pilot", "is_churned"]
    mart = training.account_mart_from_dir(spark, base)
    mart.select("account_id", *chosen, *flags).write.parquet(str(tmp_path / "alone"))
    alone = spark.read.parquet(str(tmp_path / "alone"))
    model = UpliftLearner(chosen[:2], chosen[2:]).fit(alone)
    scored = model.transform(alone)
    assert scored.where("cate is not null").count() == mart.where(usable_row(chosen)).count() > 0
    with pytest.raises(ValueError, match="tabled"):
        UpliftLearner(chosen[:2], [], tabled="plan_tier")
