"""The nightly chain: one stored mart, from which everything else is derived."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import FREE_TEXT_FEATURE, KEY
from ..operators.decisions import outreach_list, persuadable_list, value_gate
from ..operators.learner import UpliftLearner, UpliftModel
from ..operators.quality import usable_row
from ..sources.catalog import publish_table

MART, MODEL, MODEL_LEVELS, SCORES = "account_mart", "uplift_model", "uplift_model_levels", "account_scores"
PERSUADABLE_LIST, OUTREACH_LIST = "persuadable_accounts", "outreach_accounts"


def nightly_run(mart: DataFrame, cost: float = 50.0, roi_multiple: float = 3.0) -> DataFrame:
    """Store the mart, train, score all accounts, publish both lists and report per cohort.

    Each result is a table that replaces the last run's.  Without usable pilot
    rows the churn models stay uncalibrated.
    """
    mart = publish_table(mart, MART)
    has_pilot = not mart.where(usable_row() & (F.col("is_pilot") == 1)).isEmpty()
    model = UpliftLearner(calibrate=has_pilot, tabled=FREE_TEXT_FEATURE).fit(mart)
    if model.tabled:
        publish_table(model.effects, MODEL_LEVELS)
    publish_table(mart.sparkSession.createDataFrame([(json.dumps(model.to_dict()),)], "model string"), MODEL)
    scores = publish_table(value_gate(model.transform(mart), cost, roi_multiple).select(
        KEY, "arr", "is_pilot", "is_churned", "p0", "p1", "cate", "quadrant", "expected_retention_value",
        "should_intervene"), SCORES)
    publish_table(persuadable_list(scores), PERSUADABLE_LIST)
    publish_table(outreach_list(scores), OUTREACH_LIST)
    return (scores.where("cate is not null")
            .groupBy(F.when(F.col("is_pilot") == 1, "pilot").otherwise("bulk").alias("cohort"))
            .agg(F.count("*").alias("n_rows"), F.avg("is_churned").alias("churn_rate"), F.avg("p0").alias("mean_p0"),
                 F.avg("p1").alias("mean_p1"), F.avg("cate").alias("mean_cate")))


def last_model(spark: SparkSession) -> UpliftModel:
    """The learner that the last nightly run kept."""
    numbers = json.loads(spark.table(MODEL).first()["model"])
    return UpliftModel.from_dict(numbers, spark.table(MODEL_LEVELS) if numbers["tabled"] else None)
