"""Models meet their quality bars on held-out outcomes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.plans.layers import ShopLayers
from support import data_dir


@pytest.fixture(scope="module")
def root():
    path = data_dir("sf0.01")
    if not os.path.isdir(path):
        pytest.skip("no sf0.01 tables")
    return path


def test_repurchase_propensity_ranks_actual_buyers_first(spark, root):
    scores = jobs.repurchase_propensity(spark, root)
    orders = ShopLayers(spark, root).orders
    actual = (orders.filter(F.col("order_date").between("2025-07-01", "2025-12-31"))
              .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    joined = scores.join(actual, "customer_id", "left").fillna(0.0, subset=["label"])
    assert scores.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_demand_forecast_covers_eight_weeks_per_category(spark, root):
    fc = jobs.demand_forecast_category(spark, root)
    per_cat = {r["category"]: r["n"] for r in fc.groupBy("category").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_cat and set(per_cat.values()) == {8}
    assert fc.filter((F.col("units_forecast") < 0) | (F.col("revenue_forecast") < 0)).count() == 0


def test_lifetime_value_is_forecast_for_every_customer(spark, root):
    forecast = jobs.clv_forecast(spark, root)
    assert forecast.filter("predicted_revenue is null or predicted_revenue < 0").count() == 0
    assert forecast.select("customer_id").distinct().count() == ShopLayers(spark, root).customers.count()


def test_every_visit_is_scored_and_buying_visits_rank_higher(spark, root):
    scores = jobs.session_conversion_model(spark, root).persist()
    assert scores.count() == jobs.sessionize_events(spark, root).count()
    last = scores.agg(F.max("start")).first()[0]
    held_out = scores.filter(F.col("start") >= F.lit(last) - F.expr("INTERVAL 90 DAYS"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held_out)
    assert auc > 0.55, auc
