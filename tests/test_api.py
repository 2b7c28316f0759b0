"""The general operations give the hand-computed answers on the tiny shop."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from basketlake import api
from basketlake.plans.layers import ShopLayers
from shop_fixture import land

D = decimal.Decimal


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return ShopLayers(spark, land(spark, str(tmp_path_factory.mktemp("api"))))


def test_kpis_by_period(shop):
    orders = shop.orders
    month = F.trunc("order_date", "month").alias("month")
    rev = {r["month"]: r["revenue"] for r in api.revenue(orders, [month]).collect()}
    assert rev == {dt.date(2024, 1, 1): D("313.73"), dt.date(2024, 2, 1): D("160.00")}
    assert api.average_order_value(orders).first()["average_order_value"] == D("157.91")
    assert api.repeat_purchase_rate(orders).first()["repeat_rate"] == 0.5


def test_roi_by_channel_counts_cost_once(shop):
    roi = {r["channel"]: r["roi"] for r in
           api.marketing_roi(shop.campaigns, shop.order_campaigns, shop.orders, ["channel"]).collect()}
    assert roi["email"] == pytest.approx(0.1582)
    assert roi["social"] is None


def test_conversion_against_orders(shop):
    conv = shop.orders.select("customer_id", F.col("order_date").alias("date"))
    rows = {r["period"]: r["conversion_rate"] for r in api.conversion_rate(shop.events, conv, "month").collect()}
    assert rows == {dt.date(2024, 1, 1): 1.0, dt.date(2024, 2, 1): 0.5}


def test_validation_and_references(spark, shop):
    valid, bad = api.validate_rows(shop.orders, {"big": F.col("revenue") > 200})
    assert (valid.count(), bad.count()) == (2, 1)
    linked, orphans = api.validate_references(shop.orders, shop.customers.filter("customer_id = 'C000001'"),
                                              "customer_id")
    assert (linked.count(), orphans.count()) == (2, 1)
    report = {r["rule"]: r["failed"] for r in api.quality_report(shop.orders, {"big": F.col("revenue") > 200},
                                                                  key="customer_id").collect()}
    assert report == {"big": 1, "duplicate_key": 2}


def test_upsert_is_idempotent(spark, shop):
    changes = shop.orders.filter("order_id = 'O000001'").withColumn("quantity", F.lit(4)).withColumn(
        "batch_id", F.lit(9))
    order = [F.col("batch_id").desc()]
    once = api.upsert(shop.orders, changes, "order_id", order)
    assert sorted(once.collect()) == sorted(api.upsert(once, changes, "order_id", order).collect())
    assert once.filter("order_id = 'O000001'").first()["quantity"] == 4
    assert api.row_counts({"orders": once}).first()["rows"] == 3
    assert api.sql_analytics(spark, {"o": once}, "SELECT count(*) AS n FROM o").first()["n"] == 3
