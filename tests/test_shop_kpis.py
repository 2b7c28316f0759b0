"""Hand-computed answers on the tiny shop: rounding, periods, zero
denominators, non-buyers and cost counted once per campaign."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from basketlake import jobs
from shop_fixture import LOADED, land

D = decimal.Decimal


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return land(spark, str(tmp_path_factory.mktemp("shop")))


def _rows(df, key):
    return {r[key]: r for r in df.collect()}


def test_revenue_rounds_each_order_half_up(spark, shop):
    orders = _rows(jobs.silver_orders(spark, shop), "order_id")
    assert orders["O000001"]["revenue"] == D("13.73")
    assert sum(r["revenue"] for r in orders.values()) == D("473.73")


def test_monthly_revenue_by_category(spark, shop):
    rows = jobs.revenue_by_month_category(spark, shop).collect()
    by_month = {}
    for r in rows:
        by_month[r["month"]] = by_month.get(r["month"], D(0)) + r["revenue"]
    assert by_month == {dt.date(2024, 1, 1): D("313.73"), dt.date(2024, 2, 1): D("160.00")}


def test_average_order_value_divides_by_orders(spark, shop):
    rows = jobs.average_order_value_by_country(spark, shop).collect()
    total_rev = sum(r["revenue"] for r in rows)
    total_orders = sum(r["order_count"] for r in rows)
    assert (total_rev / total_orders).quantize(D("0.01")) == D("157.91")


def test_lifetime_value_keeps_non_buyers(spark, shop):
    from basketlake.plans.gold_sales import customer_lifetime_value
    from basketlake.plans.layers import ShopLayers
    L = ShopLayers(spark, shop)
    clv = _rows(customer_lifetime_value(L.customers, L.orders, "2024-12-31"), "customer_id")
    assert clv["C000001"]["lifetime_value"] == D("173.73")
    assert clv["C000002"]["lifetime_value"] == D("300.00")
    assert clv["C000003"]["lifetime_value"] == D("0.00")
    assert clv["C000003"]["orders"] == 0


def test_repeat_purchase_rate_counts_only_buyers(spark, shop):
    rows = jobs.repeat_purchase_rate_by_tier(spark, shop).collect()
    buyers = sum(r["buyers"] for r in rows)
    repeat = sum(r["repeat_buyers"] for r in rows)
    assert (buyers, repeat) == (2, 1)
    from basketlake.plans.gold_sales import _repeat
    from basketlake.plans.layers import ShopLayers
    from pyspark.sql import functions as F
    overall = _repeat(ShopLayers(spark, shop).orders.withColumn("all", F.lit(1)), "all").first()
    assert overall["repeat_rate"] == 0.5


def test_monthly_conversion_ignores_buyers_who_did_not_visit(spark, shop):
    rows = _rows(jobs.conversion_rate_monthly_orders(spark, shop), "month")
    assert rows[dt.date(2024, 1, 1)]["conversion_rate"] == 1.0
    assert rows[dt.date(2024, 2, 1)]["conversion_rate"] == 0.5


def test_roi_by_campaign_and_channel(spark, shop):
    roi = _rows(jobs.marketing_roi_by_campaign(spark, shop), "campaign_id")
    assert roi["M000001"]["roi"] == pytest.approx(0.7373)
    assert roi["M000002"]["roi"] == pytest.approx(-0.25)
    assert roi["M000003"]["roi"] is None
    assert roi["M000004"]["roi"] == pytest.approx(-1.0)
    channel = _rows(jobs.marketing_roi_by_channel(spark, shop), "channel")
    assert channel["email"]["roi"] == pytest.approx(0.1582)
    assert channel["email"]["cost"] == D("150.00")


def test_dirty_second_load_is_validated_and_superseded(spark, tmp_path):
    later = dt.datetime(2024, 3, 5, 2, 10)
    extra = [
        ("O000002", "C000001", "P000002", dt.date(2024, 3, 4), 2, D("100.00"), D("0.20"), 2, later),
        ("O000004", " c000002 ", "P000001", dt.date(2024, 1, 11), 1, D("15.25"), D("0.00"), 2, later),
        (None, "C000001", "P000001", dt.date(2024, 1, 6), 1, D("15.25"), D("0.00"), 2, later),
        ("O000005", "C000009", "P000001", dt.date(2024, 1, 6), 1, D("15.25"), D("0.00"), 2, later),
        ("O000007", "C000001", "P000002", dt.date(2024, 1, 6), 6, D("100.00"), D("0.50"), 2, later),
        ("O000008", "C000003", "P000001", dt.date(2024, 1, 31), 1, D("15.25"), D("0.00"), 2, later),
    ]
    root = land(spark, str(tmp_path / "shop2"), extra)
    valid = _rows(jobs.silver_orders(spark, root), "order_id")
    assert set(valid) == {"O000001", "O000002", "O000003", "O000004"}
    assert valid["O000002"]["order_date"] == dt.date(2024, 3, 4)
    assert valid["O000004"]["customer_id"] == "C000002"
    quarantined = {(r["order_id"], tuple(r["failed_rules"])) for r in jobs.quarantine_orders(spark, root).collect()}
    assert quarantined == {
        (None, ("missing_key",)),
        ("O000005", ("before_registration", "unknown_customer")),
        ("O000007", ("bad_discount", "bad_quantity")),
        ("O000008", ("before_registration",)),
    }
    raw = 3 + len(extra)
    superseded = 1
    assert raw == len(valid) + len(quarantined) + superseded
    months = {r["month"] for r in jobs.revenue_by_month_category(spark, root).collect()}
    assert dt.date(2024, 2, 1) not in months
    assert LOADED < later
