"""Tables for analysts, restated months, estimates and generated parents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlake import jobs
from basketlake.plans import gold_sales as GS
from basketlake.plans import silver as S
from basketlake.plans.layers import ShopLayers
from support import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_every_table_answers_sql_and_is_described(spark, root):
    rows = jobs.sql_data_dictionary(spark, root).collect()
    tables = {r["table_name"]: r["rows"] for r in rows}
    assert len(tables) == 20
    for name, count in tables.items():
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == count
    kinds = {(r["table_name"], r["column_name"]): r["data_type"] for r in rows}
    assert kinds["silver_orders", "revenue"] == "decimal(18,2)" and kinds["revenue_by_day", "order_count"] == "bigint"
    assert all(0 <= r["filled"] <= r["rows"] for r in rows)


def test_restated_months_equal_a_rebuild_of_each_closing_load(spark, root):
    layers = ShopLayers(spark, root)
    raw = layers.raw("retail_orders").persist()
    got = {r["month"]: r for r in jobs.revenue_restatement_by_month(spark, root).collect()}
    assert sum(r["current_revenue"] for r in got.values()) == layers.orders.agg(F.sum("revenue")).first()[0]
    for month in sorted(got)[::8]:
        closing = max((spark.sql(f"SELECT datediff(add_months(DATE '{month}', 1), DATE '2024-01-01')").first()[0]), 1)
        then = S.silver_orders_from_checked(S.checked_orders(
            raw.filter(F.col("batch_id") <= closing), layers.customers, layers.products))
        want = then.filter(GS.month_of() == F.lit(month)).agg(F.count("*"), F.sum("revenue")).first()
        assert (got[month]["reported_orders"], got[month]["reported_revenue"]) == (want[0], want[1] or 0)


def test_top_pages_meet_the_error_bound(spark, root):
    events = ShopLayers(spark, root).events
    total = events.count()
    exact = {r["page"]: r["count"] for r in events.groupBy("page").count().collect() if r["page"] is not None}
    found = {r["page"]: r["views_estimate"] for r in jobs.approx_top_pages(spark, root).collect()}
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= found.keys()
    assert all(exact[p] >= 0.0005 * total and abs(exact[p] - n) <= 0.0001 * total for p, n in found.items())


def test_generated_parents_follow_the_shops_own(spark, root):
    layers = ShopLayers(spark, root)
    people = jobs.generate_customers(spark, root)
    assert people.count() == people.select("customer_id").distinct().count() == jobs.GENERATED_CUSTOMERS
    names = layers.customers.select("first_name").distinct()
    assert people.join(names, "first_name", "left_anti").count() == 0
    usual = layers.campaigns.groupBy("channel").agg(F.min("cost").alias("low"), F.max("cost").alias("high"))
    campaigns = jobs.generate_campaigns(spark, root).join(usual, "channel").filter(F.col("cost").between(F.col("low"), F.col("high")))
    assert campaigns.count() == jobs.GENERATED_CAMPAIGNS


def test_unknown_categories_keep_their_text_in_quarantine(spark):
    raw = spark.createDataFrame([("P000001", " Garden ", "B", "N", 5.0, 1, None), ("P000002", "toys", "B", "N", 5.0, 1, None)],
                                "product_id string, category string, brand string, product_name string, unit_price double, "
                                "batch_id int, loaded_at timestamp")
    specs = spark.createDataFrame([("Toys",)], "category string")
    assert [r["category"] for r in S.quarantine_products(raw, specs).collect()] == ["Garden"]
    assert [r["category"] for r in S.silver_products(raw, specs).collect()] == ["Toys"]
