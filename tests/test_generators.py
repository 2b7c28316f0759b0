"""Generated tables: invariants, reproducibility and the CSV hand-over."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from basketlake.functions.draws import draw
from basketlake.plans import generate as G
from basketlake.sources.csv_tables import read_csv, write_csv

D = decimal.Decimal
SPECS = [G.CategorySpec("Sports", ["Puma", "Nike"], ["Football", "Yoga Mat", "Bag"], D("15.00"), D("250.00")),
         G.CategorySpec("Home", ["Brumo"], ["Kettle"], D("20.00"), D("20.00"))]


def test_draw_matches_known_vector(spark):
    rows = spark.range(1, 4).select(draw(42, "orders", "quantity", F.col("id")).alias("h")).collect()
    assert [r["h"] for r in rows] == [282554903759698801, 1029791269193878092, 428535096541163882]
    assert [1 + r["h"] % 5 for r in rows] == [2, 3, 3]


def test_products_follow_their_category(spark):
    rows = G.generate_products(spark, SPECS, 3000, seed=1).collect()
    assert len(rows) == 3000
    assert [r["product_id"] for r in rows[:2]] == ["P000001", "P000002"]
    spec = {s.category: s for s in SPECS}
    for r in rows:
        s = spec[r["category"]]
        assert r["brand"] in s.brands and r["product_name"] in s.product_names
        assert s.min_price <= r["unit_price"] <= s.max_price
    share = sum(r["category"] == "Sports" for r in rows) / len(rows)
    assert 0.45 < share < 0.55


def test_keys_widen_past_six_digits(spark):
    row = G.generate_products(spark, SPECS, 1_000_000, seed=1).filter(F.col("product_id") == "P1000000").count()
    assert row == 1


def test_same_seed_same_rows_for_any_partitioning(spark):
    a = G.generate_customers(spark, 2000, 9, dt.date(2025, 12, 31)).repartition(7).collect()
    b = G.generate_customers(spark, 2000, 9, dt.date(2025, 12, 31)).coalesce(1).collect()
    c = G.generate_customers(spark, 2000, 10, dt.date(2025, 12, 31)).collect()
    def key(r):
        return r["customer_id"]
    assert sorted(a, key=key) == sorted(b, key=key)
    assert sorted(a, key=key) != sorted(c, key=key)


def test_orders_refer_to_parents_and_follow_rules(spark, tmp_path):
    customers = G.generate_customers(spark, 300, 2, dt.date(2025, 12, 31))
    products = G.generate_products(spark, SPECS, 40, 2)
    # hand the parents over as CSV, products with the key last
    write_csv(customers, str(tmp_path / "c"))
    write_csv(products.select("category", "brand", "product_name", "unit_price", "product_id"), str(tmp_path / "p"))
    cust = read_csv(spark, str(tmp_path / "c"), G.CUSTOMERS_SCHEMA)
    prod = read_csv(spark, str(tmp_path / "p"), G.PRODUCTS_SCHEMA)
    orders = G.generate_orders(spark, cust, prod, 5000, 3)
    j = (orders.join(cust.select("customer_id", "registration_date"), "customer_id")
         .join(prod.select("product_id", F.col("unit_price").alias("catalogue")), "product_id"))
    assert j.count() == 5000
    bad = j.filter((F.col("unit_price") != F.col("catalogue")) | (F.col("order_date") < F.col("registration_date"))
                   | (F.datediff("order_date", "registration_date") > 730) | ~F.col("quantity").between(1, 5)
                   | ~F.col("discount").isin(D("0"), D("0.10"), D("0.20")))
    assert bad.count() == 0
    rev = orders.filter(F.col("revenue") != F.round(F.col("quantity") * F.col("unit_price") * (1 - F.col("discount")), 2))
    assert rev.count() == 0


def test_written_row_count_is_reported(spark, tmp_path):
    assert write_csv(G.generate_campaigns(spark, 123, 4), str(tmp_path / "m")) == 123


def test_events_stay_in_window_and_after_registration(spark):
    customers = G.generate_customers(spark, 200, 5, dt.date(2025, 12, 31))
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2026, 1, 1)
    ev = G.generate_website_events(spark, customers, 4000, 5, start=start, end=end)
    j = ev.join(customers.select("customer_id", "registration_date"), "customer_id")
    assert j.count() == 4000
    assert j.filter((F.col("event_time") < F.lit(start)) | (F.col("event_time") >= F.lit(end))
                    | (F.to_date("event_time") < F.col("registration_date"))).count() == 0


def test_bad_parameters_are_rejected(spark):
    with pytest.raises(ValueError):
        G.load_specs(spark.createDataFrame([], "category string, brands array<string>, product_names array<string>, "
                                               "min_price decimal(12,2), max_price decimal(12,2)"))
    with pytest.raises(ValueError):
        G.generate_campaigns(spark, 5, 1, {"email": (10, 5)})
    empty = spark.createDataFrame([], G.CUSTOMERS_SCHEMA)
    with pytest.raises(ValueError):
        G.generate_orders(spark, empty, G.generate_products(spark, SPECS, 5, 1), 10, 1)
