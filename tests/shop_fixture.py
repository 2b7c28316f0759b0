"""A tiny hand-made shop, landed as the raw tables of one load.

The names, e-mail addresses and amounts are made up for the tests; every
expected KPI below was worked out by hand.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

D = decimal.Decimal
LOADED = dt.datetime(2024, 1, 2, 2, 30)

SPECS = [("Sports", ["Puma", "Nike"], ["Football", "Yoga Mat"], D("5.00"), D("250.00")),
         ("Fashion", ["Levi's", "Zara"], ["Jacket", "Belt"], D("10.00"), D("300.00"))]
CUSTOMERS = [
    ("C000001", "Ada", "Stone", "ada@example.com", "Netherlands", dt.date(2024, 1, 1), True, "Gold"),
    ("C000002", "Ben", "Reed", "ben@example.com", "Belgium", dt.date(2024, 1, 10), False, "Bronze"),
    ("C000003", "Cam", "Vale", "cam@example.com", "France", dt.date(2024, 2, 1), True, "Silver"),
]
PRODUCTS = [("P000001", "Sports", "Puma", "Football", D("15.25")),
            ("P000002", "Fashion", "Levi's", "Jacket", D("100.00"))]
ORDERS = [
    ("O000001", "C000001", "P000001", dt.date(2024, 1, 5), 1, D("15.25"), D("0.10")),
    ("O000002", "C000001", "P000002", dt.date(2024, 2, 4), 2, D("100.00"), D("0.20")),
    ("O000003", "C000002", "P000002", dt.date(2024, 1, 10), 3, D("100.00"), D("0.00")),
]
CAMPAIGNS = [("M000001", "email", D("100.00")), ("M000002", "search", D("400.00")),
             ("M000003", "social", D("0.00")), ("M000004", "email", D("50.00"))]
EVENTS = [
    ("E000001", "C000001", "/product/P000001", dt.datetime(2024, 1, 5, 10, 0)),
    ("E000002", "C000001", "/order-confirmation", dt.datetime(2024, 1, 5, 10, 30)),
    ("E000003", "C000001", "/deals", dt.datetime(2024, 2, 3, 9, 0)),
    ("E000004", "C000003", "/deals", dt.datetime(2024, 2, 3, 12, 0)),
]
ORDER_CAMPAIGNS = [("O000001", "M000001"), ("O000002", "M000001"), ("O000003", "M000002")]


def land(spark: SparkSession, root: str, extra_orders: list | None = None) -> str:
    """Write the fixture as landed Parquet tables below ``root``."""
    os.makedirs(root, exist_ok=True)

    def write(name, rows, ddl):
        spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(f"{root}/{name}.parquet")

    write("category_specs", SPECS, "category string, brands array<string>, product_names array<string>, "
          "min_price decimal(12,2), max_price decimal(12,2)")
    write("customers", [(*c, 1, LOADED) for c in CUSTOMERS],
          "customer_id string, first_name string, last_name string, email string, country string, "
          "registration_date date, marketing_opt_in boolean, loyalty_tier string, batch_id int, loaded_at timestamp")
    write("products", [(*p, 1, LOADED) for p in PRODUCTS],
          "product_id string, category string, brand string, product_name string, unit_price decimal(12,2), "
          "batch_id int, loaded_at timestamp")
    orders = [(*o, 1, LOADED) for o in ORDERS] + list(extra_orders or [])
    write("retail_orders", orders,
          "order_id string, customer_id string, product_id string, order_date date, quantity int, "
          "unit_price decimal(12,2), discount decimal(3,2), batch_id int, loaded_at timestamp")
    write("campaigns", [(*c, 1, LOADED) for c in CAMPAIGNS],
          "campaign_id string, channel string, cost decimal(12,2), batch_id int, loaded_at timestamp")
    write("order_campaigns", [(*x, 1, LOADED) for x in ORDER_CAMPAIGNS],
          "order_id string, campaign_id string, batch_id int, loaded_at timestamp")
    write("website_events", [(*e, 1, LOADED) for e in EVENTS],
          "event_id string, customer_id string, page string, event_time timestamp, batch_id int, loaded_at timestamp")
    write("order_feed_lines", [("landing/orders/2026-01-02/orders-0000.csv", 1,
                                "order_id,customer_id,product_id,order_date,quantity,unit_price,discount")],
          "file_name string, line_no int, line string")
    return root
