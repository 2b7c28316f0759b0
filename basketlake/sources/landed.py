"""The raw landing zone: one Parquet table per source, as loads deliver it.

``root`` is the folder holding ``<table>.parquet``.  Tables are read lazily;
Spark prunes columns and pushes filters into the Parquet scan, so a job that
needs two columns of a wide table reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed tables and their columns, in schema order.
LANDED_COLUMNS = {
    "category_specs": ["category", "brands", "product_names", "min_price", "max_price"],
    "customers": ["customer_id", "first_name", "last_name", "email", "country", "registration_date",
                  "marketing_opt_in", "loyalty_tier", "batch_id", "loaded_at"],
    "products": ["product_id", "category", "brand", "product_name", "unit_price", "batch_id", "loaded_at"],
    "campaigns": ["campaign_id", "channel", "cost", "batch_id", "loaded_at"],
    "retail_orders": ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
                      "discount", "batch_id", "loaded_at"],
    "order_campaigns": ["order_id", "campaign_id", "batch_id", "loaded_at"],
    "website_events": ["event_id", "customer_id", "page", "event_time", "batch_id", "loaded_at"],
    "order_feed_lines": ["file_name", "line_no", "line"],
}

# Tables that arrive in numbered loads.
LOADED_TABLES = ["customers", "products", "campaigns", "retail_orders", "order_campaigns", "website_events"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its documented columns, in order."""
    if name not in LANDED_COLUMNS:
        raise ValueError(f"unknown landed table {name!r}")
    return spark.read.parquet(table_path(root, name)).select(*LANDED_COLUMNS[name])
