"""Conservation laws on the landed tables: every raw row is valid,
quarantined or superseded, and enrichment keeps rows and revenue."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from basketlake.functions.cleansing import norm_id, well_formed_key
from basketlake.plans.layers import ShopLayers
from support import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(spark, request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return ShopLayers(spark, root)


def _superseded(raw, key, prefix):
    keyed = raw.select(norm_id(key).alias("k")).filter(well_formed_key("k", prefix))
    return keyed.count() - keyed.distinct().count()


def test_orders_are_conserved(layers):
    raw = layers.raw("retail_orders")
    assert raw.count() == (layers.orders.count() + layers.quarantined_orders.count()
                           + _superseded(raw, "order_id", "O"))


def test_customers_are_conserved(layers):
    raw = layers.raw("customers")
    assert raw.count() == (layers.customers.count() + layers.quarantined_customers.count()
                           + _superseded(raw, "customer_id", "C"))


def test_enrichment_keeps_rows_and_revenue(layers):
    s = layers.orders.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r")).first()
    e = layers.enriched_orders.agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("r"),
                                   F.count_if(F.col("category").isNull() | F.col("registration_date").isNull())
                                   .alias("missing")).first()
    assert (e["n"], e["r"], e["missing"]) == (s["n"], s["r"], 0)
