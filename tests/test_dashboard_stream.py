"""The streamed dashboard equals the one built from whole tables, across restarts and repeated deliveries."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
from support import data_dir, rows_of_spark

from basketlake.plans.gold_customers import kpi_monthly_dashboard
from basketlake.plans.layers import ShopLayers
from basketlake.streaming.dashboard import kpi_dashboard_stream, read_dashboard


def test_dashboard_after_restarts_and_repeats(spark, scratch):
    root = data_dir("odd")
    layers = ShopLayers(spark, root)
    parents = {}
    for name, table in (("customers", layers.customers), ("products", layers.products)):
        table.write.parquet(f"{scratch}/{name}")
        parents[name] = spark.read.parquet(f"{scratch}/{name}")
    # The second run brings later loads, the third all of some loads again.
    for run, (first, last) in enumerate([(0, 400), (401, 800), (300, 600)]):
        for name in ("retail_orders", "website_events"):
            rows = pq.read_table(f"{root}/{name}.parquet")
            os.makedirs(f"{scratch}/{name}", exist_ok=True)
            held = pc.and_(pc.greater_equal(rows["batch_id"], first), pc.less_equal(rows["batch_id"], last))
            pq.write_table(rows.filter(held), f"{scratch}/{name}/loads-{run}.parquet")
        for _ in range(2 if run == 1 else 1):
            kpi_dashboard_stream(spark, f"{scratch}/retail_orders", f"{scratch}/website_events", f"{scratch}/out", f"{scratch}/state", **parents)
    want = kpi_monthly_dashboard(layers.customers, layers.orders, layers.events)
    assert rows_of_spark(read_dashboard(spark, f"{scratch}/out")) == rows_of_spark(want.select(*read_dashboard(spark, f"{scratch}/out").columns))
