"""Tables refreshed load by load equal a full build."""

from __future__ import annotations

from pathlib import Path

import pytest
from shop_fixture import EVENTS, ORDERS, land
from support import data_dir, rows_of_spark

from basketlake.plans import refresh
from basketlake.plans.layers import ShopLayers
from basketlake.plans.medallion import layer_tables
from basketlake.plans.refresh import KEYS, SILVER_COLUMNS, quarantined_rows, refresh_tables, refreshed_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_refreshed_tables_equal_a_full_build(spark, scratch, monkeypatch, scale):
    root, state = data_dir(scale), f"{scratch}/state"
    refresh_tables(spark, root, state, 700)
    before = rows_of_spark(refreshed_table(spark, state, "silver_orders"))
    with monkeypatch.context() as broken:
        broken.setattr(refresh.GC, "customer_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh_tables(spark, root, state)
    assert rows_of_spark(refreshed_table(spark, state, "silver_orders")) == before

    report = {r.table_name: r for r in refresh_tables(spark, root, state).collect()}
    built = layer_tables(ShopLayers(spark, root))
    for name in KEYS:
        want = built[name][0]
        columns = SILVER_COLUMNS.get(name, want.columns)
        got = rows_of_spark(refreshed_table(spark, state, name).select(*columns))
        assert got == rows_of_spark(want.select(*columns)), name
        assert report[name].rows == len(got)
    for name in ("website_events", "order_campaigns"):
        assert quarantined_rows(spark, state, f"silver_{name}").count() == built[f"quarantine_{name}"][0].count()
    again = refresh_tables(spark, root, state).collect()
    assert all((r.inserted, r.updated, r.deleted, r.rows) == (0, 0, 0, report[r.table_name].rows) for r in again)


def test_a_first_build_writes_every_row_once(spark, scratch):
    root, state = land(spark, f"{scratch}/shop"), f"{scratch}/state"
    report = {r.table_name: r for r in refresh_tables(spark, root, state).collect()}
    assert (report["silver_orders"].inserted, report["silver_website_events"].inserted) == (len(ORDERS), len(EVENTS))
    assert sum(spark.read.parquet(str(step)).count() for step in Path(state).glob("runs/*/steps/*")) == 0
