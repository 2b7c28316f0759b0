"""Every job with reference SQL returns exactly what DuckDB computes from
the same landed tables, on the smallest scale and on the table copy with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from basketlake import jobs
from basketlake.plans import gold_customers as GC
from basketlake.plans import gold_sales as GS
from support import assert_same, data_dir, duck

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def landed(request):
    root = data_dir(request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no tables at {root}")
    return root, duck(root)


def test_revenue_pivot_has_a_column_per_spec_category(spark, landed):
    root, con = landed
    from basketlake.plans.layers import ShopLayers
    cats = GS.spec_categories(ShopLayers(spark, root).category_specs)
    df = jobs.revenue_pivot_country_category(spark, root)
    assert df.columns == ["country", *[c.lower() for c in cats], "total"]
    assert_same(df, con, GS.revenue_pivot_sql(cats))
