"""Late files are landed, new loads are seen, and feed files may arrive in any order."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import shutil
import time

from basketlake import jobs
from basketlake.plans.silver import SILVER_ORDER_COLUMNS
from support import data_dir

HEADER = "order_id,customer_id,product_id,order_date,quantity,unit_price,discount\n"


def test_a_new_load_shows_up_in_the_next_job_of_the_session(spark, scratch):
    root = f"{scratch}/shop"
    shutil.copytree(data_dir("sf0.001"), root, copy_function=shutil.copyfile)
    os.chmod(root, 0o755)
    orders = f"{root}/retail_orders.parquet"
    rows = spark.read.parquet(orders).collect()
    schema = spark.read.parquet(orders).schema
    os.rename(orders, f"{scratch}/landed.parquet")
    os.makedirs(orders)
    spark.createDataFrame(rows[:500], schema).coalesce(1).write.mode("append").parquet(orders)
    before = jobs.silver_orders(spark, root).count()
    spark.createDataFrame(rows[500:], schema).coalesce(1).write.mode("append").parquet(orders)
    assert jobs.silver_orders(spark, root).count() > before
