"""The monthly KPI dashboard, kept current from the order and event streams.

Spark's state store holds the versions of every order and event, and tells
which ones start or cease to count (see ``version_changes``).  When a later
version replaces an order, the stream takes back what the earlier one had added
and adds the new one's share.  Each micro-batch adds such changes to the monthly
totals of customers and renews the dashboard rows of the months concerned, all
in one snapshot that also names the micro-batch, so a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.cleansing import well_formed_key
from basketlake.functions.money import AMOUNT, amount_sum, cents_ratio, ratio, zero_amount
from basketlake.functions.pages import clean_page
from basketlake.operators.rules import FAILED
from basketlake.plans.gold_sales import month_of
from basketlake.plans.silver import DEFAULT_AS_OF, check_events, check_orders, cleanse_events, cleanse_orders
from basketlake.sources.snapshots import Snapshot
from basketlake.streaming.events import EVENT_SCHEMA
from basketlake.streaming.orders import ORDER_FIELDS, RAW_ORDER_SCHEMA
from basketlake.streaming.runner import load_stream
from basketlake.streaming.version_changes import earliest, latest, use_state_store, version_changes

DASHBOARD = ["month", "order_count", "revenue", "average_order_value", "repeat_rate", "visitors", "conversion_rate", "new_customers"]
EVENT = ["customer_id", "page", "event_time"]


def order_and_event_versions(orders: DataFrame, events: DataFrame) -> DataFrame:
    """All landed orders and events, each with the columns that tell its versions apart."""
    o = cleanse_orders(orders).filter(well_formed_key("order_id", "O")).select(
        F.lit("order").alias("kind"), F.col("order_id").alias("id"), *latest(), *ORDER_FIELDS)
    e = cleanse_events(events).select(F.lit("event").alias("kind"), F.col("event_id").alias("id"), *earliest(), *EVENT)
    return o.unionByName(e, allowMissingColumns=True)


def customer_month_changes(changes: DataFrame, customers: DataFrame, products: DataFrame, as_of: dt.date | str) -> DataFrame:
    """What valid orders and visits that start or cease to count add to each customer's months."""
    orders = check_orders(changes.filter("kind = 'order'").select("sign", *ORDER_FIELDS), customers, products, as_of)
    events = changes.filter("kind = 'event'").select("sign", *EVENT).withColumn("page", clean_page(F.col("page")))
    valid, sign = F.size(FAILED) == 0, F.col("sign").cast("long")
    bought = orders.filter(valid).select(month_of().alias("month"), "customer_id", sign.alias("orders"),
                                         (F.col("revenue") * F.col("sign")).cast(AMOUNT).alias("revenue"), F.lit(0).cast("long").alias("visits"))
    came = check_events(events, customers).filter(valid & F.col("customer_id").isNotNull()).select(
        F.trunc(F.to_date("event_time"), "month").alias("month"), "customer_id", F.lit(0).cast("long").alias("orders"),
        zero_amount().alias("revenue"), sign.alias("visits"))
    return bought.unionByName(came)


def dashboard_rows(totals: DataFrame, registrations: DataFrame) -> DataFrame:
    """KPIs per month from the totals of its customers and the number of new ones."""
    bought, came = F.col("orders") > 0, F.col("visits") > 0
    months = totals.groupBy("month").agg(
        F.sum("orders").alias("order_count"), amount_sum(F.col("revenue")).alias("revenue"), F.count_if(bought).alias("buyers"),
        F.count_if(F.col("orders") > 1).alias("repeated"), F.count_if(came).alias("visitors"), F.count_if(bought & came).alias("converted"))
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("order_count", "visitors", "new_customers")}
    return months.join(registrations, "month", "full").select(
        "month", count["order_count"], F.coalesce("revenue", zero_amount()).alias("revenue"),
        cents_ratio(F.col("revenue"), F.col("order_count")).alias("average_order_value"), ratio(F.col("repeated"), F.col("buyers")).alias("repeat_rate"),
        count["visitors"], ratio(F.col("converted"), F.col("visitors")).alias("conversion_rate"), count["new_customers"])


def kpi_dashboard_stream(spark: SparkSession, orders: str, events: str, out: str, checkpoint: str, customers: DataFrame,
                         products: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, loads_per_trigger: int = 1) -> None:
    """Take in all loads that have landed in the folders ``orders`` and ``events`` since the last run.

    ``customers`` and ``products`` are the silver tables.  State and progress
    are kept below ``checkpoint``, the dashboard and the totals below ``out``.
    """
    use_state_store(spark)
    versions = order_and_event_versions(load_stream(spark, orders, RAW_ORDER_SCHEMA, loads_per_trigger),
                                        load_stream(spark, events, EVENT_SCHEMA, loads_per_trigger))
    registrations = customers.groupBy(F.trunc("registration_date", "month").alias("month")).agg(F.count("*").alias("new_customers"))

    def add(batch: DataFrame, epoch: int) -> None:
        tables = Snapshot(spark, out)
        if tables.taken.get("micro-batch", -1) >= epoch:
            return
        sums = [F.sum("orders").alias("orders"), amount_sum(F.col("revenue")).alias("revenue"), F.sum("visits").alias("visits")]
        tables.replace("versions", batch)  # written once, as every reading of the batch would repeat the work on the state
        changes = customer_month_changes(tables.read("versions", batch), customers, products, as_of).groupBy("month", "customer_id").agg(*sums)
        tables.replace("changes", changes)
        changed = tables.read("changes", changes)
        months = [r.month for r in changed.select("month").distinct().collect()]
        names = [str(m) for m in months]
        totals = (tables.read("customer_months", changed, names).unionByName(changed).groupBy("month", "customer_id").agg(*sums)
                  .filter("orders > 0 or visits > 0"))
        tables.replace("customer_months", totals, F.col("month").cast("string"), names)
        before = tables.read("dashboard", dashboard_rows(changed, registrations))
        renewed = before.filter(F.col("month").isin(months)) if months else before.limit(0)
        others = before.join(renewed, "month", "left_anti")
        fresh = dashboard_rows(tables.read("customer_months", changed, names), registrations.join(others, "month", "left_anti"))
        tables.replace("dashboard", others.unionByName(fresh))
        tables.taken["micro-batch"] = epoch
        tables.complete()

    query = (version_changes(versions, ["kind", "id"]).writeStream.queryName("kpi_dashboard").outputMode("update").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).foreachBatch(add).start())
    query.awaitTermination()


def read_dashboard(spark: SparkSession, out: str) -> DataFrame:
    """One row per month, as of the last complete micro-batch."""
    [(path, _)] = Snapshot(spark, out).parts["dashboard"].values()
    return spark.read.parquet(path).select(*DASHBOARD)
