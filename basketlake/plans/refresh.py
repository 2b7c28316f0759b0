"""Bring every silver and gold table up to date with newly landed loads.

A run reads only the rows of loads it has not taken in yet and follows their
effects: a new version of a customer, product or campaign can admit or remove
orders, visits and links that landed long before; a changed order changes its
months, its buyer and its campaigns.  At each step the rows concerned are set
apart, worked out anew by the same rules as a full build, and put in place of
the old ones; all others are left as they are.  The first run takes in all
loads and is the full build: it has nothing to compare or to set apart, so it
writes every table once and follows no effects.

Silver tables are kept together with the current rows that fail their rules,
since a later load can make those valid.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlake.functions.cleansing import norm_id
from basketlake.operators.rules import FAILED
from basketlake.plans import gold_customers as GC
from basketlake.plans import gold_sales as GS
from basketlake.plans import gold_web as GW
from basketlake.plans import silver as S
from basketlake.session import ensure_utc
from basketlake.sources.landed import LOADED_TABLES, read_landed
from basketlake.sources.snapshots import Snapshot

REPORT = "table_name string, inserted bigint, updated bigint, deleted bigint, rows bigint"
KEYS = {
    "silver_customers": ["customer_id"], "silver_products": ["product_id"], "silver_campaigns": ["campaign_id"],
    "silver_orders": ["order_id"], "silver_order_campaigns": ["order_id", "campaign_id"], "silver_website_events": ["event_id"],
    "revenue_by_month_category": ["month", "category"], "marketing_roi_by_campaign": ["campaign_id"],
    "customer_lifetime_value": ["customer_id"], "conversion_rate_daily": ["day"], "average_order_value_by_month": ["month"],
    "repeat_purchase_rate_by_month": ["month"], "customer_summary": ["customer_id"],
}
SILVER_COLUMNS = {
    "silver_customers": S.SILVER_CUSTOMER_COLUMNS, "silver_products": S.SILVER_PRODUCT_COLUMNS,
    "silver_campaigns": S.SILVER_CAMPAIGN_COLUMNS, "silver_orders": S.SILVER_ORDER_COLUMNS,
    "silver_order_campaigns": ["order_id", "campaign_id"], "silver_website_events": S.SILVER_EVENT_COLUMNS,
}


def order_month() -> Column:
    return F.coalesce(GS.month_of().cast("string"), F.lit("undated"))


def event_month() -> Column:
    return F.trunc(F.to_date("event_time"), "month").cast("string")


def _valid(rows: DataFrame) -> DataFrame:
    return rows.filter(F.size(FAILED) == 0) if FAILED in rows.columns else rows


def _among(rows: DataFrame, ids: DataFrame, *keys: str) -> DataFrame:
    """``rows`` whose keys are in ``ids``; the ids are few, so Spark need not shuffle the rows."""
    return rows.join(ids.select(*keys).distinct(), list(keys), "left_semi")


def _ids(key: str, *found: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [f.select(key) for f in found]).distinct()


def _changed(old: DataFrame, new: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``old`` and ``new`` version (null if none) of all valid rows that differ in ``columns``."""
    sides = [_valid(rows).select(F.struct(*keys).alias("key"), F.struct(*columns).alias(side)) for rows, side in ((old, "old"), (new, "new"))]
    return sides[0].join(sides[1], "key", "full").filter(~F.col("old").eqNullSafe(F.col("new")))


def _either(changed: DataFrame, value: str) -> DataFrame:
    """A column of the old and the new versions, each value once."""
    return changed.select(F.explode(F.array(f"old.{value}", f"new.{value}")).alias(value)).filter(F.col(value).isNotNull()).distinct()


def together(spark: SparkSession, *steps: Callable) -> list:
    """Results of steps that do not need each other; their Spark jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


class Refresh:
    """One run over the loads that ``state_root`` has not taken in."""

    def __init__(self, spark: SparkSession, landing_root: str, state_root: str, up_to: int | None, as_of: dt.date | str):
        self.spark, self.as_of, self.state = spark, as_of, Snapshot(spark, state_root)
        self.raw = {name: read_landed(spark, landing_root, name) for name in LOADED_TABLES}
        self.specs = read_landed(spark, landing_root, "category_specs")
        self.first = not self.state.parts
        self.new = {}
        for name, rows in self.raw.items():
            later = F.col("batch_id") > self.state.taken.get(name, -1)
            self.new[name] = rows.filter(later if up_to is None else later & (F.col("batch_id") <= up_to))
        self.like: dict[str, DataFrame] = {}
        self.counts: dict[str, tuple[int, int, int]] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Rows that several steps look at, written once; later plans start from them."""
        return self.state.step(rows)

    def only(self, rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
        """The ``rows`` that a step concerns; in the first run that is all of them."""
        return rows if self.first else _among(rows, ids, key)

    def touched(self, ids: DataFrame) -> DataFrame:
        """Keys whose rows are worked out anew; the first run does not look at them.

        They are written so that Spark knows how few they are, and sends them
        to the rows of large tables rather than shuffling those.
        """
        return ids if self.first else self.keep(ids)

    def put(self, name: str, old: DataFrame, new: DataFrame, part: Column | None = None) -> tuple[DataFrame, DataFrame]:
        """Replace the ``old`` rows of a table by ``new`` ones and count what changed.

        Returns the whole table as it is now, and the valid rows that changed.
        """
        keys, silver = KEYS[name], name in SILVER_COLUMNS
        columns = SILVER_COLUMNS.get(name, [c for c in new.columns if c not in keys])
        extra = ["category"] if name == "silver_orders" else []
        if self.first:
            self.like[name] = new
            self.state.replace(name, new, part)
            self.counts[name] = self.state.rows(name), 0, 0
            version = F.struct(*columns, *extra)
            return self.table(name), _valid(self.table(name)).select(
                F.struct(*keys).alias("key"), F.when(F.lit(False), version).alias("old"), version.alias("new"))
        new = self.keep(new)
        changed = _changed(old, new, keys, [*columns, *extra])
        changed = self.keep(changed) if silver else changed
        before, after = F.col("old").isNull(), F.col("new").isNull()
        self.counts[name] = tuple(changed.agg(F.count_if(before), F.count_if(
            ~before & ~after & ~F.struct(*[F.col(f"old.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"new.{c}") for c in columns]))),
            F.count_if(after)).first())
        self.like[name] = new
        parts, touched = None, old.select(*keys).union(new.select(*keys))
        if part is not None:
            parts = [r[0] for r in old.select(part.alias("part")).union(new.select(part.alias("part"))).distinct().collect()]
        # Rows that fail their rules can change without a change among the valid ones.
        if name not in self.state.parts or any(self.counts[name]) or silver and not touched.isEmpty():
            same = reduce(Column.__and__, [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
            rest = self.state.read(name, new, parts).alias("a").join(touched.alias("b"), same, "left_anti")
            self.state.replace(name, rest.select(*new.columns).union(new), part, parts)
        return self.table(name), changed

    def table(self, name: str, parts: DataFrame | None = None) -> DataFrame:
        """A table as it is now, or only the partitions named by the dates in ``parts``."""
        return self.state.read(name, self.like[name], None if parts is None else [str(r[0]) for r in parts.collect()])

    # ------------------------------------------------------------------ silver
    def dimension(self, source: str, key: str, current) -> tuple[DataFrame, DataFrame]:
        """Newer versions of a source's keys, judged by ``current(raw)``, in place of the older ones."""
        name = f"silver_{source}"
        arrived = self.new[source]
        cleansed = {"customers": S.cleanse_customers, "products": S.cleanse_products, "campaigns": S.cleanse_campaigns}[source](arrived)
        stored = self.state.read(name, current(arrived))
        old = self.keep(_among(stored, self.touched(_ids(key, cleansed)), key))
        versions = old.select(*arrived.columns).unionByName(arrived)
        self.state.append(f"unkeyed_{source}", S.key_rejects(cleansed, key))
        return self.put(name, old, current(versions))

    def orders(self, customers, changed_customers, products, changed_products) -> tuple[DataFrame, DataFrame]:
        arrived = self.new["retail_orders"]
        cleansed = S.cleanse_orders(arrived)

        def checked(versions: DataFrame) -> DataFrame:
            named = S.cleanse_orders(versions)
            rows = S.check_orders(S.current_orders(versions), self.only(_valid(customers), named, "customer_id"),
                                  self.only(_valid(products), named, "product_id"), self.as_of)
            return rows.select(*arrived.columns, "revenue", "category", FAILED)

        stored = self.state.read("silver_orders", checked(arrived))
        # Orders are found by their ids alone, so that whole rows are matched once.
        of_parents = [_among(stored.select("order_id", *ids.columns), ids, *ids.columns) for ids in (changed_customers, changed_products)]
        old = self.keep(_among(stored, self.touched(_ids("order_id", cleansed, *of_parents)), "order_id"))
        self.state.append("unkeyed_retail_orders", S.key_rejects(cleansed, "order_id"))
        return self.put("silver_orders", old, checked(old.select(*arrived.columns).unionByName(arrived)), order_month())

    def events(self, customers, changed_customers) -> tuple[DataFrame, DataFrame]:
        first = self.touched(S.first_events(self.new["website_events"]))

        def checked(events: DataFrame) -> DataFrame:
            return S.check_events(events, self.only(_valid(customers), events, "customer_id")).select(*S.SILVER_EVENT_COLUMNS, FAILED)

        stored = self.state.read("silver_website_events", checked(first))
        seen = _among(stored.select("event_id"), first, "event_id")
        old = self.keep(_among(stored, changed_customers, "customer_id"))
        arrived = first.join(seen, "event_id", "left_anti")
        return self.put("silver_website_events", old, checked(old.drop(FAILED).unionByName(arrived)), event_month())

    def links(self, orders, changed_orders, campaigns, changed_campaigns) -> tuple[DataFrame, DataFrame]:
        arrived = self.new["order_campaigns"].select(norm_id("order_id").alias("order_id"), norm_id("campaign_id").alias("campaign_id"))

        def checked(links: DataFrame) -> DataFrame:
            return S.checked_order_campaigns(links, self.only(_valid(orders), links, "order_id"), _valid(campaigns))

        stored = self.state.read("silver_order_campaigns", checked(arrived))
        marked = stored
        for k, ids in enumerate([self.touched(_ids("order_id", arrived, changed_orders)), changed_campaigns]):
            marked = marked.join(ids.withColumn(f"hit{k}", F.lit(True)), ids.columns[0], "left")
        old = self.keep(marked.filter("hit0 or hit1").select(*stored.columns))
        return self.put("silver_order_campaigns", old, checked(old.drop(FAILED).union(arrived)))

    # ------------------------------------------------------------------ gold
    def gold(self, name: str, touched: DataFrame, new: DataFrame) -> None:
        """Replace the rows of the ``touched`` months, days, campaigns or customers."""
        self.put(name, _among(self.state.read(name, new), touched, touched.columns[0]), new)

    def run(self) -> DataFrame:
        latest = reduce(DataFrame.union, [rows.agg(F.lit(name).alias("name"), F.max("batch_id").alias("load")) for name, rows in self.new.items()])
        taken = {r.name: r.load for r in latest.collect() if r.load is not None}
        if taken:
            self.take_in()
            self.state.taken |= taken
            self.state.complete()
        return self.spark.createDataFrame([(name, *self.counts.get(name, (0, 0, 0)), self.state.rows(name)) for name in KEYS], REPORT)

    def take_in(self) -> None:
        (customers, new_customers), (products, new_products), (campaigns, new_campaigns) = together(
            self.spark, lambda: self.dimension("customers", "customer_id", lambda raw: S.current_customers(raw, self.as_of)),
            lambda: self.dimension("products", "product_id", lambda raw: S.current_products(raw, self.specs)),
            lambda: self.dimension("campaigns", "campaign_id", S.current_campaigns))

        def differ(changed: DataFrame, key: str, column: str | None = None) -> DataFrame:
            """Keys that became valid or invalid, or changed in a column that their orders and visits depend on."""
            other = F.col("old").isNull() | F.col("new").isNull()
            if column:
                other |= ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
            return self.touched(changed.filter(other).select(f"key.{key}"))

        registered = differ(new_customers, "customer_id", "registration_date")
        (orders, new_orders), (events, new_events) = together(
            self.spark, lambda: self.orders(customers, registered, products, differ(new_products, "product_id", "category")),
            lambda: self.events(customers, registered))
        links, new_links = self.links(orders, differ(new_orders, "order_id"), campaigns, differ(new_campaigns, "campaign_id"))
        customers, campaigns, orders, events, links = map(_valid, (customers, campaigns, orders, events, links))
        buyers = _ids("customer_id", new_customers.select("key.customer_id"), _either(new_orders, "customer_id"))

        def by_month() -> None:
            months = self.touched(_either(new_orders, "order_date").select(GS.month_of().alias("month")).distinct())
            sold = orders if self.first else _valid(self.table("silver_orders", months))
            self.gold("revenue_by_month_category", months, GS.revenue_by_month_category(sold))
            self.gold("average_order_value_by_month", months, GS.average_order_value_by_month(sold))
            self.gold("repeat_purchase_rate_by_month", months, GS.repeat_purchase_rate_by_month(sold))

        def by_day() -> None:
            days = self.touched(_either(new_events, "event_time").select(F.to_date("event_time").alias("day")).distinct())
            visits = events if self.first else _valid(self.table("silver_website_events", days.select(F.trunc("day", "month")).distinct()))
            visits = self.only(visits.withColumn("day", F.to_date("event_time")), days, "day").drop("day")
            self.gold("conversion_rate_daily", days, GW.conversion_rate_daily(visits))

        def by_campaign() -> None:
            of_orders = _among(links, new_orders.select("key.order_id"), "order_id")
            touched = self.touched(_ids("campaign_id", new_campaigns.select("key.campaign_id"), new_links.select("key.campaign_id"), of_orders))
            counted = self.only(links, touched, "campaign_id")
            self.gold("marketing_roi_by_campaign", touched, GC.marketing_roi_by_campaign(
                self.only(campaigns, touched, "campaign_id"), counted, self.only(orders, counted, "order_id")))

        def by_customer() -> None:
            bought = self.touched(buyers)
            self.gold("customer_lifetime_value", bought, GS.customer_lifetime_value(
                self.only(customers, bought, "customer_id"), self.only(orders, bought, "customer_id"), self.as_of))

        def by_visitor() -> None:
            seen = self.touched(_ids("customer_id", buyers, _either(new_events, "customer_id")))
            self.gold("customer_summary", seen, GC.customer_summary(*[self.only(rows, seen, "customer_id") for rows in (customers, orders, events)]))

        together(self.spark, by_month, by_day, by_campaign, by_customer, by_visitor)


def refresh_tables(spark: SparkSession, landing_root: str, state_root: str, up_to: int | None = None,
                   as_of: dt.date | str = S.DEFAULT_AS_OF) -> DataFrame:
    """Take in all loads (or those up to ``up_to``) that the tables below ``state_root`` lack.

    Returns, per table, how many keys were inserted, updated and deleted, and
    the rows it has now.  Without new loads nothing is written.  A run that
    fails leaves the tables as they were, and the next one starts again.
    """
    ensure_utc(spark)
    return Refresh(spark, landing_root, state_root, up_to, as_of).run()


def refreshed_table(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The valid rows of a table as of the last complete run."""
    paths = [path for path, _ in Snapshot(spark, state_root).parts[name].values()]
    rows = _valid(spark.read.parquet(*paths))
    return rows.select(*SILVER_COLUMNS.get(name, rows.columns))


def quarantined_rows(spark: SparkSession, state_root: str, name: str) -> DataFrame:
    """The current rows of a silver table that fail a rule, with the rules."""
    paths = [path for path, _ in Snapshot(spark, state_root).parts[name].values()]
    return spark.read.parquet(*paths).filter(F.size(FAILED) > 0)
