"""Generate reproducible synthetic shop data at any size.

Every table starts from ``spark.range`` (split over tasks by Spark), and
every value is a column expression over hash draws (``functions.draws``),
so the same seed gives the same rows for any partitioning, another seed
gives other rows, and no Python runs per row.  Children pick their parents
uniformly with replacement through a dense parent index and an equi-join.

Parameters are validated on the driver before anything is written: an empty
parent table, an empty list or a reversed range is rejected.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType, StringType, StructField,
                               StructType, TimestampType)

from basketlake.functions.cleansing import LOYALTY_TIERS, SHOP_COUNTRIES
from basketlake.functions.draws import draw, flag, pick, sequence_key, uniform_int
from basketlake.functions.money import DISCOUNT, PRICE, VALID_DISCOUNTS, order_revenue
from basketlake.operators.sampling import pick_parents

PRODUCTS_SCHEMA = StructType([
    StructField("product_id", StringType()), StructField("category", StringType()),
    StructField("brand", StringType()), StructField("product_name", StringType()),
    StructField("unit_price", DecimalType(12, 2))])
CUSTOMERS_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("first_name", StringType()),
    StructField("last_name", StringType()), StructField("email", StringType()),
    StructField("country", StringType()), StructField("registration_date", DateType()),
    StructField("marketing_opt_in", BooleanType()), StructField("loyalty_tier", StringType())])
ORDERS_SCHEMA = StructType([
    StructField("order_id", StringType()), StructField("customer_id", StringType()),
    StructField("product_id", StringType()), StructField("order_date", DateType()),
    StructField("quantity", IntegerType()), StructField("unit_price", DecimalType(12, 2)),
    StructField("discount", DecimalType(3, 2)), StructField("revenue", DecimalType(18, 2))])
EVENTS_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("customer_id", StringType()),
    StructField("page", StringType()), StructField("event_time", TimestampType())])
CAMPAIGNS_SCHEMA = StructType([
    StructField("campaign_id", StringType()), StructField("channel", StringType()),
    StructField("cost", DecimalType(12, 2))])

# Given names and family names for generated customers (our own lists).
FIRST_NAMES = ["Anna", "Bram", "Chloe", "Daan", "Emma", "Finn", "Greta", "Hugo", "Ines", "Jonas",
               "Katrien", "Lucas", "Marie", "Noah", "Olivia", "Pieter", "Quinten", "Rosa", "Sem", "Tess"]
LAST_NAMES = ["Jansen", "Peeters", "Muller", "Martin", "de Vries", "Maes", "Schmidt", "Bernard", "Bakker",
              "Jacobs", "Schneider", "Dubois", "Visser", "Claes", "Fischer", "Durand", "Smit", "Goossens",
              "Weber", "Leroy"]

# Domains reserved for examples.
MAIL_DOMAINS = ["example.com", "example.org", "example.net"]

# Default pages of generated website events.
DEFAULT_PAGES = ["view", "click", "signup", "purchase", "error"]

# Cost range in euros per marketing channel for generated campaigns.
DEFAULT_CHANNEL_COSTS = {"email": (50, 2000), "search": (500, 20000), "social": (200, 10000),
                         "display": (300, 15000), "affiliate": (100, 5000)}

# Order generation: quantity 1..5 and a day offset 0..730 after registration.
QUANTITY_RANGE = (1, 5)
ORDER_DAY_OFFSET = (0, 730)


@dataclass(frozen=True)
class CategorySpec:
    category: str
    brands: list[str]
    product_names: list[str]
    min_price: object
    max_price: object


def load_specs(specs: DataFrame) -> list[CategorySpec]:
    """Bring the catalogue spec (one row per category) to the driver and check it.

    The spec is a parameter table that people keep by hand, not data.
    """
    rows = specs.select("category", "brands", "product_names", "min_price", "max_price").collect()
    if not rows:
        raise ValueError("catalogue spec is empty")
    out = []
    for r in sorted(rows, key=lambda r: r["category"]):
        if not r["brands"] or not r["product_names"]:
            raise ValueError(f"category {r['category']!r} has an empty brand or name list")
        if r["min_price"] is None or r["max_price"] is None or r["min_price"] > r["max_price"]:
            raise ValueError(f"category {r['category']!r} has an invalid price range")
        out.append(CategorySpec(r["category"], list(r["brands"]), list(r["product_names"]),
                                r["min_price"], r["max_price"]))
    return out


def _check_count(n: int, what: str) -> None:
    if n < 0:
        raise ValueError(f"{what} must not be negative")


def generate_products(spark: SparkSession, specs: list[CategorySpec], n: int, seed: int) -> DataFrame:
    """N products: a category, then a brand, a name and a price valid for it."""
    _check_count(n, "number of products")
    rows = spark.range(1, n + 1).withColumnRenamed("id", "row_no")
    r = F.col("row_no")
    cats = F.array(*[F.lit(s.category) for s in specs])
    brands = F.create_map(*[x for s in specs for x in (F.lit(s.category), F.array(*[F.lit(b) for b in s.brands]))])
    names = F.create_map(*[x for s in specs for x in (F.lit(s.category),
                                                     F.array(*[F.lit(p) for p in s.product_names]))])
    lo = F.create_map(*[x for s in specs for x in (F.lit(s.category), F.lit(int(round(s.min_price * 100))))])
    hi = F.create_map(*[x for s in specs for x in (F.lit(s.category), F.lit(int(round(s.max_price * 100))))])
    with_cat = rows.withColumn("category", pick(draw(seed, "products", "category", r), cats))
    cat = F.col("category")
    cents = uniform_int(draw(seed, "products", "unit_price", r), F.element_at(lo, cat).cast("bigint"),
                        F.element_at(hi, cat).cast("bigint"))
    return with_cat.select(
        sequence_key("P", r).alias("product_id"), cat,
        pick(draw(seed, "products", "brand", r), F.element_at(brands, cat)).alias("brand"),
        pick(draw(seed, "products", "product_name", r), F.element_at(names, cat)).alias("product_name"),
        (cents.cast("decimal(20,0)") / 100).cast(PRICE).alias("unit_price"))


def generate_customers(spark: SparkSession, n: int, seed: int, as_of: dt.date,
                       countries: list[str] = SHOP_COUNTRIES, tiers: list[str] = LOYALTY_TIERS,
                       opt_in_rate: float = 0.65, years_back: int = 5,
                       first_names: list[str] | DataFrame = FIRST_NAMES,
                       last_names: list[str] | DataFrame = LAST_NAMES) -> DataFrame:
    """N customers; identity, country, registration, consent and tier drawn independently.

    Registration is uniform over the ``years_back`` years up to ``as_of``.
    Names come from lists, or from one-column tables when there are many.
    """
    _check_count(n, "number of customers")
    if not countries or not tiers:
        raise ValueError("country and tier lists must not be empty")
    if not 0 <= opt_in_rate <= 1:
        raise ValueError("opt-in rate must lie in [0, 1]")
    r = F.col("row_no")
    as_of_c = F.lit(str(as_of)).cast("date")
    start = F.add_months(as_of_c, -12 * years_back)
    offset = uniform_int(draw(seed, "customers", "registration_date", r), 0, F.datediff(as_of_c, start))
    rows = spark.range(1, n + 1).withColumnRenamed("id", "row_no")
    for column, names in [("first_name", first_names), ("last_name", last_names)]:
        rows = _with_name(rows, column, names, draw(seed, "customers", column, r))
    address = draw(seed, "customers", "email", r)
    return rows.select(
        sequence_key("C", r).alias("customer_id"), "first_name", "last_name",
        F.concat(F.lit("c"), F.lower(F.hex(address)), F.lit("@"), pick(address, MAIL_DOMAINS)).alias("email"),
        pick(draw(seed, "customers", "country", r), countries).alias("country"),
        F.date_add(start, offset.cast("int")).alias("registration_date"),
        flag(draw(seed, "customers", "marketing_opt_in", r), opt_in_rate).alias("marketing_opt_in"),
        pick(draw(seed, "customers", "loyalty_tier", r), tiers).alias("loyalty_tier"))


def _with_name(rows: DataFrame, column: str, names: list[str] | DataFrame, h: F.Column) -> DataFrame:
    if isinstance(names, DataFrame):
        _require_rows(names, column)
        return pick_parents(rows.withColumn("__h", h), "__h", names.toDF(column), column, []).drop("__h")
    if not names:
        raise ValueError(f"no {column} to draw from")
    return rows.withColumn(column, pick(h, names))


def generate_orders(spark: SparkSession, customers: DataFrame, products: DataFrame, n: int, seed: int) -> DataFrame:
    """N single-line orders over existing customers and products.

    Customer and product are drawn independently and uniformly with
    replacement; the order takes the product's price, a quantity 1..5, a
    discount of 0, 10 or 20 percent and a date 0..730 days after the
    customer registered.  Revenue is rounded half up to cents per order.
    """
    _check_count(n, "number of orders")
    _require_rows(customers, "customers")
    _require_rows(products, "products")
    r = F.col("row_no")
    base = spark.range(1, n + 1).withColumnRenamed("id", "row_no").select(
        r, draw(seed, "orders", "customer_id", r).alias("__hc"), draw(seed, "orders", "product_id", r).alias("__hp"))
    with_c = pick_parents(base, "__hc", customers, "customer_id", ["registration_date"])
    with_p = pick_parents(with_c, "__hp", products, "product_id", ["unit_price"])
    qty = uniform_int(draw(seed, "orders", "quantity", r), *QUANTITY_RANGE).cast("int")
    disc = pick(draw(seed, "orders", "discount", r), VALID_DISCOUNTS).cast(DISCOUNT)
    days = uniform_int(draw(seed, "orders", "order_date", r), *ORDER_DAY_OFFSET).cast("int")
    out = with_p.select(
        sequence_key("O", r).alias("order_id"), "customer_id", "product_id",
        F.date_add(F.col("registration_date").cast("date"), days).alias("order_date"),
        qty.alias("quantity"), F.col("unit_price").cast(PRICE).alias("unit_price"), disc.alias("discount"))
    return out.withColumn("revenue", order_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount")))


def generate_website_events(spark: SparkSession, customers: DataFrame, n: int, seed: int,
                            pages: list[str] = DEFAULT_PAGES, start: dt.datetime = dt.datetime(2024, 1, 1),
                            end: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """N page events for customers registered before ``end``'s date.

    Times are whole seconds in [max(start, registration midnight), end).
    """
    _check_count(n, "number of events")
    if not pages:
        raise ValueError("page list must not be empty")
    if not start < end:
        raise ValueError("event window must have start before end")
    end_day = F.lit(end.date().isoformat()).cast("date")
    eligible = customers.filter(F.col("registration_date") < end_day).select("customer_id", "registration_date")
    _require_rows(eligible, "customers registered before the end of the window")
    r = F.col("row_no")
    base = spark.range(1, n + 1).withColumnRenamed("id", "row_no").select(
        r, draw(seed, "website_events", "customer_id", r).alias("__hc"))
    picked = pick_parents(base, "__hc", eligible, "customer_id", ["registration_date"])
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    end_s = int(end.replace(tzinfo=dt.timezone.utc).timestamp())
    low = F.greatest(F.lit(start_s), F.unix_timestamp(F.col("registration_date").cast("timestamp")))
    secs = uniform_int(draw(seed, "website_events", "event_time", r), low, F.lit(end_s - 1))
    return picked.select(sequence_key("E", r).alias("event_id"), "customer_id",
                         pick(draw(seed, "website_events", "page", r), pages).alias("page"),
                         F.timestamp_seconds(secs).alias("event_time"))


def generate_campaigns(spark: SparkSession, n: int, seed: int,
                       channel_costs: dict[str, tuple[int, int]] = DEFAULT_CHANNEL_COSTS) -> DataFrame:
    """N campaigns with a channel and a cost (whole cents) within that channel's range."""
    _check_count(n, "number of campaigns")
    if not channel_costs:
        raise ValueError("channel list must not be empty")
    for ch, (lo, hi) in channel_costs.items():
        if lo < 0 or lo > hi:
            raise ValueError(f"channel {ch!r} has a negative or reversed cost range")
    channels = sorted(channel_costs)
    r = F.col("row_no")
    lo = F.create_map(*[x for c in channels for x in (F.lit(c), F.lit(int(channel_costs[c][0] * 100)))])
    hi = F.create_map(*[x for c in channels for x in (F.lit(c), F.lit(int(channel_costs[c][1] * 100)))])
    with_ch = spark.range(1, n + 1).withColumnRenamed("id", "row_no").withColumn(
        "channel", pick(draw(seed, "campaigns", "channel", r), channels))
    ch = F.col("channel")
    cents = uniform_int(draw(seed, "campaigns", "cost", r), F.element_at(lo, ch).cast("bigint"),
                        F.element_at(hi, ch).cast("bigint"))
    return with_ch.select(sequence_key("M", r).alias("campaign_id"), ch,
                          (cents.cast("decimal(20,0)") / 100).cast(PRICE).alias("cost"))


def _require_rows(df: DataFrame, what: str) -> None:
    if df.limit(1).count() == 0:
        raise ValueError(f"no {what} to draw from")



def generate_shop_dataset(spark: SparkSession, specs: list[CategorySpec], out_root: str, seed: int,
                          as_of: dt.date, products: int = 500, customers: int = 100_000,
                          orders: int = 100_000, campaigns: int = 100, events: int = 200_000) -> DataFrame:
    """Generate all five tables as CSV folders below ``out_root``.

    Orders are drawn over the customers and products read back from their
    written CSV folders (by column name), events over those customers.
    Returns one row per table with the number of rows written.
    """
    from basketlake.sources.csv_tables import read_csv, write_csv

    for what, n in [("products", products), ("customers", customers), ("orders", orders),
                    ("campaigns", campaigns), ("events", events)]:
        _check_count(n, f"number of {what}")
    if products == 0 or customers == 0:
        raise ValueError("orders and events need at least one product and one customer")
    root = out_root.rstrip("/")
    written = {}
    written["products"] = write_csv(generate_products(spark, specs, products, seed), f"{root}/products")
    written["customers"] = write_csv(generate_customers(spark, customers, seed, as_of), f"{root}/customers")
    cust = read_csv(spark, f"{root}/customers", CUSTOMERS_SCHEMA)
    prod = read_csv(spark, f"{root}/products", PRODUCTS_SCHEMA)
    written["orders"] = write_csv(generate_orders(spark, cust, prod, orders, seed), f"{root}/orders")
    written["campaigns"] = write_csv(generate_campaigns(spark, campaigns, seed), f"{root}/campaigns")
    window_end = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    window_start = dt.datetime.combine(as_of.replace(year=as_of.year - 2), dt.time())
    written["website_events"] = write_csv(
        generate_website_events(spark, cust, events, seed, start=window_start, end=window_end),
        f"{root}/website_events")
    return spark.createDataFrame([(k, v) for k, v in written.items()], "table_name string, rows bigint")
