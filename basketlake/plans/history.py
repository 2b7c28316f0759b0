"""Histories across loads: customer attribute periods (type 2), catalogue
price periods, orders priced off-catalogue, and people behind several
customer ids.

Per-key windows here run over the versions of one customer or product,
which grow with the number of loads that changed it, not with data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.cleansing import norm_id, well_formed_key
from basketlake.functions.money import PRICE
from basketlake.operators.components import connected_components
from basketlake.operators.versions import latest_version
from basketlake.plans.silver import cleanse_customers, cleanse_products, with_silver

# Loads are numbered in days from this date: load b lands on LOAD_EPOCH + b days.
LOAD_EPOCH = "2024-01-01"


def change_periods(versions: DataFrame, key: str, order: str, tracked: list[str]) -> DataFrame:
    """Collapse consecutive versions with equal ``tracked`` values (nulls equal).

    Returns the first version of each period plus ``__next``, the ``order``
    value where the next period starts (null for the last).
    """
    w = Window.partitionBy(key).orderBy(order)
    same = None
    for c in tracked:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    starts = versions.withColumn("__start", F.row_number().over(w) == 1).withColumn(
        "__start", F.col("__start") | ~F.coalesce(same, F.lit(False)))
    periods = starts.filter(F.col("__start")).drop("__start")
    return periods.withColumn("__next", F.lead(order).over(Window.partitionBy(key).orderBy(order)))


# --------------------------------------------------------------------------- customers

HISTORY_TRACKED = ["email", "country", "loyalty_tier", "marketing_opt_in"]


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """Type-2 periods of email, country, tier and consent per customer."""
    cleansed = cleanse_customers(raw_customers).filter(well_formed_key("customer_id", "C"))
    per_load = latest_version(cleansed, ["customer_id", "batch_id"])
    periods = change_periods(per_load, "customer_id", "batch_id", HISTORY_TRACKED)
    return periods.select("customer_id", *HISTORY_TRACKED, F.col("batch_id").alias("valid_from_batch"),
                          F.col("__next").cast("int").alias("valid_to_batch"),
                          F.col("__next").isNull().alias("is_current"))


CUSTOMER_HISTORY_SQL = with_silver("""
, v AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, batch_id ORDER BY loaded_at DESC NULLS LAST,
        first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST, country NULLS FIRST,
        registration_date NULLS FIRST, marketing_opt_in NULLS FIRST, loyalty_tier NULLS FIRST) AS rn
    FROM sc_norm WHERE regexp_full_match(customer_id, 'C[0-9]{6,}')) WHERE rn = 1),
x AS (SELECT *, row_number() OVER w AS k, lag(email) OVER w AS pe, lag(country) OVER w AS pc,
             lag(loyalty_tier) OVER w AS pt, lag(marketing_opt_in) OVER w AS po
      FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY batch_id)),
p AS (SELECT * FROM x WHERE k = 1 OR email IS DISTINCT FROM pe OR country IS DISTINCT FROM pc
                         OR loyalty_tier IS DISTINCT FROM pt OR marketing_opt_in IS DISTINCT FROM po)
SELECT customer_id, email, country, loyalty_tier, marketing_opt_in, batch_id AS valid_from_batch,
       lead(batch_id) OVER (PARTITION BY customer_id ORDER BY batch_id) AS valid_to_batch,
       lead(batch_id) OVER (PARTITION BY customer_id ORDER BY batch_id) IS NULL AS is_current
FROM p
""")


# --------------------------------------------------------------------------- prices

def _load_date(batch: Column) -> Column:
    return F.date_add(F.lit(LOAD_EPOCH).cast("date"), batch.cast("int"))


def product_price_history(raw_products: DataFrame) -> DataFrame:
    """Catalogue price periods per product, from the load that set each price."""
    priced = cleanse_products(raw_products).filter(well_formed_key("product_id", "P") & (F.col("unit_price") > 0))
    per_load = latest_version(priced, ["product_id", "batch_id"])
    periods = change_periods(per_load, "product_id", "batch_id", ["unit_price"])
    return periods.select("product_id", "unit_price", _load_date(F.col("batch_id")).alias("valid_from"),
                          F.when(F.col("__next").isNotNull(), _load_date(F.col("__next"))).alias("valid_to"))


PRODUCT_PRICE_HISTORY_SQL = with_silver("""
, v AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, batch_id ORDER BY loaded_at DESC NULLS LAST,
        category NULLS FIRST, brand NULLS FIRST, product_name NULLS FIRST, unit_price NULLS FIRST) AS rn
    FROM sp_norm WHERE regexp_full_match(product_id, 'P[0-9]{6,}') AND unit_price > 0) WHERE rn = 1),
x AS (SELECT *, row_number() OVER w AS k, lag(unit_price) OVER w AS pp
      FROM v WINDOW w AS (PARTITION BY product_id ORDER BY batch_id)),
p AS (SELECT * FROM x WHERE k = 1 OR unit_price IS DISTINCT FROM pp),
price_history AS (
  SELECT product_id, unit_price, DATE '2024-01-01' + batch_id AS valid_from,
         DATE '2024-01-01' + lead(batch_id) OVER (PARTITION BY product_id ORDER BY batch_id) AS valid_to
  FROM p)
SELECT * FROM price_history
""")


def order_price_mismatch(orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Valid orders whose price differs from the catalogue price on the order date.

    Each order meets the price periods of its own product (an equi-join on
    the product, then a date-range condition); the first period also covers
    earlier dates.
    """
    first = Window.partitionBy("product_id").orderBy("valid_from")
    periods = (price_history.withColumn("__from", F.when(F.row_number().over(first) > 1, F.col("valid_from")))
               .select("product_id", F.col("unit_price").alias("catalogue_price"), "__from",
                       F.col("valid_to").alias("__to")))
    o = orders.select("order_id", "product_id", "order_date", "unit_price")
    cond = ((o["product_id"] == periods["product_id"])
            & (periods["__from"].isNull() | (periods["__from"] <= o["order_date"]))
            & (periods["__to"].isNull() | (o["order_date"] < periods["__to"])))
    j = o.join(periods, cond, "left").select(o["order_id"], o["product_id"], o["order_date"], o["unit_price"],
                                              periods["catalogue_price"])
    return (j.filter(F.col("catalogue_price").isNull() | (F.col("unit_price") != F.col("catalogue_price")))
            .withColumn("difference", (F.col("unit_price") - F.col("catalogue_price")).cast("decimal(13,2)"))
            .withColumn("catalogue_price", F.col("catalogue_price").cast(PRICE)))


ORDER_PRICE_MISMATCH_SQL = PRODUCT_PRICE_HISTORY_SQL.replace("SELECT * FROM price_history", """
, ph AS (SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id ORDER BY valid_from) > 1 THEN valid_from END AS f
         FROM price_history)
SELECT o.order_id, o.product_id, o.order_date, o.unit_price, ph.unit_price AS catalogue_price,
       CAST(o.unit_price - ph.unit_price AS DECIMAL(13,2)) AS difference
FROM silver_orders o LEFT JOIN ph ON ph.product_id = o.product_id
     AND (ph.f IS NULL OR ph.f <= o.order_date) AND (ph.valid_to IS NULL OR o.order_date < ph.valid_to)
WHERE ph.unit_price IS NULL OR o.unit_price <> ph.unit_price
""")


# --------------------------------------------------------------------------- identities

def email_links(raw_customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Customer-id nodes and (id, email) links from every raw customer row."""
    ids = raw_customers.select(norm_id("customer_id").alias("customer_id"), "email")
    ids = ids.filter(well_formed_key("customer_id", "C"))
    nodes = ids.select("customer_id").distinct()
    email = F.lower(F.trim(F.col("email")))
    links = (ids.select("customer_id", email.alias("email"))
             .filter(F.col("email").isNotNull() & (F.col("email") != "") & F.col("email").contains("@"))
             .distinct())
    return nodes, links


def customer_identity_resolution(raw_customers: DataFrame) -> DataFrame:
    """Map every customer id to the smallest id of its shared-email group."""
    nodes, links = email_links(raw_customers)
    labels = connected_components(nodes, links, node="customer_id", via="email")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("person_id"), F.col("group_size").cast("bigint")))


CUSTOMER_IDENTITY_RESOLUTION_SQL = """
WITH RECURSIVE n AS (
  SELECT DISTINCT upper(trim(customer_id)) AS id FROM customers
  WHERE regexp_full_match(upper(trim(customer_id)), 'C[0-9]{6,}')),
e AS (
  SELECT DISTINCT upper(trim(customer_id)) AS id, lower(trim(email)) AS em FROM customers
  WHERE regexp_full_match(upper(trim(customer_id)), 'C[0-9]{6,}') AND contains(lower(trim(email)), '@')),
l AS (SELECT a.id AS a, b.id AS b FROM e a JOIN e b USING (em) WHERE a.id <> b.id),
r(a, b) AS (SELECT id, id FROM n UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS person_id, count(*)::BIGINT AS group_size FROM r GROUP BY a
"""
