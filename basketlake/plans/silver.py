"""Silver layer: one cleansed, current, valid row per business key.

Each landed table goes through the same steps: normalise (trim, case, blanks
to null, canonical spellings), drop rows whose key is malformed into
quarantine, keep the current version per key (highest load wins), validate
the current version against the rules, and quarantine it when a rule fails.
No older version ever replaces an invalid current one.

Conservation law, per table: raw rows = valid + quarantined + superseded.

Orders and page events are validated against their parents with left joins.
The same join carries the parent attributes that enrichment adds, so the
enriched facts cost no extra shuffle.  Anonymous page events (null
customer) join by made-up keys: a null join key would hash every
anonymous event into one reducer, and a branch beside the join would read
and sort all events a second time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.cleansing import (CHANNELS, LOYALTY_TIERS, SHOP_COUNTRIES, blank_to_null,
                                            canonical, norm_id, well_formed_key)
from basketlake.functions.money import DISCOUNT, PRICE, VALID_DISCOUNTS, order_revenue
from basketlake.functions.pages import clean_page, utm_campaign
from basketlake.operators.rules import FAILED, failed_rules, split_valid
from basketlake.operators.versions import first_arrival, latest_version

# The last day of landed history; later dates are in the future.
DEFAULT_AS_OF = dt.date(2025, 12, 31)

SILVER_CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "country", "registration_date",
                           "marketing_opt_in", "loyalty_tier", "batch_id"]
SILVER_PRODUCT_COLUMNS = ["product_id", "category", "brand", "product_name", "unit_price", "batch_id"]
SILVER_CAMPAIGN_COLUMNS = ["campaign_id", "channel", "cost", "batch_id"]
SILVER_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
                        "discount", "revenue", "batch_id"]
SILVER_EVENT_COLUMNS = ["event_id", "customer_id", "page", "campaign_id", "event_time", "batch_id"]


def _as_date(value: dt.date | str) -> F.Column:
    return F.lit(str(value)).cast("date")


def key_rejects(df: DataFrame, key: str) -> DataFrame:
    """Rows whose normalised key is null, empty or malformed."""
    rule = F.when(F.col(key).isNull() | (F.col(key) == ""), F.lit("missing_key")).otherwise(F.lit("bad_key"))
    return (df.filter(~F.coalesce(well_formed_key(key, _prefix(key)), F.lit(False)))
            .withColumn(FAILED, F.array(rule)))


def _prefix(key: str) -> str:
    return {"customer_id": "C", "product_id": "P", "campaign_id": "M", "order_id": "O", "event_id": "E"}[key]


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.filter(well_formed_key(key, _prefix(key)))


# --------------------------------------------------------------------------- customers

def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Normalised customer rows, all loads, same row count as ``raw``."""
    return raw.select(
        norm_id("customer_id").alias("customer_id"),
        blank_to_null("first_name").alias("first_name"),
        blank_to_null("last_name").alias("last_name"),
        F.lower(blank_to_null("email")).alias("email"),
        canonical(blank_to_null("country"), SHOP_COUNTRIES, keep_others=True).alias("country"),
        F.col("registration_date").cast("date").alias("registration_date"),
        F.col("marketing_opt_in").cast("boolean").alias("marketing_opt_in"),
        canonical(blank_to_null("loyalty_tier"), LOYALTY_TIERS, keep_others=False).alias("loyalty_tier"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("loaded_at"),
    )


def current_customers(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Current version per well-formed customer id, with its failed rules."""
    current = latest_version(_keyed(cleanse_customers(raw), "customer_id"), "customer_id")
    reg = F.col("registration_date")
    return current.withColumn(FAILED, failed_rules({
        "missing_registration": reg.isNull(),
        "future_registration": F.coalesce(reg > _as_date(as_of), F.lit(True)),
    }))


def silver_customers(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    valid, _ = split_valid(current_customers(raw, as_of))
    return valid.select(*SILVER_CUSTOMER_COLUMNS)


def quarantine_customers(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    _, rejected = split_valid(current_customers(raw, as_of))
    bad_keys = key_rejects(cleanse_customers(raw), "customer_id")
    cols = [*SILVER_CUSTOMER_COLUMNS, FAILED]
    return bad_keys.select(*cols).unionByName(rejected.select(*cols))


# --------------------------------------------------------------------------- products

def cleanse_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        norm_id("product_id").alias("product_id"),
        blank_to_null("category").alias("category"),
        blank_to_null("brand").alias("brand"),
        blank_to_null("product_name").alias("product_name"),
        F.col("unit_price").cast(PRICE).alias("unit_price"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("loaded_at"),
    )


def current_products(raw: DataFrame, specs: DataFrame) -> DataFrame:
    """Current version per product id, category spelled as in the specs.

    A category that the specs lack keeps its own text and fails the rules.

    The spec table has one row per category; it is joined by the lower-case
    name and Spark broadcasts it when its runtime size allows.
    """
    current = latest_version(_keyed(cleanse_products(raw), "product_id"), "product_id")
    spec_names = specs.select(F.lower(F.col("category")).alias("__cat"), F.col("category").alias("__spec"))
    joined = (current.join(spec_names, F.lower(current["category"]) == spec_names["__cat"], "left")
              .withColumn("category", F.coalesce("__spec", "category")))
    price = F.col("unit_price")
    return joined.withColumn(FAILED, failed_rules({
        "unknown_category": F.col("__spec").isNull(),
        "bad_price": F.coalesce(price <= 0, F.lit(True)),
    })).drop("__cat", "__spec")


def silver_products(raw: DataFrame, specs: DataFrame) -> DataFrame:
    valid, _ = split_valid(current_products(raw, specs))
    return valid.select(*SILVER_PRODUCT_COLUMNS)


def quarantine_products(raw: DataFrame, specs: DataFrame) -> DataFrame:
    _, rejected = split_valid(current_products(raw, specs))
    bad_keys = key_rejects(cleanse_products(raw), "product_id")
    cols = [*SILVER_PRODUCT_COLUMNS, FAILED]
    return bad_keys.select(*cols).unionByName(rejected.select(*cols))


# --------------------------------------------------------------------------- campaigns

def cleanse_campaigns(raw: DataFrame) -> DataFrame:
    channel = F.lower(F.trim(F.col("channel")))
    return raw.select(
        norm_id("campaign_id").alias("campaign_id"),
        F.when(channel.isin(*CHANNELS), channel).alias("channel"),
        F.col("cost").cast(PRICE).alias("cost"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("loaded_at"),
    )


def current_campaigns(raw: DataFrame) -> DataFrame:
    current = latest_version(_keyed(cleanse_campaigns(raw), "campaign_id"), "campaign_id")
    return current.withColumn(FAILED, failed_rules({
        "bad_cost": F.coalesce(F.col("cost") < 0, F.lit(True)),
    }))


def silver_campaigns(raw: DataFrame) -> DataFrame:
    valid, _ = split_valid(current_campaigns(raw))
    return valid.select(*SILVER_CAMPAIGN_COLUMNS)


def quarantine_campaigns(raw: DataFrame) -> DataFrame:
    _, rejected = split_valid(current_campaigns(raw))
    bad_keys = key_rejects(cleanse_campaigns(raw), "campaign_id")
    cols = [*SILVER_CAMPAIGN_COLUMNS, FAILED]
    return bad_keys.select(*cols).unionByName(rejected.select(*cols))


# --------------------------------------------------------------------------- orders

ORDER_RULES = ["bad_discount", "bad_price", "bad_quantity", "before_registration", "future_date",
               "missing_date", "unknown_customer", "unknown_product"]


def cleanse_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        norm_id("order_id").alias("order_id"),
        norm_id("customer_id").alias("customer_id"),
        norm_id("product_id").alias("product_id"),
        F.col("order_date").cast("date").alias("order_date"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast(PRICE).alias("unit_price"),
        F.col("discount").cast(DISCOUNT).alias("discount"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("loaded_at"),
    )


def order_rules(as_of: dt.date | str) -> dict[str, F.Column]:
    """Failure flags of an order joined to its parents.

    Expects ``registration_date``, ``__known_customer`` and
    ``__known_product`` from the parent joins.  Missing inputs fail.
    """
    date = F.col("order_date")
    qty = F.col("quantity")
    disc = F.col("discount")
    price = F.col("unit_price")
    return {
        "bad_discount": F.coalesce(~disc.isin(*[F.lit(d).cast(DISCOUNT) for d in VALID_DISCOUNTS]), F.lit(True)),
        "bad_price": F.coalesce(price <= 0, F.lit(True)),
        "bad_quantity": F.coalesce(~qty.between(1, 5), F.lit(True)),
        "before_registration": F.coalesce(date < F.col("registration_date"), F.lit(True)),
        "future_date": F.coalesce(date > _as_date(as_of), F.lit(True)),
        "missing_date": date.isNull(),
        "unknown_customer": F.col("__known_customer").isNull(),
        "unknown_product": F.col("__known_product").isNull(),
    }


CUSTOMER_ATTRIBUTES = ["country", "loyalty_tier", "registration_date", "marketing_opt_in"]
PRODUCT_ATTRIBUTES = ["category", "brand", "product_name"]


def check_orders(orders: DataFrame, customers: DataFrame, products: DataFrame,
                 as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Join current order versions to their silver parents and flag rules.

    ``orders`` are normalised rows with a well-formed key, one per order.
    The result keeps the parents' attributes for enrichment.
    """
    cust = customers.select("customer_id", *CUSTOMER_ATTRIBUTES, F.lit(True).alias("__known_customer"))
    prod = products.select("product_id", *PRODUCT_ATTRIBUTES, F.lit(True).alias("__known_product"))
    joined = orders.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    return (joined.withColumn(FAILED, failed_rules(order_rules(as_of)))
            .withColumn("revenue", F.when(F.size(FAILED) == 0,
                                          order_revenue(F.col("quantity"), F.col("unit_price"),
                                                        F.col("discount")))))


def current_orders(raw: DataFrame) -> DataFrame:
    return latest_version(_keyed(cleanse_orders(raw), "order_id"), "order_id")


def checked_orders(raw: DataFrame, customers: DataFrame, products: DataFrame,
                   as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return check_orders(current_orders(raw), customers, products, as_of)


def order_versions_by_load(raw: DataFrame, customers: DataFrame, products: DataFrame,
                           as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """The latest version of every order within each load that carried it, with its failed rules."""
    versions = latest_version(_keyed(cleanse_orders(raw), "order_id"), ["order_id", "batch_id"])
    return check_orders(versions, customers, products, as_of)


def silver_orders_from_checked(checked: DataFrame) -> DataFrame:
    valid, _ = split_valid(checked)
    return valid.select(*SILVER_ORDER_COLUMNS)


def enriched_from_checked(checked: DataFrame) -> DataFrame:
    valid, _ = split_valid(checked)
    return valid.select(*SILVER_ORDER_COLUMNS[:-1], *CUSTOMER_ATTRIBUTES[:2], "registration_date",
                        "marketing_opt_in", *PRODUCT_ATTRIBUTES)


def quarantine_orders_from(raw: DataFrame, checked: DataFrame) -> DataFrame:
    """Raw rows with a missing or malformed key, then invalid current orders."""
    bad_keys = key_rejects(cleanse_orders(raw), "order_id").select("order_id", "batch_id", FAILED)
    _, rejected = split_valid(checked)
    return bad_keys.unionByName(rejected.select("order_id", "batch_id", FAILED))


# --------------------------------------------------------------------------- website events

# Anonymous events spread over this many join keys.
ANONYMOUS_KEYS = 10_000


def cleanse_events(raw: DataFrame) -> DataFrame:
    return raw.select(
        norm_id("event_id").alias("event_id"),
        norm_id("customer_id").alias("customer_id"),
        F.col("page"),
        F.col("event_time").cast("timestamp").alias("event_time"),
        F.col("batch_id").cast("int").alias("batch_id"),
        F.col("loaded_at"),
    )


def first_events(raw: DataFrame) -> DataFrame:
    """First arrival per event id, with clean page and tracked campaign."""
    first = first_arrival(cleanse_events(raw), "event_id")
    return first.select("event_id", "customer_id", clean_page(F.col("page")).alias("page"),
                        utm_campaign(F.col("page")).alias("campaign_id"), "event_time", "batch_id")


def checked_events(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """First arrivals with failed rules and the visitor's attributes."""
    return check_events(first_events(raw), customers)


def check_events(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Join first arrivals to their visitors and flag rules."""
    cust = customers.select("customer_id", "registration_date", "country", "loyalty_tier",
                            F.lit(True).alias("__known_customer"))
    # Customer ids are trimmed, so none starts with a space.
    spread = F.pmod(F.xxhash64("page", "event_time"), F.lit(ANONYMOUS_KEYS))
    visitor = F.coalesce("customer_id", F.concat(F.lit(" "), spread))
    both = (events.withColumn("__visitor", visitor).join(cust.withColumnRenamed("customer_id", "__visitor"), "__visitor", "left")
            .drop("__visitor"))
    page = F.col("page")
    ident = F.col("customer_id").isNotNull()
    return both.withColumn(FAILED, failed_rules({
        "missing_page": page.isNull() | (page == ""),
        "unknown_customer": ident & F.col("__known_customer").isNull(),
        "before_registration": ident & F.coalesce(
            F.col("event_time") < F.col("registration_date").cast("timestamp"), F.lit(True)),
    }))


def silver_events_from_checked(checked: DataFrame) -> DataFrame:
    valid, _ = split_valid(checked)
    return valid.select(*SILVER_EVENT_COLUMNS)


def quarantine_events_from(checked: DataFrame) -> DataFrame:
    _, rejected = split_valid(checked)
    return rejected.select(*SILVER_EVENT_COLUMNS, FAILED)


# --------------------------------------------------------------------------- attribution

def checked_order_campaigns(raw: DataFrame, orders: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct normalised links with the reasons a link is dropped."""
    links = raw.select(norm_id("order_id").alias("order_id"), norm_id("campaign_id").alias("campaign_id")).distinct()
    known_o = orders.select("order_id", F.lit(True).alias("__known_order"))
    known_c = campaigns.select("campaign_id", F.lit(True).alias("__known_campaign"))
    joined = links.join(known_o, "order_id", "left").join(known_c, "campaign_id", "left")
    return joined.withColumn(FAILED, failed_rules({
        "missing_order_id": F.col("order_id").isNull() | (F.col("order_id") == ""),
        "missing_campaign_id": F.col("campaign_id").isNull() | (F.col("campaign_id") == ""),
        "unknown_order": F.col("__known_order").isNull(),
        "unknown_campaign": F.col("__known_campaign").isNull(),
    })).select("order_id", "campaign_id", FAILED)


def silver_order_campaigns_from_checked(checked: DataFrame) -> DataFrame:
    valid, _ = split_valid(checked)
    return valid.select("order_id", "campaign_id")


# --------------------------------------------------------------------------- reference SQL
# DuckDB SQL stating the silver tables over the landed tables (registered as
# views under their own names), at the default as_of.  Gold reference
# queries start with ``WITH`` + SILVER_SQL_CTES.  Remaining version ties are
# broken by the other normalised columns, as ``pick_version`` does.

SILVER_SQL_CTES = """
sc_norm AS (
  SELECT upper(trim(customer_id)) AS customer_id,
         nullif(trim(first_name), '') AS first_name,
         nullif(trim(last_name), '') AS last_name,
         lower(nullif(trim(email), '')) AS email,
         CASE lower(nullif(trim(country), ''))
           WHEN 'netherlands' THEN 'Netherlands' WHEN 'belgium' THEN 'Belgium'
           WHEN 'germany' THEN 'Germany' WHEN 'france' THEN 'France'
           ELSE nullif(trim(country), '') END AS country,
         registration_date, marketing_opt_in,
         CASE lower(nullif(trim(loyalty_tier), ''))
           WHEN 'bronze' THEN 'Bronze' WHEN 'silver' THEN 'Silver'
           WHEN 'gold' THEN 'Gold' WHEN 'platinum' THEN 'Platinum' END AS loyalty_tier,
         batch_id, loaded_at
  FROM customers),
sc_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
        country NULLS FIRST, registration_date NULLS FIRST, marketing_opt_in NULLS FIRST,
        loyalty_tier NULLS FIRST) AS rn
    FROM sc_norm WHERE regexp_full_match(customer_id, 'C[0-9]{6,}')) WHERE rn = 1),
silver_customers AS (
  SELECT customer_id, first_name, last_name, email, country, registration_date, marketing_opt_in,
         loyalty_tier, batch_id
  FROM sc_cur WHERE registration_date IS NOT NULL AND registration_date <= DATE '2025-12-31'),
sp_norm AS (
  SELECT upper(trim(product_id)) AS product_id, nullif(trim(category), '') AS category,
         nullif(trim(brand), '') AS brand, nullif(trim(product_name), '') AS product_name,
         unit_price, batch_id, loaded_at
  FROM products),
sp_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY batch_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, category NULLS FIRST, brand NULLS FIRST, product_name NULLS FIRST,
        unit_price NULLS FIRST) AS rn
    FROM sp_norm WHERE regexp_full_match(product_id, 'P[0-9]{6,}')) WHERE rn = 1),
silver_products AS (
  SELECT p.product_id, s.category, p.brand, p.product_name, p.unit_price, p.batch_id
  FROM sp_cur p JOIN category_specs s ON lower(p.category) = lower(s.category)
  WHERE p.unit_price > 0),
scm_norm AS (
  SELECT upper(trim(campaign_id)) AS campaign_id,
         CASE WHEN lower(trim(channel)) IN ('email', 'search', 'social', 'display', 'affiliate')
              THEN lower(trim(channel)) END AS channel,
         cost, batch_id, loaded_at
  FROM campaigns),
scm_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY batch_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, channel NULLS FIRST, cost NULLS FIRST) AS rn
    FROM scm_norm WHERE regexp_full_match(campaign_id, 'M[0-9]{6,}')) WHERE rn = 1),
silver_campaigns AS (
  SELECT campaign_id, channel, cost, batch_id FROM scm_cur WHERE cost >= 0),
so_norm AS (
  SELECT upper(trim(order_id)) AS order_id, upper(trim(customer_id)) AS customer_id,
         upper(trim(product_id)) AS product_id, order_date, quantity, unit_price, discount,
         batch_id, loaded_at
  FROM retail_orders),
so_cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC NULLS LAST,
        loaded_at DESC NULLS LAST, customer_id NULLS FIRST, product_id NULLS FIRST,
        order_date NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, discount NULLS FIRST) AS rn
    FROM so_norm WHERE regexp_full_match(order_id, 'O[0-9]{6,}')) WHERE rn = 1),
so_checked AS (
  SELECT o.*, c.registration_date, c.country, c.loyalty_tier, c.marketing_opt_in,
         p.category, p.brand, p.product_name,
         list_filter([
           CASE WHEN coalesce(o.discount NOT IN (0.00, 0.10, 0.20), true) THEN 'bad_discount' END,
           CASE WHEN coalesce(o.unit_price <= 0, true) THEN 'bad_price' END,
           CASE WHEN coalesce(o.quantity NOT BETWEEN 1 AND 5, true) THEN 'bad_quantity' END,
           CASE WHEN coalesce(o.order_date < c.registration_date, true) THEN 'before_registration' END,
           CASE WHEN coalesce(o.order_date > DATE '2025-12-31', true) THEN 'future_date' END,
           CASE WHEN o.order_date IS NULL THEN 'missing_date' END,
           CASE WHEN c.customer_id IS NULL THEN 'unknown_customer' END,
           CASE WHEN p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS failed_rules
  FROM so_cur o
  LEFT JOIN silver_customers c ON o.customer_id = c.customer_id
  LEFT JOIN silver_products p ON o.product_id = p.product_id),
silver_orders AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount,
         CAST(round(quantity * unit_price * (1 - discount), 2) AS DECIMAL(18,2)) AS revenue, batch_id
  FROM so_checked WHERE len(failed_rules) = 0),
enrich_orders AS (
  SELECT order_id, customer_id, product_id, order_date, quantity, unit_price, discount,
         CAST(round(quantity * unit_price * (1 - discount), 2) AS DECIMAL(18,2)) AS revenue,
         country, loyalty_tier, registration_date, marketing_opt_in, category, brand, product_name
  FROM so_checked WHERE len(failed_rules) = 0),
se_norm AS (
  SELECT upper(trim(event_id)) AS event_id, upper(trim(customer_id)) AS customer_id, page AS raw_page,
         event_time, batch_id, loaded_at
  FROM website_events),
se_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id ASC NULLS LAST,
        loaded_at ASC NULLS LAST, customer_id NULLS FIRST, raw_page NULLS FIRST,
        event_time NULLS FIRST) AS rn
    FROM se_norm) WHERE rn = 1),
se_clean AS (
  SELECT event_id, customer_id,
         CASE WHEN length(split_part(lower(trim(raw_page)), '?', 1)) > 1
                   AND ends_with(split_part(lower(trim(raw_page)), '?', 1), '/')
              THEN left(split_part(lower(trim(raw_page)), '?', 1),
                        length(split_part(lower(trim(raw_page)), '?', 1)) - 1)
              ELSE split_part(lower(trim(raw_page)), '?', 1) END AS page,
         nullif(upper(trim(regexp_extract(raw_page, '(?i)[?&]utm_campaign=([^&#]*)', 1))), '') AS campaign_id,
         event_time, batch_id
  FROM se_first),
se_checked AS (
  SELECT e.*, c.country, c.loyalty_tier
  FROM se_clean e LEFT JOIN silver_customers c ON e.customer_id = c.customer_id
  WHERE e.page IS NOT NULL AND e.page <> ''
    AND (e.customer_id IS NULL OR (c.customer_id IS NOT NULL
         AND timezone('UTC', e.event_time) >= CAST(c.registration_date AS TIMESTAMP)))),
silver_website_events AS (
  SELECT event_id, customer_id, page, campaign_id, event_time, batch_id FROM se_checked),
silver_order_campaigns AS (
  SELECT DISTINCT upper(trim(order_id)) AS order_id, upper(trim(campaign_id)) AS campaign_id
  FROM order_campaigns
  WHERE upper(trim(order_id)) IN (SELECT order_id FROM silver_orders)
    AND upper(trim(campaign_id)) IN (SELECT campaign_id FROM silver_campaigns))
"""


def with_silver(select_sql: str) -> str:
    """A reference query: the silver CTEs, then ``select_sql``.

    ``select_sql`` may open with its own ``WITH`` list; it is appended to the
    silver one.
    """
    body = select_sql.lstrip()
    if body.upper().startswith("WITH "):
        body = ", " + body[5:]
    elif not body.startswith(","):
        body = "\n" + body
    return "WITH" + SILVER_SQL_CTES + body


SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = with_silver("SELECT * FROM silver_products")
SILVER_CAMPAIGNS_SQL = with_silver("SELECT * FROM silver_campaigns")
SILVER_ORDERS_SQL = with_silver("SELECT * FROM silver_orders")
SILVER_WEBSITE_EVENTS_SQL = with_silver("SELECT * FROM silver_website_events")
SILVER_ORDER_CAMPAIGNS_SQL = with_silver("SELECT * FROM silver_order_campaigns")
ENRICH_ORDERS_SQL = with_silver("SELECT * FROM enrich_orders")
QUARANTINE_ORDERS_SQL = with_silver("""
SELECT order_id, batch_id, ['missing_key'] AS failed_rules FROM so_norm
WHERE order_id IS NULL OR order_id = ''
UNION ALL
SELECT order_id, batch_id, ['bad_key'] FROM so_norm
WHERE order_id <> '' AND NOT regexp_full_match(order_id, 'O[0-9]{6,}')
UNION ALL
SELECT order_id, batch_id, failed_rules FROM so_checked WHERE len(failed_rules) > 0
""")
ENRICH_WEBSITE_EVENTS_SQL = with_silver("""
SELECT e.event_id, e.customer_id, e.page, e.campaign_id, e.event_time, e.batch_id, e.country, e.loyalty_tier,
       CASE WHEN starts_with(e.page, '/product/') THEN upper(substr(e.page, 10)) END AS product_id,
       p.category
FROM se_checked e LEFT JOIN silver_products p
  ON p.product_id = CASE WHEN starts_with(e.page, '/product/') THEN upper(substr(e.page, 10)) END
""")
