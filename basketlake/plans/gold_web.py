"""Gold tables over website page events: traffic, funnels, conversion and
visits.

Days and hours are UTC.  "Identified" events have a customer id; anonymous
events count as traffic but never as visitors.  Per-visitor orderings
(sessions, cart follow-ups, last visit before an order) are split by day so
that a monitoring bot holding a tenth of all events never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.pages import PAGE_CART, PAGE_CHECKOUT, PAGE_PURCHASE, PRODUCT_PREFIX, product_of_page, section
from basketlake.functions.money import ratio
from basketlake.operators.ranking import top_ranked
from basketlake.operators.sessions import assign_sessions
from basketlake.plans.gold_sales import month_of
from basketlake.plans.silver import with_silver

DAY_MICROS = 86_400_000_000


def _day() -> F.Column:
    return F.to_date(F.col("event_time"))


def identified(events: DataFrame) -> DataFrame:
    return events.filter(F.col("customer_id").isNotNull())


# --------------------------------------------------------------------------- enrichment

def enrich_website_events(checked_valid: DataFrame, products: DataFrame) -> DataFrame:
    """Valid events with visitor country and tier and the viewed product's category.

    ``checked_valid`` are valid silver events that already carry the
    visitor's attributes from validation.  Only product pages take part in
    the product join; other events (most of them) would all share a null
    key.
    """
    base = checked_valid.withColumn("product_id", product_of_page(F.col("page")))
    cats = products.select("product_id", "category")
    product_pages = base.filter(F.col("product_id").isNotNull()).join(cats, "product_id", "left")
    others = base.filter(F.col("product_id").isNull()).withColumn("category", F.lit(None).cast("string"))
    cols = ["event_id", "customer_id", "page", "campaign_id", "event_time", "batch_id", "country",
            "loyalty_tier", "product_id", "category"]
    return product_pages.select(*cols).unionByName(others.select(*cols))


# --------------------------------------------------------------------------- traffic

def daily_active_visitors(events: DataFrame) -> DataFrame:
    return (events.groupBy(_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.col("customer_id").isNull()).alias("anonymous_events"),
                 F.countDistinct("customer_id").alias("visitors")))


DAILY_ACTIVE_VISITORS_SQL = with_silver("""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS anonymous_events,
       count(DISTINCT customer_id)::BIGINT AS visitors
FROM silver_website_events GROUP BY 1
""")


def page_views_hourly(events: DataFrame) -> DataFrame:
    return (events.groupBy(F.date_trunc("hour", F.col("event_time")).alias("hour_start"),
                           section(F.col("page")).alias("section"))
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("customer_id").alias("visitors")))


_SECTION_SQL = "CASE WHEN page = '/' THEN '/' ELSE split_part(page, '/', 2) END"

PAGE_VIEWS_HOURLY_SQL = with_silver(f"""
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, {_SECTION_SQL} AS section,
       count(*)::BIGINT AS views, count(DISTINCT customer_id)::BIGINT AS visitors
FROM silver_website_events GROUP BY 1, 2
""")


def top_pages_daily(events: DataFrame, k: int = 10) -> DataFrame:
    views = events.groupBy(_day().alias("day"), "page").agg(F.count(F.lit(1)).alias("views"))
    return top_ranked(views, ["day"], [F.col("views").desc()], k)


TOP_PAGES_DAILY_SQL = with_silver("""
SELECT * FROM (
  SELECT day, page, views, rank() OVER (PARTITION BY day ORDER BY views DESC)::INTEGER AS rank
  FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, page, count(*)::BIGINT AS views
        FROM silver_website_events GROUP BY 1, 2)) WHERE rank <= 10
""")


def utm_campaign_visits(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    tracked = (events.filter(F.col("campaign_id").isNotNull())
               .groupBy(_day().alias("day"), "campaign_id")
               .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("customer_id").alias("visitors")))
    known = campaigns.select("campaign_id", F.lit(True).alias("__known"))
    return (tracked.join(known, "campaign_id", "left")
            .select("day", "campaign_id", "events", "visitors",
                    F.coalesce("__known", F.lit(False)).alias("known_campaign")))


UTM_CAMPAIGN_VISITS_SQL = with_silver("""
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, campaign_id, count(*)::BIGINT AS events,
       count(DISTINCT customer_id)::BIGINT AS visitors,
       campaign_id IN (SELECT campaign_id FROM silver_campaigns) AS known_campaign
FROM silver_website_events WHERE campaign_id IS NOT NULL GROUP BY 1, 2
""")


# --------------------------------------------------------------------------- conversion

def conversion_rate_daily(events: DataFrame) -> DataFrame:
    per_visitor = (identified(events).groupBy(_day().alias("day"), "customer_id")
                   .agg(F.max((F.col("page") == PAGE_PURCHASE).cast("int")).alias("__bought")))
    return (per_visitor.groupBy("day")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("__bought") == 1).alias("converted"))
            .withColumn("conversion_rate", ratio(F.col("converted"), F.col("visitors"))))


CONVERSION_RATE_DAILY_SQL = with_silver("""
SELECT day, count(*)::BIGINT AS visitors, count(*) FILTER (WHERE bought)::BIGINT AS converted,
       round(count(*) FILTER (WHERE bought) / count(*), 6) AS conversion_rate
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, customer_id,
             bool_or(page = '/order-confirmation') AS bought
      FROM silver_website_events WHERE customer_id IS NOT NULL GROUP BY 1, 2) GROUP BY day
""")


def visitor_months(events: DataFrame) -> DataFrame:
    return identified(events).select("customer_id", F.trunc(_day(), "month").alias("month")).distinct()


def conversion_rate_monthly_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("customer_id", month_of().alias("month")).distinct().withColumn("__b", F.lit(True))
    return (visitor_months(events).join(buyers, ["customer_id", "month"], "left")
            .groupBy("month").agg(F.count(F.lit(1)).alias("visitors"), F.count("__b").alias("converted"))
            .withColumn("conversion_rate", ratio(F.col("converted"), F.col("visitors"))))


CONVERSION_RATE_MONTHLY_ORDERS_SQL = with_silver("""
WITH v AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month
           FROM silver_website_events WHERE customer_id IS NOT NULL),
     b AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM silver_orders)
SELECT v.month, count(*)::BIGINT AS visitors, count(b.customer_id)::BIGINT AS converted,
       round(count(b.customer_id) / count(*), 6) AS conversion_rate
FROM v LEFT JOIN b USING (customer_id, month) GROUP BY v.month
""")


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    page = F.col("page")
    per_visitor = (identified(events).groupBy(_day().alias("day"), "customer_id")
                   .agg(F.max(page.startswith(PRODUCT_PREFIX).cast("int")).alias("__p"),
                        F.max((page == PAGE_CART).cast("int")).alias("__c"),
                        F.max((page == PAGE_CHECKOUT).cast("int")).alias("__k"),
                        F.max((page == PAGE_PURCHASE).cast("int")).alias("__o")))
    return per_visitor.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.col("__p") == 1).alias("product_viewers"),
        F.count_if(F.col("__c") == 1).alias("cart_visitors"), F.count_if(F.col("__k") == 1).alias("checkout_visitors"),
        F.count_if(F.col("__o") == 1).alias("purchasers"))


CONVERSION_FUNNEL_DAILY_SQL = with_silver("""
SELECT day, count(*)::BIGINT AS visitors, count(*) FILTER (WHERE p)::BIGINT AS product_viewers,
       count(*) FILTER (WHERE c)::BIGINT AS cart_visitors, count(*) FILTER (WHERE k)::BIGINT AS checkout_visitors,
       count(*) FILTER (WHERE o)::BIGINT AS purchasers
FROM (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, customer_id,
             bool_or(starts_with(page, '/product/')) AS p, bool_or(page = '/cart') AS c,
             bool_or(page = '/checkout') AS k, bool_or(page = '/order-confirmation') AS o
      FROM silver_website_events WHERE customer_id IS NOT NULL GROUP BY 1, 2) GROUP BY day
""")


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Cart events with no purchase by the same visitor within the next 24 hours.

    Work is keyed by (visitor, day of the cart event).  A purchase at time p
    can follow carts of its own day or of the day before, so each purchase
    is sent to both days; a time-range window per (visitor, day) then counts
    purchases in (t, t + 24 h] for every cart event.
    """
    ident = identified(events)
    micros = F.unix_micros(F.col("event_time"))
    carts = ident.filter(F.col("page") == PAGE_CART).select(
        "customer_id", _day().alias("__day"), micros.alias("__t"), F.lit(0).alias("__buy"))
    buys = ident.filter(F.col("page") == PAGE_PURCHASE).select(
        "customer_id", F.explode(F.array(_day(), F.date_sub(_day(), 1))).alias("__day"), micros.alias("__t"),
        F.lit(1).alias("__buy"))
    w = Window.partitionBy("customer_id", "__day").orderBy("__t").rangeBetween(1, DAY_MICROS)
    flagged = (carts.unionByName(buys).withColumn("__later", F.sum("__buy").over(w))
               .filter(F.col("__buy") == 0))
    return (flagged.groupBy(F.col("__day").alias("day"))
            .agg(F.count(F.lit(1)).alias("cart_events"),
                 F.count_if(F.coalesce(F.col("__later"), F.lit(0)) == 0).alias("abandoned"))
            .withColumn("abandonment_rate", ratio(F.col("abandoned"), F.col("cart_events"))))


CART_ABANDONMENT_SQL = with_silver("""
WITH e AS (SELECT customer_id, epoch_us(event_time) AS t, page, CAST(timezone('UTC', event_time) AS DATE) AS day
           FROM silver_website_events WHERE customer_id IS NOT NULL),
     c AS (SELECT c.day, NOT EXISTS (SELECT 1 FROM e p WHERE p.customer_id = c.customer_id
                 AND p.page = '/order-confirmation' AND p.t > c.t AND p.t <= c.t + 86400000000) AS abandoned
           FROM e c WHERE c.page = '/cart')
SELECT day, count(*)::BIGINT AS cart_events, count(*) FILTER (WHERE abandoned)::BIGINT AS abandoned,
       round(count(*) FILTER (WHERE abandoned) / count(*), 6) AS abandonment_rate
FROM c GROUP BY day
""")


# --------------------------------------------------------------------------- visits

def sessionize_events(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit of an identified visitor (inactivity gap > 30 minutes)."""
    numbered = assign_sessions(identified(events).select("customer_id", "event_id", "event_time", "page"),
                               gap_seconds=gap_seconds)
    return (numbered.groupBy("customer_id", "session_no")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 F.max(F.col("page") == PAGE_PURCHASE).alias("converted")))


SESSIONIZE_EVENTS_SQL = with_silver("""
WITH e AS (SELECT customer_id, event_id, event_time, epoch_us(event_time) AS t, page
           FROM silver_website_events WHERE customer_id IS NOT NULL),
     g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 1800000000 THEN 1 ELSE 0 END AS new
           FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY t, event_id)),
     s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY t, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM g)
SELECT customer_id, session_no::INTEGER AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*)::BIGINT AS events,
       bool_or(page = '/order-confirmation') AS converted
FROM s GROUP BY 1, 2
""")


def session_metrics_daily(sessions: DataFrame) -> DataFrame:
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return (sessions.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("events") == 1).alias("bounces"),
                 F.avg(duration).alias("avg_duration_seconds"),
                 F.count_if(F.col("converted")).alias("converted_sessions"))
            .select("day", "sessions", "bounces", ratio(F.col("bounces"), F.col("sessions")).alias("bounce_rate"),
                    "avg_duration_seconds", "converted_sessions"))


SESSION_METRICS_DAILY_SQL = SESSIONIZE_EVENTS_SQL.replace("""SELECT customer_id, session_no::INTEGER AS session_no, min(event_time) AS session_start,
       max(event_time) AS session_end, count(*)::BIGINT AS events,
       bool_or(page = '/order-confirmation') AS converted
FROM s GROUP BY 1, 2""", """, x AS (SELECT customer_id, session_no, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, bool_or(page = '/order-confirmation') AS converted FROM s GROUP BY 1, 2)
SELECT CAST(timezone('UTC', session_start) AS DATE) AS day, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE events = 1)::BIGINT AS bounces,
       round(count(*) FILTER (WHERE events = 1) / count(*), 6) AS bounce_rate,
       avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_duration_seconds,
       count(*) FILTER (WHERE converted)::BIGINT AS converted_sessions
FROM x GROUP BY 1""")


def last_visit_before_order(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with the customer's latest event up to the end of the order day.

    Events are first reduced to one row per (customer, day): that day's last
    event (latest time, smallest id).  A window over these day rows and the
    customers' order days (both bounded by the calendar) carries the latest
    earlier event forward; orders then join on (customer, order day).
    """
    last_of_day = (identified(events)
                   .groupBy("customer_id", _day().alias("__day"))
                   .agg(F.min(F.struct((-F.unix_micros("event_time")).alias("k"), F.col("event_id"),
                                       F.col("event_time"), F.col("page"))).alias("__last")))
    order_days = orders.select("customer_id", F.col("order_date").alias("__day")).distinct()
    rows = (last_of_day.withColumn("__is_order", F.lit(False))
            .unionByName(order_days.withColumn("__last", F.lit(None).cast(last_of_day.schema["__last"].dataType))
                         .withColumn("__is_order", F.lit(True))))
    w = (Window.partitionBy("customer_id").orderBy("__day", "__is_order")
         .rowsBetween(Window.unboundedPreceding, 0))
    seen = (rows.withColumn("__prev", F.last("__last", ignorenulls=True).over(w))
            .filter(F.col("__is_order"))
            .select("customer_id", F.col("__day").alias("order_date"),
                    F.col("__prev.event_time").alias("last_event_time"), F.col("__prev.page").alias("last_page")))
    return (orders.select("order_id", "customer_id", "order_date")
            .join(seen, ["customer_id", "order_date"], "left")
            .select("order_id", "customer_id", "order_date", "last_event_time", "last_page"))


LAST_VISIT_BEFORE_ORDER_SQL = with_silver("""
SELECT order_id, customer_id, order_date, last_event_time, last_page FROM (
  SELECT o.order_id, o.customer_id, o.order_date, e.event_time AS last_event_time, e.page AS last_page,
         row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_time DESC NULLS LAST, e.event_id) AS rn
  FROM silver_orders o LEFT JOIN silver_website_events e
    ON e.customer_id = o.customer_id AND timezone('UTC', e.event_time) < CAST(o.order_date + 1 AS TIMESTAMP))
WHERE rn = 1
""")


def product_views_vs_orders(enriched_events: DataFrame, orders: DataFrame, products: DataFrame,
                            start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    day = _day()
    views = (enriched_events.filter(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                                    & day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .select("product_id", "customer_id", day.alias("day")).distinct()
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("viewer_days")))
    bought = (orders.filter(F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")))
    out = (products.select("product_id").join(views, "product_id", "left").join(bought, "product_id", "left")
           .select("product_id", F.coalesce("viewer_days", F.lit(0)).cast("bigint").alias("viewer_days"),
                   F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))
    return out.withColumn("orders_per_view", ratio(F.col("orders"), F.col("viewer_days")))


PRODUCT_VIEWS_VS_ORDERS_SQL = with_silver("""
WITH v AS (SELECT product_id, count(*) AS n FROM (
             SELECT DISTINCT upper(substr(page, 10)) AS product_id, customer_id,
                    CAST(timezone('UTC', event_time) AS DATE) AS day
             FROM silver_website_events
             WHERE customer_id IS NOT NULL AND starts_with(page, '/product/')
               AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31')
           GROUP BY 1),
     o AS (SELECT product_id, count(*) AS n FROM silver_orders
           WHERE order_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT p.product_id, coalesce(v.n, 0)::BIGINT AS viewer_days, coalesce(o.n, 0)::BIGINT AS orders,
       CASE WHEN coalesce(v.n, 0) > 0 THEN round(coalesce(o.n, 0) / v.n, 6) END AS orders_per_view
FROM silver_products p LEFT JOIN v USING (product_id) LEFT JOIN o USING (product_id)
""")
