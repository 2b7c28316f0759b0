"""Gold tables about customers and marketing: the customer table, the
monthly KPI dashboard, the e-mail audience, registrations and return on
marketing spend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.cleansing import usable_email
from basketlake.functions.money import AMOUNT, amount_sum, cents_ratio, ratio, zero_amount
from basketlake.plans.gold_sales import month_of
from basketlake.plans.gold_web import identified, visitor_months
from basketlake.plans.silver import SILVER_CUSTOMER_COLUMNS, with_silver


def customer_summary(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per silver customer with order and visit totals.

    Each fact table is aggregated per customer first (map-side partial
    aggregation), so the joins move one row per customer.
    """
    bought = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), amount_sum(F.col("revenue")).alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    visited = identified(events).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("event_time").alias("last_visit"))
    return (customers.select(*SILVER_CUSTOMER_COLUMNS[:-1])
            .join(bought, "customer_id", "left").join(visited, "customer_id", "left")
            .select(*SILVER_CUSTOMER_COLUMNS[:-1],
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("revenue", zero_amount()).alias("revenue"),
                    "first_order_date", "last_order_date",
                    F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"), "last_visit"))


CUSTOMER_SUMMARY_SQL = with_silver("""
SELECT c.customer_id, c.first_name, c.last_name, c.email, c.country, c.registration_date, c.marketing_opt_in,
       c.loyalty_tier, coalesce(o.n, 0)::BIGINT AS order_count, coalesce(o.v, 0)::DECIMAL(18,2) AS revenue,
       o.f AS first_order_date, o.l AS last_order_date, coalesce(e.n, 0)::BIGINT AS event_count,
       e.last_visit
FROM silver_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(revenue) AS v, min(order_date) AS f, max(order_date) AS l
           FROM silver_orders GROUP BY 1) o USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS n, max(event_time) AS last_visit
           FROM silver_website_events WHERE customer_id IS NOT NULL GROUP BY 1) e USING (customer_id)
""")


def kpi_monthly_dashboard(customers: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Headline KPIs per month: each part is one small aggregate per month,
    and the parts are combined with full outer joins on the month."""
    per_buyer = orders.groupBy(month_of().alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("__n"), amount_sum(F.col("revenue")).alias("__v"))
    sales = per_buyer.groupBy("month").agg(
        F.sum("__n").cast("bigint").alias("order_count"), amount_sum(F.col("__v")).alias("revenue"),
        F.count(F.lit(1)).alias("__buyers"), F.count_if(F.col("__n") >= 2).alias("__repeat"))
    buyers = per_buyer.select("customer_id", "month", F.lit(True).alias("__b"))
    visits = (visitor_months(events).join(buyers, ["customer_id", "month"], "left")
              .groupBy("month").agg(F.count(F.lit(1)).alias("visitors"), F.count("__b").alias("__converted")))
    joined_customers = (customers.groupBy(F.trunc("registration_date", "month").alias("month"))
                        .agg(F.count(F.lit(1)).alias("new_customers")))
    out = sales.join(visits, "month", "full").join(joined_customers, "month", "full")
    return out.select(
        "month", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", zero_amount()).alias("revenue"),
        cents_ratio(F.col("revenue"), F.col("order_count")).alias("average_order_value"),
        ratio(F.col("__repeat"), F.col("__buyers")).alias("repeat_rate"),
        F.coalesce("visitors", F.lit(0)).cast("bigint").alias("visitors"),
        ratio(F.col("__converted"), F.col("visitors")).alias("conversion_rate"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"))


KPI_MONTHLY_DASHBOARD_SQL = with_silver("""
, pb AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, count(*) AS n,
                sum(revenue) AS v FROM silver_orders GROUP BY 1, 2),
s AS (SELECT month, sum(n) AS order_count, sum(v) AS revenue, count(*) AS buyers,
             count(*) FILTER (WHERE n >= 2) AS rep FROM pb GROUP BY 1),
vm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month
       FROM silver_website_events WHERE customer_id IS NOT NULL),
v AS (SELECT vm.month, count(*) AS visitors, count(pb.customer_id) AS conv
      FROM vm LEFT JOIN pb USING (customer_id, month) GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS nc
      FROM silver_customers GROUP BY 1),
m AS (SELECT month FROM s UNION SELECT month FROM v UNION SELECT month FROM r)
SELECT m.month, coalesce(s.order_count, 0)::BIGINT AS order_count, coalesce(s.revenue, 0)::DECIMAL(18,2) AS revenue,
       CAST(CAST(((CAST(s.revenue * 100 AS HUGEINT) * 2 + s.order_count) // (2 * s.order_count)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(18,2)) AS average_order_value,
       round(s.rep / s.buyers, 6) AS repeat_rate, coalesce(v.visitors, 0)::BIGINT AS visitors,
       round(v.conv / v.visitors, 6) AS conversion_rate, coalesce(r.nc, 0)::BIGINT AS new_customers
FROM m LEFT JOIN s USING (month) LEFT JOIN v USING (month) LEFT JOIN r USING (month)
""")


def new_customers_by_month(customers: DataFrame) -> DataFrame:
    """Registrations per month and the running total.

    The running total is a window over the monthly counts only (one row per
    calendar month), never over customers.
    """
    monthly = (customers.groupBy(F.trunc("registration_date", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("new_customers")))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_customers", F.sum("new_customers").over(w).cast("bigint"))


NEW_CUSTOMERS_BY_MONTH_SQL = with_silver("""
SELECT month, n::BIGINT AS new_customers,
       sum(n) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative_customers
FROM (SELECT CAST(date_trunc('month', registration_date) AS DATE) AS month, count(*) AS n
      FROM silver_customers GROUP BY 1)
""")


def campaign_audience(customers: DataFrame) -> DataFrame:
    """Consenting customers with a usable e-mail, one row per address.

    Each address is carried by its consenting holder with the smallest
    customer id: a per-address minimum over (id, attributes) structs.
    """
    eligible = customers.filter(F.coalesce(F.col("marketing_opt_in"), F.lit(False)) & usable_email(F.col("email")))
    best = eligible.groupBy("email").agg(
        F.min(F.struct("customer_id", "first_name", "country", "loyalty_tier")).alias("__c"))
    return best.select("email", "__c.customer_id", "__c.first_name", "__c.country", "__c.loyalty_tier")


CAMPAIGN_AUDIENCE_SQL = with_silver("""
SELECT email, customer_id, first_name, country, loyalty_tier FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY customer_id) AS rn FROM silver_customers
  WHERE marketing_opt_in AND regexp_full_match(email, '[^@\\s]+@[^@\\s]*\\.[^@\\s]*')) WHERE rn = 1
""")


# --------------------------------------------------------------------------- marketing ROI

def marketing_roi_by_campaign(campaigns: DataFrame, order_campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """(attributed revenue - cost) / cost per campaign; -1 with cost and no orders.

    Revenue is summed per campaign before it meets the campaign's cost, so
    cost is counted once per campaign, never once per order.
    """
    attributed = (order_campaigns.join(orders.select("order_id", "revenue"), "order_id")
                  .groupBy("campaign_id")
                  .agg(F.countDistinct("order_id").alias("orders"),
                       amount_sum(F.col("revenue")).alias("attributed_revenue")))
    joined = campaigns.select("campaign_id", "channel", "cost").join(attributed, "campaign_id", "left")
    revenue = F.coalesce("attributed_revenue", zero_amount())
    roi = F.when(F.col("cost") != 0, ratio(revenue - F.col("cost"), F.col("cost")))
    return joined.select("campaign_id", "channel", "cost",
                         F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                         revenue.cast(AMOUNT).alias("attributed_revenue"), roi.alias("roi"))


_ROI_BY_CAMPAIGN_CTE = """
, roi_c AS (
  SELECT c.campaign_id, c.channel, c.cost, coalesce(a.n, 0)::BIGINT AS orders,
         coalesce(a.v, 0)::DECIMAL(18,2) AS attributed_revenue,
         CASE WHEN c.cost <> 0 THEN round((coalesce(a.v, 0) - c.cost)::DOUBLE / c.cost::DOUBLE, 6) END AS roi
  FROM silver_campaigns c LEFT JOIN (
    SELECT oc.campaign_id, count(DISTINCT oc.order_id) AS n, sum(o.revenue) AS v
    FROM silver_order_campaigns oc JOIN silver_orders o USING (order_id) GROUP BY 1) a USING (campaign_id))
"""


def _with_roi(select_sql: str) -> str:
    return with_silver(_ROI_BY_CAMPAIGN_CTE + select_sql)


def marketing_roi_by_channel(roi_by_campaign: DataFrame) -> DataFrame:
    agg = roi_by_campaign.groupBy("channel").agg(
        F.count(F.lit(1)).alias("campaigns"), amount_sum(F.col("cost")).alias("cost"),
        amount_sum(F.col("attributed_revenue")).alias("attributed_revenue"))
    roi = F.when(F.col("cost") != 0, ratio(F.col("attributed_revenue") - F.col("cost"), F.col("cost")))
    return agg.withColumn("roi", roi)


MARKETING_ROI_BY_CAMPAIGN_SQL = _with_roi("SELECT * FROM roi_c")
MARKETING_ROI_BY_CHANNEL_SQL = _with_roi("""
SELECT channel, count(*)::BIGINT AS campaigns, sum(cost)::DECIMAL(18,2) AS cost,
       sum(attributed_revenue)::DECIMAL(18,2) AS attributed_revenue,
       CASE WHEN sum(cost) <> 0 THEN round((sum(attributed_revenue) - sum(cost))::DOUBLE / sum(cost)::DOUBLE, 6) END AS roi
FROM roi_c GROUP BY channel
""")
