"""Gold tables over valid orders: revenue, order value, repeat buying,
lifetime value, rankings, trends and customer purchase timing.

All revenue figures are sums of the per-order revenue that silver already
rounded to cents; nothing is re-rounded except averages, which are rounded
half up to cents.  Every aggregation is a hash aggregate with a map-side
partial step, so a customer or product that owns a large share of orders
costs no more than any other key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.money import AMOUNT, amount_sum, cents_ratio, ratio, zero_amount
from basketlake.operators.ranking import attach_single_row, count_below, top_ranked
from basketlake.operators.rules import FAILED
from basketlake.plans.silver import DEFAULT_AS_OF, with_silver
from basketlake.session import checkpoint_root


def month_of(c: str = "order_date") -> F.Column:
    """First day of the month of a date column."""
    return F.trunc(F.col(c), "month")


def _sales(df: DataFrame, *by) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("order_count"),
                               F.sum("quantity").cast("bigint").alias("units"),
                               amount_sum(F.col("revenue")).alias("revenue"))


# --------------------------------------------------------------------------- revenue

def revenue_by_month_category(enriched: DataFrame) -> DataFrame:
    """Monthly orders, units and revenue per product category (flagship)."""
    return _sales(enriched.withColumn("month", month_of()), "month", "category")


REVENUE_BY_MONTH_CATEGORY_SQL = with_silver("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category,
       count(*)::BIGINT AS order_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18,2) AS revenue
FROM enrich_orders GROUP BY ALL
""")


def revenue_by_day(orders: DataFrame) -> DataFrame:
    return _sales(orders, "order_date")


REVENUE_BY_DAY_SQL = with_silver("""
SELECT order_date, count(*)::BIGINT AS order_count, sum(quantity)::BIGINT AS units,
       sum(revenue)::DECIMAL(18,2) AS revenue
FROM silver_orders GROUP BY ALL
""")


def revenue_by_country_month(enriched: DataFrame) -> DataFrame:
    return (enriched.withColumn("month", month_of()).groupBy("month", "country")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.countDistinct("customer_id").alias("buyers"),
                 amount_sum(F.col("revenue")).alias("revenue")))


REVENUE_BY_COUNTRY_MONTH_SQL = with_silver("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country,
       count(*)::BIGINT AS order_count, count(DISTINCT customer_id)::BIGINT AS buyers,
       sum(revenue)::DECIMAL(18,2) AS revenue
FROM enrich_orders GROUP BY ALL
""")


def revenue_by_loyalty_tier(enriched: DataFrame) -> DataFrame:
    return (enriched.groupBy("loyalty_tier")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.countDistinct("customer_id").alias("buyers"),
                 amount_sum(F.col("revenue")).alias("revenue")))


REVENUE_BY_LOYALTY_TIER_SQL = with_silver("""
SELECT loyalty_tier, count(*)::BIGINT AS order_count, sum(quantity)::BIGINT AS units,
       count(DISTINCT customer_id)::BIGINT AS buyers, sum(revenue)::DECIMAL(18,2) AS revenue
FROM enrich_orders GROUP BY ALL
""")

# Average order value in DuckDB: revenue / orders rounded half up to cents,
# in whole cents so no float rounding is involved.
_AOV_SQL = ("CAST(((CAST(sum(revenue) * 100 AS HUGEINT) * 2 + count(*)) // (2 * count(*))) AS DECIMAL(38,0))"
            " / 100")


def _aov(df: DataFrame, *by) -> DataFrame:
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("order_count"),
                              amount_sum(F.col("revenue")).alias("revenue"))
    return agg.withColumn("average_order_value", cents_ratio(F.col("revenue"), F.col("order_count")))


def average_order_value_by_month(orders: DataFrame) -> DataFrame:
    return _aov(orders.withColumn("month", month_of()), "month")


AVERAGE_ORDER_VALUE_BY_MONTH_SQL = with_silver(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*)::BIGINT AS order_count,
       sum(revenue)::DECIMAL(18,2) AS revenue, CAST({_AOV_SQL} AS DECIMAL(18,2)) AS average_order_value
FROM silver_orders GROUP BY ALL
""")


def average_order_value_by_country(enriched: DataFrame) -> DataFrame:
    return _aov(enriched, "country")


AVERAGE_ORDER_VALUE_BY_COUNTRY_SQL = with_silver(f"""
SELECT country, count(*)::BIGINT AS order_count,
       sum(revenue)::DECIMAL(18,2) AS revenue, CAST({_AOV_SQL} AS DECIMAL(18,2)) AS average_order_value
FROM enrich_orders GROUP BY ALL
""")


# --------------------------------------------------------------------------- repeat buying

def _repeat(df: DataFrame, group: str) -> DataFrame:
    per_buyer = df.groupBy(group, "customer_id").agg(F.count(F.lit(1)).alias("__n"))
    return (per_buyer.groupBy(group)
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("__n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers"))))


def repeat_purchase_rate_by_month(orders: DataFrame) -> DataFrame:
    return _repeat(orders.withColumn("month", month_of()), "month")


REPEAT_PURCHASE_RATE_BY_MONTH_SQL = with_silver("""
SELECT month, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       round(count(*) FILTER (WHERE n >= 2) / count(*), 6) AS repeat_rate
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, count(*) AS n
      FROM silver_orders GROUP BY ALL) GROUP BY month
""")


def repeat_purchase_rate_by_tier(enriched: DataFrame) -> DataFrame:
    return _repeat(enriched, "loyalty_tier")


REPEAT_PURCHASE_RATE_BY_TIER_SQL = with_silver("""
SELECT loyalty_tier, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       round(count(*) FILTER (WHERE n >= 2) / count(*), 6) AS repeat_rate
FROM (SELECT loyalty_tier, customer_id, count(*) AS n FROM enrich_orders GROUP BY ALL) GROUP BY loyalty_tier
""")


# --------------------------------------------------------------------------- lifetime value

def customer_lifetime_value(customers: DataFrame, orders: DataFrame,
                            as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue of valid orders up to ``as_of`` for every customer; 0 for non-buyers.

    Orders are summed per customer before the join, so the join moves one row
    per buyer, not one per order.
    """
    per_buyer = (orders.filter(F.col("order_date") <= F.lit(str(as_of)).cast("date"))
                 .groupBy("customer_id")
                 .agg(F.count(F.lit(1)).alias("orders"), amount_sum(F.col("revenue")).alias("lifetime_value")))
    return (customers.select("customer_id").join(per_buyer, "customer_id", "left")
            .select("customer_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("lifetime_value", zero_amount()).alias("lifetime_value")))


CUSTOMER_LIFETIME_VALUE_SQL = with_silver("""
SELECT c.customer_id, coalesce(o.n, 0)::BIGINT AS orders, coalesce(o.v, 0)::DECIMAL(18,2) AS lifetime_value
FROM silver_customers c LEFT JOIN (
  SELECT customer_id, count(*) AS n, sum(revenue) AS v FROM silver_orders
  WHERE order_date <= DATE '2025-12-31' GROUP BY customer_id) o USING (customer_id)
""")


# --------------------------------------------------------------------------- cube and pivot

def revenue_cube_country_category(enriched: DataFrame) -> DataFrame:
    """Orders and revenue per (country, category), per country, per category and overall."""
    return (enriched.cube("country", "category")
            .agg(F.grouping("country").alias("__gc"), F.grouping("category").alias("__gk"),
                 F.count(F.lit(1)).alias("order_count"), amount_sum(F.col("revenue")).alias("revenue"))
            .select("country", "category", (F.col("__gc") == 1).alias("all_countries"),
                    (F.col("__gk") == 1).alias("all_categories"), "order_count", "revenue"))


REVENUE_CUBE_COUNTRY_CATEGORY_SQL = with_silver("""
SELECT country, category, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       count(*)::BIGINT AS order_count, sum(revenue)::DECIMAL(18,2) AS revenue
FROM enrich_orders GROUP BY CUBE (country, category)
""")


def spec_categories(specs: DataFrame) -> list[str]:
    """Category names of the spec table, in table order.

    The spec table is a parameter kept by hand, one row per category.
    """
    return [r["category"] for r in specs.select("category").collect()]


def revenue_pivot_country_category(enriched: DataFrame, categories: list[str]) -> DataFrame:
    """One row per country, one revenue column per category (lower-case name), and a total.

    A conditional sum per category: one aggregation pass, no pivot pre-scan.
    """
    cols = []
    for cat in categories:
        cols.append(F.coalesce(amount_sum(F.when(F.col("category") == cat, F.col("revenue"))),
                               zero_amount()).alias(cat.lower()))
    agg = enriched.groupBy("country").agg(*cols)
    total = zero_amount()
    for cat in categories:
        total = total + F.col(cat.lower())
    return agg.withColumn("total", total.cast(AMOUNT))


def revenue_pivot_sql(categories: list[str]) -> str:
    parts = ", ".join(
        f"coalesce(sum(revenue) FILTER (WHERE category = '{c}'), 0)::DECIMAL(18,2) AS \"{c.lower()}\""
        for c in categories)
    return with_silver(f"""
SELECT country, {parts}, sum(revenue)::DECIMAL(18,2) AS total FROM enrich_orders GROUP BY country
""")


# --------------------------------------------------------------------------- rankings

def top_products_by_category_month(enriched: DataFrame, k: int = 3) -> DataFrame:
    sales = (enriched.withColumn("month", month_of())
             .groupBy("month", "category", "product_id")
             .agg(F.count(F.lit(1)).alias("order_count"), amount_sum(F.col("revenue")).alias("revenue")))
    return top_ranked(sales, ["month", "category"], [F.col("revenue").desc()], k)


TOP_PRODUCTS_BY_CATEGORY_MONTH_SQL = with_silver("""
SELECT * FROM (
  SELECT month, category, product_id, order_count, revenue,
         rank() OVER (PARTITION BY month, category ORDER BY revenue DESC)::INTEGER AS rank
  FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, category, product_id,
               count(*)::BIGINT AS order_count, sum(revenue)::DECIMAL(18,2) AS revenue
        FROM enrich_orders GROUP BY ALL)) WHERE rank <= 3
""")


def top_customers_by_country(enriched: DataFrame, k: int = 10) -> DataFrame:
    spend = (enriched.groupBy("country", "customer_id")
             .agg(F.count(F.lit(1)).alias("order_count"), amount_sum(F.col("revenue")).alias("revenue")))
    return top_ranked(spend, ["country"], [F.col("revenue").desc()], k)


TOP_CUSTOMERS_BY_COUNTRY_SQL = with_silver("""
SELECT * FROM (
  SELECT country, customer_id, order_count, revenue,
         rank() OVER (PARTITION BY country ORDER BY revenue DESC)::INTEGER AS rank
  FROM (SELECT country, customer_id, count(*)::BIGINT AS order_count, sum(revenue)::DECIMAL(18,2) AS revenue
        FROM enrich_orders GROUP BY ALL)) WHERE rank <= 10
""")


# --------------------------------------------------------------------------- trends

def revenue_moving_average_7d(orders: DataFrame) -> DataFrame:
    """Daily revenue on a gapless calendar with its trailing 7-day mean.

    Each day's revenue is sent to itself and the six following days
    (``explode`` of offsets) and summed per target day: a partitioned
    aggregate rather than a window over one global ordering.  The calendar
    is generated from the first and last order day, so it grows with the
    date range, not with the number of orders.
    """
    daily = orders.groupBy("order_date").agg(amount_sum(F.col("revenue")).alias("revenue"))
    bounds = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    calendar = bounds.select(F.explode(F.sequence("first", "last")).alias("day"), "first", "last")
    shifted = (daily.select(F.col("order_date"), F.col("revenue"), F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k"))
               .select(F.date_add("order_date", F.col("k")).alias("day"), "revenue")
               .groupBy("day").agg(F.sum("revenue").alias("__sum7")))
    own = daily.withColumnRenamed("order_date", "day")
    joined = calendar.join(own, "day", "left").join(shifted, "day", "left")
    span = F.least(F.lit(7), F.datediff("day", "first") + 1)
    return joined.select(
        "day", F.coalesce("revenue", zero_amount()).alias("revenue"),
        F.round(F.coalesce("__sum7", zero_amount()) / span, 2).cast(AMOUNT).alias("avg_7d"))


REVENUE_MOVING_AVERAGE_7D_SQL = with_silver("""
SELECT day, revenue, CAST(round(s / cnt, 2) AS DECIMAL(18,2)) AS avg_7d FROM (
  SELECT c.day, coalesce(d.revenue, 0)::DECIMAL(18,2) AS revenue,
         sum(coalesce(d.revenue, 0)) OVER (ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::DECIMAL(38,6) AS s,
         count(*) OVER (ORDER BY c.day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS cnt
  FROM (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day
        FROM silver_orders) c
  LEFT JOIN (SELECT order_date AS day, sum(revenue) AS revenue FROM silver_orders GROUP BY 1) d USING (day))
""")


def revenue_yoy_by_category(enriched: DataFrame) -> DataFrame:
    yearly = (enriched.groupBy(F.year("order_date").alias("year"), "category")
              .agg(amount_sum(F.col("revenue")).alias("revenue")))
    prev = yearly.select((F.col("year") + 1).alias("year"), "category", F.col("revenue").alias("prev_revenue"))
    joined = yearly.join(prev, ["year", "category"], "left")
    growth = F.when(F.col("prev_revenue") != 0, ratio(F.col("revenue") - F.col("prev_revenue"),
                                                      F.col("prev_revenue")))
    return joined.select(F.col("year").cast("int").alias("year"), "category", "revenue", "prev_revenue",
                         growth.alias("growth"))


REVENUE_YOY_BY_CATEGORY_SQL = with_silver("""
WITH y AS (SELECT year(order_date)::INTEGER AS year, category, sum(revenue)::DECIMAL(18,2) AS revenue
           FROM enrich_orders GROUP BY ALL)
SELECT a.year, a.category, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN round((a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE, 6) END AS growth
FROM y a LEFT JOIN y b ON b.year = a.year - 1 AND b.category IS NOT DISTINCT FROM a.category
""")


# --------------------------------------------------------------------------- restated months

FIRST_LOAD_DAY = "2024-01-01"


def revenue_restatement_by_month(versions: DataFrame) -> DataFrame:
    """Each month's revenue when it closed, now, and the difference.

    ``versions`` holds the latest version of every order within each load, with
    its failed rules.  A version is current from its load until the order's next
    one, so it counts as reported in its month if the month's closing load (the
    load that runs on the first day of the next month) lies in between.
    """
    following = F.lead("batch_id").over(Window.partitionBy("order_id").orderBy("batch_id"))
    closing = F.greatest(F.datediff(F.add_months("month", 1), F.lit(FIRST_LOAD_DAY).cast("date")), F.lit(1))
    dated = (versions.withColumn("__next", following).filter(F.size(FAILED) == 0).withColumn("month", month_of())
             .withColumn("__then", (F.col("batch_id") <= closing) & F.coalesce(F.col("__next") > closing, F.lit(True)))
             .withColumn("__now", F.col("__next").isNull()).filter("__then or __now"))
    figures = dated.groupBy("month").agg(*[
        f for name, counts in [("reported", F.col("__then")), ("current", F.col("__now"))]
        for f in (F.count_if(counts).alias(f"{name}_orders"),
                  F.coalesce(amount_sum(F.when(counts, F.col("revenue"))), zero_amount()).alias(f"{name}_revenue"))])
    return figures.withColumn("restated", (F.col("current_revenue") - F.col("reported_revenue")).cast(AMOUNT))


# --------------------------------------------------------------------------- RFM

def customer_rfm_scores(orders: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value with 1..5 scores per buyer.

    A score is 1 + floor(5 c / n), c counting buyers strictly worse on that
    measure.  ``count_below`` computes c exactly without a global sort.  The
    totals of buyers are checkpointed, as every measure needs them.
    """
    checkpoint_root(orders.sparkSession)
    as_of_col = F.lit(str(as_of)).cast("date")
    rfm = (orders.filter(F.col("order_date") <= as_of_col).groupBy("customer_id")
           .agg(F.max("order_date").alias("__last"), F.count(F.lit(1)).alias("frequency"),
                amount_sum(F.col("revenue")).alias("monetary"))
           .withColumn("recency_days", F.datediff(as_of_col, F.col("__last")).cast("int"))
           .drop("__last").checkpoint())
    total = rfm.agg(F.count(F.lit(1)).alias("__n"))
    out = rfm
    # Days and order counts take few distinct values; amounts take many.
    for measure, score, desc, ranges in [("recency_days", "r_score", True, 1), ("frequency", "f_score", False, 1),
                                         ("monetary", "m_score", False, 64)]:
        below = count_below(rfm, measure, descending=desc, ranges=ranges).select(measure, F.col("n_before").alias(f"__c_{score}"))
        out = out.join(below, measure, "left")
    # One row holding the number of buyers, attached to every buyer.
    out = attach_single_row(out, total)
    for score in ["r_score", "f_score", "m_score"]:
        out = out.withColumn(score, (F.lit(1) + F.floor(F.col(f"__c_{score}") * 5 / F.col("__n"))).cast("int"))
    return out.select("customer_id", "recency_days", F.col("frequency").cast("bigint").alias("frequency"),
                      "monetary", "r_score", "f_score", "m_score")


CUSTOMER_RFM_SCORES_SQL = with_silver("""
WITH b AS (SELECT customer_id, (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
                  count(*)::BIGINT AS frequency, sum(revenue)::DECIMAL(18,2) AS monetary
           FROM silver_orders WHERE order_date <= DATE '2025-12-31' GROUP BY customer_id),
     n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, recency_days, frequency, monetary,
       (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n))::INTEGER AS r_score,
       (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n))::INTEGER AS f_score,
       (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n))::INTEGER AS m_score
FROM b, n
""")


# --------------------------------------------------------------------------- cohorts and timing

def cohort_retention_monthly(orders: DataFrame) -> DataFrame:
    active = orders.select("customer_id", month_of().alias("month")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = (active.join(cohort, "customer_id")
               .withColumn("month_offset", F.months_between("month", "cohort_month").cast("int"))
               .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers")))
    return (offsets.join(sizes, "cohort_month")
            .select("cohort_month", "month_offset", "cohort_size", "active_customers",
                    ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention")))


COHORT_RETENTION_MONTHLY_SQL = with_silver("""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM silver_orders),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, datediff('month', c.cohort_month, a.month)::INTEGER AS month_offset,
       any_value(s.cohort_size)::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       round(count(*) / any_value(s.cohort_size), 6) AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY 1, 2
""")


def time_between_orders(orders: DataFrame) -> DataFrame:
    """Previous order of the same customer and the days since it.

    Orders are ordered per customer by (order_date, order_id).  A window over
    a whole customer would put a reseller's entire history in one task, so
    the predecessor is found in two bounded steps: within the same
    (customer, day) by a window, and across days through one summary row per
    customer-day (its last order), looked up with a window over those
    summaries only.
    """
    o = orders.select("order_id", "customer_id", "order_date")
    same_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id")
    o = o.withColumn("__prev_same_day", F.lag("order_id").over(same_day))
    days = o.groupBy("customer_id", "order_date").agg(F.max("order_id").alias("__last_id"))
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    days = days.select("customer_id", "order_date",
                       F.lag("__last_id").over(by_day).alias("__prev_day_id"),
                       F.lag("order_date").over(by_day).alias("__prev_day"))
    joined = o.join(days, ["customer_id", "order_date"])
    prev_id = F.coalesce("__prev_same_day", "__prev_day_id")
    prev_date = F.when(F.col("__prev_same_day").isNotNull(), F.col("order_date")).otherwise(F.col("__prev_day"))
    return (joined.select("order_id", "customer_id", "order_date", prev_id.alias("previous_order_id"),
                          prev_date.alias("previous_order_date"))
            .filter(F.col("previous_order_id").isNotNull())
            .withColumn("days_since_previous",
                        F.datediff("order_date", "previous_order_date").cast("int")))


TIME_BETWEEN_ORDERS_SQL = with_silver("""
SELECT * FROM (
  SELECT order_id, customer_id, order_date,
         lag(order_id) OVER w AS previous_order_id, lag(order_date) OVER w AS previous_order_date,
         (order_date - lag(order_date) OVER w)::INTEGER AS days_since_previous
  FROM silver_orders WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
WHERE previous_order_id IS NOT NULL
""")


def days_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    return (first.join(customers.select("customer_id", "registration_date"), "customer_id")
            .select("customer_id", "registration_date", "first_order_date",
                    F.datediff("first_order_date", "registration_date").cast("int").alias("days")))


DAYS_TO_FIRST_ORDER_SQL = with_silver("""
SELECT c.customer_id, c.registration_date, min(o.order_date) AS first_order_date,
       (min(o.order_date) - c.registration_date)::INTEGER AS days
FROM silver_orders o JOIN silver_customers c USING (customer_id) GROUP BY c.customer_id, c.registration_date
""")


def customer_churn_flags(orders: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF,
                         window_days: int = 180) -> DataFrame:
    as_of_col = F.lit(str(as_of)).cast("date")
    last = (orders.filter(F.col("order_date") <= as_of_col).groupBy("customer_id")
            .agg(F.max("order_date").alias("last_order_date")))
    days = F.datediff(as_of_col, F.col("last_order_date")).cast("int")
    return last.select("customer_id", "last_order_date", days.alias("days_since_last"),
                       (days > window_days).alias("lapsed"))


CUSTOMER_CHURN_FLAGS_SQL = with_silver("""
SELECT customer_id, max(order_date) AS last_order_date,
       (DATE '2025-12-31' - max(order_date))::INTEGER AS days_since_last,
       (DATE '2025-12-31' - max(order_date)) > 180 AS lapsed
FROM silver_orders WHERE order_date <= DATE '2025-12-31' GROUP BY customer_id
""")


# --------------------------------------------------------------------------- baskets

def product_pairs_same_day(orders: DataFrame, min_baskets: int = 5, chunk: int = 256) -> DataFrame:
    """Pairs of distinct products bought by one customer on one day.

    Baskets are (customer, day) with their distinct products; ``support``
    divides by the baskets with two or more distinct products.

    Only products found in at least ``min_baskets`` baskets can be in a
    reported pair, so the others are dropped first.  A basket with k
    remaining products is cut into ceil(k / chunk) product chunks by a hash
    of the product, and pairs are formed per pair of chunks (an equi-join on
    basket and chunk pair), so a reseller's day with thousands of products
    is spread over many tasks of at most chunk x chunk pairs each.
    """
    basket = ["customer_id", "order_date"]
    items = orders.select(*basket, "product_id").distinct()
    multi = (items.groupBy(*basket).agg(F.count(F.lit(1)).alias("__k"))
             .filter(F.col("__k") >= 2).agg(F.count(F.lit(1)).alias("__multi")))
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("__b"))
                .filter(F.col("__b") >= min_baskets).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi")
    sized = kept.withColumn("__chunks", F.ceil(F.count(F.lit(1)).over(Window.partitionBy(*basket)) / chunk))
    sized = sized.withColumn("__c", F.pmod(F.xxhash64("product_id"), F.col("__chunks")))
    offsets = F.sequence(F.lit(0), F.col("__chunks") - 1)
    left = sized.select(*basket, F.col("product_id").alias("product_a"), F.col("__c").alias("__i"),
                        F.explode(offsets).alias("__j")).filter(F.col("__j") >= F.col("__i"))
    right = sized.select(*basket, F.col("product_id").alias("product_b"), F.col("__c").alias("__j"),
                         F.explode(offsets).alias("__i")).filter(F.col("__i") <= F.col("__j"))
    joined = left.join(right, [*basket, "__i", "__j"])
    same_chunk = F.col("__i") == F.col("__j")
    pairs = (joined.filter(~same_chunk | (F.col("product_a") < F.col("product_b")))
             .select(F.least("product_a", "product_b").alias("product_a"),
                     F.greatest("product_a", "product_b").alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    return (attach_single_row(pairs.filter(F.col("baskets") >= min_baskets), multi)
            .select("product_a", "product_b", "baskets", ratio(F.col("baskets"), F.col("__multi")).alias("support")))


PRODUCT_PAIRS_SAME_DAY_SQL = with_silver("""
WITH i AS (SELECT DISTINCT customer_id, order_date, product_id FROM silver_orders),
     m AS (SELECT count(*) AS multi FROM (SELECT customer_id, order_date FROM i GROUP BY ALL HAVING count(*) >= 2))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets,
       round(count(*) / any_value(m.multi), 6) AS support
FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id, m
GROUP BY 1, 2 HAVING count(*) >= 5
""")


# --------------------------------------------------------------------------- repeat buying over time

def repeat_purchase_curve(orders: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of buyers who ordered again within any number of days.

    Buyers who have not ordered again count only as long as they were
    observed, so recent buyers do not lower the share (the product-limit
    estimate).  Only each buyer's first two orders leave a task, and the running
    figures go over one row per number of days.
    """
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date", "order_id"))
    buyers = (orders.select("customer_id", "order_date", "order_id").withColumn("place", place).filter("place <= 2").groupBy("customer_id")
              .agg(F.min("order_date").alias("first"), F.max("order_date").alias("second"), (F.count("*") == 2).alias("again")))
    wait = F.datediff(F.when(F.col("again"), F.col("second")).otherwise(F.lit(str(as_of)).cast("date")), "first")
    waits = buyers.groupBy(wait.alias("days")).agg(F.count("*").alias("left"), F.count_if("again").alias("reordered"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    risk = waits.withColumn("at_risk", F.sum("left").over(longer)).filter("reordered > 0")
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return risk.select("days", "at_risk", "reordered", (1 - F.product(1 - F.col("reordered") / F.col("at_risk")).over(shorter)).alias("repeat_share"))


REPEAT_PURCHASE_CURVE_SQL = with_silver("""
, b AS (SELECT customer_id, min(order_date) AS f, max(order_date) AS s, count(*) = 2 AS again
        FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS rn FROM silver_orders)
        WHERE rn <= 2 GROUP BY 1),
w AS (SELECT (CASE WHEN again THEN s ELSE DATE '2025-12-31' END - f)::INTEGER AS days, count(*) AS n, count(*) FILTER (WHERE again) AS r
      FROM b GROUP BY 1),
k AS (SELECT days, sum(n) OVER (ORDER BY days DESC) AS at_risk, r FROM w)
SELECT days, at_risk::BIGINT AS at_risk, r::BIGINT AS reordered, 1 - product(1 - r / at_risk) OVER (ORDER BY days) AS repeat_share
FROM k WHERE r > 0
""")
