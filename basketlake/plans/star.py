"""The shop's dimensional model: sales facts around dates, customer periods,
products and campaigns.

Every sale keeps its customer's attributes as they were on the day of the
order, so a customer who moves or changes tier does not rewrite past reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.plans.history import CUSTOMER_HISTORY_SQL, LOAD_EPOCH
from basketlake.plans.silver import with_silver

ORDER_COLUMNS = ["product_id", "quantity", "unit_price", "discount", "revenue"]
PERIOD_COLUMNS = ["country", "loyalty_tier", "marketing_opt_in"]


def date_dimension(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order, with its place in the calendar."""
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).filter(F.col("first").isNotNull())
    day = F.col("date")
    return span.select(F.explode(F.sequence("first", "last")).alias("date")).select(
        "date", F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.weekofyear(day).alias("week"), F.dayofweek(day).alias("day_of_week"), F.trunc(day, "month").alias("month_start"))


def customer_dimension(history: DataFrame) -> DataFrame:
    """Customer periods with the days they hold: from ``valid_from`` up to, not including, ``valid_to``.

    The first period has no start, as it also covers orders from before the first load.
    """
    def day(batch):
        return F.date_add(F.lit(LOAD_EPOCH).cast("date"), F.col(batch))

    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("valid_from_batch")) == 1
    return history.select("*", F.when(~first, day("valid_from_batch")).alias("valid_from"), day("valid_to_batch").alias("valid_to"))


def sales_fact(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order with the customer period in force on its day.

    An equi-join on the customer; the days then leave one of the customer's few periods.
    """
    o, c = orders.alias("o"), customers.alias("c")
    in_force = ((F.col("o.customer_id") == F.col("c.customer_id"))
                & (F.col("c.valid_from").isNull() | (F.col("c.valid_from") <= F.col("o.order_date")))
                & (F.col("c.valid_to").isNull() | (F.col("o.order_date") < F.col("c.valid_to"))))
    return o.join(c, in_force, "left").select(
        "o.order_id", "o.order_date", "o.customer_id", F.col("c.valid_from_batch").alias("customer_from_batch"),
        *[f"c.{x}" for x in PERIOD_COLUMNS], *[f"o.{x}" for x in ORDER_COLUMNS])


def check_star(fact: DataFrame, orders: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame) -> None:
    """Raise ValueError unless the fact has every order once and each row finds its dimension rows."""
    totals = [df.agg(F.count(F.lit(1)), F.sum("revenue")).first() for df in (fact, orders)]
    if totals[0] != totals[1]:
        raise ValueError(f"the sales fact has (rows, revenue) {tuple(totals[0])}, the orders {tuple(totals[1])}")
    periods = customers.select("customer_id", F.col("valid_from_batch").alias("customer_from_batch"))
    for name, parent in {"date": dates.select(F.col("date").alias("order_date")), "customer": periods,
                         "product": products.select("product_id")}.items():
        lost = fact.join(parent, parent.columns, "left_anti").count()
        if lost:
            raise ValueError(f"{lost} sales find no row in the {name} dimension")


BUILD_STAR_SCHEMA_SQL = with_silver(f"""
, periods AS (SELECT *, DATE '2024-01-01' + valid_from_batch AS starts,
                     row_number() OVER (PARTITION BY customer_id ORDER BY valid_from_batch) AS k
              FROM ({CUSTOMER_HISTORY_SQL}))
SELECT o.order_id, o.order_date, o.customer_id, p.valid_from_batch AS customer_from_batch, p.country, p.loyalty_tier,
       p.marketing_opt_in, o.product_id, o.quantity, o.unit_price, o.discount, o.revenue
FROM silver_orders o JOIN periods p ON p.customer_id = o.customer_id AND (p.k = 1 OR p.starts <= o.order_date)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.k DESC) = 1
""")
