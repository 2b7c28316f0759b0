"""What campaigns cost and earn per month, from the daily spend that ad platforms report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.cleansing import norm_id
from basketlake.functions.money import AMOUNT, PRICE, amount_sum, ratio, zero_amount
from basketlake.operators.rules import FAILED, failed_rules
from basketlake.operators.versions import pick_version
from basketlake.plans.gold_sales import month_of
from basketlake.plans.silver import with_silver


def checked_spend(raw: DataFrame, campaigns: DataFrame) -> DataFrame:
    """The current amount per campaign and day, with its failed rules and the campaign's channel.

    The highest load wins, then the latest ``loaded_at``, then the highest amount.
    """
    spend = raw.select(norm_id("campaign_id").alias("campaign_id"), F.col("spend_date").cast("date").alias("spend_date"),
                       F.col("amount").cast(PRICE).alias("amount"), F.col("batch_id").cast("int").alias("batch_id"), "loaded_at")
    current = pick_version(spend, ["campaign_id", "spend_date"], [
        F.col("batch_id").desc_nulls_last(), F.col("loaded_at").desc_nulls_last(), F.col("amount").desc_nulls_last()])
    known = campaigns.select("campaign_id", "channel", F.lit(True).alias("known"))
    return current.join(known, "campaign_id", "left").withColumn(FAILED, failed_rules({
        "missing_date": F.col("spend_date").isNull(),
        "bad_amount": F.coalesce(F.col("amount") < 0, F.lit(True)),
        "unknown_campaign": F.col("known").isNull(),
    })).drop("known")


def campaign_spend_by_month(spend: DataFrame, campaigns: DataFrame, order_campaigns: DataFrame, orders: DataFrame) -> DataFrame:
    """Cost, attributed revenue and return per campaign and month with spend or orders.

    ``spend`` holds valid rows only.  An order counts in full for every campaign linked to it.
    """
    cost = spend.groupBy("campaign_id", month_of("spend_date").alias("month")).agg(amount_sum(F.col("amount")).alias("cost"))
    earned = (order_campaigns.join(orders.select("order_id", "order_date", "revenue"), "order_id")
              .groupBy("campaign_id", month_of("order_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), amount_sum(F.col("revenue")).alias("attributed_revenue")))
    both = (cost.join(earned, ["campaign_id", "month"], "full")
            .withColumn("cost", F.coalesce("cost", zero_amount()))
            .withColumn("attributed_revenue", F.coalesce("attributed_revenue", zero_amount())))
    roi = F.when(F.col("cost") != 0, ratio(F.col("attributed_revenue") - F.col("cost"), F.col("cost")))
    return both.join(campaigns.select("campaign_id", "channel"), "campaign_id").select(
        "campaign_id", "month", "channel", F.col("cost").cast(AMOUNT).alias("cost"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("attributed_revenue").cast(AMOUNT).alias("attributed_revenue"), roi.alias("roi"))


CAMPAIGN_SPEND_BY_MONTH_SQL = with_silver("""
, spent AS (
  SELECT upper(trim(campaign_id)) AS campaign_id, spend_date, amount FROM campaign_spend
  QUALIFY row_number() OVER (PARTITION BY upper(trim(campaign_id)), spend_date
                             ORDER BY batch_id DESC, loaded_at DESC, amount DESC NULLS LAST) = 1),
cost AS (
  SELECT campaign_id, CAST(date_trunc('month', spend_date) AS DATE) AS month, sum(amount) AS cost FROM spent
  WHERE spend_date IS NOT NULL AND amount >= 0 AND campaign_id IN (SELECT campaign_id FROM silver_campaigns) GROUP BY ALL),
earned AS (
  SELECT campaign_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders, sum(revenue) AS v
  FROM silver_order_campaigns JOIN silver_orders USING (order_id) GROUP BY ALL)
SELECT campaign_id, month, c.channel, coalesce(k.cost, 0)::DECIMAL(18,2) AS cost, coalesce(e.orders, 0)::BIGINT AS orders,
       coalesce(e.v, 0)::DECIMAL(18,2) AS attributed_revenue,
       CASE WHEN k.cost <> 0 THEN round((coalesce(e.v, 0) - k.cost)::DOUBLE / k.cost::DOUBLE, 6) END AS roi
FROM cost k FULL JOIN earned e USING (campaign_id, month) JOIN silver_campaigns c USING (campaign_id)
""")
