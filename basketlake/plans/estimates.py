"""Cheap estimates for dashboards at scale, and repeatable samples.

* Distinct visitors per day with HyperLogLog++ (``approx_count_distinct``):
  a fixed-size sketch per day, merged across tasks.
* Order value quantiles with Greenwald-Khanna summaries
  (``percentile_approx``): bounded memory per category, stated rank error.
* Heavily viewed pages with a frequent-items sketch (``approx_top_k``) of
  fixed size.
* Bernoulli samples from hash draws on the customer id: each customer is in
  or out by its own draw, so the sample does not depend on partitioning.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.draws import draw
from basketlake.operators.sampling import bernoulli
from basketlake.plans.gold_web import identified
from basketlake.plans.silver import with_silver


def approx_daily_visitors(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    return (identified(events).groupBy(F.to_date("event_time").alias("day"))
            .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("visitors_estimate")))


def approx_order_value_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 of order revenue per category; rank error 1/accuracy."""
    q = F.percentile_approx(F.col("revenue"), [0.5, 0.9, 0.99], accuracy)
    return (enriched.groupBy("category").agg(F.count(F.lit(1)).alias("order_count"), q.alias("__q"))
            .select("category", "order_count", F.col("__q")[0].cast("double").alias("p50"),
                    F.col("__q")[1].cast("double").alias("p90"), F.col("__q")[2].cast("double").alias("p99")))


def approx_top_pages(events: DataFrame, report_share: float = 0.001, floor_share: float = 0.0005,
                     counters: int = 40_000) -> DataFrame:
    """Pages with at least ``report_share`` of all views, with estimated view counts.

    One pass with a frequent-items sketch of ``counters`` counters, merged
    across tasks; its error is below 1/10,000 of all views.  No page below
    ``floor_share`` is reported: the cut lies halfway between the two shares.
    """
    most = math.ceil(1 / floor_share)
    sketch = F.expr(f"approx_top_k(page, {most}, {counters}) FILTER (WHERE page IS NOT NULL)")
    found = events.agg(F.count(F.lit(1)).alias("__n"), sketch.alias("__top"))
    return (found.select("__n", F.inline("__top").alias("page", "__views"))
            .filter(F.col("__views") >= F.col("__n") * ((report_share + floor_share) / 2))
            .select("page", F.col("__views").cast("double").alias("views_estimate")))


def sample_customers_stratified(customers: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each customer independently with probability ``fraction``; strata are countries.

    Independent inclusion gives every country its proportional share up to
    binomial variation, null country included.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must lie in [0, 1]")
    h = draw(seed, "customers", "sample", F.col("customer_id"))
    return customers.filter(bernoulli(h, fraction)).select("customer_id", "country")


SAMPLE_CUSTOMERS_STRATIFIED_SQL = with_silver("""
SELECT customer_id, country FROM silver_customers
WHERE CAST(('0x' || substr(md5(concat_ws(':', '7', 'customers', 'sample', customer_id)), 1, 15)) AS BIGINT)::DOUBLE
      / 1152921504606846976.0 < 0.01
""")
