"""Which campaigns earn the shop's revenue, judged from customers' tracked visits.

A touch is a page view that a customer reached through a known campaign's
link.  Touches are first summed up per customer, day and campaign, so that an
account with very many page views costs no more than its days and campaigns.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlake.functions.money import AMOUNT, amount_sum, zero_amount
from basketlake.plans.gold_customers import marketing_roi_by_campaign
from basketlake.plans.silver import with_silver

LOOKBACK_DAYS = 30
# A removal effect needs every campaign's links to every other one at once.
MOST_CAMPAIGNS = 10_000


def touches(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Page views of identified customers that came through a known campaign, with their day."""
    return (events.filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
            .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
            .select("customer_id", "campaign_id", F.to_date("event_time").alias("day"), F.struct("event_time", "event_id").alias("at")))


def compare_attribution_models(campaigns: DataFrame, order_campaigns: DataFrame, orders: DataFrame, events: DataFrame,
                               lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Revenue per campaign by first, last and every touch before an order, beside the recorded revenue.

    A touch counts for the orders that its customer places on its day or up to
    ``lookback_days`` later.  Orders of one day share their touches, so each
    customer has at most two rows a day, one of touches and one of revenue:
    orders and touches never meet pair by pair, however many an account has.
    """
    found = touches(events, campaigns)
    ends = found.groupBy("customer_id", "day").agg(
        F.count("*").alias("touches"), F.min_by("campaign_id", "at").alias("first"), F.max_by("campaign_id", "at").alias("last"))
    purchases = orders.groupBy("customer_id", F.col("order_date").alias("day")).agg(amount_sum(F.col("revenue")).alias("paid"))
    by_day = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    before, after = by_day.rangeBetween(-lookback_days, 0), by_day.rangeBetween(0, lookback_days)
    days = ends.unionByName(purchases, allowMissingColumns=True).select(
        "customer_id", "day", "touches", "paid", F.sum("touches").over(before).alias("all"),
        F.first("first", ignorenulls=True).over(before).alias("first"), F.last("last", ignorenulls=True).over(before).alias("last"))
    # What one touch of a day earns: its share of every purchase that looks back on it.
    worth = days.withColumn("each", F.sum(F.col("paid").cast("double") / F.col("all")).over(after)).filter("touches is not null and each is not null")
    linear = (found.groupBy("customer_id", "day", "campaign_id").count().join(worth.select("customer_id", "day", "each"), ["customer_id", "day"])
              .select("campaign_id", (F.col("count") * F.col("each")).alias("linear_revenue")))
    outer = days.filter("paid is not null and first is not null").select(F.explode(F.array(
        F.struct(F.col("first").alias("campaign_id"), F.col("paid").alias("first_touch_revenue"), F.lit(None).cast(AMOUNT).alias("last_touch_revenue")),
        F.struct(F.col("last").alias("campaign_id"), F.lit(None).cast(AMOUNT).alias("first_touch_revenue"), F.col("paid").alias("last_touch_revenue")))).alias("of"))
    earned = outer.select("of.*").unionByName(linear, allowMissingColumns=True).groupBy("campaign_id").agg(
        amount_sum(F.col("first_touch_revenue")).alias("first_touch_revenue"), amount_sum(F.col("last_touch_revenue")).alias("last_touch_revenue"),
        F.sum("linear_revenue").alias("linear_revenue"))
    recorded = marketing_roi_by_campaign(campaigns, order_campaigns, orders).select("campaign_id", F.col("attributed_revenue").alias("recorded_revenue"))
    return recorded.join(earned, "campaign_id", "left").select(
        "campaign_id", *[F.coalesce(c, zero_amount()).cast(AMOUNT).alias(c) for c in ("first_touch_revenue", "last_touch_revenue")],
        F.coalesce("linear_revenue", F.lit(0.0)).alias("linear_revenue"), "recorded_revenue")


COMPARE_ATTRIBUTION_MODELS_SQL = with_silver("""
, touch AS (SELECT o.order_id, o.revenue, e.campaign_id,
                   row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_time, e.event_id) AS place,
                   row_number() OVER (PARTITION BY o.order_id ORDER BY e.event_time DESC, e.event_id DESC) AS place_back,
                   count(*) OVER (PARTITION BY o.order_id) AS n
            FROM silver_orders o JOIN silver_website_events e USING (customer_id)
            WHERE e.campaign_id IN (SELECT campaign_id FROM silver_campaigns)
              AND CAST(timezone('UTC', e.event_time) AS DATE) BETWEEN o.order_date - 30 AND o.order_date),
earned AS (SELECT campaign_id, sum(revenue) FILTER (WHERE place = 1) AS f, sum(revenue) FILTER (WHERE place_back = 1) AS l,
                  sum(revenue::DOUBLE / n) AS s FROM touch GROUP BY 1),
recorded AS (SELECT oc.campaign_id, sum(o.revenue) AS r FROM silver_order_campaigns oc JOIN silver_orders o USING (order_id) GROUP BY 1)
SELECT campaign_id, coalesce(f, 0)::DECIMAL(18,2) AS first_touch_revenue, coalesce(l, 0)::DECIMAL(18,2) AS last_touch_revenue,
       coalesce(s, 0)::DOUBLE AS linear_revenue, coalesce(r, 0)::DECIMAL(18,2) AS recorded_revenue
FROM silver_campaigns LEFT JOIN earned USING (campaign_id) LEFT JOIN recorded USING (campaign_id)
""")


# --------------------------------------------------------------------------- whole paths

START, BOUGHT, LOST = "start", "bought", "lost"


def path_steps(found: DataFrame, orders: DataFrame) -> DataFrame:
    """How often each step follows another, and the revenue of the purchases that a step led to.

    All orders of a customer's day are one purchase.  A path holds the touches
    after the purchase day before, up to its own.  Steps within a day come
    from that day's touches alone; across days, one row per customer and day
    is enough, so no customer's page views are sorted in one go.  Each such
    row tells the step to its first touch and, where a path ends, the last
    one, so the days are worked out once.
    """
    in_day = Window.partitionBy("customer_id", "day").orderBy("at")
    within = (found.select(F.lag("campaign_id").over(in_day).alias("step"), F.col("campaign_id").alias("next"))
              .filter("step is not null").groupBy("step", "next").agg(F.count("*").alias("times")))

    days = found.groupBy("customer_id", "day").agg(F.min_by("campaign_id", "at").alias("first"), F.max_by("campaign_id", "at").alias("last"))
    purchases = orders.groupBy("customer_id", F.col("order_date").alias("day")).agg(amount_sum(F.col("revenue")).alias("paid"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    earlier = F.count("paid").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = (days.join(purchases, ["customer_id", "day"], "full")
            .withColumn("path", earlier).withColumn("is_last", F.lead(F.lit(True)).over(by_day).isNull()))
    along = Window.partitionBy("customer_id", "path").orderBy("day")
    before = F.last("last", ignorenulls=True).over(along.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("before", before).withColumn("reached", F.coalesce("last", "before"))
    bought, nothing = F.col("paid").isNotNull(), F.lit(None).cast(AMOUNT)
    across = F.when(F.col("first").isNotNull(), F.struct(
        F.coalesce("before", F.lit(START)).alias("step"), F.col("first").alias("next"), nothing.alias("paid")))
    end = F.when(F.col("reached").isNotNull() & (bought | F.col("is_last")), F.struct(
        F.col("reached").alias("step"), F.when(bought, BOUGHT).otherwise(LOST).alias("next"), F.col("paid").cast(AMOUNT).alias("paid")))
    between = (days.select(F.explode(F.array_compact(F.array(across, end))).alias("of")).groupBy("of.step", "of.next")
               .agg(F.count("*").alias("times"), amount_sum(F.col("of.paid")).alias("paid")))
    return (between.unionByName(within, allowMissingColumns=True).groupBy("step", "next")
            .agg(F.sum("times").alias("times"), amount_sum(F.col("paid")).alias("paid")))


def removal_effects(steps: list[tuple[str, str, int]]) -> dict[str, float]:
    """Per campaign, the share of purchases lost if everyone who reached it went away.

    A path is lost by removing a campaign exactly if it visits the campaign and
    ends in a purchase, so one inverse of the step matrix serves all campaigns.
    """
    names = sorted({a for a, _, _ in steps if a != START})
    if len(names) > MOST_CAMPAIGNS:
        raise ValueError(f"{len(names)} campaigns have touches; at most {MOST_CAMPAIGNS} can be compared by their paths")
    place = {name: k for k, name in enumerate(names)}
    follow, start, bought = np.zeros((len(names), len(names))), np.zeros(len(names)), np.zeros(len(names))
    totals = np.zeros(len(names))
    for step, after, times in steps:
        if step == START:
            start[place[after]] += times
            continue
        totals[place[step]] += times
        if after == BOUGHT:
            bought[place[step]] += times
        elif after != LOST:
            follow[place[step], place[after]] += times
    if not names:
        return {}
    visits = np.linalg.inv(np.eye(len(names)) - follow / totals[:, None])
    chance = visits @ (bought / totals)
    reached = (start / start.sum()) @ visits / np.diag(visits)
    whole = (start / start.sum()) @ chance
    return dict(zip(names, (reached * chance / whole if whole else np.zeros(len(names))).tolist()))


def attribute_revenue_by_path(campaigns: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Removal effect and share of revenue per campaign, from customers' whole paths of tracked visits.

    The number of steps between campaigns is all that reaches the driver.
    """
    steps = path_steps(touches(events, campaigns), orders).collect()
    effects = removal_effects([(r.step, r.next, r.times) for r in steps])
    revenue, total = float(sum(r.paid for r in steps if r.paid is not None)), sum(effects.values())
    rows = [(name, round(effect, 6), round(revenue * effect / total, 2) if total else 0.0) for name, effect in effects.items()]
    found = campaigns.sparkSession.createDataFrame(rows, "campaign_id string, removal_effect double, revenue double")
    return campaigns.select("campaign_id").join(found, "campaign_id", "left").fillna(0.0, ["removal_effect", "revenue"])
