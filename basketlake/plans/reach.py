"""How many different people visited or bought in any run of days.

Each day leaves two small sketches of customer ids, one of visitors and one of
buyers.  Sketches of several days merge into one of the whole period, so any
period is answered without rereading events or orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.plans.silver import with_silver

# Sketches keep up to 2^14 ids: counts are exact up to there, and within about 2 % beyond.
SKETCH_BITS = 14
SKETCHES = ("visitors", "buyers")


def daily_reach(events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per day with an identified visitor or a valid order: a sketch of each kind (null if none)."""
    came = events.filter("customer_id is not null").groupBy(F.to_date("event_time").alias("day")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("visitors"))
    bought = orders.groupBy(F.col("order_date").alias("day")).agg(F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    return came.join(bought, "day", "full")


def _merged(parts: DataFrame, later: list[int]) -> DataFrame:
    """Sketches of each day put together with those that end ``later`` days before it."""
    moved = parts.withColumn("day", F.explode(F.transform(F.array(*map(F.lit, later)), lambda n: F.date_add("day", n))))
    return moved.groupBy("day").agg(*[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in SKETCHES])


def reach_over_periods(daily: DataFrame) -> DataFrame:
    """Visitors, buyers and people who did both in the 7, 28 and 90 days up to each day.

    Weeks are merged from days, four weeks from weeks, and 90 days from three
    times four weeks and six days, so a day's sketches are copied 20 times, not 125.
    """
    week = _merged(daily, list(range(7)))
    month = _merged(week, [0, 7, 14, 21])
    quarter = _merged(_merged(month, [0, 28, 56]).unionByName(_merged(daily, list(range(84, 90)))), [0])
    found = reduce(DataFrame.unionByName, [part.withColumn("days", F.lit(n)) for part, n in ((week, 7), (month, 28), (quarter, 90))])
    calendar = daily.filter("visitors is not null").agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null")
    calendar = calendar.select(F.explode(F.sequence("a", "b")).alias("day"), F.array(*map(F.lit, (7, 28, 90))).alias("n")).select("day", F.explode("n").alias("days"))

    def size(sketch: F.Column) -> F.Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    return calendar.join(found, ["day", "days"], "left").select(
        "day", "days", *[size(F.col(c)).alias(c) for c in SKETCHES], size(F.theta_intersection("visitors", "buyers")).alias("visiting_buyers"))


# Exact counts.
REACH_OVER_ANY_PERIOD_SQL = with_silver("""
, v AS (SELECT DISTINCT customer_id, CAST(timezone('UTC', event_time) AS DATE) AS d FROM silver_website_events WHERE customer_id IS NOT NULL),
b AS (SELECT DISTINCT customer_id, order_date AS d FROM silver_orders),
p AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM v), (SELECT max(d) FROM v), INTERVAL 1 DAY)) AS DATE) AS day),
q AS (SELECT day, n FROM p, (VALUES (7), (28), (90)) AS l(n)),
x AS (SELECT DISTINCT day, n, customer_id FROM q JOIN v ON v.d BETWEEN day - n + 1 AND day),
y AS (SELECT DISTINCT day, n, customer_id FROM q JOIN b ON b.d BETWEEN day - n + 1 AND day)
SELECT q.day, q.n AS days, count(x.customer_id)::DOUBLE AS visitors, (SELECT count(*) FROM y WHERE y.day = q.day AND y.n = q.n)::DOUBLE AS buyers,
       count(y.customer_id)::DOUBLE AS visiting_buyers
FROM q LEFT JOIN x ON q.day = x.day AND q.n = x.n LEFT JOIN y ON x.day = y.day AND x.n = y.n AND x.customer_id = y.customer_id GROUP BY ALL
""")
