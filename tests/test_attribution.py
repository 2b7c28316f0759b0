"""Path attribution against simulated removals, and reach and drift against plain counts."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlake.plans.attribution import attribute_revenue_by_path, compare_attribution_models, removal_effects
from basketlake.plans.reach import daily_reach, reach_over_periods

DAY = dt.date(2024, 3, 1)


def chance_of_buying(steps, removed=None):
    """By repeated steps from the start, with every step to the removed campaign lost."""
    totals = Counter()
    for step, _, times in steps:
        totals[step] += times
    at, bought = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = defaultdict(float)
        for step, follow, times in steps:
            share = at.get(step, 0.0) * times / totals[step]
            if follow == "bought":
                bought += share
            elif follow not in ("lost", removed):
                after[follow] += share
        at = after
    return bought


def test_revenue_by_path(spark):
    draw = random.Random(4)
    # Made-up shoppers: visits through campaign links and orders on a few days.
    events, orders = [], []
    for who in range(60):
        for k in range(draw.randint(0, 7)):
            at = dt.datetime(2024, 3, draw.randint(1, 6), draw.randint(0, 3))
            events.append((f"E{who:03d}{k}", f"C{who}" if who else None, draw.choice(["M1", "M2", "M3", "M9", None]), at))
        orders += [(f"O{who}{k}", f"C{who}", DAY + dt.timedelta(draw.randint(0, 6)), draw.randint(100, 900)) for k in range(draw.randint(0, 3))]
    paths, paid = [], 0
    for who in {f"C{k}" for k in range(1, 60)}:
        seen = sorted((at, event, campaign) for event, own, campaign, at in events if own == who and campaign not in (None, "M9"))
        before = dt.date.min
        for day in [*sorted({o[2] for o in orders if o[1] == who}), None]:
            path = [c for at, _, c in seen if before < at.date() <= (day or dt.date.max)]
            if path:
                paths.append(["start", *path, "bought" if day else "lost"])
                paid += sum(o[3] for o in orders if o[1] == who and o[2] == day)
            before = day
    steps = [(a, b, n) for (a, b), n in Counter(pair for p in paths for pair in zip(p, p[1:])).items()]
    whole = chance_of_buying(steps)
    want = {c: 1 - chance_of_buying(steps, c) / whole for c in ("M1", "M2", "M3")}

    campaigns = spark.createDataFrame([("M1",), ("M2",), ("M3",), ("M4",)], "campaign_id string")
    got = {r.campaign_id: r for r in attribute_revenue_by_path(
        campaigns, spark.createDataFrame(orders, "order_id string, customer_id string, order_date date, revenue decimal(18,2)"
                                         .replace("decimal(18,2)", "int")).selectExpr("order_id", "customer_id", "order_date", "cast(revenue as decimal(18,2)) revenue"),
        spark.createDataFrame(events, "event_id string, customer_id string, campaign_id string, event_time timestamp")).collect()}
    assert (got["M4"].removal_effect, got["M4"].revenue) == (0, 0)
    for name, effect in want.items():
        assert got[name].removal_effect == pytest.approx(effect, abs=2e-6)
        assert got[name].revenue == pytest.approx(paid * effect / sum(want.values()), abs=0.02)
    assert sum(r.revenue for r in got.values()) == pytest.approx(paid, abs=0.05)


def test_paths_read_every_order_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(revenue):
        read.add(1)
        return revenue

    # Made-up orders and visits of one customer.
    orders = spark.createDataFrame([("O1", "C1", DAY, 10), ("O2", "C1", DAY + dt.timedelta(2), 20)], "order_id string, customer_id string, order_date date, revenue int")
    events = spark.createDataFrame([("E1", "C1", "M1", dt.datetime(2024, 3, 1, 9))], "event_id string, customer_id string, campaign_id string, event_time timestamp")
    orders = orders.withColumn("revenue", F.udf(counted, "int")("revenue").cast("decimal(18,2)"))
    found = attribute_revenue_by_path(spark.createDataFrame([("M1",)], "campaign_id string"), orders, events).collect()
    assert [tuple(r) for r in found] == [("M1", 1.0, 10.0)] and read.value == 2


def test_attribution_models_of_busy_accounts(spark):
    draw = random.Random(5)
    # Made-up accounts with many orders and visits on the same days.
    who = ["C1", "C1", "C1", "C2"]
    events = [(f"E{k:03d}", draw.choice([*who, None]), draw.choice(["M1", "M2", "M3", "M9", None]), dt.datetime(2024, 3, draw.randint(1, 28), draw.randint(0, 2)))
              for k in range(120)]
    orders = [(f"O{k}", draw.choice([*who, "C3"]), DAY + dt.timedelta(draw.randint(0, 40)), draw.randint(1, 900)) for k in range(200)]
    first, last, linear = Counter(), Counter(), Counter()
    for _, customer, day, paid in orders:
        seen = sorted((at, event, campaign) for event, own, campaign, at in events
                      if own == customer and campaign not in (None, "M9") and 0 <= (day - at.date()).days <= 4)
        if seen:
            first[seen[0][2]] += paid
            last[seen[-1][2]] += paid
            for _, _, campaign in seen:
                linear[campaign] += paid / len(seen)

    sold = spark.createDataFrame(orders, "order_id string, customer_id string, order_date date, revenue int").selectExpr(
        "order_id", "customer_id", "order_date", "cast(revenue as decimal(18,2)) revenue")
    found = compare_attribution_models(
        spark.createDataFrame([(f"M{k}", "email", 10) for k in range(1, 5)], "campaign_id string, channel string, cost int").withColumn("cost", F.col("cost").cast("decimal(12,2)")),
        spark.createDataFrame([("O1", "M4")], "order_id string, campaign_id string"), sold,
        spark.createDataFrame(events, "event_id string, customer_id string, campaign_id string, event_time timestamp"), 4)
    rows = {r.campaign_id: r for r in found.collect()}
    assert set(rows) == {"M1", "M2", "M3", "M4"} and rows["M4"].recorded_revenue == orders[1][3]
    for name, row in rows.items():
        assert (row.first_touch_revenue, row.last_touch_revenue) == (first[name], last[name])
        assert row.linear_revenue == pytest.approx(linear[name])
    # Orders and touches are never paired, which would grow with the product of their numbers.
    assert not re.search(r"hashpartitioning\(order_id#\d+, campaign_id", found._jdf.queryExecution().executedPlan().toString())


def test_no_purchases_give_no_effect():
    assert removal_effects([]) == {}
    assert removal_effects([("start", "M1", 2), ("M1", "lost", 2)]) == {"M1": 0.0}


def test_reach_of_many_people_is_close(spark):
    days = "date'2024-01-01' + cast(id % 100 as int)"
    events = spark.range(300_000).selectExpr("concat('C', id * 7 % 90000) customer_id", f"cast({days} as timestamp) event_time")
    orders = spark.range(60_000).selectExpr("concat('C', id * 3 % 50000) customer_id", f"{days} order_date")
    last = reach_over_periods(daily_reach(events, orders)).filter("day = date'2024-04-09' and days = 90").first()
    came = {r[0] for r in events.filter("event_time > timestamp'2024-01-10 12:00:00'").select("customer_id").distinct().collect()}
    bought = {r[0] for r in orders.filter("order_date > date'2024-01-10'").select("customer_id").distinct().collect()}
    assert abs(last.visitors - len(came)) < 0.05 * len(came) and abs(last.buyers - len(bought)) < 0.05 * len(bought)
    assert abs(last.visiting_buyers - len(came & bought)) < 0.05 * (len(came) + len(bought))
