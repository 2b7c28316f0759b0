"""Table operators against brute-force answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from basketlake.operators.components import connected_components
from basketlake.operators.ranking import count_below, top_ranked
from basketlake.operators.sampling import dense_index
from basketlake.operators.sessions import assign_sessions
from basketlake.operators.versions import first_arrival, latest_version


def test_count_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([1.0, 1.0, 1.0, 2.0, 3.0, 5.0, 8.0, 13.0, None]) for _ in range(400)]
    values += [rng.random() for _ in range(300)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    for desc in (False, True):
        got, sorted_together = ({r["v"]: (r["n_at"], r["n_before"])
                                 for r in count_below(df, "v", descending=desc, ranges=n).collect()} for n in (7, 1))
        assert got == sorted_together
        present = [v for v in values if v is not None]
        for v in set(present):
            before = sum(1 for x in present if (x > v if desc else x < v))
            assert got[v] == (present.count(v), before)


def test_top_ranked_keeps_ties(spark):
    df = spark.createDataFrame([("a", "x", 5), ("a", "y", 5), ("a", "z", 4), ("b", "x", 1)], "g string, k string, v int")
    rows = {(r["g"], r["k"], r["rank"]) for r in top_ranked(df, ["g"], [F.col("v").desc()], 1).collect()}
    assert rows == {("a", "x", 1), ("a", "y", 1), ("b", "x", 1)}


def test_versions_pick_latest_and_first(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("K1", 1, t0, "a"), ("K1", 2, t0, "b"), ("K1", 2, t0 + dt.timedelta(hours=1), "c"), ("K2", 3, t0, "d")]
    df = spark.createDataFrame(rows, "k string, batch_id int, loaded_at timestamp, v string")
    assert {r["k"]: r["v"] for r in latest_version(df, "k").collect()} == {"K1": "c", "K2": "d"}
    assert {r["k"]: r["v"] for r in first_arrival(df, "k").collect()} == {"K1": "a", "K2": "d"}


def test_versions_are_sorted_once_after_the_shuffle(spark):
    rows = spark.range(9).selectExpr("concat('K', id % 3) k", "id v", "1 batch_id", "timestamp'2025-01-01' loaded_at")
    plan = latest_version(rows, "k")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and "WindowGroupLimit" not in plan


def _brute_sessions(events, gap):
    out = {}
    for user in {u for u, _, _ in events}:
        mine = sorted((t, e) for u, t, e in events if u == user)
        n, last = 0, None
        for t, e in mine:
            if last is None or (t - last).total_seconds() > gap:
                n += 1
            out[e] = n
            last = t
    return out


def test_sessions_match_brute_force_across_midnight(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1, 22, 0)
    events = []
    for i in range(600):
        user = rng.choice(["U1", "U2", "U3"])
        t = base + dt.timedelta(seconds=rng.choice([0, 1800, 1801, 60, 3600 * 5]) * rng.randint(0, 40))
        events.append((user, t, f"E{i:05d}"))
    # exactly 30 minutes apart stays in one session
    events += [("U4", base, "E90000"), ("U4", base + dt.timedelta(minutes=30), "E90001"),
               ("U4", base + dt.timedelta(minutes=60, seconds=1), "E90002")]
    df = spark.createDataFrame(events, "customer_id string, event_time timestamp, event_id string")
    got = {r["event_id"]: r["session_no"] for r in assign_sessions(df).collect()}
    assert got == _brute_sessions(events, 1800)
    assert got["E90000"] == got["E90001"] != got["E90002"]


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"C{i:06d}" for i in range(1, 80)]
    links = [(rng.choice(nodes), f"mail{rng.randint(0, 60)}") for _ in range(90)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_mail = {}
    for n, m in links:
        by_mail.setdefault(m, []).append(n)
    for members in by_mail.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    nd = spark.createDataFrame([(n,) for n in nodes], "customer_id string")
    ld = spark.createDataFrame(links, "customer_id string, email string")
    got = {r["customer_id"]: r["label"] for r in
           connected_components(nd, ld, node="customer_id", via="email").collect()}
    assert got == want


def test_dense_index_is_a_permutation_independent_of_partitioning(spark):
    keys = [(f"K{i:05d}",) for i in range(500)]
    one = spark.createDataFrame(keys, "k string").coalesce(1)
    many = spark.createDataFrame(keys, "k string").repartition(7)
    a = {r["k"]: r["idx"] for r in dense_index(one, "k", buckets=16).collect()}
    b = {r["k"]: r["idx"] for r in dense_index(many, "k", buckets=16).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(500))


def test_product_pairs_with_chunked_baskets_match_brute_force(spark):
    import itertools
    from basketlake.plans.gold_sales import product_pairs_same_day
    rng = random.Random(17)
    rows, n = [], 0
    for c in range(30):
        for d in range(3):
            size = 40 if c == 0 else rng.randint(1, 6)      # one very large basket
            for p in rng.sample(range(60), size):
                n += 1
                rows.append((f"O{n:06d}", f"C{c:06d}", dt.date(2024, 1, 1 + d), f"P{p:06d}"))
    rows.append((f"O{n + 1:06d}", "C000001", dt.date(2024, 1, 1), rows[-1][3]))   # a repeat in a basket
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, product_id string")
    baskets = {}
    for _, c, d, p in rows:
        baskets.setdefault((c, d), set()).add(p)
    counts = {}
    for prods in baskets.values():
        for a, b in itertools.combinations(sorted(prods), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    multi = sum(1 for v in baskets.values() if len(v) >= 2)
    want = {k: (v, round(v / multi, 6)) for k, v in counts.items() if v >= 3}
    got = {(r["product_a"], r["product_b"]): (r["baskets"], r["support"])
           for r in product_pairs_same_day(df, min_baskets=3, chunk=7).collect()}
    assert got == want


def test_interval_merge_matches_brute_force(spark):
    from basketlake.operators.sessions import merge_intervals
    rng = random.Random(23)
    day = 86_400_000_000
    gap = 1800 * 1_000_000
    items = []
    for i in range(500):
        user = rng.choice(["U1", "U2", "U3"])
        start = rng.randint(0, 4 * day)
        length = rng.choice([0, 0, 0, rng.randint(0, 2 * day)])     # open sessions may span days
        items.append((user, start, start + length, i))
    items += [(u, f, last, 1000 + i) for i, (u, f, last, _) in enumerate(items[:40])]    # exact repeats
    df = spark.createDataFrame(items, "customer_id string, __first long, __last long, id int")
    got = {r["id"]: r["session_no"] for r in merge_intervals(df.repartition(5), gap=gap).collect()}
    want = {}
    for user in {u for u, *_ in items}:
        mine = sorted((f, l, i) for u, f, l, i in items if u == user)
        n, reach = 0, None
        for f, l, i in mine:
            if reach is None or f - reach > gap:
                n += 1
            want[i] = n
            reach = l if reach is None else max(reach, l)
    assert got == want
