"""Streaming jobs: a stop and restart gives the same tables as one run,
reruns add nothing, and the results equal their batch definitions."""

from __future__ import annotations

import datetime as dt
import os
import time
from decimal import Decimal

from pyspark.sql import functions as F
from basketlake.streaming import events as EV

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _loads():
    """Made-up page events in five loads, with a repeat, a late row and a null page."""
    rows = {}
    for load in range(1, 6):
        day = T0 + dt.timedelta(days=load)
        batch = [(f"E{load}{i:04d}", f"C00000{i % 3}", f"/product/P00000{i % 4}", day + dt.timedelta(minutes=7 * i),
                  load, day + dt.timedelta(hours=20)) for i in range(12)]
        rows[load] = batch
    rows[3].append(("E10001", "C000001", "/cart", T0 + dt.timedelta(days=1, minutes=7), 3, T0 + dt.timedelta(days=3)))
    rows[4].append(("E99999", "C000002", "/help", T0, 4, T0 + dt.timedelta(days=4)))   # far behind: late
    rows[5].append(("E88888", "C000002", None, T0 + dt.timedelta(days=5), 5, T0 + dt.timedelta(days=5)))
    return rows


def _stage(spark, landing, loads, rows):
    os.makedirs(landing, exist_ok=True)
    for load in loads:
        path = os.path.join(landing, f"load-{load:06d}")
        spark.createDataFrame(rows[load], EV.EVENT_SCHEMA).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                dst = os.path.join(landing, f"load-{load:06d}.parquet")
                os.link(os.path.join(path, name), dst)
                os.utime(dst, (1_000_000 + load, 1_000_000 + load))


def _run_views(spark, base, plan):
    rows = _loads()
    landing = os.path.join(base, "landing")
    flat = os.path.join(base, "flat")
    for loads in plan:
        _stage(spark, flat, loads, rows)
        for load in loads:
            os.makedirs(landing, exist_ok=True)
            src = os.path.join(flat, f"load-{load:06d}.parquet")
            dst = os.path.join(landing, f"load-{load:06d}.parquet")
            os.link(src, dst)
            os.utime(dst, (1_000_000 + load, 1_000_000 + load))
        EV.page_views_windowed(spark, landing, os.path.join(base, "out"), os.path.join(base, "ck"), loads_per_trigger=2)
        EV.dedup_events(spark, landing, os.path.join(base, "dedup"), os.path.join(base, "ck2"), loads_per_trigger=2)
    return (sorted(EV.read_page_views(spark, os.path.join(base, "out")).collect()),
            sorted(EV.read_dedup_events(spark, os.path.join(base, "dedup")).collect()))


def test_restart_gives_the_same_result(spark, tmp_path):
    one = _run_views(spark, str(tmp_path / "a"), [[1, 2, 3, 4, 5]])
    two = _run_views(spark, str(tmp_path / "b"), [[1, 2], [3], [4, 5], []])
    assert one == two
    views, dedup = one
    ids = [r["event_id"] for r in dedup]
    assert len(ids) == len(set(ids)) == 5 * 12 + 2      # the repeat of E10001 is dropped
    total = sum(r["views"] for r in views)
    assert total == 5 * 12                              # late row and null page are not counted


def test_final_windows_are_emitted_once_with_their_final_counts(spark, tmp_path):
    base = str(tmp_path / "w")
    views, _ = _run_views(spark, base, [[1, 2], [3, 4], [5]])
    final = EV.read_final_page_views(spark, f"{base}/out").collect()
    keys = [(r["window_start"], r["section"]) for r in final]
    assert len(keys) == len(set(keys)) > 0
    totals = {(r["window_start"], r["section"]): r["views"] for r in views}
    assert all(totals[(r["window_start"], r["section"])] == r["views"] for r in final)


def test_windows_close_at_the_watermark_wherever_the_driver_is(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "Europe/Amsterdam")
    time.tzset()
    try:
        _run_views(spark, str(tmp_path), [[1, 2], [3, 4, 5]])
        hour = 3600 * 1_000_000
        ends = F.unix_micros("window_start") + hour
        final = {r[0] for r in EV.read_final_page_views(spark, str(tmp_path / "out")).select(ends).collect()}
        every = {r[0] for r in EV.read_page_views(spark, str(tmp_path / "out")).select(ends).collect()}
        newest = spark.read.parquet(str(tmp_path / "landing")).agg(F.unix_micros(F.max("event_time"))).first()[0]
        assert final == {end for end in every if end <= newest - 24 * hour} != every
    finally:
        monkeypatch.undo()
        time.tzset()
