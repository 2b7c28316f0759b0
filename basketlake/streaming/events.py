"""Streaming jobs over landed page events.

Every micro-batch holds one or more loads.  Within it, loads are taken in
``batch_id`` order:

* first arrival: per event id, the copy from the lowest load, then the
  earliest ``loaded_at``; ids seen in earlier micro-batches are state;
* lateness: the watermark of load b is the greatest event time of all rows
  in loads before b, minus the allowed delay; a row at or before its load's
  watermark is late and dropped.  The greatest event time seen so far is
  state, and within a micro-batch a running maximum over its (few) loads
  gives each load its watermark.

State tables are keyed by micro-batch id (see ``runner``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType)

from basketlake.functions.cleansing import norm_id
from basketlake.functions.pages import PAGE_PURCHASE, clean_page, section
from basketlake.operators.sessions import merge_intervals
from basketlake.operators.versions import first_arrival
from basketlake.streaming.runner import load_stream, read_epochs, run_available, write_epoch

EVENT_SCHEMA = StructType([
    StructField("event_id", StringType()), StructField("customer_id", StringType()),
    StructField("page", StringType()), StructField("event_time", TimestampType()),
    StructField("batch_id", IntegerType()), StructField("loaded_at", TimestampType())])

DELAY_MICROS = 24 * 3600 * 1_000_000
GAP_MICROS = 30 * 60 * 1_000_000

_MAX_SCHEMA = StructType([StructField("max_time", TimestampType())])
_ID_SCHEMA = StructType([StructField("event_id", StringType())])


def _prior_max(spark: SparkSession, state: str, epoch: int):
    """Greatest event time of all rows in earlier micro-batches, in microseconds since 1970 (UTC)."""
    row = read_epochs(spark, f"{state}/max_time", _MAX_SCHEMA, before=epoch).agg(F.unix_micros(F.max("max_time"))).first()
    return row[0]


def mark_late(rows: DataFrame, prior_max, batch: DataFrame | None = None,
              delay_micros: int = DELAY_MICROS) -> DataFrame:
    """Add ``late`` to ``rows``: event time at or before the watermark of the row's load.

    Load maxima come from ``batch`` (all rows of the micro-batch, default
    ``rows``), so repeats and rows dropped for other reasons still move the
    watermark.
    """
    loads = (batch if batch is not None else rows).groupBy("batch_id").agg(F.max("event_time").alias("__load_max"))
    before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.timestamp_micros(F.lit(prior_max).cast("long"))
    seen = F.greatest(F.max("__load_max").over(before), prior)
    loads = loads.select("batch_id", (F.unix_micros(seen) - delay_micros).alias("__wm"))
    marked = rows.join(F.broadcast(loads), "batch_id")
    late = F.coalesce(F.unix_micros("event_time") <= F.col("__wm"), F.lit(False))
    return marked.withColumn("late", late).drop("__wm")


def _save_max(batch: DataFrame, prior_max, state: str, epoch: int) -> None:
    top = batch.agg(F.max("event_time").alias("m"))
    prior = F.timestamp_micros(F.lit(prior_max).cast("long"))
    write_epoch(top.select(F.greatest(F.col("m"), prior).alias("max_time")), f"{state}/max_time", epoch)


def new_first_arrivals(spark: SparkSession, batch: DataFrame, state: str, epoch: int) -> DataFrame:
    """First copy of every event id not seen in an earlier micro-batch; records them as seen."""
    firsts = first_arrival(batch, "event_id")
    seen = read_epochs(spark, f"{state}/seen_ids", _ID_SCHEMA, before=epoch).select("event_id")
    fresh = firsts.join(seen, "event_id", "left_anti")
    write_epoch(fresh.select("event_id"), f"{state}/seen_ids", epoch)
    return fresh


def _normalised(batch: DataFrame) -> DataFrame:
    return batch.withColumn("event_id", norm_id("event_id"))


# --------------------------------------------------------------------------- dedup

DEDUP_COLUMNS = ["event_id", "customer_id", "page", "event_time", "batch_id"]


def dedup_events(spark: SparkSession, landing: str, out: str, checkpoint: str, loads_per_trigger: int = 64) -> None:
    """Append every event id once (its first arrival) to the table at ``out``."""
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = _normalised(batch).persist()
        fresh = new_first_arrivals(spark, batch, f"{checkpoint}/state", epoch)
        write_epoch(fresh.select(*DEDUP_COLUMNS), out, epoch)
        batch.unpersist()

    run_available(spark, load_stream(spark, landing, EVENT_SCHEMA, loads_per_trigger), handle,
                  f"{checkpoint}/progress", "dedup_events")


def read_dedup_events(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType([f for f in EVENT_SCHEMA.fields if f.name in DEDUP_COLUMNS])
    return read_epochs(spark, out, schema).select(*DEDUP_COLUMNS)


# --------------------------------------------------------------------------- windowed page views

_VIEWS_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("section", StringType()),
                            StructField("views", LongType())])


def page_views_windowed(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        loads_per_trigger: int = 64, final_out: str | None = None) -> None:
    """Hourly views per site section; late rows and repeated event ids are dropped.

    Each micro-batch appends its kept rows' counts per (hour, section); the
    table's totals per key are the running counts.  Once the watermark
    passes a window's end no later row can enter it, and the window is
    emitted with its final count to ``final_out`` (default ``out + "_final"``).
    """
    state = f"{checkpoint}/state"
    final_out = final_out or f"{out.rstrip('/')}_final"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = _normalised(batch).persist()
        prior = _prior_max(spark, state, epoch)
        fresh = new_first_arrivals(spark, batch, state, epoch)
        kept = mark_late(fresh, prior, batch).filter(~F.col("late") & F.col("page").isNotNull())
        counts = (kept.groupBy(F.date_trunc("hour", "event_time").alias("window_start"),
                               section(clean_page(F.col("page"))).alias("section"))
                  .agg(F.count(F.lit(1)).alias("views")))
        write_epoch(counts, out, epoch)
        _save_max(batch, prior, state, epoch)
        new_max = _prior_max(spark, state, epoch + 1)
        _emit_final_windows(spark, out, final_out, epoch, prior, new_max)
        batch.unpersist()

    run_available(spark, load_stream(spark, landing, EVENT_SCHEMA, loads_per_trigger), handle,
                  f"{checkpoint}/progress", "page_views_windowed")


def _emit_final_windows(spark: SparkSession, out: str, final_out: str, epoch: int, prior_max, new_max) -> None:
    """Emit the windows whose end the watermark passed in this micro-batch."""
    if new_max is None:
        return
    hour = 3600 * 1_000_000
    new_wm = new_max - DELAY_MICROS
    ends = F.unix_micros("window_start") + hour
    closing = ends <= F.lit(new_wm)
    if prior_max is not None:
        closing = closing & (ends > F.lit(prior_max - DELAY_MICROS))
    totals = (read_epochs(spark, out, _VIEWS_SCHEMA, before=epoch + 1).filter(closing)
              .groupBy("window_start", "section").agg(F.sum("views").cast("bigint").alias("views")))
    write_epoch(totals, final_out, epoch)


def read_final_page_views(spark: SparkSession, out: str, final_out: str | None = None) -> DataFrame:
    """Windows emitted as final so far (each exactly once)."""
    return read_epochs(spark, final_out or f"{out.rstrip('/')}_final", _VIEWS_SCHEMA).drop("epoch")


def read_page_views(spark: SparkSession, out: str) -> DataFrame:
    return (read_epochs(spark, out, _VIEWS_SCHEMA).groupBy("window_start", "section")
            .agg(F.sum("views").cast("bigint").alias("views")))


# --------------------------------------------------------------------------- sliding distinct visitors

_PAIR_SCHEMA = StructType([StructField("window_start", TimestampType()), StructField("customer_id", StringType())])
QUARTER_MICROS = 15 * 60 * 1_000_000


def active_visitors_sliding(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            loads_per_trigger: int = 64) -> None:
    """Distinct identified visitors per one-hour window sliding every 15 minutes.

    Each kept event belongs to the four windows starting on the quarter
    hours of the hour before it.  New (window, visitor) pairs are appended
    per micro-batch; a window's visitors are its distinct pairs.
    """
    state = f"{checkpoint}/state"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("customer_id", norm_id("customer_id")).persist()
        prior = _prior_max(spark, state, epoch)
        kept = mark_late(batch, prior).filter(~F.col("late") & F.col("customer_id").isNotNull())
        quarter = F.unix_micros("event_time") - F.pmod(F.unix_micros("event_time"), F.lit(QUARTER_MICROS))
        pairs = (kept.select("customer_id", F.explode(F.array(*[quarter - k * QUARTER_MICROS for k in range(4)]))
                             .alias("__s"))
                 .select(F.timestamp_micros("__s").alias("window_start"), "customer_id").distinct())
        known = read_epochs(spark, out, _PAIR_SCHEMA, before=epoch).select("window_start", "customer_id")
        write_epoch(pairs.join(known, ["window_start", "customer_id"], "left_anti"), out, epoch)
        _save_max(batch, prior, state, epoch)
        batch.unpersist()

    run_available(spark, load_stream(spark, landing, EVENT_SCHEMA, loads_per_trigger), handle,
                  f"{checkpoint}/progress", "active_visitors_sliding")


def read_active_visitors(spark: SparkSession, out: str) -> DataFrame:
    pairs = read_epochs(spark, out, _PAIR_SCHEMA)
    return (pairs.groupBy("window_start").agg(F.count(F.lit(1)).alias("visitors"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "visitors"))


# --------------------------------------------------------------------------- sessions

_SESSION_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("session_start", TimestampType()),
    StructField("session_end", TimestampType()), StructField("events", LongType()),
    StructField("converted", BooleanType())])


def _merge_sessions(items: DataFrame, gap_micros: int) -> DataFrame:
    """Merge time-ordered items (events or open sessions) of each visitor into sessions."""
    numbered = merge_intervals(items, "customer_id", "__first", "__last", gap_micros)
    return (numbered.groupBy("customer_id", F.col("session_no").alias("__sid"))
            .agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"),
                 F.sum("__n").alias("__n"), F.max("__conv").alias("__conv")))


def sessionize_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                      loads_per_trigger: int = 64, gap_micros: int = GAP_MICROS) -> None:
    """Visitor sessions (inactivity gap) from the event stream, emitted when closed.

    Open sessions are state.  A session closes once the watermark (greatest
    event time seen minus the allowed delay) passes its last event plus the
    gap; closed sessions are appended to ``out``, late events are dropped.
    """
    state = f"{checkpoint}/state"

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.withColumn("customer_id", norm_id("customer_id")).persist()
        prior = _prior_max(spark, state, epoch)
        kept = mark_late(batch, prior).filter(~F.col("late") & F.col("customer_id").isNotNull())
        t = F.unix_micros("event_time")
        events = kept.select("customer_id", t.alias("__first"), t.alias("__last"), F.lit(1).cast("long").alias("__n"),
                             (F.col("page") == PAGE_PURCHASE).cast("int").alias("__conv"))
        open_prev = _read_open(spark, state, epoch - 1)
        merged = _merge_sessions(events.unionByName(open_prev), gap_micros).persist()
        new_max = batch.agg(F.unix_micros(F.max("event_time"))).first()[0]
        top = max((x for x in [prior, new_max] if x is not None), default=None)
        watermark = None if top is None else top - DELAY_MICROS
        closed = F.lit(False) if watermark is None else (F.col("__last") + gap_micros) <= F.lit(watermark)
        write_epoch(_as_sessions(merged.filter(closed)), out, epoch)
        write_epoch(merged.filter(~closed).drop("__sid"), f"{state}/open", epoch)
        _save_max(batch, prior, state, epoch)
        merged.unpersist()
        batch.unpersist()

    run_available(spark, load_stream(spark, landing, EVENT_SCHEMA, loads_per_trigger), handle,
                  f"{checkpoint}/progress", "sessionize_stream")


_OPEN_SCHEMA = StructType([StructField("customer_id", StringType()), StructField("__first", LongType()),
                           StructField("__last", LongType()), StructField("__n", LongType()),
                           StructField("__conv", IntegerType())])


def _read_open(spark: SparkSession, state: str, epoch: int) -> DataFrame:
    opened = read_epochs(spark, f"{state}/open", _OPEN_SCHEMA)
    return opened.filter(F.col("epoch") == epoch).drop("epoch")


def _as_sessions(df: DataFrame) -> DataFrame:
    return df.select("customer_id", F.timestamp_micros("__first").alias("session_start"),
                     F.timestamp_micros("__last").alias("session_end"), F.col("__n").cast("long").alias("events"),
                     (F.col("__conv") == 1).alias("converted"))


def read_sessions(spark: SparkSession, out: str, checkpoint: str, include_open: bool = True) -> DataFrame:
    """Closed sessions, plus (``include_open``) those still open after the last micro-batch."""
    closed = read_epochs(spark, out, _SESSION_SCHEMA).drop("epoch").withColumn("closed", F.lit(True))
    if not include_open:
        return closed
    opened = read_epochs(spark, f"{checkpoint}/state/open", _OPEN_SCHEMA)
    last = opened.agg(F.max("epoch").alias("__e"))
    open_now = _as_sessions(opened.join(last, opened["epoch"] == last["__e"]).drop("__e", "epoch"))
    return closed.unionByName(open_now.withColumn("closed", F.lit(False)))
