"""General table operations of the platform, with their plain signatures.

The jobs in ``basketlake.jobs`` are built from these and from the more
specific plans; this module offers them directly for ad-hoc use on any
DataFrames with the documented columns.  ``by`` is a list of grouping
columns (empty means the grand total); ratios are doubles rounded to six
places, null when the denominator is 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketlake.functions.draws import sequence_key
from basketlake.functions.money import amount_sum, cents_ratio, ratio, zero_amount
from basketlake.operators.rules import rule_report, split_valid, with_failed_rules
from basketlake.operators.versions import pick_version
from basketlake.plans.quality import with_duplicate_flag
from basketlake.sources import csv_tables


# --------------------------------------------------------------------------- sources and sinks

def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder with header, columns bound by name and cast to ``schema``."""
    return csv_tables.read_csv(spark, path, schema)


def write_csv(df: DataFrame, path: str) -> int:
    """Write a CSV folder with header as a new version; returns rows written."""
    return csv_tables.write_csv(df, path)


def project_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema``, in its order."""
    return df.select(*schema.names)


def key_sequence(spark: SparkSession, prefix: str, n: int) -> DataFrame:
    """``row_no`` 1..n with ``key`` = prefix plus at least six digits."""
    return spark.range(1, n + 1).select(F.col("id").alias("row_no"), sequence_key(prefix, F.col("id")).alias("key"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its number of rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- silver building blocks

def deduplicate(df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order_by``, remaining columns breaking ties."""
    return pick_version(df, key, order_by)


def validate_rows(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Valid rows, and quarantined rows listing every failed rule (a null rule fails)."""
    return split_valid(with_failed_rules(df, rules))


def validate_references(child: DataFrame, parent: DataFrame, key: str,
                        parent_key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Child rows whose ``key`` has a parent, and the orphans."""
    parents = parent.select(F.col(parent_key or key).alias(key)).distinct()
    return child.join(parents, key, "left_semi"), child.join(parents, key, "left_anti")


def quality_report(df: DataFrame, rules: Mapping[str, Column], key: str | None = None) -> DataFrame:
    """checked, failed and failure_rate per rule, with key uniqueness when ``key`` is given."""
    if key is None:
        return rule_report(df, rules)
    flagged = with_duplicate_flag(df, key)
    return rule_report(flagged, {**rules, "duplicate_key": F.col("__dup")})


def enrich(facts: DataFrame, customers: DataFrame, products: DataFrame | None = None,
           customer_columns: Sequence[str] = ("country", "loyalty_tier", "registration_date", "marketing_opt_in"),
           product_columns: Sequence[str] = ("category", "brand", "product_name")) -> DataFrame:
    """Facts with customer (and product) attributes; row count and the facts' own columns kept."""
    out = facts.join(customers.select("customer_id", *customer_columns), "customer_id", "left")
    if products is not None:
        out = out.join(products.select("product_id", *product_columns), "product_id", "left")
    return out


# --------------------------------------------------------------------------- KPIs

def revenue(orders: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Order count, units and the sum of per-order revenue per group."""
    return orders.groupBy(*by).agg(F.count(F.lit(1)).alias("order_count"),
                                   F.sum("quantity").cast("bigint").alias("units"),
                                   amount_sum(F.col("revenue")).alias("revenue"))


def average_order_value(orders: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Revenue divided by the number of orders, rounded half up to cents."""
    agg = orders.groupBy(*by).agg(F.count(F.lit(1)).alias("order_count"),
                                  amount_sum(F.col("revenue")).alias("revenue"))
    return agg.withColumn("average_order_value", cents_ratio(F.col("revenue"), F.col("order_count")))


def repeat_purchase_rate(orders: DataFrame, by: Sequence[str | Column] = ()) -> DataFrame:
    """Within each group: buyers with two or more orders / buyers."""
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    names = [f"__by{i}" for i in range(len(keys))]
    per_buyer = (orders.select(*[k.alias(n) for k, n in zip(keys, names)], "customer_id")
                 .groupBy(*names, "customer_id").agg(F.count(F.lit(1)).alias("__n")))
    out = (per_buyer.groupBy(*names).agg(F.count(F.lit(1)).alias("buyers"),
                                         F.count_if(F.col("__n") >= 2).alias("repeat_buyers"))
           .withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers"))))
    for k, n in zip(by, names):
        out = out.withColumnRenamed(n, k if isinstance(k, str) else n)
    return out


def marketing_roi(campaigns: DataFrame, order_campaigns: DataFrame, orders: DataFrame,
                  by: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """(attributed revenue - cost) / cost per group of campaigns.

    Revenue is summed per campaign before meeting the cost, so cost counts
    once per campaign; a campaign with cost and no orders gives -1.
    """
    attributed = (order_campaigns.join(orders.select("order_id", "revenue"), "order_id")
                  .groupBy("campaign_id").agg(amount_sum(F.col("revenue")).alias("__rev")))
    per_campaign = (campaigns.join(attributed, "campaign_id", "left")
                    .withColumn("__rev", F.coalesce("__rev", zero_amount())))
    agg = per_campaign.groupBy(*by).agg(amount_sum(F.col("cost")).alias("cost"),
                                        amount_sum(F.col("__rev")).alias("attributed_revenue"))
    return agg.withColumn("roi", F.when(F.col("cost") != 0,
                                        ratio(F.col("attributed_revenue") - F.col("cost"), F.col("cost"))))


def conversion_rate(events: DataFrame, conversions: DataFrame, grain: str = "day") -> DataFrame:
    """Per period: visitors who converted in that period / visitors.

    ``events`` have ``customer_id`` and ``event_time``; ``conversions`` are any
    ``(customer_id, date)`` rows (orders, or visits to a goal page).  ``grain``
    is ``day``, ``week``, ``month`` or ``year``.
    """
    def period(c: Column) -> Column:
        return F.to_date(c) if grain == "day" else F.date_trunc(grain, c).cast("date")
    visitors = (events.filter(F.col("customer_id").isNotNull())
                .select("customer_id", period(F.col("event_time")).alias("period")).distinct())
    converted = (conversions.select("customer_id", period(F.col("date").cast("timestamp")).alias("period"))
                 .distinct().withColumn("__c", F.lit(True)))
    return (visitors.join(converted, ["customer_id", "period"], "left").groupBy("period")
            .agg(F.count(F.lit(1)).alias("visitors"), F.count("__c").alias("converted"))
            .withColumn("conversion_rate", ratio(F.col("converted"), F.col("visitors"))))


# --------------------------------------------------------------------------- incremental and SQL

def upsert(current: DataFrame, changes: DataFrame, key: str | Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Current rows with changes applied: per key the first row under ``order_by``.

    Idempotent: applying the same changes again gives the same rows.
    """
    return pick_version(current.unionByName(changes, allowMissingColumns=True), key, order_by)


def sql_analytics(spark: SparkSession, tables: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Register ``tables`` as views under their names and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


__all__ = ["scan_csv", "write_csv", "project_columns", "key_sequence", "row_counts", "deduplicate",
           "validate_rows", "validate_references", "quality_report", "enrich", "revenue", "average_order_value",
           "repeat_purchase_rate", "marketing_roi", "conversion_rate", "upsert", "sql_analytics"]
