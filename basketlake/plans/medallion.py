"""The whole platform in one run, and SQL over its tables.

``full_refresh`` lands the raw order feed (bronze), builds every silver
table with its quarantine, the enriched facts and the headline gold tables,
and publishes each as a new complete version (an atomic replacement per
table).  Rows are counted while each table is written, so the report costs
no extra pass.  Rerunning on unchanged input publishes identical tables.

``register_views`` exposes the silver and gold tables to ``spark.sql`` under
stable names, so analysts query them with plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from basketlake.operators.rules import split_valid
from basketlake.plans import gold_customers as GC
from basketlake.plans import gold_sales as GS
from basketlake.plans import gold_web as GW
from basketlake.plans.layers import ShopLayers
from basketlake.plans.silver import with_silver
from basketlake.sources.order_feed import bind_feed_lines
from basketlake.sources.tables import publish


def _write_counted(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> int:
    obs = Observation(f"rows_{name}")
    if partition_by:
        # Each partition folder gets few files, and a heavy one still spreads over tasks.
        df = df.repartitionByRange(*partition_by, next(c for c in df.columns if c not in partition_by))
    publish(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name, partition_by or [])
    return int(obs.get["rows"])


def layer_tables(L: ShopLayers) -> dict[str, tuple[DataFrame, list[str]]]:
    """Every table of a full refresh, in dependency order, with its partitioning."""
    events_dated = L.events.withColumn("event_date", F.to_date("event_time"))
    enriched_dated = L.enriched_orders.withColumn("order_month", GS.month_of())
    roi = GC.marketing_roi_by_campaign(L.campaigns, L.order_campaigns, L.orders)
    return {
        "ingest_order_feed": (bind_feed_lines(L.raw("order_feed_lines")), []),
        "silver_customers": (L.customers, []),
        "quarantine_customers": (L.quarantined_customers, []),
        "silver_products": (L.products, []),
        "quarantine_products": (L.quarantined_products, []),
        "silver_campaigns": (L.campaigns, []),
        "quarantine_campaigns": (L.quarantined_campaigns, []),
        "silver_orders": (L.orders, []),
        "quarantine_orders": (L.quarantined_orders, []),
        "silver_website_events": (events_dated, ["event_date"]),
        "quarantine_website_events": (L.quarantined_events, []),
        "silver_order_campaigns": (L.order_campaigns, []),
        "quarantine_order_campaigns": (split_valid(L.checked_order_campaigns)[1], []),
        "enrich_orders": (enriched_dated, ["order_month"]),
        "revenue_by_month_category": (GS.revenue_by_month_category(L.enriched_orders), ["month"]),
        "marketing_roi_by_campaign": (roi, []),
        "customer_lifetime_value": (GS.customer_lifetime_value(L.customers, L.orders), []),
        "conversion_rate_daily": (GW.conversion_rate_daily(L.events), []),
        "average_order_value_by_month": (GS.average_order_value_by_month(L.orders), []),
        "repeat_purchase_rate_by_month": (GS.repeat_purchase_rate_by_month(L.orders), []),
        "customer_summary": (GC.customer_summary(L.customers, L.orders, L.events), []),
    }


# Outputs whose row counts the refresh reports (quarantines are written but
# counted under their own query where one exists).
REPORTED = ["ingest_order_feed", "silver_customers", "silver_products", "silver_campaigns", "silver_orders",
            "quarantine_orders", "silver_website_events", "silver_order_campaigns", "enrich_orders",
            "revenue_by_month_category", "marketing_roi_by_campaign", "customer_lifetime_value",
            "conversion_rate_daily", "average_order_value_by_month", "repeat_purchase_rate_by_month",
            "customer_summary"]


def full_refresh(spark: SparkSession, layers: ShopLayers, root: str) -> DataFrame:
    """Publish every layer below ``root``; one row per reported output."""
    counts = {}
    for name, (df, parts) in layer_tables(layers).items():
        counts[name] = _write_counted(df, root, name, parts)
    return spark.createDataFrame([(n, counts[n]) for n in REPORTED], "table_name string, rows bigint")


def reported_sql() -> dict[str, str]:
    from basketlake.plans import incremental as INC
    from basketlake.plans import silver as S
    return {
        "ingest_order_feed": INC.INGEST_ORDER_FEED_SQL, "silver_customers": S.SILVER_CUSTOMERS_SQL,
        "silver_products": S.SILVER_PRODUCTS_SQL, "silver_campaigns": S.SILVER_CAMPAIGNS_SQL,
        "silver_orders": S.SILVER_ORDERS_SQL, "quarantine_orders": S.QUARANTINE_ORDERS_SQL,
        "silver_website_events": S.SILVER_WEBSITE_EVENTS_SQL, "silver_order_campaigns": S.SILVER_ORDER_CAMPAIGNS_SQL,
        "enrich_orders": S.ENRICH_ORDERS_SQL, "revenue_by_month_category": GS.REVENUE_BY_MONTH_CATEGORY_SQL,
        "marketing_roi_by_campaign": GC.MARKETING_ROI_BY_CAMPAIGN_SQL,
        "customer_lifetime_value": GS.CUSTOMER_LIFETIME_VALUE_SQL,
        "conversion_rate_daily": GW.CONVERSION_RATE_DAILY_SQL,
        "average_order_value_by_month": GS.AVERAGE_ORDER_VALUE_BY_MONTH_SQL,
        "repeat_purchase_rate_by_month": GS.REPEAT_PURCHASE_RATE_BY_MONTH_SQL,
        "customer_summary": GC.CUSTOMER_SUMMARY_SQL,
    }


MEDALLION_FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
    for name, sql in reported_sql().items())


# --------------------------------------------------------------------------- SQL analytics

def analyst_tables(L: ShopLayers) -> dict[str, DataFrame]:
    """The silver and gold tables that analysts query, by name."""
    roi = GC.marketing_roi_by_campaign(L.campaigns, L.order_campaigns, L.orders)
    return {
        "silver_customers": L.customers, "silver_products": L.products, "silver_campaigns": L.campaigns,
        "silver_orders": L.orders, "silver_order_campaigns": L.order_campaigns, "silver_website_events": L.events,
        "enrich_orders": L.enriched_orders,
        "enrich_website_events": GW.enrich_website_events(split_valid(L.checked_events)[0], L.products),
        "revenue_by_month_category": GS.revenue_by_month_category(L.enriched_orders),
        "revenue_by_day": GS.revenue_by_day(L.orders),
        "revenue_by_country_month": GS.revenue_by_country_month(L.enriched_orders),
        "marketing_roi_by_campaign": roi, "marketing_roi_by_channel": GC.marketing_roi_by_channel(roi),
        "customer_lifetime_value": GS.customer_lifetime_value(L.customers, L.orders),
        "conversion_rate_daily": GW.conversion_rate_daily(L.events),
        "conversion_rate_monthly_orders": GW.conversion_rate_monthly_orders(L.events, L.orders),
        "average_order_value_by_month": GS.average_order_value_by_month(L.orders),
        "repeat_purchase_rate_by_month": GS.repeat_purchase_rate_by_month(L.orders),
        "customer_summary": GC.customer_summary(L.customers, L.orders, L.events),
        "kpi_monthly_dashboard": GC.kpi_monthly_dashboard(L.customers, L.orders, L.events),
    }


def register_views(layers: ShopLayers) -> list[str]:
    """Register silver and gold tables as temporary views; return their names."""
    tables = analyst_tables(layers)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def data_dictionary(spark: SparkSession, layers: ShopLayers) -> DataFrame:
    """Type, rows and filled rows of every column that analysts can query."""
    parts = []
    for name in register_views(layers):
        table = spark.table(name)
        counts = table.agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count(f"`{c}`") for c in table.columns]).alias("filled"))
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for c, t in table.dtypes])
        parts.append(counts.select(F.lit(name).alias("table_name"), "rows", F.inline(F.arrays_zip(columns.alias("c"), F.col("filled"))).alias("c", "filled"))
                     .select("table_name", "c.column_name", "c.data_type", "rows", "filled"))
    return reduce(DataFrame.unionByName, parts)


# An analyst's question: yearly revenue and buyers per country and category.
ANALYST_QUERY = """
SELECT country, category, year(order_date) AS year, count(*) AS order_count,
       count(DISTINCT customer_id) AS buyers, CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue
FROM enrich_orders
GROUP BY country, category, year(order_date)
"""


def sql_analytics(spark: SparkSession, layers: ShopLayers, query: str = ANALYST_QUERY) -> DataFrame:
    register_views(layers)
    return spark.sql(query)


SQL_ANALYTICS_SQL = with_silver("""
SELECT country, category, year(order_date)::INTEGER AS year, count(*)::BIGINT AS order_count,
       count(DISTINCT customer_id)::BIGINT AS buyers, sum(revenue)::DECIMAL(18,2) AS revenue
FROM enrich_orders GROUP BY ALL
""")
