"""Entry points: one function per shop job, ``(spark, root) -> DataFrame``.

``root`` is the landing folder holding one ``<table>.parquet`` per landed
table.  Each job builds its plan from the raw tables (through the silver
layer where needed) and returns a lazy DataFrame; jobs whose purpose is a
published table also write it below the session's checkpoint folder and
return what was written.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from basketlake.operators.rules import split_valid
from basketlake.plans import attribution as AT
from basketlake.plans import drift as DR
from basketlake.plans import gold_customers as GC
from basketlake.plans import gold_sales as GS
from basketlake.plans import gold_web as GW
from basketlake.plans import generate as G
from basketlake.plans import history as H
from basketlake.plans import estimates as EST
from basketlake.plans import incremental as INC
from basketlake.plans import medallion as MED
from basketlake.plans import models as ML
from basketlake.plans import quality as Q
from basketlake.plans import reach as R
from basketlake.plans import reconciliation as RC
from basketlake.plans import silver as S
from basketlake.plans import spend as SP
from basketlake.plans import star as ST
from basketlake.plans.layers import ShopLayers
from basketlake.sources.landed import LANDED_COLUMNS, LOADED_TABLES, table_path
from basketlake.sources.csv_tables import read_csv, write_csv
from basketlake.sources.order_feed import bind_feed_lines
from basketlake.sources.raw_csv import land_once
from basketlake.sources.tables import current_version, publish, publish_and_read, read_table, warehouse


def _layers(spark: SparkSession, root: str) -> ShopLayers:
    return ShopLayers.shared(spark, root)


def _spread(df: DataFrame, partition_col: str, key: str) -> DataFrame:
    """Range-partition by the table partition column, then the key, so each
    date lands in few files and a heavy date still spreads over tasks."""
    return df.repartitionByRange(F.col(partition_col), F.col(key))


def _published(spark: SparkSession, df: DataFrame, name: str, partition_by: str | None = None,
               key: str | None = None) -> DataFrame:
    if partition_by:
        df_w = _spread(df, partition_by, key) if key else df
        return publish_and_read(df_w, warehouse(spark), name, [partition_by]).select(*df.columns)
    return publish_and_read(df, warehouse(spark), name)


# --------------------------------------------------------------------------- silver

def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers, published with their quarantine."""
    L = _layers(spark, root)
    publish(L.quarantined_customers, warehouse(spark), "quarantine_customers")
    return _published(spark, L.customers, "silver_customers")


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    publish(L.quarantined_products, warehouse(spark), "quarantine_products")
    return _published(spark, L.products, "silver_products")


def silver_campaigns(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    publish(L.quarantined_campaigns, warehouse(spark), "quarantine_campaigns")
    return _published(spark, L.campaigns, "silver_campaigns")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    publish(L.quarantined_orders, warehouse(spark), "quarantine_orders")
    return _published(spark, L.orders, "silver_orders")


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).quarantined_orders


def silver_website_events(spark: SparkSession, root: str) -> DataFrame:
    """Silver events, published partitioned by event date, with their quarantine."""
    L = _layers(spark, root)
    publish(L.quarantined_events, warehouse(spark), "quarantine_website_events")
    dated = L.events.withColumn("event_date", F.to_date("event_time"))
    return _published(spark, dated, "silver_website_events", "event_date", "event_id").drop("event_date")


def silver_order_campaigns(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    publish(L.dropped_order_campaigns, warehouse(spark), "dropped_order_campaigns")
    return _published(spark, L.order_campaigns, "silver_order_campaigns")


def enrich_orders(spark: SparkSession, root: str) -> DataFrame:
    """Enriched order facts, published partitioned by order month."""
    enriched = _layers(spark, root).enriched_orders.withColumn("order_month", GS.month_of())
    return _published(spark, enriched, "enrich_orders", "order_month", "order_id").drop("order_month")


def enrich_website_events(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    valid = split_valid(L.checked_events)[0]
    return GW.enrich_website_events(valid, L.products)


# --------------------------------------------------------------------------- gold: sales

def revenue_by_month_category(spark: SparkSession, root: str) -> DataFrame:
    """The flagship gold table, published partitioned by month."""
    gold = GS.revenue_by_month_category(_layers(spark, root).enriched_orders)
    return _published(spark, gold, "revenue_by_month_category", "month", "category")


def revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_by_day(_layers(spark, root).orders)


def revenue_restatement_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far late and corrected orders have changed each month since it closed."""
    L = _layers(spark, root)
    versions = S.order_versions_by_load(L.raw("retail_orders"), L.customers, L.products)
    return _published(spark, GS.revenue_restatement_by_month(versions), "revenue_restatement_by_month")


def revenue_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_by_country_month(_layers(spark, root).enriched_orders)


def revenue_by_loyalty_tier(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_by_loyalty_tier(_layers(spark, root).enriched_orders)


def average_order_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    return GS.average_order_value_by_month(_layers(spark, root).orders)


def average_order_value_by_country(spark: SparkSession, root: str) -> DataFrame:
    return GS.average_order_value_by_country(_layers(spark, root).enriched_orders)


def repeat_purchase_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    return GS.repeat_purchase_rate_by_month(_layers(spark, root).orders)


def repeat_purchase_rate_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return GS.repeat_purchase_rate_by_tier(_layers(spark, root).enriched_orders)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GS.customer_lifetime_value(L.customers, L.orders)


def revenue_cube_country_category(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_cube_country_category(_layers(spark, root).enriched_orders)


def revenue_pivot_country_category(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GS.revenue_pivot_country_category(L.enriched_orders, GS.spec_categories(L.category_specs))


def top_products_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    return GS.top_products_by_category_month(_layers(spark, root).enriched_orders)


def top_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return GS.top_customers_by_country(_layers(spark, root).enriched_orders)


def revenue_moving_average_7d(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_moving_average_7d(_layers(spark, root).orders)


def revenue_yoy_by_category(spark: SparkSession, root: str) -> DataFrame:
    return GS.revenue_yoy_by_category(_layers(spark, root).enriched_orders)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return GS.customer_rfm_scores(_layers(spark, root).orders)


def cohort_retention_monthly(spark: SparkSession, root: str) -> DataFrame:
    return GS.cohort_retention_monthly(_layers(spark, root).orders)


def time_between_orders(spark: SparkSession, root: str) -> DataFrame:
    return GS.time_between_orders(_layers(spark, root).orders)


def days_to_first_order(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GS.days_to_first_order(L.customers, L.orders)


def customer_churn_flags(spark: SparkSession, root: str) -> DataFrame:
    return GS.customer_churn_flags(_layers(spark, root).orders)


def product_pairs_same_day(spark: SparkSession, root: str) -> DataFrame:
    return GS.product_pairs_same_day(_layers(spark, root).orders)


# --------------------------------------------------------------------------- gold: customers, marketing

def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return _published(spark, GC.customer_summary(L.customers, L.orders, L.events), "customer_summary")


def kpi_monthly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return _published(spark, GC.kpi_monthly_dashboard(L.customers, L.orders, L.events), "kpi_monthly_dashboard")


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return GC.new_customers_by_month(_layers(spark, root).customers)


def campaign_audience(spark: SparkSession, root: str) -> DataFrame:
    """The e-mail audience, handed over as a CSV folder with header."""
    audience = GC.campaign_audience(_layers(spark, root).customers)
    path = publish(audience, warehouse(spark), "campaign_audience", fmt="csv", options={"header": "true"})
    return spark.read.schema(audience.schema).option("header", "true").csv(path)


def marketing_roi_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GC.marketing_roi_by_campaign(L.campaigns, L.order_campaigns, L.orders)


def marketing_roi_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return GC.marketing_roi_by_channel(marketing_roi_by_campaign(spark, root))


# --------------------------------------------------------------------------- gold: web

def daily_active_visitors(spark: SparkSession, root: str) -> DataFrame:
    return GW.daily_active_visitors(_layers(spark, root).events)


def page_views_hourly(spark: SparkSession, root: str) -> DataFrame:
    return GW.page_views_hourly(_layers(spark, root).events)


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    return GW.top_pages_daily(_layers(spark, root).events)


def utm_campaign_visits(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GW.utm_campaign_visits(L.events, L.campaigns)


def conversion_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    return GW.conversion_rate_daily(_layers(spark, root).events)


def conversion_rate_monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GW.conversion_rate_monthly_orders(L.events, L.orders)


def conversion_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return GW.conversion_funnel_daily(_layers(spark, root).events)


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return GW.cart_abandonment(_layers(spark, root).events)


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Visits, published partitioned by session date."""
    sessions = GW.sessionize_events(_layers(spark, root).events).withColumn("session_date", F.to_date("session_start"))
    return _published(spark, sessions, "sessions", "session_date", "customer_id").drop("session_date")


def session_metrics_daily(spark: SparkSession, root: str) -> DataFrame:
    return GW.session_metrics_daily(GW.sessionize_events(_layers(spark, root).events))


def last_visit_before_order(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GW.last_visit_before_order(L.orders, L.events)


def product_views_vs_orders(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return GW.product_views_vs_orders(enrich_website_events(spark, root), L.orders, L.products)


# --------------------------------------------------------------------------- quality

def _raw_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    L = _layers(spark, root)
    return {n: L.raw(n) for n in names}


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.table_row_counts(_raw_tables(spark, root, LOADED_TABLES))


def quality_report_orders(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return Q.quality_report_orders(L.raw("retail_orders"), L.customers, L.products)


def quality_report_customers(spark: SparkSession, root: str) -> DataFrame:
    return Q.quality_report_customers(_layers(spark, root).raw("customers"))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_references(_raw_tables(spark, root, LOADED_TABLES))


def reconcile_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    return RC.reconcile_landed_rows(_layers(spark, root))


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return Q.profile_columns(_raw_tables(spark, root, list(LANDED_COLUMNS)))


# --------------------------------------------------------------------------- history

def customer_history(spark: SparkSession, root: str) -> DataFrame:
    history = H.customer_history(_layers(spark, root).raw("customers"))
    return _published(spark, history, "customer_history")


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return H.product_price_history(_layers(spark, root).raw("products"))


def order_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return H.order_price_mismatch(L.orders, H.product_price_history(L.raw("products")))


def customer_identity_resolution(spark: SparkSession, root: str) -> DataFrame:
    identities = H.customer_identity_resolution(_layers(spark, root).raw("customers"))
    return _published(spark, identities, "customer_identity_map")


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dimensions, the links to campaigns and the sales fact; return the fact."""
    L = _layers(spark, root)
    customers = _published(spark, ST.customer_dimension(H.customer_history(L.raw("customers"))), "dim_customer")
    dates = _published(spark, ST.date_dimension(L.orders), "dim_date")
    products = _published(spark, L.products, "dim_product")
    publish(L.campaigns, warehouse(spark), "dim_campaign")
    publish(L.order_campaigns, warehouse(spark), "sales_campaigns")
    fact = _published(spark, ST.sales_fact(L.orders, customers), "sales")
    ST.check_star(fact, L.orders, dates, customers, products)
    return fact


# --------------------------------------------------------------------------- attribution and reach

def compare_attribution_models(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return AT.compare_attribution_models(L.campaigns, L.order_campaigns, L.orders, L.events)


def attribute_revenue_by_path(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return AT.attribute_revenue_by_path(L.campaigns, L.orders, L.events)


def campaign_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish cost and return per campaign and month, and the spend rows set aside."""
    L = _layers(spark, root)
    spend = SP.checked_spend(spark.read.parquet(table_path(root, "campaign_spend")), L.campaigns)
    valid, rejected = split_valid(spend)
    publish(rejected, warehouse(spark), "quarantine_campaign_spend")
    return _published(spark, SP.campaign_spend_by_month(valid, L.campaigns, L.order_campaigns, L.orders), "campaign_spend_by_month")


def reach_over_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Reach over 7, 28 and 90 days, from the published daily summaries."""
    L = _layers(spark, root)
    return R.reach_over_periods(_published(spark, R.daily_reach(L.events, L.orders), "daily_reach"))


def repeat_purchase_curve(spark: SparkSession, root: str) -> DataFrame:
    return GS.repeat_purchase_curve(_layers(spark, root).orders)


def monitor_load_drift(spark: SparkSession, root: str) -> DataFrame:
    """Judge every load by the published summaries of the loads before it."""
    tables = {name: spark.read.parquet(table_path(root, name)) for name in DR.WATCHED}
    return DR.load_drift(_published(spark, DR.load_summaries(tables), "load_summaries"))


# --------------------------------------------------------------------------- order feed

def ingest_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Bind the raw feed lines by header name and append them to bronze; files landed before add nothing."""
    rows = bind_feed_lines(_layers(spark, root).raw("order_feed_lines"))
    bronze = f"{warehouse(spark)}/bronze/{hashlib.sha256(root.encode()).hexdigest()[:16]}/orders"
    land_once(rows, bronze)
    return spark.read.schema(rows.schema).parquet(bronze)


def _merge_feed(spark: SparkSession, root: str):
    L = _layers(spark, root)
    bronze = bind_feed_lines(L.raw("order_feed_lines"))
    merged, quarantined, changed = INC.upsert_orders(L.orders, bronze, L.customers, L.products)
    return L, merged, quarantined, changed


def upsert_orders_from_feed(spark: SparkSession, root: str) -> DataFrame:
    """Merge the feed into current orders and publish the next orders version."""
    _, merged, quarantined, _ = _merge_feed(spark, root)
    publish(quarantined, warehouse(spark), "quarantine_order_feed")
    return _published(spark, merged, "orders")


def _built_gold(spark: SparkSession, L: ShopLayers) -> DataFrame:
    """Monthly revenue as published for the landed files; built only if it is not there yet."""
    folder = f"{warehouse(spark)}/built/{L.fingerprint}"
    if current_version(spark, folder, "revenue_by_month_category") is None:
        publish(GS.revenue_by_month_category(L.enriched_orders), folder, "revenue_by_month_category")
    return read_table(spark, folder, "revenue_by_month_category")


def refresh_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the monthly revenue table for the months the feed touched.

    The merged orders and the changed ids are written once and read back, so
    the merge runs once however often the refresh looks at them.
    """
    L, merged, _, changed = _merge_feed(spark, root)
    merged, changed = _published(spark, merged, "orders"), _published(spark, changed, "changed_orders")
    after = INC.refresh_monthly_revenue(_built_gold(spark, L), L.orders, merged, changed, L.products)
    return _published(spark, after, "revenue_by_month_category", "month", "category")


# --------------------------------------------------------------------------- generators
# Default sizes of the generated catalogue and orders, with a fixed seed; web
# events are as many as the landed ones.

GENERATOR_SEED = 42
GENERATED_PRODUCTS = 500
GENERATED_CUSTOMERS = 100_000
GENERATED_ORDERS = 100_000
GENERATED_CAMPAIGNS = 1000
GENERATED_AS_OF = dt.date(2025, 12, 31)


def _out(spark: SparkSession, name: str) -> str:
    return f"{warehouse(spark)}/generated/{name}"


def generate_products(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    specs = G.load_specs(L.category_specs)
    products = G.generate_products(spark, specs, GENERATED_PRODUCTS, GENERATOR_SEED)
    path = _out(spark, "products")
    write_csv(products, path)
    return read_csv(spark, path, G.PRODUCTS_SCHEMA)


def _csv_parents(spark: SparkSession, L: ShopLayers):
    """Hand the silver parents over as CSV folders and read them back by name.

    Products are written with the key last, as some sources deliver them.
    """
    cust_path, prod_path = _out(spark, "parent_customers"), _out(spark, "parent_products")
    write_csv(L.customers.select(*G.CUSTOMERS_SCHEMA.names), cust_path)
    write_csv(L.products.select(*G.PRODUCTS_SCHEMA.names[1:], "product_id"), prod_path)
    return read_csv(spark, cust_path, G.CUSTOMERS_SCHEMA), read_csv(spark, prod_path, G.PRODUCTS_SCHEMA)


def generate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose names are drawn from those of the shop's customers."""
    people = _layers(spark, root).customers
    first, last = [people.select(c).filter(F.col(c).isNotNull()).distinct() for c in ("first_name", "last_name")]
    customers = G.generate_customers(spark, GENERATED_CUSTOMERS, GENERATOR_SEED, GENERATED_AS_OF,
                                     first_names=first, last_names=last)
    path = _out(spark, "customers")
    write_csv(customers, path)
    return read_csv(spark, path, G.CUSTOMERS_SCHEMA)


def generate_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns that cost what campaigns of their channel have cost so far."""
    usual = (_layers(spark, root).campaigns.filter("channel is not null").groupBy("channel")
             .agg(F.min("cost").alias("low"), F.max("cost").alias("high")))
    costs = {r["channel"]: (r["low"], r["high"]) for r in usual.collect()}    # a row per known channel
    path = _out(spark, "campaigns")
    write_csv(G.generate_campaigns(spark, GENERATED_CAMPAIGNS, GENERATOR_SEED, costs), path)
    return read_csv(spark, path, G.CAMPAIGNS_SCHEMA)


def generate_orders(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    customers, products = _csv_parents(spark, L)
    orders = G.generate_orders(spark, customers, products, GENERATED_ORDERS, GENERATOR_SEED)
    path = _out(spark, "orders")
    write_csv(orders, path)
    return read_csv(spark, path, G.ORDERS_SCHEMA)


def generate_website_events(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    events = G.generate_website_events(spark, L.customers, L.events.count(), GENERATOR_SEED)
    path = _out(spark, "website_events")
    write_csv(events, path)
    return read_csv(spark, path, G.EVENTS_SCHEMA)


def generate_shop_dataset(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    specs = G.load_specs(L.category_specs)
    return G.generate_shop_dataset(
        spark, specs, _out(spark, "shop"), GENERATOR_SEED, GENERATED_AS_OF)


# --------------------------------------------------------------------------- estimates and samples

def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return EST.approx_daily_visitors(_layers(spark, root).events)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return EST.approx_order_value_quantiles(_layers(spark, root).enriched_orders)


def approx_top_pages(spark: SparkSession, root: str) -> DataFrame:
    return EST.approx_top_pages(_layers(spark, root).events)


def sample_customers_stratified(spark: SparkSession, root: str) -> DataFrame:
    return EST.sample_customers_stratified(_layers(spark, root).customers)


# --------------------------------------------------------------------------- platform

def medallion_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish every layer from the raw tables; report rows per output."""
    return MED.full_refresh(spark, _layers(spark, root), f"{warehouse(spark)}/medallion")


def sql_analytics(spark: SparkSession, root: str) -> DataFrame:
    """Register the silver and gold tables as views and answer an analyst's SQL."""
    return MED.sql_analytics(spark, _layers(spark, root))


def sql_data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Register every silver and gold table as a view and describe their columns."""
    return MED.data_dictionary(spark, _layers(spark, root))


# --------------------------------------------------------------------------- models

def repurchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score buyers' chance of ordering in the half year after the cutoff; saves the model."""
    L = _layers(spark, root)
    return ML.repurchase_propensity(L.customers, L.orders, L.events,
                                    model_path=f"{warehouse(spark)}/models/repurchase_propensity")


def clv_forecast(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return ML.clv_forecast(L.customers, L.orders, L.events)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return ML.customer_segments(L.customers, L.orders, L.events)


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    L = _layers(spark, root)
    return ML.product_recommendations(L.orders, L.events, L.products)


def demand_forecast_category(spark: SparkSession, root: str) -> DataFrame:
    return ML.demand_forecast_category(_layers(spark, root).enriched_orders)


def session_conversion_model(spark: SparkSession, root: str) -> DataFrame:
    return ML.session_conversion_model(_layers(spark, root).events)
