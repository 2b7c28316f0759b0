"""Data-quality reporting over the raw landed tables.

Reports read every raw row, repeats included.  Each report is a single
aggregation pass per table (one ``count_if`` per rule); reference checks
pre-aggregate the child references per key before joining to the parent
keys, so a hot key (a bot's customer id) is one row in the join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from basketlake.functions.cleansing import (LOYALTY_TIERS, SHOP_COUNTRIES, blank_to_null, email_has_one_at,
                                            norm_id, well_formed_key)
from basketlake.functions.money import VALID_DISCOUNTS
from basketlake.operators.rules import rule_report
from basketlake.plans.silver import DEFAULT_AS_OF, with_silver
from basketlake.sources.landed import LANDED_COLUMNS, LOADED_TABLES


def _date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


# --------------------------------------------------------------------------- loads

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw rows per table and load."""
    parts = [df.groupBy(F.col("batch_id").cast("int").alias("batch_id"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "batch_id", "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, batch_id, count(*)::BIGINT AS rows FROM {t} GROUP BY batch_id"
    for t in LOADED_TABLES)


# --------------------------------------------------------------------------- rule reports

def with_duplicate_flag(df: DataFrame, key: str) -> DataFrame:
    """Add ``__dup``: the key is on more than one row (null or empty keys never are).

    Rows per key come from a partially aggregated count joined back on the
    key, so a key repeated on a large share of rows is pre-counted map-side
    and its join partition can be split by adaptive execution.
    """
    counts = (df.filter(F.col(key).isNotNull() & (F.col(key) != "")).groupBy(key)
              .agg(F.count(F.lit(1)).alias("__rows_per_key")))
    return (df.join(counts, key, "left")
            .withColumn("__dup", F.coalesce(F.col("__rows_per_key") > 1, F.lit(False))).drop("__rows_per_key"))


def quality_report_orders(raw_orders: DataFrame, customers: DataFrame, products: DataFrame,
                          as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    o = raw_orders.select(norm_id("order_id").alias("order_id"), norm_id("customer_id").alias("customer_id"),
                          norm_id("product_id").alias("product_id"), "order_date", "quantity", "unit_price",
                          "discount")
    o = with_duplicate_flag(o, "order_id")
    cust = customers.select("customer_id", "registration_date", F.lit(True).alias("__kc"))
    prod = products.select("product_id", F.lit(True).alias("__kp"))
    j = o.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    key, date = F.col("order_id"), F.col("order_date")
    rules = {
        "missing_key": key.isNull() | (key == ""),
        "bad_key": ~F.coalesce(well_formed_key(key, "O"), F.lit(False)),
        "duplicate_key": F.col("__dup"),
        "unknown_customer": F.col("__kc").isNull(),
        "unknown_product": F.col("__kp").isNull(),
        "missing_date": date.isNull(),
        "before_registration": F.coalesce(date < F.col("registration_date"), F.lit(True)),
        "future_date": F.coalesce(date > _date(as_of), F.lit(True)),
        "bad_quantity": F.coalesce(~F.col("quantity").between(1, 5), F.lit(True)),
        "bad_discount": F.coalesce(~F.col("discount").isin(*[F.lit(d).cast("decimal(3,2)") for d in VALID_DISCOUNTS]),
                                   F.lit(True)),
        "bad_price": F.coalesce(F.col("unit_price") <= 0, F.lit(True)),
    }
    return rule_report(j, rules)


QUALITY_REPORT_ORDERS_SQL = with_silver("""
, q AS (
  SELECT o.*, c.registration_date, c.customer_id IS NOT NULL AS kc, p.product_id IS NOT NULL AS kp,
         CASE WHEN o.order_id IS NULL OR o.order_id = '' THEN false
              ELSE count(*) OVER (PARTITION BY o.order_id) > 1 END AS dup
  FROM so_norm o LEFT JOIN silver_customers c USING (customer_id) LEFT JOIN silver_products p USING (product_id)),
f AS (
  SELECT count(*) AS checked,
    count(*) FILTER (WHERE order_id IS NULL OR order_id = '') AS missing_key,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_id, 'O[0-9]{6,}'), false)) AS bad_key,
    count(*) FILTER (WHERE dup) AS duplicate_key,
    count(*) FILTER (WHERE NOT kc) AS unknown_customer,
    count(*) FILTER (WHERE NOT kp) AS unknown_product,
    count(*) FILTER (WHERE order_date IS NULL) AS missing_date,
    count(*) FILTER (WHERE coalesce(order_date < registration_date, true)) AS before_registration,
    count(*) FILTER (WHERE coalesce(order_date > DATE '2025-12-31', true)) AS future_date,
    count(*) FILTER (WHERE coalesce(quantity NOT BETWEEN 1 AND 5, true)) AS bad_quantity,
    count(*) FILTER (WHERE coalesce(discount NOT IN (0.00, 0.10, 0.20), true)) AS bad_discount,
    count(*) FILTER (WHERE coalesce(unit_price <= 0, true)) AS bad_price
  FROM q)
SELECT rule, checked::BIGINT AS checked, failed::BIGINT AS failed,
       CASE WHEN checked > 0 THEN round(failed / checked, 6) END AS failure_rate
FROM f UNPIVOT (failed FOR rule IN (missing_key, bad_key, duplicate_key, unknown_customer, unknown_product,
                                    missing_date, before_registration, future_date, bad_quantity, bad_discount,
                                    bad_price))
""")


def quality_report_customers(raw_customers: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    c = raw_customers.select(norm_id("customer_id").alias("customer_id"), blank_to_null("email").alias("email"),
                             F.trim("country").alias("country"), F.trim("loyalty_tier").alias("tier"),
                             "registration_date", "marketing_opt_in")
    c = with_duplicate_flag(c, "customer_id")
    email, reg = F.col("email"), F.col("registration_date")
    rules = {
        "bad_key": ~F.coalesce(well_formed_key("customer_id", "C"), F.lit(False)),
        "duplicate_key": F.col("__dup"),
        "missing_email": email.isNull(),
        "bad_email": email.isNotNull() & ~F.coalesce(email_has_one_at(email), F.lit(False)),
        "unknown_country": ~F.coalesce(F.lower("country").isin(*[x.lower() for x in SHOP_COUNTRIES]), F.lit(False)),
        "unknown_tier": ~F.coalesce(F.lower("tier").isin(*[x.lower() for x in LOYALTY_TIERS]), F.lit(False)),
        "missing_registration": reg.isNull(),
        "future_registration": F.coalesce(reg > _date(as_of), F.lit(True)),
        "missing_opt_in": F.col("marketing_opt_in").isNull(),
    }
    return rule_report(c, rules)


QUALITY_REPORT_CUSTOMERS_SQL = """
WITH c AS (
  SELECT upper(trim(customer_id)) AS customer_id, nullif(trim(email), '') AS email, trim(country) AS country,
         trim(loyalty_tier) AS tier, registration_date, marketing_opt_in FROM customers),
q AS (SELECT *, CASE WHEN customer_id IS NULL OR customer_id = '' THEN false
                     ELSE count(*) OVER (PARTITION BY customer_id) > 1 END AS dup FROM c),
f AS (
  SELECT count(*) AS checked,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(customer_id, 'C[0-9]{6,}'), false)) AS bad_key,
    count(*) FILTER (WHERE dup) AS duplicate_key,
    count(*) FILTER (WHERE email IS NULL) AS missing_email,
    count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')) AS bad_email,
    count(*) FILTER (WHERE NOT coalesce(lower(country) IN ('netherlands', 'belgium', 'germany', 'france'), false))
      AS unknown_country,
    count(*) FILTER (WHERE NOT coalesce(lower(tier) IN ('bronze', 'silver', 'gold', 'platinum'), false))
      AS unknown_tier,
    count(*) FILTER (WHERE registration_date IS NULL) AS missing_registration,
    count(*) FILTER (WHERE coalesce(registration_date > DATE '2025-12-31', true)) AS future_registration,
    count(*) FILTER (WHERE marketing_opt_in IS NULL) AS missing_opt_in
  FROM q)
SELECT rule, checked::BIGINT AS checked, failed::BIGINT AS failed,
       CASE WHEN checked > 0 THEN round(failed / checked, 6) END AS failure_rate
FROM f UNPIVOT (failed FOR rule IN (bad_key, duplicate_key, missing_email, bad_email, unknown_country,
                                    unknown_tier, missing_registration, future_registration, missing_opt_in))
"""


# --------------------------------------------------------------------------- references

# (relation, child table, child column, parent table, parent key)
RELATIONS = [
    ("orders_customers", "retail_orders", "customer_id", "customers", "customer_id"),
    ("orders_products", "retail_orders", "product_id", "products", "product_id"),
    ("attribution_orders", "order_campaigns", "order_id", "retail_orders", "order_id"),
    ("attribution_campaigns", "order_campaigns", "campaign_id", "campaigns", "campaign_id"),
    ("events_customers", "website_events", "customer_id", "customers", "customer_id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows and distinct keys whose reference has no parent row."""
    parts = []
    for relation, child, ref, parent, key in RELATIONS:
        refs = (tables[child].select(norm_id(ref).alias("ref")).filter(F.col("ref").isNotNull() & (F.col("ref") != ""))
                .groupBy("ref").agg(F.count(F.lit(1)).alias("__n")))
        keys = tables[parent].select(norm_id(key).alias("ref")).distinct().withColumn("__p", F.lit(True))
        j = refs.join(keys, "ref", "left")
        orphan = F.col("__p").isNull()
        parts.append(j.agg(F.sum("__n").alias("child_rows"), F.sum(F.when(orphan, F.col("__n"))).alias("orphan_rows"),
                           F.count_if(orphan).alias("orphan_keys"))
                     .select(F.lit(relation).alias("relation"),
                             F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
                             F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"),
                             F.col("orphan_keys").cast("bigint").alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{relation}' AS relation, count(*)::BIGINT AS child_rows,
       count(*) FILTER (WHERE k.ref IS NULL)::BIGINT AS orphan_rows,
       count(DISTINCT CASE WHEN k.ref IS NULL THEN c.ref END)::BIGINT AS orphan_keys
FROM (SELECT upper(trim({ref})) AS ref FROM {child} WHERE nullif(trim({ref}), '') IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT upper(trim({key})) AS ref FROM {parent}) k USING (ref)""" for relation, child, ref, parent, key in RELATIONS)


# --------------------------------------------------------------------------- column profile

def _as_text(df: DataFrame, c: str, agg: F.Column) -> F.Column:
    dtype = df.schema[c].dataType
    if isinstance(dtype, ArrayType):
        return F.lit(None).cast("string")
    if isinstance(dtype, TimestampType):
        return F.date_format(agg, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return agg.cast("string")


def _profile_column(table: str, df: DataFrame, c: str) -> DataFrame:
    """One row of facts about a column, from the counts of its values."""
    value = F.col(f"`{c}`")
    counts = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"), _as_text(df, c, F.min("value")).alias("min_value"),
        _as_text(df, c, F.max("value")).alias("max_value"),
    ).select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "*")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, nulls, distinct values, min and max (as text) of every column of every table.

    Every column is read and grouped by itself: exact distinct counts of many
    columns in one aggregation would copy each row once per column.
    """
    return reduce(DataFrame.unionByName, [_profile_column(name, df, c) for name, df in tables.items() for c in df.columns])


_LIST_COLUMNS = {"brands", "product_names"}
_TIME_COLUMNS = {"loaded_at", "event_time"}


def _profile_sql_column(table: str, c: str) -> str:
    if c in _LIST_COLUMNS:
        lo = hi = "NULL::VARCHAR"
    elif c in _TIME_COLUMNS:
        lo = f"strftime(timezone('UTC', min({c})), '%Y-%m-%d %H:%M:%S.%f')"
        hi = f"strftime(timezone('UTC', max({c})), '%Y-%m-%d %H:%M:%S.%f')"
    else:
        lo, hi = f"CAST(min({c}) AS VARCHAR)", f"CAST(max({c}) AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, count(DISTINCT {c})::BIGINT AS distinct_values, "
            f"{lo} AS min_value, {hi} AS max_value FROM {table}")


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _profile_sql_column(t, c) for t, cols in LANDED_COLUMNS.items() for c in cols)
