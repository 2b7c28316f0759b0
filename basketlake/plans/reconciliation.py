"""Account for every landed row: valid, quarantined or superseded.

The rows of each key are counted on the landed table and the checked rows on
the silver side, independently of each other.  If a key was lost or doubled in
between, the two do not add up and the query fails with the table's name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlake.functions.cleansing import KEY_PREFIX, norm_id, well_formed_key
from basketlake.operators.rules import FAILED
from basketlake.plans import silver as S
from basketlake.plans.layers import ShopLayers


def account_for_rows(name: str, raw: DataFrame, keys: list[str], checked: DataFrame, rejects_keys: bool = True) -> DataFrame:
    """One row with the landed, valid, quarantined and superseded rows of a table.

    ``checked`` holds one row per key with its failed rules.  With
    ``rejects_keys``, rows whose key is missing or malformed are quarantined one
    by one and have no checked row.
    """
    usable = F.coalesce(well_formed_key(keys[0], KEY_PREFIX[keys[0]]), F.lit(False)) if rejects_keys else F.lit(True)
    per_key = raw.select(*[norm_id(k).alias(k) for k in keys]).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    landed = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("raw_rows"),
                         F.coalesce(F.sum(F.when(~usable, F.col("n"))), F.lit(0)).alias("bad_keys"),
                         F.coalesce(F.sum(F.when(usable, F.col("n") - 1)), F.lit(0)).alias("superseded_rows"))
    kept = checked.agg(F.count_if(F.size(FAILED) == 0).alias("valid_rows"), F.count_if(F.size(FAILED) > 0).alias("invalid"))
    quarantined = F.col("bad_keys") + F.col("invalid")
    adds_up = F.col("raw_rows") == F.col("valid_rows") + quarantined + F.col("superseded_rows")
    return landed.join(kept, how="cross").select(
        F.lit(name).alias("table_name"),
        F.when(adds_up, F.col("raw_rows")).otherwise(F.raise_error(F.lit(f"the rows of {name} do not add up")).cast("bigint"))
        .alias("raw_rows"),
        "valid_rows", quarantined.alias("quarantined_rows"), "superseded_rows")


def reconcile_landed_rows(L: ShopLayers) -> DataFrame:
    """What became of the landed rows of every source."""
    return reduce(DataFrame.unionByName, [
        account_for_rows("customers", L.raw("customers"), ["customer_id"], S.current_customers(L.raw("customers"), L.as_of)),
        account_for_rows("products", L.raw("products"), ["product_id"], S.current_products(L.raw("products"), L.category_specs)),
        account_for_rows("campaigns", L.raw("campaigns"), ["campaign_id"], S.current_campaigns(L.raw("campaigns"))),
        account_for_rows("retail_orders", L.raw("retail_orders"), ["order_id"], L.checked_orders),
        account_for_rows("order_campaigns", L.raw("order_campaigns"), ["order_id", "campaign_id"], L.checked_order_campaigns, False),
        account_for_rows("website_events", L.raw("website_events"), ["event_id"], L.checked_events, False),
    ])


RECONCILE_LANDED_ROWS_SQL = S.with_silver("\nUNION ALL\n".join([
    *[f"""
SELECT '{table}' AS table_name, count(*)::BIGINT AS raw_rows, (SELECT count(*) FROM {silver})::BIGINT AS valid_rows,
       (count(*) FILTER (WHERE NOT ok) + count(DISTINCT id) FILTER (WHERE ok) - (SELECT count(*) FROM {silver}))::BIGINT
         AS quarantined_rows,
       (count(*) FILTER (WHERE ok) - count(DISTINCT id) FILTER (WHERE ok))::BIGINT AS superseded_rows
FROM (SELECT {key} AS id, coalesce(regexp_full_match({key}, '{prefix}[0-9]{{6,}}'), false) AS ok FROM {norm})"""
      for table, silver, key, prefix, norm in [
          ("customers", "silver_customers", "customer_id", "C", "sc_norm"),
          ("products", "silver_products", "product_id", "P", "sp_norm"),
          ("campaigns", "silver_campaigns", "campaign_id", "M", "scm_norm"),
          ("retail_orders", "silver_orders", "order_id", "O", "so_norm")]],
    *[f"""
SELECT '{table}', count(*)::BIGINT, (SELECT count(*) FROM {silver})::BIGINT,
       (count(DISTINCT id) - (SELECT count(*) FROM {silver}))::BIGINT, (count(*) - count(DISTINCT id))::BIGINT
FROM (SELECT {key} AS id FROM {table})"""
      for table, silver, key in [
          ("order_campaigns", "silver_order_campaigns", "{'o': upper(trim(order_id)), 'c': upper(trim(campaign_id))}"),
          ("website_events", "silver_website_events", "upper(trim(event_id))")]],
]))
