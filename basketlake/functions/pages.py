"""Expressions over website page paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pages with a business meaning in the shop's funnel.
PAGE_CART = "/cart"
PAGE_CHECKOUT = "/checkout"
PAGE_PURCHASE = "/order-confirmation"
PRODUCT_PREFIX = "/product/"


def clean_page(raw: Column) -> Column:
    """Trimmed, lower-cased path without query string or trailing '/'.

    The root page '/' stays '/'.  Null stays null.
    """
    path = F.substring_index(F.lower(F.trim(raw)), "?", 1)
    return F.when((F.length(path) > 1) & path.endswith("/"),
                  F.substring(path, F.lit(1), F.length(path) - 1)).otherwise(path)


def utm_campaign(raw: Column) -> Column:
    """The ``utm_campaign`` query value of a raw page, trimmed and upper-cased."""
    value = F.upper(F.trim(F.regexp_extract(raw, r"(?i)[?&]utm_campaign=([^&#]*)", 1)))
    return F.when(value != "", value)


def section(page: Column) -> Column:
    """The first path segment of a clean page; '/' for the root page."""
    first = F.split_part(page, F.lit("/"), F.lit(2))
    return F.when(page == "/", F.lit("/")).otherwise(first)


def product_of_page(page: Column) -> Column:
    """Upper-cased product id of a '/product/<id>' page, else null."""
    rest = F.upper(F.substring(page, len(PRODUCT_PREFIX) + 1, 1 << 30))
    return F.when(page.startswith(PRODUCT_PREFIX), rest)
