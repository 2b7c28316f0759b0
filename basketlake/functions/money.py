"""Money arithmetic in exact decimals.

Prices are ``decimal(12,2)``, discounts ``decimal(3,2)`` fractions, and
revenue per order is rounded half up to cents before any sum, so totals never
depend on float rounding (15.25 x 1 x 0.9 = 13.725 gives 13.73).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(12,2)"
DISCOUNT = "decimal(3,2)"
AMOUNT = "decimal(18,2)"

# The discounts an order may carry.
VALID_DISCOUNTS = ["0.00", "0.10", "0.20"]


def order_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount), rounded half up to cents."""
    gross = quantity.cast("decimal(10,0)") * unit_price.cast(PRICE)
    net = gross * (F.lit(1).cast("decimal(1,0)") - discount.cast(DISCOUNT))
    return F.round(net, 2).cast(AMOUNT)


def amount_sum(c: Column) -> Column:
    """Sum of per-order amounts, as ``decimal(18,2)``."""
    return F.sum(c).cast(AMOUNT)


def zero_amount() -> Column:
    return F.lit(0).cast(AMOUNT)


def ratio(numerator: Column, denominator: Column, places: int = 6) -> Column:
    """numerator / denominator as a double rounded to ``places``; null on 0."""
    return F.round(F.try_divide(numerator.cast("double"), denominator.cast("double")), places)


def cents_ratio(numerator: Column, denominator: Column) -> Column:
    """An amount divided by a count, rounded half up to cents."""
    return F.round(F.try_divide(numerator.cast(AMOUNT), denominator.cast("decimal(20,0)")), 2).cast(AMOUNT)
