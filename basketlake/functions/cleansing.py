"""Column expressions that normalise raw text into silver values.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Countries the shop serves; a case-insensitive match takes this spelling.
SHOP_COUNTRIES = ["Netherlands", "Belgium", "Germany", "France"]

# Loyalty tiers, lowest first; anything else becomes null in silver.
LOYALTY_TIERS = ["Bronze", "Silver", "Gold", "Platinum"]

# Marketing channels a campaign may run on.
CHANNELS = ["email", "search", "social", "display", "affiliate"]

# Key prefixes: a key is one of these letters followed by six or more digits.
KEY_PREFIX = {
    "customer_id": "C",
    "product_id": "P",
    "campaign_id": "M",
    "order_id": "O",
    "event_id": "E",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_id(c: str | Column) -> Column:
    """Trim and upper-case a raw key or reference."""
    return F.upper(F.trim(col(c)))


def well_formed_key(c: str | Column, prefix: str) -> Column:
    """True when the (normalised) key is ``prefix`` plus six or more digits.

    Null stays null, so callers decide how a missing key counts.
    """
    return col(c).rlike(f"^{prefix}[0-9]{{6,}}$")


def blank_to_null(c: str | Column) -> Column:
    """Trim text; empty text becomes null."""
    t = F.trim(col(c))
    return F.when(t != "", t)


def canonical(c: str | Column, spellings: Iterable[str], keep_others: bool) -> Column:
    """Map a case-insensitive match of a known value to its spelling.

    Other values are kept as given (``keep_others``) or become null.
    """
    value = col(c)
    lowered = F.lower(value)
    out = None
    for spelling in spellings:
        cond = lowered == spelling.lower()
        out = F.when(cond, F.lit(spelling)) if out is None else out.when(cond, F.lit(spelling))
    return out.otherwise(value if keep_others else F.lit(None).cast("string"))


def usable_email(c: str | Column) -> Column:
    """Exactly one '@' with text on both sides, a '.' after it, no white space."""
    return F.coalesce(col(c).rlike(r"^[^@\s]+@[^@\s]*\.[^@\s]*$"), F.lit(False))


def email_has_one_at(c: str | Column) -> Column:
    """Exactly one '@' with text on both sides and no white space inside."""
    return col(c).rlike(r"^[^@\s]+@[^@\s]+$")
