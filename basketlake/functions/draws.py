"""Reproducible random draws as column expressions.

A draw is a 60-bit integer taken from the MD5 of ``seed:table:column:row``.
It depends only on those four values, so a generated table is the same for
any partitioning and on any engine that has MD5, and every column gets its
own independent stream by its label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, table: str, column: str, row_no: Column) -> Column:
    """Deterministic 60-bit draw for one row and column."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(table), F.lit(column), row_no.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform_int(h: Column, low: int | Column, high: int | Column) -> Column:
    """Uniform integer in [low, high], both ends included."""
    low_c = F.lit(low) if isinstance(low, int) else low
    high_c = F.lit(high) if isinstance(high, int) else high
    return (low_c + F.pmod(h, (high_c - low_c + 1).cast("bigint"))).cast("bigint")


def pick(h: Column, options: Sequence[str] | Column) -> Column:
    """Uniform pick from a list (literal values or an array column)."""
    arr = F.array(*[F.lit(o) for o in options]) if not isinstance(options, Column) else options
    return F.element_at(arr, (F.pmod(h, F.size(arr).cast("bigint")) + 1).cast("int"))


def flag(h: Column, rate: float) -> Column:
    """True with probability ``rate`` (to six decimal places)."""
    return F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(rate * 1_000_000)))


def sequence_key(prefix: str, row_no: Column) -> Column:
    """``prefix`` plus the row number zero-padded to at least six digits."""
    return F.format_string(f"{prefix}%06d", row_no.cast("bigint"))
