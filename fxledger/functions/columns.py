"""Scalar column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts: str | Column) -> Column:
    """Calendar day of a wall-clock timestamp; 23:59:59.999999 stays on its day."""
    return F.to_date(col(ts))


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or empty after trimming spaces (never NULL)."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def normalise_key(c: str | Column, case: str = "lower") -> Column:
    """Trim spaces and fold case; NULL or blank text becomes NULL."""
    trimmed = F.trim(col(c))
    folded = F.lower(trimmed) if case == "lower" else F.upper(trimmed)
    return F.when(trimmed != F.lit(""), folded)


def usd_amount(amount: str | Column, rate: str | Column) -> Column:
    """Converted amount: the amount *multiplied* by the rate, exact decimal(37,12)."""
    return col(amount) * col(rate)


def round_money(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Round a summed decimal once, half away from zero, to the money scale."""
    return col(c).cast(f"decimal({precision},{scale})")


def currency_label(code: str | Column) -> Column:
    """Report label of a currency code: USD and EUR by name, others as digits."""
    c = col(code)
    return (
        F.when(c == F.lit(840), F.lit("USD"))
        .when(c == F.lit(978), F.lit("EUR"))
        .otherwise(c.cast("string"))
    )


def money_text(c: str | Column) -> Column:
    """Two decimals, half-even, comma thousands separators, minus sign first."""
    return F.format_number(col(c), 2)


def check_label(name: str | Column) -> Column:
    """``join_fanout_rows`` -> ``Join Fanout Rows``."""
    return F.initcap(F.regexp_replace(col(name), "_", " "))
