"""Column expressions built from ``pyspark.sql.functions`` (JVM-side, codegen)."""

from fxledger.functions.columns import (
    calendar_day,
    is_blank,
    normalise_key,
    round_money,
    usd_amount,
)

__all__ = ["calendar_day", "is_blank", "normalise_key", "round_money", "usd_amount"]
