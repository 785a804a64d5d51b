"""Report tables and scheduler queries checked against plain Python."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from fxledger.operators.quality import FanoutError
from fxledger.plans import checks
from fxledger.schemas import PAYMENT_OPS
from fxledger.sources import tables


def money(value):
    if value is None:
        return None
    return format(value.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN), ",.2f")


def test_source_date_range_fails_without_timed_operations(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], PAYMENT_OPS).write.parquet(tables.table_path(folder, "payment_ops"))
    with pytest.raises(Exception, match="No transactions are staged"):
        checks.source_date_range(spark, folder).collect()
