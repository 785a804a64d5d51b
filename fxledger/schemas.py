"""Schemas of the input and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(18, 8)

# Typed transaction deliveries: staged columns plus the batch that delivered them.
OPERATION_COLUMNS = [
    "operation_id",
    "account_number_from",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
]
DELIVERY_COLUMNS = OPERATION_COLUMNS + ["batch_id", "loaded_at"]

PAYMENT_OPS = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.StringType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("transaction_dt", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Rate versions as delivered, and the current-rates table (same columns
# without the file name).
RATE_COLUMNS = [
    "source_row_number",
    "currency_code",
    "currency_code_with",
    "date_update",
    "currency_with_div",
    "rate_updated_at",
]
RATE_GRAIN = ["currency_code", "currency_code_with", "date_update"]
RATE_JOIN_KEY = ["currency_code", "date_update"]

RATE_VERSIONS = T.StructType(
    [
        T.StructField("source_row_number", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("currency_code_with", T.IntegerType()),
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_with_div", RATE),
        T.StructField("rate_updated_at", T.TimestampNTZType()),
    ]
)

CURRENT_RATES = T.StructType([f for f in RATE_VERSIONS.fields if f.name != "source_file"])

# The daily mart: one row per day and currency.
MART_COLUMNS = [
    "date_update",
    "currency_from",
    "amount_total",
    "amount_usd_total",
    "transaction_count",
]
MART_GRAIN = ["date_update", "currency_from"]

MART = T.StructType(
    [
        T.StructField("date_update", T.DateType()),
        T.StructField("currency_from", T.IntegerType()),
        T.StructField("amount_total", MONEY),
        T.StructField("amount_usd_total", MONEY),
        T.StructField("transaction_count", T.LongType()),
    ]
)

CHECKS = T.StructType(
    [T.StructField("check_name", T.StringType()), T.StructField("failure_count", T.LongType())]
)
METRICS = T.StructType(
    [T.StructField("metric_name", T.StringType()), T.StructField("metric_value", T.StringType())]
)

# Column widths of the staged transactions table.
TEXT_WIDTHS = {
    "operation_id": 64,
    "account_number_from": 64,
    "country": 64,
    "status": 32,
    "transaction_type": 64,
}

USD = 840  # ISO numeric code of the US dollar
