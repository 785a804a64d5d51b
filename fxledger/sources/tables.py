"""Reading the input tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet`` under the
data folder given by the caller.  Reads are lazy; column pruning and filters
reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "payment_ops",
    "rate_versions",
    "feed_lines",
    "statement_lines",
    "mart_prior",
    "build_runs",
    "currency_ref",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def payment_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction deliveries, every batch and every repeat."""
    return read_table(spark, data_dir, "payment_ops")


def rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exchange-rate versions as loaded."""
    return read_table(spark, data_dir, "rate_versions")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed CSV files, one row per physical line."""
    return read_table(spark, data_dir, "feed_lines")


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A partner bank's CSV statement files, one row per physical line."""
    return read_table(spark, data_dir, "statement_lines")


def mart_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily mart before the current run."""
    return read_table(spark, data_dir, "mart_prior").select(
        "date_update", "currency_from", "amount_total", "amount_usd_total", "transaction_count"
    )


def build_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduler task attempts of the daily build."""
    return read_table(spark, data_dir, "build_runs")


def currency_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed currencies."""
    return read_table(spark, data_dir, "currency_ref")
