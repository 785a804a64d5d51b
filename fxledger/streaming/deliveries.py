"""Transaction deliveries as a stream: staging, the mart and running checks.

Every micro-batch (one or more delivery batches) goes through the same
idempotent warehouse steps as the batch jobs:

1. merge the rows into staged transactions -- a later delivery of an id
   replaces the earlier one instead of adding to it;
2. recount the quality checks of the days the rows touch, including the days
   of the rows they replace, in a small per-day table;
3. refresh exactly those mart days, so late rows update days already emitted.

The stream's checkpoint records processed files, each step is an upsert, and
the warehouse remembers the touched days until step 3 is done, so a restart
neither loses nor double counts a batch.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.functions.columns import is_blank
from fxledger.plans import jobs
from fxledger.schemas import PAYMENT_OPS
from fxledger.sources.warehouse import Warehouse

def day_check_counts(staged: DataFrame) -> DataFrame:
    """Missing ids and negative amounts per staged day."""
    return staged.groupBy("transaction_date").agg(
        F.count_if(is_blank("operation_id")).alias("missing_operation_ids"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
    )


def refresh_day_checks(wh: Warehouse, days: set[date | None]) -> None:
    """Recount the checks of the touched days; other days keep their counts."""
    picked = jobs.on_days("transaction_date", days)
    fresh = day_check_counts(wh.table("staging_transactions").where(picked))
    kept = wh.table("day_checks").where(~picked)
    wh.replace("day_checks", kept.unionByName(fresh).coalesce(1))


def process_deliveries(wh: Warehouse, batch: DataFrame) -> None:
    """One micro-batch: merge, recount the checks of touched days, refresh their mart rows."""
    if not batch.take(1):
        return
    jobs.merge_batches(wh, batch)
    touched = jobs.days_to_refresh(wh)
    refresh_day_checks(wh, touched)
    jobs.refresh_days(wh, touched)


def running_checks(wh: Warehouse) -> DataFrame:
    """The two transaction checks over everything merged so far."""
    totals = wh.table("day_checks").agg(
        F.coalesce(F.sum("missing_operation_ids"), F.lit(0)).alias("missing_operation_ids"),
        F.coalesce(F.sum("negative_amounts"), F.lit(0)).alias("negative_amounts"),
    )
    items = [
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("failure_count"))
        for n in ("missing_operation_ids", "negative_amounts")
    ]
    return totals.select(F.inline(F.array(*items)))


def run_delivery_stream(
    spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Process every delivery file now in ``landing_dir``, then stop.

    The warehouse must already hold current rates (see
    :func:`fxledger.plans.jobs.rebuild_current_rates`).
    """
    deliveries = (
        spark.readStream.schema(PAYMENT_OPS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    query = (
        deliveries.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, _epoch: process_deliveries(wh, batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
