"""The current-rates table maintained from a stream of rate versions.

The stream is aggregated per grain with the same ordering as the batch
selection (maximum of ``struct(rate_updated_at, source_row_number, rate)``);
Spark keeps that per-grain maximum in its checkpointed state store, so a
version arriving late can never replace a current row that ranks above it,
and repeated rows change nothing.  Each micro-batch emits the grains whose
winner changed ("update" mode), and they are upserted into the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.schemas import RATE_COLUMNS, RATE_GRAIN, RATE_VERSIONS
from fxledger.sources.warehouse import Warehouse


def current_rates_updates(versions: DataFrame) -> DataFrame:
    """Streaming aggregation: the current row of every grain seen so far."""
    best = F.max(F.struct("rate_updated_at", "source_row_number", "currency_with_div")).alias("best")
    return versions.groupBy(*RATE_GRAIN).agg(best).select(
        F.col("best.source_row_number").alias("source_row_number"),
        *RATE_GRAIN,
        F.col("best.currency_with_div").alias("currency_with_div"),
        F.col("best.rate_updated_at").alias("rate_updated_at"),
    )


def upsert_current_rates(wh: Warehouse, updates: DataFrame) -> None:
    """Replace the stored rows of the updated grains (an idempotent upsert)."""
    stored = wh.table("staging_currency_rates_current")
    kept = stored.join(updates.select(*RATE_GRAIN), RATE_GRAIN, "left_anti")
    wh.replace("staging_currency_rates_current", kept.unionByName(updates.select(*RATE_COLUMNS)))


def run_current_rates_stream(
    spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str, files_per_trigger: int = 1
) -> None:
    """Process every rate-version file now in ``landing_dir``, then stop."""
    versions = (
        spark.readStream.schema(RATE_VERSIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing_dir)
    )
    query = (
        current_rates_updates(versions)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, _epoch: upsert_current_rates(wh, batch))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
