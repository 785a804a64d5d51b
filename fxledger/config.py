"""Session settings and shared storage locations.

Jobs that write tables or cut lineage (by writing intermediate Parquet
tables) use the shared folder the cluster names in ``spark.checkpoint.dir``.  The library never invents a machine-local
folder: a session without a checkpoint directory is a configuration error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are tuned for.  AQE re-plans joins and coalesces
# shuffle partitions at runtime; skew-join splitting protects the rate join
# when one currency dominates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fxledger/{name}-{uuid.uuid4().hex[:12]}"
