"""Materialisation of derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxledger.config import new_run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used for derived tables that several later steps read (current rates,
    per-file offsets, new mart rows), before numbering rows, where a
    recomputation could reorder them, and before overwriting a table the rows
    were read from.  The plan runs once (an eager ``checkpoint()`` computes it
    twice unless it is also cached), the copy is columnar, and it survives
    executor loss because it lives in the cluster's shared folder.  The copy is
    removed when the application ends.
    """
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.parquet(path)
