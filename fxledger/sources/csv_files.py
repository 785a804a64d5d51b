"""Landed CSV files on storage, read into the one-row-per-line landing table.

``spark.read.text`` splits large files across tasks.  A line's position in
its file is rebuilt without a single-partition window: within one split the
rows keep file order (their ``monotonically_increasing_id`` grows with it),
so a line's index in its split is a window over that split only, and each
split's offset in its file is a running sum over one row per split.  The
result has the columns of the landing table -- ``feed``, ``file_name``,
``line_no`` (1-based, line 1 the header) and ``line`` -- so every parser,
validator and loader in :mod:`fxledger.sources.csv_feed` applies unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.operators.sizing import materialize
from fxledger.sources.csv_records import records


def _file_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_path").alias("file_name"),  # names repeat across folders
        F.col("_metadata.file_block_start").alias("_block"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    return raw


def landed_lines(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Read CSV files into landing rows; ``files`` maps a feed name
    (``transactions`` or ``currencies``) to a path or glob of its files."""
    parts = [_file_lines(spark, path, feed) for feed, path in files.items()]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    # Fix the split assignment and ids once, so every later step sees the same rows.
    lines = materialize(lines)
    in_split = Window.partitionBy("_path", "_block").orderBy("_mid")
    indexed = lines.withColumn("_i", F.row_number().over(in_split))
    per_split = lines.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
            per_split.select("_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
        )
    return indexed.join(offsets, ["_path", "_block"]).select(
        "feed", "file_name", (F.col("_off") + F.col("_i")).cast("bigint").alias("line_no"), "line"
    )


def landed_records(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """As :func:`landed_lines`, with a row for each CSV record.

    A quoted field may hold line breaks, wherever Spark splits the file.
    ``line_no`` then counts records, and blank lines between them are skipped.
    """
    parts = []
    for feed, path in files.items():
        found = records(landed_lines(spark, {feed: path}))
        parts.append(found.select(F.lit(feed).alias("feed"), "file_name", F.col("record_no").alias("line_no"), F.col("record").alias("line")))
    return reduce(DataFrame.unionByName, parts)
