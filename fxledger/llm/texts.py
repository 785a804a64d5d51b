"""Helpers shared by the text operators: bytes of texts, words, documents with results."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.sources.tables import read_table

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
# Lower case, with a space for all ASCII characters but digits and letters.
BARE = LOWER.translate(bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)))

BATCH_BYTES = "4m"
# Texts that one call converts to Python objects together.
_TOGETHER = 500


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def lowered_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; none for a missing text."""
    return (text or b"").translate(LOWER).split()


def bare_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return (text or b"").translate(BARE).split()


def limit_batches(spark: SparkSession, size: str = BATCH_BYTES) -> None:
    """Hand texts to Python in batches of at most ``size``, for the rest of the session.

    Spark's own limit of 64 MB is held several times over, in the JVM and in
    each Python worker, while a batch is converted.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def per_text(fn: Callable[[Iterable[bytes | None]], list], returns: str, arrow_type: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``fn`` to the UTF-8 bytes of a batch of texts."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array(fn(texts.slice(i, _TOGETHER).to_pylist()), arrow_type) for i in range(0, len(texts), _TOGETHER)]
        return pa.concat_arrays(parts) if parts else pa.array([], arrow_type)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    udf = F.arrow_udf(run, returns)
    return lambda text: udf(text.cast("binary"))
