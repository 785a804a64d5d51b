"""Removing text that repeats across documents, by content-defined chunks.

A gear rolling hash over the bytes decides where chunks end, so a passage is
cut at the same places wherever it stands, and an insertion moves only the
chunks around it.  A chunk stays in the document with the smallest id and is
marked in all others.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import documents
from fxledger.operators.sizing import materialize

LEAST = 16
# One in so many bytes ends a chunk, once the chunk has its least length.
MEAN = 32
_GEAR = np.array([random.Random(b).getrandbits(32) for b in range(256)], np.uint32)
_PIECE = 1 << 20
_CHUNKS = "row long, doc_id long, n_bytes long, ends array<int>, digests array<binary>"


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """``h = (h << 1) + gear[byte]`` in 32 bits, after each byte; it covers the last 32 bytes."""
    h = _GEAR[data]
    for width in (1, 2, 4, 8, 16):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    return h


def chunk_ends(text: bytes) -> list[int]:
    """Ends of the chunks of a text, none inside a character."""
    data = np.frombuffer(text, np.uint8)
    ends, last = [], 0
    for begin in range(0, len(data), _PIECE):
        first = max(0, begin - 32)
        h = rolling_hash(data[first : begin + _PIECE])[begin - first :]
        for end in (np.flatnonzero(h < 2**32 // MEAN) + begin + 1).tolist():
            if end - last >= LEAST and end < len(data) and data[end] & 0xC0 != 0x80:
                ends.append(end)
                last = end
    return ends + [len(data)] if len(data) else []


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], []]
        for text in batch["text"].to_pylist():
            text = text or b""
            ends = chunk_ends(text)
            columns[0].append(len(text))
            columns[1].append(ends)
            columns[2].append([xxhash.xxh3_128_digest(text[a:b]) for a, b in zip([0, *ends], ends)])
        types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.binary()))
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *arrays], names=["row", "doc_id", "n_bytes", "ends", "digests"])


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its chunks, and the byte spans that a document with a smaller id has too.

    Spans join neighbouring chunks.  Repeats within one document stay, as do
    those between rows with the same id; a missing id counts as the largest.
    NULL and empty texts have no chunks.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    chunked = materialize(rows.mapInArrow(_chunked, _CHUNKS))
    order = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id")
    each = chunked.select("row", order, "ends", F.posexplode("digests").alias("place", "digest"))
    owners = each.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    spans = F.struct(F.when(F.col("place") == 0, 0).otherwise(F.expr("ends[place - 1]")).alias("start"), F.expr("ends[place]").alias("end"))
    placed = each.select("row", "id", "digest", spans.alias("span"))
    again = placed.join(owners, "digest").where("first_id < id").groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("chunks"))
    found = chunked.select("row", "doc_id", "n_bytes", F.size("digests").alias("n_chunks")).join(again, "row", "left")
    # A chunk begins a span unless the one before it ends there.
    starts = "filter(chunks, (c, i) -> i = 0 or chunks[i - 1].end < c.start)"
    ends = "filter(chunks, (c, i) -> i = size(chunks) - 1 or chunks[i + 1].start > c.end)"
    joined = F.expr(f"zip_with({starts}, {ends}, (a, b) -> struct(a.start as start, b.end as end))")
    return found.select("doc_id", "n_bytes", "n_chunks", F.coalesce(joined, F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def documents_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its bytes and chunks, and the byte spans to remove as repeats of other documents."""
    found = repeated_chunks(documents(spark, data_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", "n_chunks", removed.alias("n_removed"), F.size("spans").alias("n_spans"), "spans")
