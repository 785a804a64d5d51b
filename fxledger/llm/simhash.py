"""Near-copies by SimHash fingerprints and covering locality-sensitive hashing.

Two fingerprints within ``radius`` bits agree on all bits of at least one of
``2 ** (radius + 1) - 1`` structured masks, so one bucket of one mask holds
both: no close pair is missed.  Inside the buckets, fingerprints are linked
through points between them.  No pairs are enumerated: any number of close
fingerprints costs a bounded number of rows each.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.components import components
from fxledger.llm.texts import documents, lowered_words, per_text
from fxledger.operators.sizing import materialize

BITS = 64
SHINGLE = 3
RADIUS = 2
_SLICE = 1 << 16


def fingerprint_of(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The signed 64-bit fingerprint of one text; zero if it has no words."""
    words = lowered_words(text)
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), _SLICE):
        octets = hashes[i : i + _SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """SimHash over word shingles: a bit is set if it is in over half of the shingles' hashes.

    Words are split at ASCII white space, with A-Z in lower case; repeated
    shingles count each time.  A text with fewer words is one shingle; NULL,
    empty and blank texts have fingerprint zero.
    """
    return per_text(lambda texts: [fingerprint_of(t, shingle) for t in texts], "long", pa.int64())(text)


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits lie outside at least one of them.

    Bit i has a nonzero vector of radius + 1 binary digits, and mask v holds
    the bits whose vectors have an odd product with v.  For any radius bits
    some v has even products with all their vectors.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(BITS) if ((i % n + 1) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def close_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``prints(fp)`` which chains of steps within ``radius`` connect.

    Fingerprints that differ in at most ``radius`` bits share a point within
    half of that from either.  All fingerprints around one point, of which
    there can only be a bounded number, are linked to the least of them.
    """
    masks = covering_masks(radius)
    keyed = prints.select("fp", F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks))).alias("mask", "bucket"))
    shared = keyed.groupBy("mask", "bucket").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low <> high")
    near = keyed.join(shared.select("mask", "bucket"), ["mask", "bucket"], "left_semi")
    outer, inner = (radius + 1) // 2, radius // 2
    flips = []
    for m in masks:
        free = [i for i in range(BITS) if not m >> i & 1]
        turned = [(k, _signed(sum(1 << i for i in bits))) for k in range(outer + 1) for bits in combinations(free, k)]
        flips.append(F.array(*(F.struct(F.lit(k <= inner).alias("inner"), F.lit(bits).alias("bits")) for k, bits in turned)))
    around = near.select("fp", "mask", F.explode(F.element_at(F.array(*flips), F.col("mask") + 1)).alias("flip")).select(
        "fp", "mask", F.col("fp").bitwiseXOR(F.col("flip.bits")).alias("point"), "flip.inner"
    )
    groups = around.groupBy("mask", "point").agg(F.collect_set("fp").alias("all"), F.min(F.when(F.col("inner"), F.col("fp"))).alias("b"))
    return groups.where("b is not null and size(all) > 1").select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def near_copy_groups(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per distinct fingerprint of ``fingerprints(doc_id, fp)``: (fp, component_id).

    The component is the smallest doc_id that links within ``radius`` bits
    reach, the fingerprint's own documents included; NULL ids count only where
    a component has no other.
    """
    prints = fingerprints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(close_links(prints, radius))
    rooted = materialize(
        prints.join(roots, prints.fp == roots.node, "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    )
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(firsts, "root").select("fp", "component_id")


def documents_with_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint (hexadecimal) and the smallest doc_id of its group of near-copies."""
    prints = materialize(documents(spark, data_dir).select("doc_id", fingerprint(F.col("text")).alias("fp")))
    groups = near_copy_groups(prints)
    return prints.join(groups, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, radius: int = RADIUS, shingle: int = SHINGLE) -> DataFrame:
    """One document of each group of near-copies, with the columns of ``docs``.

    The document with the smallest id stays; among rows that repeat this id
    one stays.  Rows without an id stay only if their whole group has none,
    and then one of them.
    """
    numbered = materialize(
        docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row"), fingerprint(docs.text, shingle).alias("fp"))
    )
    rows = numbered.select("row", "fp", F.col("document.doc_id").alias("doc_id"))
    groups = near_copy_groups(rows, radius)
    in_order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))
    kept = rows.join(groups, "fp").groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp"))).agg(F.min_by("row", in_order).alias("row"))
    return numbered.join(kept.select("row"), "row", "left_semi").select("document.*")
