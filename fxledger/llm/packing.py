"""Packing tokenised documents into sequences of a fixed length.

Documents are cut only where they are longer than a sequence.  How the pieces
share sequences depends on nothing but how many there are of each length, so
the plan is made from that histogram, whatever the size of the corpus:

* patterns of two or three lengths that fill a sequence exactly are listed;
* their repeat counts are fitted to the histogram by non-negative least
  squares and rounded;
* what they leave over is packed by best fit, again by length.

The plan gives each length's first, second, ... piece its place, and every task
looks up its own pieces in it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from fxledger.llm.texts import documents, limit_batches
from fxledger.operators.sizing import materialize

CAPACITY = 4096
END = 1
VOCABULARY = "word_bpe_49k.json"

# Lengths that patterns take as their second piece, besides the exact complement.
_PARTNERS = 6
_STEPS = 200
# Words given to the tokenizer at once.
_TOGETHER = 1000
# How the vocabulary marks the last token of a part.
_WORD_END = "</w>"

# Empty words, words of other characters and those with a special token are left to the tokenizer; all others here, by the vocabulary's own rules.
_RARE = r"^$|[^\x21-\x7eÀ-ÖØ-öø-ÿ]|<\|"
_PARTS = r"('s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+)"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class WordIds:
    """Token ids of texts.

    The vocabulary never joins what white space separates, nor letters with
    other characters, so ids are found once for each part of the words in an
    array of texts.
    """

    def __init__(self, vocabulary: str) -> None:
        self.whole = Tokenizer.from_str(vocabulary)
        self.bare = Tokenizer.from_str(vocabulary)
        self.bare.normalizer = None
        self.bare.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        known = self.bare.get_vocab()
        self.ends_part = np.zeros(max(known.values()) + 1, bool)
        self.ends_part[[i for token, i in known.items() if token.endswith(_WORD_END)]] = True

    def _of_words(self, words: pa.Array) -> pa.LargeListArray:
        """Ids of distinct words, those of common characters first."""
        parts = _split(pc.replace_substring_regex(pc.utf8_lower(words), _PARTS, r"\1 "))
        coded = parts.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        chunks = [distinct[i : i + _TOGETHER] for i in range(0, len(distinct), _TOGETHER)]
        found = self.bare.encode_batch_fast(chunks, is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([np.array([], np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        sizes = np.diff(np.flatnonzero(self.ends_part[ids]), prepend=-1)
        return _joined(_lists(ids, sizes).take(coded.indices), parts)

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text of an array of strings; none for a missing one."""
        split = _split(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        rare = pc.match_substring_regex(coded.dictionary, _RARE)
        others = [np.array(e.ids, np.uint32) for e in self.whole.encode_batch_fast(coded.dictionary.filter(rare).to_pylist(), add_special_tokens=False)]
        ids = pa.concat_arrays([
            self._of_words(coded.dictionary.filter(pc.invert(rare))),
            _lists(np.concatenate([np.array([], np.uint32), *others]), np.array([len(o) for o in others], np.int64)),
        ])
        place = np.argsort(np.argsort(rare.to_numpy(zero_copy_only=False), kind="stable"))
        found = _joined(ids.take(pa.array(place[coded.indices.to_numpy()])), split)
        whole, ends = found.values.to_numpy(), found.offsets.to_numpy()
        return [whole[a:b] for a, b in zip(ends[:-1], ends[1:])]


def _split(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), pa.array(values))


def _joined(ids: pa.LargeListArray, outer: pa.ListArray) -> pa.LargeListArray:
    """The ids of all elements of each list of ``outer``, given those of its elements in order."""
    ends = np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)))
    inner = outer.offsets.to_numpy()
    return pa.LargeListArray.from_arrays(ends[inner - inner[0]], ids.flatten())


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end: int = END, keep_ids: bool = False) -> DataFrame:
    """Pieces of ``docs(doc_id, text)``, each document's ids followed by ``end``.

    ``vocabulary`` is the text of a tokenizer file.  ``part`` and ``nth`` say
    that a piece is the nth of its length (from 0) that one task made; they are
    fixed once the result is written.  With ``keep_ids`` the ids follow.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    limit_batches(docs.sparkSession)
    last = np.array([end], np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        words, part, seen = WordIds(shared.value), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), words.of(batch["text"]), strict=True):
                ids = np.concatenate((ids, last))
                for k, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity].astype("<u4")
                    row = (doc_id, k, start, len(piece), zlib.crc32(piece), part, int(seen[len(piece)]))
                    rows.append((*row, piece) if keep_ids else row)
                    seen[len(piece)] += 1
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
            names = [c.split()[0] for c in _PIECES.split(", ")] + ["ids"] * keep_ids
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES + ", ids array<int>" * keep_ids)


class Shared(NamedTuple):
    """``count`` sequences with the same content: pairs of a length and how many pieces of it each holds."""

    count: int
    content: tuple[tuple[int, int], ...]


def exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Rows of three lengths (zero for none) that fill a sequence, over the lengths that occur.

    Every length is completed by one piece, or by a frequent length and one
    more piece.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    small = lengths[lengths <= capacity // 2]
    frequent = small[np.argsort(-histogram[small], kind="stable")[:_PARTNERS]]
    second = np.concatenate(([0], frequent))
    first, second = (x.ravel() for x in np.meshgrid(lengths, second, indexing="ij"))
    third = capacity - first - second
    fits = (third >= 0) & ((third == 0) | (histogram[np.maximum(third, 0)] > 0))
    return np.unique(np.sort(np.stack([first, second, third], 1)[fits], 1), axis=0)


def fitted_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts of the patterns whose pieces come closest to the histogram.

    Projected gradient steps on the squared differences.  A length's difference
    is divided by the number of patterns with it, which keeps the steps stable,
    and long pieces weigh more, as short ones fit anywhere later.
    """
    size = len(histogram)
    used = np.bincount(patterns.ravel(), minlength=size)
    weight = np.sqrt(np.arange(size) / size) / np.maximum(used, 1)
    repeats = np.zeros(len(patterns))
    for _ in range(_STEPS):
        made = np.bincount(patterns.ravel(), np.repeat(repeats, 3), size)
        repeats = np.maximum(0, repeats - ((made - histogram) * weight)[patterns].sum(1) / 3)
    return repeats


def best_fit(left: np.ndarray) -> list[Shared]:
    """Best fit from the longest pieces to the shortest, for all pieces of a length and all equal sequences at once."""
    capacity = len(left) - 1
    opened: dict[int, list[Shared]] = {}
    spaces = 0  # bit s is set if there are sequences with space s
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            free = spaces >> length
            if free:
                space = length + (free & -free).bit_length() - 1
                count, content = opened[space].pop()
                if not opened[space]:
                    spaces &= ~(1 << space)
            else:
                space, count, content = capacity, max(1, n // (capacity // length)), ()
            each = min(space // length, n)
            filled = min(count, n // each)
            n -= filled * each
            for shared, room in ((Shared(filled, (*content, (length, each))), space - each * length), (Shared(count - filled, content), space)):
                if shared.count:
                    opened.setdefault(room, []).append(shared)
                    spaces |= 1 << room
    return [s for group in opened.values() for s in group]


def packing(histogram: np.ndarray) -> list[Shared]:
    """Sequences that hold ``histogram[n]`` pieces of each length n."""
    left = histogram.astype(np.int64).copy()
    chosen = []
    patterns = exact_patterns(histogram)
    repeats = np.rint(fitted_repeats(patterns, histogram)).astype(np.int64) if len(patterns) else np.array([], np.int64)
    for p in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, each = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        count = int(min(repeats[p], (left[lengths] // each).min()))
        if count:
            left[lengths] -= count * each
            chosen.append(Shared(count, tuple(zip(lengths.tolist(), each.tolist()))))
    return chosen + best_fit(left)


def places(plan: list[Shared], capacity: int = CAPACITY) -> np.ndarray:
    """The plan by length: rows (length, first piece, pieces a sequence, first sequence, offset), in order."""
    given = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    for count, content in plan:
        offset = 0
        for length, each in content:
            rows.append((length, given[length], each, sequence, offset))
            given[length] += count * each
            offset += length * each
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the sequence that each belongs to and its offset there.

    ``pieces`` is a written result of ``tokenised_pieces``.  Only the histogram
    of lengths reaches the driver, and the plan's size depends on the capacity.
    """
    of_task = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in of_task.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    table = places(packing(histogram), capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank, plan = length.to_numpy(), rank.to_numpy(), shared.value
        keys = plan[:, 0] << 48 | plan[:, 1]
        _, first, each, sequence, offset = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        nth = rank - first
        return pa.StructArray.from_arrays([pa.array(sequence + nth // each), pa.array(offset + nth % each * length)], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = of_task.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("place", place(F.col("length"), F.col("before") + F.col("nth")))
    return ranked.select(*(c for c in pieces.columns if c not in ("part", "nth")), "place.sequence_id", "place.offset")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences of pieces with ids: (sequence_id, ids, doc_ids, lengths), pieces in their order."""
    inner = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    rows = pieces.groupBy("sequence_id").agg(inner.alias("p"))
    return rows.select("sequence_id", F.flatten("p.ids").alias("ids"), F.col("p.doc_id").alias("doc_ids"), F.col("p.length").alias("lengths"))


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default that of English words in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    NULL and empty texts are their end token alone.  Rows that repeat a doc_id
    are documents of their own.
    """
    return packed(materialize(tokenised_pieces(documents(spark, data_dir), vocabulary_text())))
