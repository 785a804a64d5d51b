"""Removing passages of evaluation sets from training texts.

The items are normalised to words and indexed in a generalised suffix
automaton.  Each text then runs through the automaton once: for every word the
length of the longest item passage that ends there is known, and passages of
at least ``window`` words (or whole shorter items) are hits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import BARE, bare_words, documents, per_text
from fxledger.operators.sizing import materialize
from fxledger.sources.tables import read_table

WINDOW = 10
MAX_COVERAGE = 0.5
# Item words indexed in one automaton; larger item sets take one pass over the texts for each such block.
BLOCK_WORDS = 1_000_000

_WORD = re.compile(rb"[^ ]+")
_HITS = "struct<n_words:long,spans:array<struct<start:int,end:int,words:int>>,items:array<string>>"
_HITS_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)
# Runs of words in a text, end exclusive.
_RUNS = "array<struct<first:int,end:int>>"
_RUNS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))


class PassageIndex:
    """Generalised suffix automaton of items, with the items of each window."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Per state: the items with the window that ends here, and (length, items) of whole shorter items.
        self.windows: dict[int, set] = defaultdict(set)
        self.whole: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            state = size = 0
            least = min(window, len(words))
            for word in words:
                state, size = self.moves[state][word], size + 1
                while self.length[self.link[state]] >= least:
                    state = self.link[state]
                size = min(size, least)
                if size == window:
                    self.windows[state].add(item)
            if 0 < size < window:
                self.whole[state][size].add(item)
        self.whole = {state: dict(found) for state, found in self.whole.items()}
        self._look_up()

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the passage so far followed by ``word``."""
        moves, link, length = self.moves, self.link, self.length
        if word in moves[last]:
            return self._exact(last, word)
        new = self._state({}, 0, length[last] + 1)
        while last >= 0 and word not in moves[last]:
            moves[last][word] = new
            last = link[last]
        if last >= 0:
            link[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: bytes) -> int:
        """The target of a move, split off from its longer passages where it has some."""
        moves, link, length = self.moves, self.link, self.length
        target = moves[state][word]
        if length[target] == length[state] + 1:
            return target
        part = self._state(dict(moves[target]), link[target], length[state] + 1)
        link[target] = part
        while state >= 0 and moves[state].get(word) == target:
            moves[state][word] = part
            state = link[state]
        return part

    def _state(self, moves: dict, link: int, length: int) -> int:
        self.moves.append(moves)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1

    def _look_up(self) -> None:
        """Per state, the nearest suffix that is a window, and the nearest that is a whole shorter item."""
        self.to_window, self.to_whole = [0] * len(self.link), [0] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[s]
            self.to_window[s] = self.to_window[up] if self.length[up] >= self.window else s if self.length[s] >= self.window else 0
            self.to_whole[s] = s if s in self.whole else self.to_whole[up]

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs of hit words as (first, end), and the items whose windows occur."""
        moves, link, length, to_whole, window = self.moves, self.link, self.length, self.to_whole, self.window
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = size = 0
        for i, word in enumerate(words, 1):
            while state and word not in moves[state]:
                state = link[state]
                size = length[state]
            state = moves[state].get(word, 0)
            if not state:
                size = 0
                continue
            size += 1
            covered = 0
            if size >= window:
                items |= self.windows[self.to_window[state]]
                covered = size
            at = to_whole[state]
            while at:
                for n, found in self.whole[at].items():
                    if n <= size:
                        items |= found
                        covered = max(covered, n)
                at = to_whole[link[at]]
            if covered:
                first = i - covered
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i))
        return spans, items


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in blocks of about ``block_words`` words, read one partition at a time."""
    block, size = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        words = bare_words(text)
        block.append((item, words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def _positions(text: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte positions of runs of words."""
    if not spans:
        return []
    at = [m.span() for m in _WORD.finditer(text.translate(BARE))]
    return [(at[a][0], at[b - 1][1]) for a, b in spans]


def benchmark_hits(text: Column, index: PassageIndex) -> Column:
    """Words of a text, the runs of them that items cover, and the ids of those items.

    Runs have start and end in characters, end exclusive, and their number of
    words.  Items without an id cover words but are not listed.
    """

    def find(texts: list[bytes | None]) -> list:
        found = []
        for data in texts:
            words = bare_words(data)
            spans, items = index.hits(words)
            runs, at, characters = [], 0, 0
            for (a, b), (first, last) in zip(_positions(data or b"", spans), spans, strict=True):
                characters += len(data[at:a].decode())
                at = a
                runs.append({"start": characters, "end": characters + len(data[a:b].decode()), "words": last - first})
            found.append({"n_words": len(words), "spans": runs, "items": sorted(i for i in items if i is not None)})
        return found

    return per_text(find, _HITS, _HITS_ARROW)(text)


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of words in order, those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if joined and a <= joined[-1][1]:
            a, b = joined[-1][0], max(b, joined.pop()[1])
        joined.append((a, b))
    return joined


def _with_runs(text: Column, found: Column, index: PassageIndex) -> Column:
    """The runs ``found`` in a text so far, joined with those of another index."""

    def add(texts: pa.Array, runs: pa.Array) -> pa.Array:
        words = map(bare_words, texts.to_pylist())
        joined = [_joined([*map(_ends, before), *index.hits(w)[0]]) for w, before in zip(words, runs.to_pylist(), strict=True)]
        return pa.array([[{"first": a, "end": b} for a, b in j] for j in joined], _RUNS_ARROW)

    add.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    return F.arrow_udf(add, _RUNS)(text.cast("binary"), found)


def _cut(text: Column, found: Column, index: PassageIndex, max_coverage: float) -> Column:
    """The text without the runs ``found`` and those of ``index``; NULL if they cover more than ``max_coverage`` of its words."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        left = []
        for data, before in zip(texts.to_pylist(), runs.to_pylist(), strict=True):
            words = bare_words(data)
            spans = _joined([*map(_ends, before), *index.hits(words)[0]])
            if sum(b - a for a, b in spans) > max_coverage * len(words):
                left.append(None)
                continue
            parts, at = [], 0
            for a, b in _positions(data or b"", spans):
                parts.append(data[at:a])
                at = b
            left.append(b"".join([*parts, (data or b"")[at:]]).decode())
        return pa.array(left, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "runs": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "string")(text.cast("binary"), found)


def _ends(run: dict[str, int]) -> tuple[int, int]:
    return run["first"], run["end"]


def without_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with passages of ``items(item_id, text)`` cut from their texts.

    Runs of ``window`` words or more of an item, and whole shorter items, are
    cut; a document of which they cover more than ``max_coverage`` is left
    out.  Columns stay as they are, and so do all other documents, those with
    NULL or empty texts included.  Texts are cut once, when the runs of all
    blocks of items are known, so the size of a block changes nothing.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*columns).alias("document"), F.array().cast(_RUNS).alias("runs"))
    text, runs = F.col("document.text"), F.col("runs")
    blocks = _blocks(items, block_words)
    index = PassageIndex(next(blocks), window)
    for block in blocks:
        rows = materialize(rows.select("document", _with_runs(text, runs, index).alias("runs")))
        index = PassageIndex(block, window)
    cut = rows.select("document", _cut(text, runs, index, max_coverage).alias("left")).where("left is not null")
    return cut.select(*(F.when(F.col("document.text").isNotNull(), F.col("left")).alias(c) if c == "text" else F.col(f"document.{c}") for c in columns))


def contaminated_documents(spark: SparkSession, data_dir: str, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every document with the number of its words, of those that benchmark items cover, and of the items found."""
    found = documents(spark, data_dir).select("doc_id", "text")
    for i, block in enumerate(_blocks(read_table(spark, data_dir, "benchmark"), block_words)):
        hits = benchmark_hits(F.col("text"), PassageIndex(block))
        if not i:
            found = found.select("doc_id", "text", hits.alias("hits"))
            continue
        # Another block: add its runs and items to those found so far.
        found = materialize(found).select("doc_id", "text", "hits", hits.alias("more"))
        both = F.struct(
            F.col("hits.n_words").alias("n_words"),
            _united(F.concat("hits.spans", "more.spans"), F.col("text")).alias("spans"),
            F.array_union("hits.items", "more.items").alias("items"),
        )
        found = found.select("doc_id", "text", both.alias("hits"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s.words)
    items = F.concat_ws(",", F.array_sort("hits.items"))
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _united(spans: Column, text: Column) -> Column:
    """Overlapping runs of several blocks merged, their words counted anew."""

    def unite(rows: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for runs, text in zip(rows.to_pylist(), texts.to_pylist(), strict=True):
            merged: list[list[int]] = []
            for a, b in sorted((r["start"], r["end"]) for r in runs):
                if merged and a < merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], b)
                else:
                    merged.append([a, b])
            out.append([{"start": a, "end": b, "words": len(bare_words(text[a:b].encode()))} for a, b in merged])
        return pa.array(out, _HITS_ARROW.field("spans").type)

    unite.__annotations__ = {"rows": pa.Array, "texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(unite, "array<struct<start:int,end:int,words:int>>")(spans, text)
