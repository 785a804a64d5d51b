"""Removing strings that an earlier document has, by merging sorted suffixes.

Only suffixes at anchors take part: an anchor is the least-hashed seed of
``SEED`` bytes among those of some ``LENGTH``-byte string, so equal strings
have equal anchors, wherever they stand.  Anchors whose seed no other document
has are set aside by hash.  The suffixes of the others are sorted in each task,
front-coded (each holds only what differs from the one before it), exchanged,
and merged by loser trees that carry common prefixes along and never compare
them again.  Neighbours in the merged order with a common seed are then
compared string by string.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm.texts import documents, per_text
from fxledger.operators.sizing import materialize

LENGTH, SEED = 50, 24
_SPAN = LENGTH - SEED + 1
_PIECE = 1 << 22
_TOGETHER = 2000
_LAST = 2**63 - 1  # stands for a missing id, and so never comes first
_GEAR = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
# Text bytes whose anchors one task of an exchange gets.
BYTES_PER_TASK = 32 << 20
# Starts count from a base that tells the texts of one id apart, should an id have several.
_TEXT_BITS = 40
Suffix = tuple[int, bytes, bytes, int, int]  # bytes shared with the suffix before; suffix; left context; document; first string


def with_packed_text(docs: DataFrame) -> DataFrame:
    """``docs`` with each text compressed, as whole texts are exchanged twice."""
    pack = per_text(lambda texts: [pa.compress(t, "zstd", asbytes=True) for t in texts], "binary", pa.binary())
    return docs.withColumn("text", pack(F.col("text")))


def unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True)


def _by_weight(numbers: np.ndarray) -> bytes:
    """Long integers with all their first bytes, then all second ones and so on, which compresses better."""
    return np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _longs(data: bytes, count: int = -1) -> np.ndarray:
    return np.frombuffer(data, np.uint8, count).reshape(8, -1).T.copy().view(np.int64).ravel()


def short(seeds: np.ndarray) -> np.ndarray:
    """Half of each hash.

    One task compares a bounded number of seeds, so few of them meet by
    chance, and those that do are told apart by the merge.
    """
    return (seeds.view(np.uint64) >> np.uint64(32)).astype(np.uint32)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of anchors, and the first and last start of the strings that each stands for."""
    parts = [_anchors(text[i : i + _PIECE + LENGTH - 1], i) for i in range(0, max(len(text) - LENGTH + 1, 0), _PIECE)]
    return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 4


def _anchors(text: bytes, offset: int) -> tuple[np.ndarray, ...]:
    with np.errstate(over="ignore"):
        widths = {1: _GEAR[np.frombuffer(text, np.uint8)]}
        for w in (1, 2, 4, 8):
            widths[2 * w] = widths[w][:-w] + widths[w][w:] * np.uint64(pow(_BASE, w, 2**64))
        n = len(text) - SEED + 1
        seeds = widths[16][:n] + widths[8][16 : 16 + n] * np.uint64(pow(_BASE, 16, 2**64))
        seeds = (seeds ^ seeds >> np.uint64(31)) * np.uint64(_BASE)
    low = np.uint64(2 * _PIECE - 1)
    least = seeds & ~low | np.arange(n, dtype=np.uint64)  # ties go to the left
    for w in (1, 2, 4, 8, _SPAN - 16):
        least = np.minimum(least[:-w], least[w:])
    place = (least & low).astype(np.int64)
    last = np.append(np.flatnonzero(place[1:] != place[:-1]), len(place) - 1)
    first = np.append(0, last[:-1] + 1)
    at = place[first]
    return at + offset, seeds[at].view(np.int64), first + offset, last + offset


_SEEDS = "task long, seeds binary, ids binary"
_SEEDS_ARROW = pa.schema([("task", pa.int64()), ("seeds", pa.binary()), ("ids", pa.binary())])


def _seeds(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Distinct seeds of each document, packed by the task that compares them."""
    for batch in (whole.slice(i, _TOGETHER) for whole in batches for i in range(0, whole.num_rows, _TOGETHER)):
        found = [np.unique(anchors(t)[1]) for t in batch["text"].to_pylist()]
        ids = np.repeat(batch["id"].to_numpy(), [len(x) for x in found])
        seeds = np.concatenate(found)
        to = (seeds.view(np.uint64) % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        bounds = np.searchsorted(to[order], np.arange(tasks + 1))
        rows = [(t, short(seeds[o]).tobytes(), pa.compress(_by_weight(ids[o]), "zstd", asbytes=True)) for t in range(tasks) if len(o := order[bounds[t] : bounds[t + 1]])]
        yield from pa.Table.from_pylist([dict(zip(("task", "seeds", "ids"), r)) for r in rows], _SEEDS_ARROW).to_batches()


def _task_of(ids: np.ndarray, tasks: int) -> np.ndarray:
    """The task that gathers what was found for a document."""
    return ((ids.view(np.uint64) * np.uint64(_BASE) >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)


def _common_seeds(rows: pa.Table, tasks: int) -> pa.Table:
    """The seeds that several documents have, with each of their documents, packed by the task that gathers the document's."""
    packed = rows["seeds"].to_pylist()
    seeds = np.frombuffer(b"".join(packed), np.uint32)
    ids = np.concatenate([_longs(unpacked(i, 2 * len(s))) for s, i in zip(packed, rows["ids"].to_pylist())])
    order = np.lexsort((ids, seeds))
    seeds, ids = seeds[order], ids[order]
    first = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1]))
    sizes = np.diff(np.append(first, len(seeds)))
    common = np.repeat(ids[first] != ids[first + sizes - 1], sizes)
    seeds, ids = seeds[common], ids[common]
    to = _task_of(ids, tasks)
    order = np.lexsort((ids, to))
    own, at = np.unique(to[order], return_index=True)
    parts = np.split(order, at[1:])[: len(own)]
    return pa.Table.from_pylist([{"task": t, "seeds": seeds[o].tobytes(), "ids": pa.compress(_by_weight(ids[o]), "zstd", asbytes=True)} for t, o in zip(own.tolist(), parts)], _SEEDS_ARROW)


def _by_document(rows: pa.Table) -> pa.Table:
    """One row per document with its packed common seeds."""
    packed = rows["seeds"].to_pylist()
    seeds = np.frombuffer(b"".join(packed), np.uint32)
    ids = np.concatenate([_longs(unpacked(i, 2 * len(s))) for s, i in zip(packed, rows["ids"].to_pylist())])
    order = np.argsort(ids, kind="stable")
    own, at = np.unique(ids[order], return_index=True)
    data, ends = seeds[order].tobytes(), np.append(at, len(ids)) * 4
    return pa.table({"id": pa.array(own, pa.int64()), "seeds": pa.array([data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())})


def front_coded(suffixes: list[tuple[bytes, bytes, int, int]]) -> dict[str, int | bytes]:
    """A packed, sorted run: per suffix the bytes shared with the one before, the rest, its left context, document and start."""
    shared, rest, before = [], [], b""
    for suffix, *_ in suffixes:
        n = common_prefix(before, suffix, 0)
        shared.append(n)
        rest.append(suffix[n:])
        before = suffix
    left = [s[1] for s in suffixes]
    places = _by_weight(np.array([s[2:] for s in suffixes], np.int64).reshape(-1, 2).T)
    sizes = bytes(shared) + bytes(map(len, rest)) + bytes(map(len, left))
    run = b"".join([places, sizes, *rest, *left])
    return {"suffixes": len(suffixes), "size": len(run), "run": pa.compress(run, "zstd", asbytes=True)}


_RUNS = "task long, suffixes long, size long, run binary"
_RUNS_ARROW = pa.schema([("task", pa.int64()), ("suffixes", pa.int64()), ("size", pa.int64()), ("run", pa.binary())])


def decoded(packed: dict) -> Iterator[Suffix]:
    n, run = packed["suffixes"], unpacked(packed["run"], packed["size"])
    ids, starts = _longs(run, 16 * n).reshape(2, n).tolist()
    shared, rests, lefts = (run[i * n : (i + 1) * n] for i in (16, 17, 18))
    at, before = 19 * n, b""
    left_at = at + sum(rests)
    for same, rest, left, doc, start in zip(shared, rests, lefts, ids, starts):
        before = before[:same] + run[at : at + rest]
        yield same, before, run[left_at : left_at + left], doc, start
        at += rest
        left_at += left


def _packed_spans(spans: np.ndarray) -> dict[str, int | bytes]:
    """Rows of (document, start, end)."""
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    data = _by_weight(np.stack([spans[:, 0], spans[:, 1], spans[:, 2] - spans[:, 1]]))
    return {"size": len(data), "run": pa.compress(data, "zstd", asbytes=True)}


def _spans(packed: dict) -> np.ndarray:
    docs, starts, lengths = _longs(unpacked(packed["run"], packed["size"])).reshape(3, -1)
    return np.column_stack([docs, starts, starts + lengths])


def without_copies(suffixes: list[tuple[bytes, bytes, int, int]], removed: list[tuple[int, int, int]]) -> list[tuple[bytes, bytes, int, int]]:
    """A sorted run without suffixes that a smaller document of the same run has with the same context; their spans go to ``removed``."""
    kept: list[tuple[bytes, bytes, int, int]] = []
    for entry in suffixes:
        suffix, left, doc, start = entry
        if kept and kept[-1][2] < doc and kept[-1][0] == suffix and kept[-1][1] == left:
            removed.append((doc, start, start + len(left) + len(suffix)))
        else:
            kept.append(entry)
    return kept


def _runs(batches: Iterator[pa.RecordBatch], tasks: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of the suffixes at anchors with a common seed, by the task that merges them.

    Copies within a run are settled here, so a passage that very many
    documents share reaches its merging task about once for each run.  Their
    spans travel in a row without suffixes, through any task.
    """
    for batch in (whole.slice(i, _TOGETHER) for whole in batches for i in range(0, whole.num_rows, _TOGETHER)):
        found: dict[int, list] = defaultdict(list)
        for doc, base, size, text, packed in zip(*(batch[c].to_pylist() for c in ("id", "base", "size", "text", "seeds"))):
            text = unpacked(text, size)
            at, seeds, first, last = anchors(text)
            kept = np.isin(short(seeds), np.frombuffer(packed, np.uint32))
            to = seeds[kept].view(np.uint64) % np.uint64(tasks)
            for task, a, lo, hi in zip(to.tolist(), at[kept].tolist(), first[kept].tolist(), last[kept].tolist()):
                found[task].append((text[a : hi + LENGTH], text[lo:a], doc, base + lo))
        removed: list[tuple[int, int, int]] = []
        rows = [{"task": t, **front_coded(without_copies(sorted(s), removed))} for t, s in found.items()]
        if removed:
            rows.append({"task": removed[0][0] % tasks, "suffixes": 0, **_packed_spans(np.array(removed, np.int64))})
        if rows:
            yield from pa.Table.from_pylist(rows, _RUNS_ARROW).to_batches()


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merged(runs: Iterable[Iterator[Suffix]]) -> Iterator[Suffix]:
    """Merge sorted runs by a loser tree.

    Each waiting suffix knows how much it shares with the last one that left.
    The one that shares more comes first; only if two share equally much are
    they compared, from there on.
    """
    runs = list(runs)
    heads = [next(run, None) for run in runs]
    size = 1 << max(len(runs) - 1, 0).bit_length()
    heads += [None] * (size - len(runs))
    shared = [0] * size
    losers = [-1] * size

    def first_of(a: int, b: int) -> tuple[int, int]:
        """The run whose head comes first, and the other, which then knows what it shares with it."""
        if heads[a] is None or heads[b] is None:
            return (b, a) if heads[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        n = common_prefix(x, y, shared[a])
        if x[n : n + 1] > y[n : n + 1]:
            a, b = b, a
        shared[b] = n
        return a, b

    def play(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = first_of(play(2 * node), play(2 * node + 1))
        return winner

    winner = play(1)
    while heads[winner] is not None:
        yield shared[winner], *heads[winner][1:]
        heads[winner] = next(runs[winner], None)
        shared[winner] = heads[winner][0] if heads[winner] else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = first_of(winner, losers[node])
            node //= 2


def _earlier(group: list[Suffix], removed: dict[int, list[tuple[int, int]]]) -> None:
    """Add the spans of strings that a smaller document has, for suffixes with a common seed."""
    if len(group) == 1:
        return
    whole: dict[tuple[bytes, bytes], int] = {}
    for _, suffix, left, doc, _ in group:
        whole[suffix, left] = min(doc, whole.get((suffix, left), doc))
    strings: dict[bytes, int] = {}
    if len(whole) > 1:
        for (suffix, left), doc in whole.items():
            text = left + suffix
            for i in range(len(text) - LENGTH + 1):
                string = text[i : i + LENGTH]
                strings[string] = min(doc, strings.get(string, doc))
    for _, suffix, left, doc, start in group:
        text = left + suffix
        if whole[suffix, left] < doc:
            removed[doc].append((start, start + len(text)))
        elif strings:
            own = bytes([strings[text[i : i + LENGTH]] < doc for i in range(len(text) - LENGTH + 1)] + [False])
            a = own.find(1)
            while a >= 0:
                b = own.find(0, a)
                removed[doc].append((start + a, start + b - 1 + LENGTH))
                a = own.find(1, b)


_SPANS = "task long, size long, run binary"
_SPANS_ARROW = pa.schema([("task", pa.int64()), ("size", pa.int64()), ("run", pa.binary())])


def _merge(rows: pa.Table, tasks: int) -> pa.Table:
    """Spans to remove as (document, start, end), packed by the task that gathers the document's."""
    removed: dict[int, list[tuple[int, int]]] = defaultdict(list)
    group: list[Suffix] = []
    runs = rows.to_pylist()
    for suffix in merged(decoded(run) for run in runs if run["suffixes"]):
        if suffix[0] < SEED and group:
            _earlier(group, removed)
            group = []
        group.append(suffix)
    if group:
        _earlier(group, removed)
    found = [_spans(run) for run in runs if not run["suffixes"]]
    found.append(np.array([(doc, a, b) for doc, spans in removed.items() for a, b in spans], np.int64).reshape(-1, 3))
    spans = np.concatenate(found)
    to = _task_of(np.ascontiguousarray(spans[:, 0]), tasks)
    order = np.argsort(to, kind="stable")
    own, first = np.unique(to[order], return_index=True)
    parts = np.split(spans[order], first[1:])[: len(own)]
    return pa.Table.from_pylist([{"task": t, **_packed_spans(part)} for t, part in zip(own.tolist(), parts)], _SPANS_ARROW)


def _gather(rows: pa.Table) -> pa.Table:
    """One row per document with the runs that its spans cover, packed."""
    spans = np.concatenate([_spans(packed) for packed in rows.to_pylist()])
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ids, first = np.unique(spans[:, 0], return_index=True)
    packed = [np.array(united(part), np.int64).tobytes() for part in np.split(spans[:, 1:], first[1:])]
    return pa.table({"id": pa.array(ids, pa.int64()), "spans": pa.array(packed, pa.binary())})


def united(spans: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs covered by rows of (start, end), of which there is one at least."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.flatnonzero(np.append(True, spans[1:, 0] > reach[:-1]))
    return list(zip(spans[first, 0].tolist(), reach[np.append(first[1:], len(spans)) - 1].tolist()))


_LEFT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[], [], [], []]
        for base, size, text, packed in zip(*(batch[c].to_pylist() for c in ("base", "size", "text", "spans"))):
            text = unpacked(text, size)
            spans = [(a - base, b - base) for a, b in np.frombuffer(packed or b"", np.int64).reshape(-1, 2).tolist() if a >> _TEXT_BITS == base >> _TEXT_BITS]
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(text[at:a])
                at = b
            kept.update(text[at:])
            for column, value in zip(columns, (len(text), sum(b - a for a, b in spans), len(spans), kept.hexdigest())):
                column.append(value)
        arrays = [pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.string()))]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, spans) of the documents of ``docs(id, base, size, text)`` that hold strings of smaller ones."""
    tasks = 1 + int((docs.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK)
    seeds = docs.select("id", "text").mapInArrow(lambda b: _seeds(b, tasks), _SEEDS)
    shared = seeds.groupBy("task").applyInArrow(lambda rows: _common_seeds(rows, tasks), _SEEDS)
    common = shared.groupBy("task").applyInArrow(_by_document, "id long, seeds binary")
    runs = with_packed_text(docs).join(common, "id").mapInArrow(lambda b: _runs(b, tasks), _RUNS)
    spans = runs.groupBy("task").applyInArrow(lambda rows: _merge(rows, tasks), _SPANS)
    return materialize(spans.groupBy("task").applyInArrow(_gather, "id long, spans binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of 50-byte strings that also start in a document with a smaller doc_id.

    Texts are judged as they came, not by what is left of them.  Rows with the
    same id do not remove from each other; one without an id comes last.  NULL
    counts as empty.
    """
    docs = documents(spark, data_dir).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("doc_id", F.lit(_LAST)).alias("id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    )
    docs = docs.withColumn("base", F.shiftleft(F.pmod(F.xxhash64("text"), F.lit(1 << 20)), _TEXT_BITS))
    docs = docs.withColumn("size", F.octet_length("text"))
    found = repeated_spans(docs.drop("doc_id"))
    return with_packed_text(docs).join(found, "id", "left").select("doc_id", "base", "size", "text", "spans").mapInArrow(_cut, _LEFT)
