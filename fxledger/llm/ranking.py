"""The best documents for each of a set of queries, by their words.

Only query terms matter, so each document becomes a short vector of term counts,
its most frequent terms first.  A task puts its vectors into trees in which
documents with the same first terms share a path.  Every subtree knows the
greatest count of each term and the least length penalty below it, which bound
the score of all its documents for any query.  The search goes depth first and
skips a subtree for the queries that already have enough better documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxledger.llm.texts import bare_words, documents, limit_batches
from fxledger.operators.sizing import materialize
from fxledger.sources.tables import read_table

BEST = 10
# Terms of the queries searched together, counted for each query; more queries take further passes over the texts.
BLOCK_TERMS = 16_384
# Documents in one tree, and in a leaf.
TREE = 4096
LEAF = 32
_DEPTH = 24
_NO_ID = np.iinfo(np.int64).max

_VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"
_FOUND = "query int, doc_id long, score long"


@dataclass
class Queries:
    """A block of queries: their ids, all their terms, and where each query's terms start in ``terms``."""

    ids: list
    vocabulary: dict[bytes, int]
    terms: np.ndarray
    starts: np.ndarray


def _query_blocks(items: DataFrame, most: int) -> Iterator[Queries]:
    """Blocks of items by item_id, each with at most ``most`` terms (or one item); items without terms have no results."""
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").cast("binary").alias("text"))
    ids: list = []
    sets: list[list[bytes]] = []

    def block() -> Queries:
        vocabulary = {t: i for i, t in enumerate(sorted({t for s in sets for t in s}))}
        starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
        return Queries(ids, vocabulary, np.array([vocabulary[t] for s in sets for t in s]), starts)

    for item_id, text in texts.toLocalIterator():
        terms = sorted(set(bare_words(text)))
        if ids and sum(map(len, sets)) + len(terms) > most:
            yield block()
            ids, sets = [], []
        if terms:
            ids.append(item_id)
            sets.append(terms)
    if ids:
        yield block()


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Number of terms of each of ``docs(doc_id, text)``, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    limit_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                words = bare_words(text)
                found = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                terms.append([known[t] for t in found])
                counts.append(list(found.values()))
            arrays = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(count, _VECTORS)


def document_frequencies(vectors: DataFrame, terms: int) -> np.ndarray:
    """How many documents have each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total).astype(np.int32)), pa.array(total[total > 0])], names=["term", "n"])

    found = np.zeros(terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return found


@dataclass
class Subtree:
    """Documents ``low`` to ``high`` of a tree: the greatest count of each term, the least penalty, and the parts, none for a leaf."""

    low: int
    high: int
    greatest: np.ndarray
    least: int
    parts: list[Subtree]


class DocumentTree:
    """Term vectors sorted by their terms, the most frequent first, so that those with the same first terms are neighbours."""

    def __init__(self, vectors: pa.RecordBatch, penalties: np.ndarray, rank: np.ndarray) -> None:
        sizes = vectors["terms"].value_lengths().to_numpy()
        starts = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        doc = np.repeat(np.arange(len(sizes)), sizes)
        terms, counts = vectors["terms"].flatten().to_numpy(), vectors["counts"].flatten().to_numpy()
        by_rank = np.lexsort((rank[terms], doc))
        place = np.arange(len(terms)) - starts[doc]
        top = place < _DEPTH
        paths = np.full((len(sizes), _DEPTH), -1, np.int32)
        paths[doc[top], place[top]] = rank[terms[by_rank]][top]
        order = np.lexsort(paths.T[::-1])
        self.paths, self.width = paths[order], len(rank)
        self.ids, self.penalties = pc.fill_null(vectors["doc_id"], _NO_ID).to_numpy()[order], penalties[order]
        self.entries = [(terms[starts[d] : starts[d + 1]], counts[starts[d] : starts[d + 1]]) for d in order]
        self.root = self._subtree(0, len(order), 0)

    def counts(self, low: int, high: int) -> np.ndarray:
        """Term counts of a range of documents, a row each."""
        out = np.zeros((high - low, self.width), np.int64)
        for row, (terms, counts) in zip(out, self.entries[low:high], strict=True):
            row[terms] = counts
        return out

    def _subtree(self, low: int, high: int, depth: int) -> Subtree:
        if high - low <= LEAF:
            return Subtree(low, high, self.counts(low, high).max(0), int(self.penalties[low:high].min()), [])
        ranges = [(low, high)]
        while len(ranges) == 1:  # one path, as long as all documents share their terms
            ranges = self._branches(low, high, depth)
            depth += 1
        parts = [self._subtree(a, b, depth) for a, b in ranges]
        return Subtree(low, high, np.max([p.greatest for p in parts], 0), min(p.least for p in parts), parts)

    def _branches(self, low: int, high: int, depth: int) -> list[tuple[int, int]]:
        """Ranges with the same term at ``depth``; neighbours stay together while they fit in a leaf."""
        if depth >= _DEPTH:
            return [(a, min(a + LEAF, high)) for a in range(low, high, LEAF)]
        ends = np.flatnonzero(np.diff(self.paths[low:high, depth])) + low + 1
        cuts = [low]
        for end, after in zip([*ends], [*ends[1:], high]):
            if after - cuts[-1] > LEAF:
                cuts.append(int(end))
        return list(zip(cuts, [*cuts[1:], high]))


class Search:
    """The best documents found so far for each query."""

    def __init__(self, queries: Queries, weights: np.ndarray, best: int) -> None:
        self.weights, self.terms = weights, queries.terms
        self.sizes = np.diff([*queries.starts, len(queries.terms)])
        self.scores = np.zeros((len(queries.ids), best), np.int64)
        self.docs = np.full((len(queries.ids), best), _NO_ID)

    def _points(self, queries: np.ndarray, counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Scores of rows of term counts, a column for each of ``queries``."""
        points = self.weights * (1_000_000_000 * counts // (1000 * counts + 8 * penalties[:, None]))
        chosen = np.zeros(len(self.sizes), bool)
        chosen[queries] = True
        starts = np.cumsum([0, *self.sizes[queries][:-1]])
        return np.add.reduceat(points[:, self.terms[np.repeat(chosen, self.sizes)]], starts, axis=1)

    def visit(self, tree: DocumentTree, part: Subtree, queries: np.ndarray) -> None:
        """Searches a subtree for those queries that may find better documents, or equal ones with smaller ids, in it."""
        bounds = self._points(queries, part.greatest[None], np.array([part.least]))[0]
        queries = queries[(bounds > 0) & (bounds >= self.scores[queries, -1])]
        if not len(queries):
            return
        for inner in part.parts:
            self.visit(tree, inner, queries)
        if not part.parts:
            rows = slice(part.low, part.high)
            points = self._points(queries, tree.counts(part.low, part.high), tree.penalties[rows]).T
            scores = np.concatenate((self.scores[queries], points), 1)
            docs = np.concatenate((self.docs[queries], np.broadcast_to(tree.ids[rows], points.shape)), 1)
            order = np.lexsort((docs, -scores))[:, : self.scores.shape[1]]
            self.scores[queries], self.docs[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(docs, order, 1)


def _best_of_block(vectors: DataFrame, queries: Queries, best: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each task, for a written table of vectors."""
    texts, words = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = document_frequencies(vectors, len(queries.vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * int(n) + 1))) for n in found], np.int64)
    rank = np.argsort(np.argsort(-found, kind="stable")).astype(np.int32)
    shared = vectors.sparkSession.sparkContext.broadcast((Queries(queries.ids, {}, queries.terms, queries.starts), weights, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, rank = shared.value
        state = Search(queries, weights, best)
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch["terms"]), 0))
            for part in (batch.slice(i, TREE) for i in range(0, batch.num_rows, TREE)):
                tree = DocumentTree(part, 10 + 90 * part["n"].to_numpy() * texts // words, rank)
                state.visit(tree, tree.root, np.arange(len(queries.ids)))
        query, place = np.nonzero(state.scores)
        docs = state.docs[query, place]
        arrays = [pa.array(query.astype(np.int32)), pa.array(docs, mask=docs == _NO_ID), pa.array(state.scores[query, place])]
        yield pa.RecordBatch.from_arrays(arrays, names=["query", "doc_id", "score"])

    return vectors.mapInArrow(search, _FOUND)


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, block: int = BLOCK_TERMS) -> DataFrame:
    """The ``best`` documents of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: (item_id, rank, doc_id, score).

    Rows that repeat an item_id are one item with all their terms.  Equal
    scores go by doc_id, documents without one last; documents without any of
    an item's terms are not listed.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    in_order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    for queries in _query_blocks(items, block):
        found = _best_of_block(materialize(term_vectors(docs, queries.vocabulary)), queries, best)
        ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= best)
        names = spark.createDataFrame(list(enumerate(queries.ids)), f"query int, item_id {out.schema['item_id'].dataType.simpleString()}")
        out = out.union(ranked.join(names, "query").select(*out.columns))
    return out


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each evaluation item."""
    return best_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
