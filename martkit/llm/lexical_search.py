"""Ranked lexical search of a whole corpus for a set of queries.

Documents are reduced to the queries' terms. A task puts its documents into a
prefix tree of these terms, the most frequent first, so documents with the same
common terms share a path. A subtree's highest term counts and smallest length
norm bound the score of every document in it. The tree is searched depth first,
and subtrees that can't reach a query's current results are skipped for it.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.saved import saved

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULTS = 10
LENGTH_SHARE = 75  # percent of the length norm that grows with a document's length
QUERY_BLOCK = 500  # queries, and
TERM_BLOCK = 200_000  # their terms, that are searched for at once
TREE_DOCS = 4096
TEXT_PIECE = 1 << 20  # bytes of a text that are split into terms at once

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z in lower case.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Queries(NamedTuple):
    """Queries of a block: their terms one after another, and where each query's terms begin."""

    terms: np.ndarray
    start: np.ndarray
    weight: np.ndarray  # of each term


def split_terms(text: str | None) -> Iterator[list[bytes]]:
    """Terms of a text, in lists of bounded size."""
    data = (text or "").encode().translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + TEXT_PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def query_blocks(queries: DataFrame) -> Iterator[dict[object, list[bytes]]]:
    """Terms of each query, in blocks of bounded size; a query's rows with other texts add their terms."""
    block: dict[object, list[bytes]] = {}
    for row in queries.select("item_id", "text").distinct().orderBy("item_id").toLocalIterator():
        if row["item_id"] not in block and (len(block) >= QUERY_BLOCK or sum(map(len, block.values())) >= TERM_BLOCK):
            yield block
            block = {}
        block.setdefault(row["item_id"], []).extend(t for part in split_terms(row["text"]) for t in part)
    yield block


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n (its terms) and, for those of ``terms`` that it holds, their numbers and counts."""
    numbers = {term: k for k, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch.column("text"):
                seen: Counter = Counter()
                for part in split_terms(text.as_py()):
                    seen.update(map(numbers.get, part))
                lengths.append(seen.total())
                seen.pop(None, None)
                found.append(list(seen.keys()))
                counts.append(list(seen.values()))
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(arrays, ["doc_id", "n", "terms", "counts"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


class TermTree:
    """Documents sorted by their terms, so that every node of the prefix tree is a range of them."""

    def __init__(self, ids: np.ndarray, norm: np.ndarray, size: np.ndarray, terms: np.ndarray, counts: np.ndarray):
        """``terms`` and ``counts`` hold ``size`` entries of each document; a smaller term number is a more frequent term."""
        doc = np.repeat(np.arange(len(size)), size)
        order = np.lexsort((terms, doc))
        terms, counts = terms[order], counts[order]
        start = np.concatenate([[0], np.cumsum(size)])
        paths = terms.astype(">u4").tobytes()
        by_path = np.array(sorted(range(len(size)), key=lambda d: paths[4 * start[d] : 4 * start[d + 1]]), dtype=np.int64)
        self.ids, self.norm = ids[by_path], norm[by_path]
        self.start = np.concatenate([[0], np.cumsum(size[by_path])])
        entries = np.arange(len(terms)) + np.repeat(start[by_path] - self.start[:-1], size[by_path])
        self.terms, self.counts = terms[entries], counts[entries]

    def children(self, first: int, last: int, depth: int) -> tuple[list[tuple[int, int]], int]:
        """Ranges of the branches below a node and their depth; a document that ends at the node is a branch."""
        while True:
            ended = int(np.count_nonzero(np.diff(self.start[first : last + 1]) == depth))  # these sort first
            following = self.terms[self.start[first + ended : last] + depth]
            cuts = first + ended + 1 + np.flatnonzero(following[1:] != following[:-1])
            edges = [*range(first, first + ended), first + ended, *cuts.tolist(), last]
            depth += 1
            if len(edges) > 2:
                return [(a, b) for a, b in zip(edges, edges[1:]) if a < b], depth

    def bounds(self, first: int, last: int, queries: Queries) -> np.ndarray:
        """Highest score that a document of the range may have for each query; exact for a single document."""
        part = slice(self.start[first], self.start[last])
        most = np.zeros(len(queries.weight), dtype=np.int64)
        if last - first == 1:
            most[self.terms[part]] = self.counts[part]
        else:
            np.maximum.at(most, self.terms[part], self.counts[part])
        held = np.flatnonzero(most)
        gain = most
        gain[held] = queries.weight[held] * (1_000_000_000 * most[held] // (1000 * most[held] + 8 * self.norm[first:last].min()))
        return np.add.reduceat(gain[queries.terms], queries.start)


class Best:
    """The best documents so far of each query: highest scores, then smallest ids."""

    def __init__(self, queries: int, results: int):
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        self.results = results
        self.score = np.zeros(queries, dtype=np.int64)  # to beat, or to equal with a smaller id
        self.id = np.full(queries, np.iinfo(np.int64).min)

    def reach(self, scores: np.ndarray, smallest_id: int) -> np.ndarray:
        """Which queries documents of these scores and ids could enter."""
        return (scores > self.score) | ((scores == self.score) & (smallest_id < self.id))

    def add(self, scores: np.ndarray, doc: int) -> None:
        for q in np.flatnonzero(self.reach(scores, doc)).tolist():
            heap, entry = self.heaps[q], (int(scores[q]), -doc)
            if len(heap) < self.results:
                heapq.heappush(heap, entry)
            else:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.results:
                self.score[q], self.id[q] = heap[0][0], -heap[0][1]


def search_tree(tree: TermTree, queries: Queries, best: Best) -> None:
    """Depth-first search that leaves out branches that no query's results can gain from."""
    stack = [(0, len(tree.ids), 0, tree.bounds(0, len(tree.ids), queries))]
    while stack:
        first, last, depth, bounds = stack.pop()
        if not best.reach(bounds, tree.ids[first:last].min()).any():
            continue
        if last - first == 1:
            best.add(bounds, int(tree.ids[first]))
            continue
        branches, depth = tree.children(first, last, depth)
        scored = [(a, b, depth, tree.bounds(a, b, queries)) for a, b in branches]
        stack += sorted(scored, key=lambda branch: int(branch[3].sum()))  # the most promising branch comes first


def search(docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """The best documents of ``docs`` (doc_id, text) for each row of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. Queries and documents
    without terms, null texts included, find nothing and are not found. Equal
    scores are ranked by doc_id, repeated documents one after the other. Rows of
    ``docs`` without an id count in the statistics but are not returned.
    """
    found = [_search_block(docs, block, results, queries.schema["item_id"].dataType.simpleString()) for block in query_blocks(queries)]
    return reduce(DataFrame.unionByName, found)


def _search_block(docs: DataFrame, block: dict[object, list[bytes]], results: int, id_type: str) -> DataFrame:
    spark = docs.sparkSession
    block = {item: terms for item, terms in block.items() if terms}
    vectors = saved(term_vectors(docs, terms := sorted({t for found in block.values() for t in found})), "term-vectors")
    used = {r["term"]: r["docs"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("docs")).collect()}
    held, total = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    items = spark.createDataFrame(list(enumerate(block)), f"item int, item_id {id_type}")
    if not used:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)

    by_use = sorted(range(len(terms)), key=lambda t: -used.get(t, 0))
    place = np.empty(len(terms), dtype=np.int64)  # term number -> place by frequency
    place[by_use] = np.arange(len(terms))
    weight = np.array([math.floor(1000 * math.log((2 * held + 2) / (2 * used.get(t, 0) + 1))) for t in by_use], dtype=np.int64)
    number = {term: int(place[t]) for t, term in enumerate(terms)}
    wanted = Queries(
        np.array([number[t] for found in block.values() for t in found]), np.cumsum([0, *map(len, block.values())])[:-1], weight
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(wanted.start), results)
        for batch in batches:
            for first in range(0, batch.num_rows, TREE_DOCS):
                part = batch.slice(first, TREE_DOCS)
                size = part.column("terms").value_lengths().to_numpy()
                norm = part.column("norm").to_numpy()
                tree = TermTree(part.column("doc_id").to_numpy(), norm, size, place[part.column("terms").flatten().to_numpy()], part.column("counts").flatten().to_numpy())
                search_tree(tree, wanted, best)
        rows = [(q, -doc, score) for q, heap in enumerate(best.heaps) for score, doc in heap]
        types = (pa.int32(), pa.int64(), pa.int64())
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], ["item", "doc_id", "score"])

    norm = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {held}L) div {total}L")
    holders = vectors.where("size(terms) > 0 AND doc_id IS NOT NULL").select("doc_id", norm.alias("norm"), "terms", "counts")
    found = holders.mapInArrow(find, "item int, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    best = ranked.where(F.col("rank") <= results)
    return best.join(items, "item").select("item_id", "rank", "doc_id", "score")
