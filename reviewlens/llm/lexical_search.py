"""Ranks all documents for many stated queries at once, sharing the queries' common parts.

Each query is a set of terms, and a document's score is the sum of its terms'
scores.  Queries share many terms, so sets of terms that several queries hold are
mined first: the terms of each query stand in order of frequency, and the pair of
neighbours that most queries have becomes a term set of its own, again and again.
This gives a graph of sums.  For a block of documents every term set is added up
once, level by level, and whatever queries build on it take it from there.

Documents are read twice: for the statistics of the queries' terms, and for the
scores.  A task keeps the best documents of each query as it goes, so only these
leave it.  Queries come in blocks of QUERIES_AT_ONCE; documents are cut
so that a block's sums have a bounded size.

Scores are whole numbers.  A term that stands tf times in a document scores
weight * (10**9 * tf div (1000 * tf + 8 * m)), where m grows with the document's
length from 10 by 90 for each average length, and weight is 1000 times the log of
(2 * documents + 2) / (2 * documents with the term + 1), rounded down.

Defined results: terms are stretches of ASCII letters and digits and of all
non-ASCII characters, with A to Z in lower case; null texts have none; documents
without terms are no part of the statistics; rows of one item_id form one query
together, also those without item_id; queries without a matching document give no
rows; repeated documents are ranked each; an empty table gives an empty table;
other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.corpus import read_table, text_batches, text_bytes, text_of
from reviewlens.llm.word_hashes import word_hashes
from reviewlens.operators.windows import top_n_per_group

BEST = 10
QUERIES_AT_ONCE = 2000
CELLS_AT_ONCE = 4_000_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and the offsets of the texts in them."""
    data, offsets = text_bytes(texts)
    hashes, ends, _ = word_hashes(LOWER[data], offsets)
    return hashes, ends


class SharedSums:
    """The graph of term sets that a block of queries is added up from.

    Node i is term i for the first len(terms) nodes; `levels` holds the further nodes
    as (left, right) of node numbers, each level built on earlier ones, and
    `queries` the nodes whose sum is each query.
    """

    def __init__(self, queries: list[np.ndarray]):
        self.terms, counts = np.unique(np.concatenate([*queries, np.zeros(0, np.uint64)]), return_counts=True)
        rank = np.lexsort((self.terms, -counts)).argsort()
        by_rank = rank.argsort()
        parts = [by_rank[np.sort(rank[np.searchsorted(self.terms, q)])].tolist() for q in queries]
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = len(self.terms)
        while shared := self._shared_pairs(parts):
            names = {pair: self.size + i for i, pair in enumerate(shared)}
            replaced = [self._replace(p, names) for p in parts]
            used = sorted({n for p in replaced for n in p if n >= self.size})
            if not used:
                break
            close = {n: self.size + i for i, n in enumerate(used)}
            pairs = np.array([shared[n - self.size] for n in used])
            self.levels.append((pairs[:, 0], pairs[:, 1]))
            parts = [[close.get(n, n) for n in p] for p in replaced]
            self.size += len(used)
        self.nodes = np.array([n for p in parts for n in p], np.int64)
        self.ends = np.cumsum([0, *map(len, parts)])

    @staticmethod
    def _shared_pairs(parts):
        """Neighbours that at least two queries have, those of most queries first."""
        counts: dict[tuple[int, int], int] = {}
        for p in parts:
            for pair in zip(p, p[1:]):
                counts[pair] = counts.get(pair, 0) + 1
        shared = [pair for pair, n in counts.items() if n > 1]
        return sorted(shared, key=lambda pair: (-counts[pair], pair))

    @staticmethod
    def _replace(part, names):
        """Put pairs in place of their members; of two that overlap, the one that more queries have."""
        found = sorted((names[pair], i) for i, pair in enumerate(zip(part, part[1:])) if pair in names)
        taken, out = {}, []
        for name, i in found:
            if i not in taken and i + 1 not in taken:
                taken[i], taken[i + 1] = name, None
        for i, node in enumerate(part):
            node = taken.get(i, node)
            if node is not None:
                out.append(node)
        return out

    def totals(self, scores: np.ndarray) -> np.ndarray:
        """One row of sums for each query from one row of scores for each term."""
        sums = np.zeros((self.size + 1, scores.shape[1]), np.int64)
        sums[:len(scores)] = scores
        at = len(scores)
        for left, right in self.levels:
            np.add(sums[left], sums[right], out=sums[at:at + len(left)])
            at += len(left)
        # The last row stays zero; it stands for queries without terms.
        begins = self.ends[:-1] + np.arange(len(self.ends) - 1)
        nodes = np.insert(self.nodes, self.ends[1:], self.size)
        return np.add.reduceat(sums[nodes], begins, axis=0)


class _Counts:
    """How often each known term stands in each document of a batch."""

    def __init__(self, texts: pa.Array, known: np.ndarray):
        hashes, ends = terms(texts)
        self.lengths = np.diff(ends)
        at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        doc = np.repeat(np.arange(len(self.lengths)), self.lengths)[hit]
        cells, self.tf = np.unique(doc * max(len(known), 1) + at[hit], return_counts=True)
        self.doc, self.term = np.divmod(cells, max(len(known), 1))


def _statistics(docs: DataFrame, known: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and for each known term the documents that hold it."""
    def run(batches: Iterator[pa.RecordBatch]):
        holding, totals = np.zeros(len(known), np.int64), np.zeros(2, np.int64)
        for batch in text_batches(batches):
            counts = _Counts(batch.column("text"), known)
            holding += np.bincount(counts.term, minlength=len(known))
            totals += [np.count_nonzero(counts.lengths), counts.lengths.sum()]
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(([-2, -1], at))), pa.array(np.concatenate((totals, holding[at])))],
                                         names=["term", "n"])

    found = docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = dict(zip(found.term.tolist(), found.n.tolist()))
    return counts.get(-2, 0), counts.get(-1, 0), np.array([counts.get(i, 0) for i in range(len(known))], np.int64)


def _best_of(query, score, doc, n):
    """Places of the n best rows of each query, equal scores by document."""
    order = np.lexsort((doc, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < n]


def _ranked(docs: DataFrame, shared: SharedSums, n: int) -> DataFrame:
    """(query, doc_id, score): the n best documents of each task for each query, by the query's place in the block."""
    documents, words, holding = _statistics(docs, shared.terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    queries = len(shared.ends) - 1

    def run(batches: Iterator[pa.RecordBatch]):
        best = [np.zeros(0, np.int64)] * 3
        least = np.zeros(queries, np.int64)  # a document must reach this score to get on the list
        for batch in text_batches(batches):
            counts = _Counts(batch.column("text"), shared.terms)
            m = 10 + 90 * counts.lengths * documents // max(words, 1)
            scores = weights[counts.term] * (1_000_000_000 * counts.tf // (1000 * counts.tf + 8 * m[counts.doc]))
            ids = batch.column("doc_id").to_numpy()
            at_once = max(1, CELLS_AT_ONCE // (shared.size + len(shared.nodes) + queries))
            for begin in range(0, len(ids), at_once):
                part = slice(*np.searchsorted(counts.doc, [begin, begin + at_once]))
                block = np.zeros((len(shared.terms), min(at_once, len(ids) - begin)), np.int64)
                block[counts.term[part], counts.doc[part] - begin] = scores[part]
                totals = shared.totals(block)
                query, place = np.nonzero((totals > 0) & (totals >= least[:, None]))
                best = [np.concatenate(pair) for pair in zip(best, (query, totals[query, place], ids[begin + place]))]
                kept = _best_of(*best, n)
                best = [column[kept] for column in best]
                full = np.bincount(best[0], minlength=queries) == n
                last = np.searchsorted(best[0], np.arange(queries), "right") - 1
                least[full] = best[1][last[full]]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[2]), pa.array(best[1])], names=["query", "doc_id", "score"])

    return docs.mapInArrow(run, "query bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, n: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the n documents with the highest scores above 0 for each query.

    Equal scores rank by doc_id.  `docs` has doc_id (an integer) and text,
    `items` item_id and text.
    """
    spark, kind = docs.sparkSession, items.schema["item_id"].dataType.simpleString()
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_of("text").alias("text"))
    found = [spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")]
    texts = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set(text_of("text"))), " ").alias("text"))
    ids, queries = [], []

    def block():
        names = spark.createDataFrame(list(enumerate(ids)), f"query bigint, item_id {kind}")
        ranked = _ranked(docs, SharedSums(queries), n)
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))

    for row in texts.toLocalIterator():
        ids.append(row.item_id)
        queries.append(np.unique(terms(pa.array([row.text]))[0]))
        if len(ids) == QUERIES_AT_ONCE:
            block()
            ids, queries = [], []
    if ids:
        block()
    ranked = top_n_per_group(reduce(DataFrame.unionAll, found), ["item_id"], [F.col("score").desc(), F.col("doc_id")], n, "rank")
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest to every benchmark item by shared terms."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
