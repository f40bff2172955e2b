"""Ranked lexical search for many queries at once, with sums that queries share.

Every query sums the weights of its terms in a document, so queries with common terms
repeat additions. Terms that several queries hold together become one partial sum, and
partial sums become larger ones, until no pair is shared: a graph in which each sum is
made once for a block of documents and every query adds up the few sums left to it.

A term is a longest run of letters, digits and non-ASCII characters; only A-Z are
lower-cased. Terms are told apart by 64-bit hashes. All scores are integers, so the
order of the additions changes nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.llm.textarrays import PUNCTUATION, find_words, hash_words, text_slices
from streamtally.session import saved
from streamtally.sources.tables import read_table

TOP = 20
BLOCK_TERMS = 1 << 16   # about how many different terms the queries of one block hold together
_CELLS = 1 << 22        # sums held at once: graph nodes times documents


def query_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(item_id, term, times)`` of every item. Equal rows count once; the different texts of one id form one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts, PUNCTUATION)
                rows = texts.first + np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(hash_words(texts, words).view(np.int64))], names=["item_id", "term"])
    rows = items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).distinct()
    return rows.mapInArrow(run, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("times"))


def shared_sums(members: list[list[int]], leaves: int) -> list[tuple[int, int]]:
    """Pairs of nodes that several queries add, as new nodes numbered from ``leaves`` on.

    ``members`` has each query's nodes and is changed to what is left for it to add. A query lists the nodes
    that most queries hold first, so that queries with common nodes have them side by side.
    """
    sums: list[tuple[int, int]] = []
    while True:
        held = Counter(node for own in members for node in own)
        for own in members:
            own.sort(key=lambda node: (-held[node], node))
        pairs = Counter(pair for own in members for pair in zip(own, own[1:]))
        made: dict[tuple[int, int], int] = {}
        for own in members:
            at = 0
            while at + 1 < len(own):
                pair = own[at], own[at + 1]
                if pairs[pair] > 1:
                    if pair not in made:
                        made[pair] = leaves + len(sums)
                        sums.append(pair)
                    own[at:at + 2] = [made[pair]]
                at += 1
        if not made:
            return sums


class SearchPlan:
    """The terms of one block of queries and the graph of sums that gives their scores."""

    def __init__(self, queries: dict[int | None, dict[int, int]]):
        self.items = list(queries)
        self.terms = np.array(sorted({term for own in queries.values() for term in own}), np.int64)
        place = {term: number for number, term in enumerate(self.terms.tolist())}
        members = [[place[term] for term, times in own.items() for _ in range(times)] for own in queries.values()]
        self.sums = shared_sums(members, len(place))
        self.members = [np.array(own, np.int64) for own in members]
        self.nodes = len(place) + len(self.sums)

    def scores(self, term: np.ndarray, doc: np.ndarray, part: np.ndarray, docs: int) -> np.ndarray:
        """Scores of all queries (rows) for ``docs`` documents, from what each term adds to a document."""
        held = np.zeros((self.nodes, docs), np.int64)
        held[term, doc] = part
        for node, (left, right) in enumerate(self.sums, len(self.terms)):
            np.add(held[left], held[right], out=held[node])
        return np.stack([held[own].sum(axis=0) for own in self.members])


def postings(docs: DataFrame, terms: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n, terms, times)``: how many terms a text has, and how often those in ``terms`` (by their place there)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts, PUNCTUATION)
                sizes = np.diff(words.bounds)
                found = hash_words(texts, words).view(np.int64)
                at = np.searchsorted(terms, found)
                known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == found)
                owner = np.repeat(np.arange(len(sizes)), sizes)[known]
                pairs, times = np.unique(owner * len(terms) + at[known], return_counts=True)
                offsets = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(sizes)), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(pairs % len(terms), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times, pa.int64()))], names=["doc_id", "n", "terms", "times"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, "doc_id long, n long, terms array<int>, times array<long>")


class BestRows:
    """The ``top`` rows of each query seen so far: highest score first, then smallest document id."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.least = np.ones(queries, np.int64)  # a row below this can't enter
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        query, column = np.nonzero(scores >= self.least[:, None])
        query, doc = np.concatenate((self.query, query)), np.concatenate((self.doc, docs[column]))
        score = np.concatenate((self.score, scores[query[len(self.query):], column]))
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[place < self.top]
        self.query, self.doc, self.score = query[order], doc[order], score[order]
        last = place[place < self.top] == self.top - 1
        self.least[self.query[last]] = self.score[last]


def best_per_task(found: DataFrame, plan: SearchPlan, weights: np.ndarray, documents: int, length: int, top: int = TOP) -> DataFrame:
    """``(item_id, doc_id, score)``: each query's best rows of every task's share of ``postings``.

    ``weights`` belong to the plan's terms; ``documents`` and ``length`` are the corpus's documents with
    terms and its number of terms.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(plan.items), top)
        at_once = max(1, _CELLS // plan.nodes)
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                n = part.column(1).to_numpy()
                doc = np.repeat(np.arange(len(n)), part.column(2).value_lengths().to_numpy())
                term, times = part.column(2).flatten().to_numpy(), part.column(3).flatten().to_numpy()
                size = 75 + 25 * n * documents // length
                share = 1_000_000_000 * times // (1000 * times + 12 * size[doc])
                best.add(part.column(0).to_numpy(), plan.scores(term, doc, weights[term] * share, len(n)))
        items = pa.array(plan.items, pa.int64()).take(pa.array(best.query))
        yield pa.RecordBatch.from_arrays([items, pa.array(best.doc), pa.array(best.score)], names=["item_id", "doc_id", "score"])
    return found.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` documents with a score above 0 for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Equal scores rank by ``doc_id``;
    repeated documents rank one by one. Items and documents without terms have no results. A document
    without an id counts in the statistics but can't be returned. Queries are answered in blocks of bounded
    size, each over all documents; only one block's terms are on the driver at a time.
    """
    spark = docs.sparkSession
    terms = saved(query_terms(items), "terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    results = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        queries: dict[int | None, dict[int, int]] = {}
        for row in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "term").collect():
            queries.setdefault(row.item_id, {})[row.term] = row.times
        if not queries:
            continue
        plan = SearchPlan(queries)
        found = saved(postings(docs, plan.terms), "postings")
        documents, length = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not length:
            break
        holding = np.zeros(len(plan.terms), np.int64)
        for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1))) for count in holding.tolist()], np.int64)
        named = found.where("doc_id is not null and n > 0")
        results = results.unionByName(saved(best_per_task(named, plan, weights, documents, length, top), "results"))
    order = W.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark, base: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return ranked(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
