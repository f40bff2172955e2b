"""Toxicity by the nearest labelled examples.

Terms are words and their leading letters (so inflected forms share terms), and the
vocabulary holds those whose share of one class's examples is many times their share
of the other's. Examples and documents are TF-IDF vectors over it, and a document is
scored by the votes of the labelled examples with the highest cosine, nearer ones
weighing more.

The search is exact. Examples lie in an inverted index in blocks, with the
largest weight of each term in each block, so blocks whose bound can't reach the
current nearest are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.quality import held_out
from streamtally.llm.textarrays import ASCII_LOWER, PUNCTUATION, Texts, find_words, hash_words, mixed, text_slices
from streamtally.session import saved
from streamtally.sources.tables import read_table

EXAMPLES_PER_CLASS = 4000  # the index is fitted on at most so many labelled rows of each class
NEIGHBOURS = 15
BLOCK = 64
LEADING_BYTES = (4, 5, 6, 8)
LEAST_EXAMPLES = 8  # a term of the vocabulary occurs in so many examples at least
LEAST_RATIO = 16.0  # between its shares of the two classes; eight examples of one class are enough if both are of one size
COMPARED = 50  # an example is compared with at most so many others to find copies

_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def leading_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text and the terms of every word, lower-cased: its first bytes at each of the lengths
    ``LEADING_BYTES``, and a hash of the whole word if it is longer."""
    words = find_words(texts, PUNCTUATION)
    padded = np.concatenate((ASCII_LOWER[texts.data], np.zeros(8, np.uint8)))
    packed = np.zeros(len(words.start), np.uint64)
    for i in range(8):
        packed |= padded[words.start + i].astype(np.uint64) << np.uint64(8 * i)
    length = np.minimum(words.end - words.start, 8)
    owner = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(words.bounds))
    terms, owners = [packed & _MASKS[np.minimum(length, LEADING_BYTES[0])]], [owner]
    for shorter, longer in zip(LEADING_BYTES, LEADING_BYTES[1:]):
        more = length > shorter
        terms.append(packed[more] & _MASKS[np.minimum(length[more], longer)])
        owners.append(owner[more])
    long = words.end - words.start > 8
    terms.append(hash_words(texts, words)[long])
    owners.append(owner[long])
    return np.concatenate(owners), np.concatenate(terms)


class Vocabulary(NamedTuple):
    """Sorted terms with their inverse document frequencies, and a table that rules out most other terms."""

    terms: np.ndarray
    idf: np.ndarray
    maybe: np.ndarray

    @classmethod
    def of(cls, terms: np.ndarray, idf: np.ndarray) -> Vocabulary:
        order = np.argsort(terms)
        maybe = np.zeros(1 << 16, bool)
        maybe[cls.slot(terms)] = True
        return cls(terms[order], idf[order], maybe)

    @staticmethod
    def slot(terms: np.ndarray) -> np.ndarray:
        return (terms * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)

    def vectors(self, texts: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Text, term places and weights of unit length, for each text that has a term of the vocabulary."""
        if not len(self.terms):
            return
        owner, terms = leading_terms(texts)
        some = self.maybe[self.slot(terms)]
        owner, terms = owner[some], terms[some]
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[place] == terms
        keys, counts = np.unique(owner[known] * len(self.terms) + place[known], return_counts=True)
        owner, place = np.divmod(keys, len(self.terms))
        weight = (1 + np.log(counts)) * self.idf[place]
        cuts = np.flatnonzero(np.diff(owner, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(owner))):
            yield int(owner[a]), place[a:b], weight[a:b] / np.linalg.norm(weight[a:b])


class BlockMaxIndex(NamedTuple):
    """Postings by term and then example, where each block of each term begins, and its largest weight."""

    examples: np.ndarray
    weights: np.ndarray
    begins: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int) -> BlockMaxIndex:
        example = np.repeat(np.arange(len(vectors)), [len(p) for p, _ in vectors]).astype(np.int64)
        place = np.concatenate([p for p, _ in vectors]) if vectors else np.zeros(0, np.int64)
        weight = np.concatenate([w for _, w in vectors]) if vectors else np.zeros(0)
        order = np.lexsort((example, place))
        example, place, weight = example[order], place[order], weight[order]
        blocks = -(-len(vectors) // BLOCK)
        cell = place * blocks + example // BLOCK
        largest = np.zeros(terms * blocks)
        np.maximum.at(largest, cell, weight)
        begins = np.searchsorted(cell, np.arange(terms * blocks + 1))
        return cls(example, weight, begins, largest.reshape(terms, blocks))

    def nearest(self, places: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the largest cosine above zero, ties to the earlier example, and their cosines."""
        blocks = self.largest.shape[1]
        bounds = weights @ self.largest[places]
        found, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for cell, weight in zip(places * blocks + block, weights):
                a, b = self.begins[cell], self.begins[cell + 1]
                scores[self.examples[a:b] - block * BLOCK] += weight * self.weights[a:b]
            hit = np.flatnonzero(scores)
            found, cosines = np.append(found, hit + block * BLOCK), np.append(cosines, scores[hit])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found, cosines


class ToxicityModel(NamedTuple):
    """The index, its examples' ids, labels and weights, and the score of a text without any known term."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    class_weights: np.ndarray
    unknown: float

    def judge(self, texts: Texts) -> tuple[np.ndarray, list[list[int]]]:
        """Score and nearest examples, best first, of each text."""
        scores = np.full(len(texts.offsets) - 1, self.unknown)
        evidence: list[list[int]] = [[] for _ in scores]
        for i, places, weights in self.vocabulary.vectors(texts):
            found, cosines = self.index.nearest(places, weights, NEIGHBOURS)
            if len(found):
                votes = self.class_weights[self.labels[found]] / (1.05 - np.minimum(cosines, 1))
                scores[i] = (votes @ self.labels[found] + self.unknown) / (votes.sum() + 1)
                evidence[i] = self.ids[found].tolist()
        return scores, evidence


def _passages(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five successive words, text by text, and where each text's begin."""
    words = find_words(texts, PUNCTUATION)
    hashes = hash_words(texts, words)
    rolled = hashes.copy()
    for i in range(1, 5):
        rolled[i:] = mixed(rolled[i:] + hashes[:-i] * np.uint64(2 * i + 1))
    inner = _inner(words.bounds, len(hashes))
    return rolled[inner], np.concatenate(([0], np.cumsum(inner)))[words.bounds]


def _inner(bounds: np.ndarray, n: int) -> np.ndarray:
    """Words with four before them in their text."""
    return np.arange(n) - np.repeat(bounds[:-1], np.diff(bounds)) >= 4


def _marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's smallest passage hash, which near copies mostly share; null for texts of under five words."""
    for batch in batches:
        for texts in text_slices(batch.column(1)):
            hashes, bounds = _passages(texts)
            marks = [int(hashes[a:b].min().view(np.int64)) if b > a else None for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([*(c.slice(texts.first, len(marks)) for c in batch.columns), pa.array(marks, pa.int64())],
                                             names=["id", "text", "label", "mark"])


def _without_copies(rows: pa.Table) -> pa.Table:
    """The rows of one mark without copies: of two texts that share half of the shorter one's passages, the smaller id stays.

    Each is compared with at most ``COMPARED`` rows that stay; a copy that they don't show stays too.
    """
    rows = rows.sort_by("id")
    kept, sets = [], []
    for texts in text_slices(rows["text"]):
        hashes, bounds = _passages(texts)
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            own = np.unique(hashes[a:b])
            if not any(2 * len(np.intersect1d(own, other, assume_unique=True)) >= max(min(len(own), len(other)), 1) for other in sets):
                kept.append(texts.first + i)
                if len(sets) < COMPARED:
                    sets.append(own)
    return rows.take(pa.array(kept, pa.int64())).select(["id", "text", "label"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each class each term occurs."""
    for batch in batches:
        labels = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), dtype=np.int64)
        for texts in text_slices(batch.column(0)):
            owner, terms = leading_terms(texts)
            order = np.lexsort((owner, terms))
            owner, terms = owner[order], terms[order]
            first = np.ones(len(terms), bool)
            first[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
            owner, terms = owner[first], terms[first]
            cuts = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))) if len(terms) else np.zeros(0, np.int64)
            toxic = np.add.reduceat(labels[texts.first + owner], cuts) if len(cuts) else cuts
            every = np.diff(np.append(cuts, len(terms)))
            yield pa.RecordBatch.from_arrays([pa.array(terms[cuts].view(np.int64)), pa.array(toxic), pa.array(every)],
                                             names=["term", "toxic", "every"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 per_class: int = EXAMPLES_PER_CLASS) -> ToxicityModel:
    """The model of labels 0 and 1 over ``docs`` joined to ``labels`` by id.

    At most ``per_class`` labelled rows of each class, those of the smallest id hashes,
    become examples; of equal texts and near copies only one. Without labelled rows, every score is 0.5.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    chosen = saved(chosen, "examples")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.groupBy(F.coalesce("text", F.lit("")).alias("text"), "label").agg(F.min("id").alias("id"))
    marked = texts.select("id", "text", "label").mapInArrow(_marks, "id long, text string, label int, mark long")
    marked = marked.withColumn("mark", F.coalesce("mark", F.xxhash64("text")))
    examples = saved(marked.groupBy("mark", "label").applyInArrow(_without_copies, "id long, text string, label int"), "examples")
    sizes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    counts = np.array([sizes.get(0, 0), sizes.get(1, 0)])
    total = int(counts.sum())
    # Half an example more in each class, so that a term of only one class has a ratio too.
    toxic = (F.col("toxic") + 0.5) / (float(counts[1]) + 1)
    clean = (F.col("every") - F.col("toxic") + 0.5) / (float(counts[0]) + 1)
    terms = (examples.select("text", "label").mapInArrow(_term_counts, "term long, toxic long, every long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("every").alias("every"))
             .where(F.col("every") >= LEAST_EXAMPLES).where(F.greatest(toxic / clean, clean / toxic) >= LEAST_RATIO).toPandas())
    vocabulary = Vocabulary.of(terms["term"].to_numpy(np.int64).view(np.uint64), np.log((total + 1) / terms["every"].to_numpy(float)))

    def example_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = list(vocabulary.vectors(part))
                rows = pa.array([part.first + i for i, _, _ in found], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(2).take(rows), pa.array([p for _, p, _ in found], pa.list_(pa.int64())),
                                                  pa.array([w for _, _, w in found], pa.list_(pa.float64()))], names=["id", "label", "places", "weights"])

    rows = (examples.select("id", "text", "label").mapInArrow(example_vectors, "id long, label int, places array<long>, weights array<double>")
            .toPandas().sort_values(["label", "id"]))
    labels_found = rows["label"].to_numpy(np.int64)
    index = BlockMaxIndex.of(list(zip(rows["places"], rows["weights"])), len(vocabulary.terms))
    weights = np.array([totals.get(c, 0) / max(counts[c], 1) for c in (0, 1)], dtype=float)
    silent = (counts - np.bincount(labels_found, minlength=2)) * weights
    share = (totals.get(1, 0) + 0.5) / (sum(totals.values()) + 1)
    unknown = float((silent[1] + share) / (silent.sum() + 1))
    return ToxicityModel(vocabulary, index, rows["id"].to_numpy(np.int64), labels_found, weights / max(weights.max(), 1e-9), unknown)


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """``struct<score, evidence>``: a score from 0 to 1 and the ids of the examples that voted; null counts as empty."""
    shared = model

    @F.arrow_udf("score double, evidence array<long>")
    def judge(column: pa.Array) -> pa.Array:
        scores, evidence = [], []
        for texts in text_slices(column):
            s, e = shared.judge(texts)
            scores.append(s)
            evidence += e
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores) if scores else np.zeros(0)), pa.array(evidence, pa.list_(pa.int64()))],
                                          names=["score", "evidence"])
    return judge(text)


TOXIC_SCORE = 0.3


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The model of ``labels.toxic`` over the documents outside the held-out fold."""
    return fit_toxicity(docs, labels.where(~held_out("doc_id", 4, 2)))


def document_toxicity(spark, base: str) -> DataFrame:
    """Every document's toxicity score, and whether its label was held out from learning."""
    docs = read_table(spark, base, "documents")
    model = learn_toxicity(docs, read_table(spark, base, "labels"))
    judged = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), toxicity(model).alias("t"))
    return judged.select("doc_id", "held_out", "t.score", (F.col("t.score") >= TOXIC_SCORE).cast("int").alias("predicted"), "t.evidence")
