"""Document quality by a regularised quadratic discriminant.

Each text becomes a short vector of statistics: how much of it is symbols,
capitals, digits, repeated words and repeated passages. The two classes get a
mean and a covariance each, and a text's score is the posterior probability that
follows from the difference of its two Gaussian log densities. Covariances are
shrunk towards the pooled variances, so a statistic that never varies in one
class (clean prose has no stray symbols at all) still has a usable spread.

Means and covariances come from sums over all labelled rows, added up by Spark;
only the sums, a few hundred numbers, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.llm.textarrays import WHITE_SPACE, Texts, find_words, hash_words, mixed, text_slices
from streamtally.session import saved
from streamtally.sources.tables import read_table

SHRINKAGE = 0.1
_FLOOR = 0.002  # added to shares before their logarithm

_UPPER = np.zeros(256, np.float32)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, np.float32)
_DIGIT[48:58] = 1
_SYMBOL = np.zeros(256, np.float32)
_SYMBOL[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 1
_STRESS = np.zeros(256, np.float32)
_STRESS[[ord("!"), ord("?")]] = 1

STATISTICS = ("upper", "digit", "symbol", "stress", "symbol_words", "echoes", "repeats", "word_length", "log_words")


def statistics(texts: Texts) -> np.ndarray:
    """One row of transformed ``STATISTICS`` for each text; a text without words has shares of zero."""
    data, offsets = texts.data, texts.offsets
    words = find_words(texts, WHITE_SPACE)
    hashes = hash_words(texts, words)
    n = np.diff(words.bounds).astype(float)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0.0], np.cumsum(values, dtype=float)))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    size = np.maximum(np.diff(offsets), 1)
    marked = _SYMBOL[data]
    marks = np.concatenate(([0.0], np.cumsum(marked, dtype=float)))
    with_mark = marks[words.end] > marks[words.start]
    owner = np.repeat(np.arange(len(n)), np.diff(words.bounds))
    echo = np.zeros(len(hashes))
    echo[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    # A passage of three words that came before in the same text is a repeat.
    triples = mixed(mixed(hashes + np.roll(hashes, 1) * np.uint64(3)) + np.roll(hashes, 2))
    repeats = np.zeros(len(n))
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a > 3:
            own = np.sort(triples[a + 2:b])
            repeats[i] = np.count_nonzero(own[1:] == own[:-1])
    count = np.maximum(n, 1)
    shares = [per_text(_UPPER[data], offsets) / size, per_text(_DIGIT[data], offsets) / size, per_text(marked, offsets) / size,
              per_text(_STRESS[data], offsets) / size, per_text(with_mark, words.bounds) / count,
              per_text(echo, words.bounds) / count, repeats / count]
    return np.column_stack([np.log(s + _FLOOR) for s in shares]
                           + [np.log(per_text(words.end - words.start, words.bounds) / count + 1), np.log1p(n)])


class Discriminant(NamedTuple):
    """Class means, inverse Cholesky factors of the covariances, and constants of the log densities; class 0 first."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Posterior probability of class 1."""
        logs = [c - 0.5 * np.sum(((x - m) @ f.T) ** 2, axis=1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(column: pa.Array) -> pa.Array:
    """The transformed statistics of each text; null counts as empty."""
    rows = [statistics(texts) for texts in text_slices(column)]
    flat = np.concatenate(rows).ravel() if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(STATISTICS), pa.int32()), pa.array(flat))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(STATISTICS) + 1
    sums = np.zeros((2, size, size))
    for batch in batches:
        own = batch.column(1).to_numpy(zero_copy_only=False)
        x = _matrix(batch.column(0))
        x = np.column_stack([np.ones(len(x)), x])
        for label in (0, 1):
            sums[label] += x[own == label].T @ x[own == label]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])


def fit_quality(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "quality",
                shrinkage: float = SHRINKAGE) -> Discriminant:
    """The discriminant of the labels 0 and 1, from rows with ``text_statistics``; rows with another or no label are left out.

    Where one of the labels is absent, every text scores the share of label 1, moved slightly towards one half.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(statistics_col), F.col(label_col).cast("int"))
    cells = rows.mapInArrow(_moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    size = len(STATISTICS) + 1
    sums = np.zeros(2 * size * size)
    sums[cells["cell"]] = cells["value"]
    sums = sums.reshape(2, size, size)
    counts = sums[:, 0, 0]
    if not counts.all():
        return Discriminant(np.zeros((2, size - 1)), np.zeros((2, size - 1, size - 1)), np.log((counts + 1) / (counts.sum() + 2)))
    means = sums[:, 0, 1:] / counts[:, None]
    own = sums[:, 1:, 1:] / counts[:, None, None] - np.einsum("ci,cj->cij", means, means)
    pooled = np.einsum("c,cij->ij", counts / counts.sum(), own) + np.cov(means.T, bias=True, aweights=counts)
    target = np.diag(np.diag(pooled) + 1e-6)
    shrunk = (1 - shrinkage) * own + shrinkage * target
    lower = np.linalg.cholesky(shrunk)
    constants = np.log(counts / counts.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), constants)


def quality_score(model: Discriminant, measured: str | Column = "statistics") -> Column:
    """Probability from 0 to 1 that a text with these ``text_statistics`` is of class 1."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(_matrix(column)))
    return score(measured)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, statistics)`` of all documents, saved. Labels are joined to these short rows, so texts are never shuffled."""
    return saved(docs.select("doc_id", text_statistics("text").alias("statistics")), "statistics")


def learn_quality(texts: DataFrame, labels: DataFrame) -> Discriminant:
    """The discriminant of ``labels.quality`` over the ``measured`` texts outside the held-out fold."""
    known = labels.where(~held_out("doc_id", 3, 1)).select("doc_id", "quality")
    return fit_quality(texts.join(known, "doc_id"))


def document_quality(spark, base: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out from learning."""
    texts = measured(read_table(spark, base, "documents"))
    model = learn_quality(texts, read_table(spark, base, "labels"))
    scored = texts.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
