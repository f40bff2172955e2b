"""Near-duplicate documents by MinHash with one permutation.

A document's words are hashed into shingles, and one pass over the shingle
hashes fills a signature: each hash falls into one bin, each bin keeps its
smallest. Empty bins borrow from filled ones by optimal densification, so short
texts have full signatures too. Runs of bins form bands, and documents that
agree in a band share a bucket.

Buckets yield stars rather than all pairs: every member is compared with the
bucket's centre only, on full shingle sets. That joins tight groups of any size at
the cost of one comparison per member.

Links that no centre is part of are found exactly in a second step, among the buckets
whose members are still in several components. Documents with too many shingles of
their own to be linked with anything leave first. The others form families that share
buckets, and a family is compared block by block, with one matrix product for two
blocks; only the links that join components come out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.textarrays import WHITE_SPACE, Texts, find_words, hash_words, mixed, text_slices
from streamtally.operators.components import group_components, star_components
from streamtally.session import saved
from streamtally.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 32
BLOCK_DOCUMENTS = 400  # of a family of similar documents, compared with one other block at a time
COLUMNS = 4096
BAND_BINS = 3  # a pair at similarity 0.75 misses all 32 bands with a chance of about 2e-8

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: Texts, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and where each text's begin.

    A text of fewer words than ``width`` has one shingle, all its words; one without words has none.
    """
    words = find_words(texts, WHITE_SPACE)
    hashes = hash_words(texts, words)
    bounds = words.bounds
    counts = np.diff(bounds)
    full = max(len(hashes) - width + 1, 0)
    rolled = np.zeros(full, np.uint64)
    for i in range(width):
        rolled = mixed(rolled + hashes[i:i + full])
    sets = []
    for first, n in zip(bounds[:-1].tolist(), counts.tolist()):
        if n >= width:
            own = np.sort(rolled[first:first + n - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            value = np.full(1, n, np.uint64)
            for h in hashes[first:first + n]:
                value = mixed(value + h)
            sets.append(value)
        else:
            sets.append(hashes[:0])
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return np.concatenate(sets) if sets else hashes[:0], starts


def signatures(values: np.ndarray, starts: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` minima for each set; sets must not be empty."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    spread = mixed(values ^ np.uint64(0x5851F42D4C957F2D))
    bin_of = ((spread >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    out = np.full(n * bins, _EMPTY)
    np.minimum.at(out, owner * bins + bin_of.astype(np.int64), spread)
    out = out.reshape(n, bins)
    rows, cols = np.nonzero(out == _EMPTY)
    filled = out.copy()
    attempt = 0
    while len(rows):  # an empty bin tries a fixed random sequence of donors until it meets a filled one
        attempt += 1
        donor = (mixed(cols.astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32)) % np.uint64(bins)).astype(np.int64)
        value = out[rows, donor]
        found = value != _EMPTY
        filled[rows[found], cols[found]] = value[found]
        rows, cols = rows[~found], cols[~found]
    return filled


def _sketch(width: int, bands: int, band_bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values, starts = shingle_sets(texts, width)
                counts = np.diff(starts)
                some = np.flatnonzero(counts)
                keys = np.zeros((2, len(counts)), np.uint64)
                lists = np.zeros(len(counts) + 1, np.int32)
                flat = np.zeros(0, np.int64)
                if len(some):
                    at = starts[:-1][some]
                    keys[0, some] = np.add.reduceat(mixed(values), at)
                    keys[1, some] = np.add.reduceat(mixed(values ^ np.uint64(0xD6E8FEB86659FD93)), at)
                    bins = signatures(values, np.append(at, len(values)), bands * band_bins)
                    value = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(some), bands))
                    for i in range(band_bins):
                        value = mixed(value + bins[:, i::band_bins])
                    flat = value.astype(np.int64).ravel()
                    lists[1:] = np.cumsum((counts > 0) * bands)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(counts)),
                    pa.array(counts), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(lists), pa.array(flat)),
                ], names=["id", "n_shingles", "set_a", "set_b", "buckets"])
    return run


def _confirm(width: int, percent: int):
    def sets_of(column: pa.Array) -> Iterator[np.ndarray]:
        for texts in text_slices(column):
            values, starts = shingle_sets(texts, width)
            yield from (values[i:j] for i, j in zip(starts[:-1], starts[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(sets_of(batch.column(2)), sets_of(batch.column(3))):
                both = np.sort(np.concatenate((a, b)))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared) and shared > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keep, pa.bool_())],
                                             names=["a", "b", "linked"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values, starts = shingle_sets(texts, width)
                owner = np.repeat(np.arange(texts.first, texts.first + len(starts) - 1), np.diff(starts))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(values.view(np.int64))], names=["node", "shingle"])
    return run


def _packed_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                values, starts = shingle_sets(texts, width)
                packed = pa.array([values[i:j].tobytes() for i, j in zip(starts[:-1], starts[1:])], pa.binary())
                rest = [c.slice(texts.first, len(packed)) for c in (batch.column(0), *batch.columns[2:])]
                yield pa.RecordBatch.from_arrays([*rest, packed], names=["node", "component", "family", "blocks", "block", "shingles"])
    return run


def _join_components(percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between different components among the rows, as many as it takes to join them."""
        found: list[tuple[int, int]] = []
        if rows["component"].nunique() > 1:
            nodes, component = rows["node"].to_numpy(), rows["component"].to_numpy()
            sizes = rows["shingles"].map(len).to_numpy() // 8
            _, column, times = np.unique(np.frombuffer(b"".join(rows["shingles"]), np.uint64), return_inverse=True, return_counts=True)
            owner = np.repeat(np.arange(len(rows)), sizes)
            some = times[column] > 1
            owner, column = owner[some], np.unique(column[some], return_inverse=True)[1]
            order = np.argsort(column, kind="stable")
            owner, column = owner[order], column[order]
            shared = np.zeros((len(rows), len(rows)), np.float32)
            for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
                a, b = np.searchsorted(column, (first, first + COLUMNS))
                has = np.zeros((len(rows), COLUMNS), np.float32)
                has[owner[a:b], column[a:b] - first] = 1
                shared += has @ has.T
            linked = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (component[:, None] != component[None, :])
            for i, j in zip(*np.nonzero(np.triu(linked))):
                if component[i] != component[j]:
                    found.append((nodes[i], nodes[j]))
                    component = np.where(component == component[j], component[i], component)
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
    return run


def _open_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several components, with their component."""
    placed = (members.join(labels, F.col("node") == F.col("id"), "left")
              .select("bucket", "node", "n_shingles", F.coalesce("component_id", "node").alias("component")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo <> hi")
    return placed.join(several.select("bucket"), "bucket")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS,
                    percent: int = SIMILARITY_PERCENT, bands: int = BANDS, band_bins: int = BAND_BINS) -> DataFrame:
    """``(id, n_shingles, component_id, kept)``, one row for each row of ``docs``.

    Documents are linked when their shingle sets' intersection is at least ``percent`` per
    cent of the union. ``component_id`` is the smallest id reachable over links, ``kept``
    marks the document that has it. Null and blank texts have no shingles and no links.
    Rows without an id are kept, linked with nothing; rows that repeat an id count as one
    document in links. Ids are 64-bit integers; other columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = saved(source.mapInArrow(
        _sketch(width, bands, band_bins), "id long, n_shingles long, set_a long, set_b long, buckets array<long>"), "sketches")
    usable = sketches.where("id is not null and n_shingles > 0")
    # Documents with equal shingle sets are one node from here on: the one with the smallest id.
    nodes = saved(usable.groupBy("set_a", "set_b", "n_shingles")
                  .agg(F.min("id").alias("node"), F.min_by("buckets", "id").alias("buckets")), "nodes")
    members = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    centres = (members.groupBy("bucket").agg(F.min(F.struct("node", "n_shingles")).alias("centre"), F.count("*").alias("size"))
               .where("size > 1"))
    shared = saved(members.join(centres, "bucket"), "buckets")
    similar_size = f"100 * least({{0}}, {{1}}) >= {percent} * greatest({{0}}, {{1}})"
    pairs = saved(shared.where("node <> centre.node").where(similar_size.format("n_shingles", "centre.n_shingles"))
                  .select(F.col("centre.node").alias("a"), F.col("node").alias("b")).distinct(), "pairs")
    involved = shared.select(F.col("node").alias("id")).distinct()
    texts = saved(source.join(involved, "id", "left_semi").dropDuplicates(["id"]), "texts")

    def confirmed(candidates: DataFrame) -> DataFrame:
        left = candidates.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        both = left.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        return saved(both.select("a", "b", "text_a", "text_b")
                     .mapInArrow(_confirm(width, percent), "a long, b long, linked boolean"), "links")

    checked = confirmed(pairs)
    labels = star_components(checked.where("linked").select("a", "b"), "a", "b")
    # Buckets of several components are compared further, without the documents that can have no more links.
    rest = saved(_open_buckets(shared.where("size > 2").select("bucket", "node", "n_shingles"), labels), "open")
    if not rest.isEmpty():
        own = texts.join(rest.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
        lone = (own.select("id", "text").mapInArrow(_shingles(width), "node long, shingle long").groupBy("shingle")
                .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("lone")))
        rest = saved(rest.join(lone, "node", "left").where(f"100 * (n_shingles - coalesce(lone, 0)) >= {percent} * n_shingles")
                     .select("bucket", "node", "n_shingles"), "open")
    rest = saved(_open_buckets(rest, labels), "open")
    if not rest.isEmpty():
        families = group_components(rest.select("node"), rest.select("node", F.col("bucket").alias("group")))
        members = (rest.select("node", "component").distinct().join(families, "node")
                   .withColumn("blocks", F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int"))
                   .select("node", "component", F.col("component_id").alias("family"), "blocks", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
        sets = saved(texts.join(members, F.col("id") == F.col("node")).select("node", "text", "component", "family", "blocks", "block")
                     .mapInArrow(_packed_sets(width), "node long, component long, family long, blocks int, block int, shingles binary"), "sets")
        # Each pair of blocks meets in one group: a block goes to as many groups as its family has blocks.
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        met = (sets.select("*", other.alias("other")).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
               .groupBy("family", "low", "high").applyInPandas(_join_components(percent), "a long, b long"))
        links = saved(checked.where("linked").select("a", "b").unionByName(met), "links")
        labels = star_components(links, "a", "b")
    by_set = (nodes.join(labels, F.col("node") == F.col("id"), "left")
              .select("set_a", "set_b", "n_shingles", F.coalesce("component_id", "node").alias("of_set")))
    placed = sketches.join(by_set, ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("of_set", "id"))
    return placed.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark, base: str) -> DataFrame:
    """Every document with its shingle count and near-duplicate component."""
    return near_duplicates(read_table(spark, base, "documents"))
