"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions several times, each time with other axes
and another shift, and every projection is ordered along a Hilbert curve. Spark
range-partitions the orderings into blocks. A query looks through the blocks around
its own place in every ordering, and the best of all orderings are merged and ranked
by their exact inner product.

How many blocks a query needs depends on the data, so it is measured: for a few
queries the true neighbours are found among all rows, and the window is the smallest
that holds the wanted share of them. Clustered vectors need a few blocks; vectors
without any structure need most of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved
from streamtally.sources.tables import read_table

ORDERINGS = 4
DIMENSIONS = 6
BITS = 10  # of each projected dimension
BLOCK_ROWS = 1024  # the window's unit
UNIT_ROWS = 16_384  # rows of an ordering that one task searches, for so many queries at most
TRIAL_QUERIES = 200
RECALL = 0.95


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of rows of integer coordinates with ``bits`` bits each."""
    x = cells.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level
        for i in range(len(x)):
            set_ = (x[i] & q) > 0
            swap = np.where(set_, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(set_, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def _keyed(size: int):
    """Rows with their vector as packed doubles and their place on each curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(size)
        axes = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :DIMENSIONS] for _ in range(ORDERINGS)]
        shifts = rng.random((ORDERINGS, DIMENSIONS))
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(batch), size)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            keys = []
            for axis, shift in zip(axes, shifts):
                # Projections of unit vectors spread by about 1 / sqrt(size); the shift moves the curve's seams.
                place = (np.tanh(unit @ axis[:, :size] * np.sqrt(size) / 2) + 1 + shift) / 3
                keys.append(hilbert_keys((place * ((1 << BITS) - 1)).astype(np.int64), BITS))
            flat = np.column_stack(keys).ravel()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary()),
                                              pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, ORDERINGS), pa.int32()), pa.array(flat))],
                                             names=["id", "vector", "keys"])
    return run


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), float).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 1))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest finite scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    some = some[np.isfinite(scores[some])]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def _found(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame({"query_id": np.concatenate([np.full(len(i), q) for q, i, _ in rows] or [[]]).astype(np.int64),
                         "vec_id": np.concatenate([i for _, i, _ in rows] or [[]]).astype(np.int64),
                         "score": np.concatenate([s for _, _, s in rows] or [[]]).astype(float)})


def _search(k: int, window: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Searches one unit of an ordering for the queries whose windows reach into it."""
        data = rows[~rows["asks"]].sort_values("place")
        vectors, ids, blocks = _matrix(data["vector"]), data["id"].to_numpy(), data["block"].to_numpy()
        out = []
        for q in rows[rows["asks"]].itertuples():
            a, b = np.searchsorted(blocks, (q.block - window, q.block + window + 1))
            scores = vectors[a:b] @ np.frombuffer(q.vector, float) if b > a else np.zeros(0)
            scores[ids[a:b] == q.id] = -np.inf
            best = _best(scores, ids[a:b], k)
            out.append((q.id, ids[a:b][best], scores[best]))
        return _found(out)
    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = W.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, asks: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``asks`` holds, the ``k`` other rows with the largest inner product.

    Nearest first, ties to the smaller id. Vectors that are null, zero, hold null or non-finite values, or
    differ in length from most take no part, nor do rows without an id. Ids must be unique.
    """
    values = F.col("values")
    valid = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("values"), asks.alias("asks"))
             .where(F.col("id").isNotNull() & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                    & F.exists(values, lambda v: v != 0)))
    sizes = valid.groupBy(F.size("values").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = sizes["size"], sizes["count"]
    usable = valid.where(F.size("values") == size)
    keyed = saved(usable.select("id", "values").mapInArrow(_keyed(size), "id long, vector binary, keys array<long>"), "vectors")

    # All orderings are ranked at once: each has the same number of rows, so a row's place tells its ordering.
    parts = max(ORDERINGS, ORDERINGS * total // 1_000_000)
    ordered = saved(keyed.select("id", F.posexplode("keys").alias("ordering", "key")).repartitionByRange(parts, "ordering", "key", "id")
                    .withColumn("part", F.spark_partition_id()), "orderings")
    counts = sorted((r["part"], r["count"]) for r in ordered.groupBy("part").count().collect())
    starts = np.concatenate(([0], np.cumsum([n for _, n in counts])))[:-1].tolist()
    offsets = vectors.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(counts, starts)], "part int, before long")
    place = F.col("before") + F.row_number().over(W.partitionBy("part").orderBy("ordering", "key", "id")) - 1 - F.col("ordering") * total
    places = saved(ordered.join(F.broadcast(offsets), "part").select("id", "ordering", place.alias("place"))
                   .withColumn("block", F.floor(F.col("place") / BLOCK_ROWS)), "places")

    queries = saved(usable.where("asks").select("id"), "queries")
    window = _window(keyed, places, queries, k, recall)

    units = F.sequence(F.floor(F.greatest(F.col("block") - window, F.lit(0)) * BLOCK_ROWS / UNIT_ROWS),
                       F.floor((F.least(F.col("block") + window, F.lit((total - 1) // BLOCK_ROWS)) * BLOCK_ROWS) / UNIT_ROWS))
    # Queries of a unit are dealt to groups, so that none has more than about UNIT_ROWS; each group gets the unit's rows.
    reach = min(total, (2 * window + 1) * BLOCK_ROWS + UNIT_ROWS) / total
    groups = int(queries.count() * reach // UNIT_ROWS) + 1
    located = places.join(keyed.select("id", "vector"), "id")
    data = located.select("id", "vector", "ordering", "place", "block", F.lit(False).alias("asks"), F.floor(F.col("place") / UNIT_ROWS).alias("unit"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    asked = located.join(queries, "id", "left_semi").select("id", "vector", "ordering", "place", "block", F.lit(True).alias("asks"), F.explode(units).alias("unit"),
                                                            F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
    found = (data.unionByName(asked).groupBy("ordering", "unit", "group")
             .applyInPandas(_search(k, window), "query_id long, vec_id long, score double"))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return _ranked(best, k).select("query_id", "rank", "vec_id", "score")


def _window(keyed: DataFrame, places: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """The smallest window, in blocks to each side, that holds the share ``recall`` of some queries' true neighbours."""
    chosen = queries.orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES)
    trial = keyed.join(F.broadcast(chosen), "id", "left_semi").select("id", "vector").toPandas()
    if not len(trial):
        return 0
    asked, names = _matrix(trial["vector"]), trial["id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scores, ids = asked @ _matrix(rows["vector"]).T, rows["id"].to_numpy()
            scores[names[:, None] == ids[None, :]] = -np.inf
            best = [_best(own, ids, k) for own in scores]
            yield _found([(q, ids[b], own[b]) for q, own, b in zip(names, scores, best)])

    true = _ranked(keyed.select("id", "vector").mapInPandas(compare, "query_id long, vec_id long, score double"), k)
    of_query = places.select(F.col("id").alias("query_id"), "ordering", F.col("block").alias("at"))
    of_found = places.select(F.col("id").alias("vec_id"), "ordering", "block")
    apart = (true.join(of_query, "query_id").join(of_found, ["vec_id", "ordering"]).groupBy("query_id", "vec_id")
             .agg(F.min(F.abs(F.col("block") - F.col("at"))).alias("apart")).toPandas()["apart"].to_numpy())
    return int(np.quantile(apart, recall, method="higher")) if len(apart) else 0


def nearest_embeddings(spark, base: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth embedding."""
    return nearest(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
