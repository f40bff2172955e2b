"""Shards of nearly equal size that keep equal texts together.

Rows are grouped by text, groups are put in the order of a hash of their text, and
the order is cut into contiguous shards so that the largest shard is as small as
can be. The smallest feasible capacity is found by binary search: a capacity is
feasible when filling shards greedily needs no more than the wanted number.

The search doesn't need every group. It begins with the totals of coarse stretches
of the order, which bound the capacity from both sides, and each further pass reads
only the stretches that a cut may fall into, in finer steps, until both bounds meet.
The driver holds a bounded number of stretches, whatever the number of groups.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved
from streamtally.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16  # what a row takes besides its text
STRETCHES = 4096  # stretches of the order whose totals are known at first
STEPS = 20_000  # finer stretches that one pass may add
SLOT_PARTS = 256  # parts of a shard that are numbered side by side


class _Order:
    """What is known of the running total over the order: some of the values at which a group ends.

    ``ends`` are such values, from 0 to the total. ``whole[i]`` says that no group ends
    between ``ends[i]`` and ``ends[i + 1]``.
    """

    def __init__(self, ends: list[int], whole: list[bool]):
        self.ends, self.whole = ends, whole

    def cautious(self, start: int, capacity: int) -> int:
        """The last known group end that a shard from ``start`` can reach."""
        return self.ends[bisect_right(self.ends, start + capacity) - 1]

    def hopeful(self, start: int, capacity: int) -> int:
        """The last value that may turn out to be a group end within reach."""
        i = bisect_right(self.ends, start + capacity) - 1
        return self.ends[i] if i == len(self.whole) or self.whole[i] else start + capacity

    def cuts(self, reach, capacity: int, shards: int) -> list[int]:
        at, found = 0, []
        for _ in range(shards):
            at = reach(at, capacity)
            found.append(at)
        return found

    def smallest(self, reach, shards: int, least: int) -> int:
        """The smallest capacity, from ``least`` on, with which so many shards reach the end."""
        low, high = least, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.cuts(reach, middle, shards)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """The keys after which a new shard begins, at most ``shards - 1`` of them, in order.

    ``groups`` has unique ``key long`` and ``size long``, above zero. No contiguous partition
    in the order of the keys has a smaller largest shard.
    """
    stretch = F.shiftright(F.col("key"), 64 - STRETCHES.bit_length() + 1)
    totals = sorted((r["stretch"], r["size"], r["n"], r["largest"]) for r in groups.groupBy(stretch.alias("stretch"))
                    .agg(F.sum("size").alias("size"), F.count("*").alias("n"), F.max("size").alias("largest")).collect())
    if not totals:
        return []
    ends, whole, before = [0], [], []
    largest = max(t[3] for t in totals)  # no shard can be smaller than the largest group
    for name, size, n, _ in totals:
        before.append((name, ends[-1]))
        ends.append(ends[-1] + size)
        whole.append(n == 1)
    offsets = groups.sparkSession.createDataFrame(before, "stretch long, before long")
    running = F.sum("size").over(W.partitionBy("stretch").orderBy("key").rowsBetween(W.unboundedPreceding, 0))
    order = saved(groups.withColumn("stretch", stretch.cast("long")).join(F.broadcast(offsets), "stretch")
                  .select("key", (running + F.col("before")).alias("end")), "order")
    known = _Order(ends, whole)
    while True:
        least, most = known.smallest(known.hopeful, shards, largest), known.smallest(known.cautious, shards, largest)
        # Each cut lies between where cautious shards of the least capacity and hopeful ones of the most end.
        windows: list[list[int]] = []
        for a, b in zip(known.cuts(known.cautious, least, shards), known.cuts(known.hopeful, most, shards)):
            first, last = max(bisect_right(known.ends, a) - 1, 0), min(bisect_right(known.ends, b), len(known.whole))
            if windows and first <= windows[-1][1]:
                windows[-1][1] = max(last, windows[-1][1])
            else:
                windows.append([first, last])
        if least == most or all(known.whole[i] for first, last in windows for i in range(first, last)):
            break
        known = _refined(order, known, windows)
    cuts = sorted({c for c in known.cuts(known.cautious, most, shards) if c < known.ends[-1]})
    rows = order.where(F.col("end").isin(cuts)).collect() if cuts else []
    return sorted(r["key"] for r in rows)


def _refined(order: DataFrame, known: _Order, windows: list[list[int]]) -> _Order:
    """``known`` with finer steps, about ``STEPS`` in all, where its stretches in ``windows`` hold several groups."""
    step = max(1, sum(known.ends[i + 1] - known.ends[i] for first, last in windows for i in range(first, last) if not known.whole[i]) // STEPS)
    inside = F.lit(False)
    for first, last in windows:
        inside = inside | ((F.col("end") > known.ends[first]) & (F.col("end") <= known.ends[last]))
    found = {r["end"]: r["n"] for r in order.where(inside).groupBy((F.col("end") / step).cast("long").alias("step"))
             .agg(F.max("end").alias("end"), F.count("*").alias("n")).collect()}
    ends = sorted({*known.ends, *found})
    old = {a: w for a, w in zip(known.ends, known.whole)}
    whole, coarse = [], False
    for a, b in zip(ends, ends[1:]):
        if a in old:
            coarse = old[a]
        # One group in a step: nothing ends between its neighbours and it.
        whole.append(coarse or found.get(b) == 1)
    return _Order(ends, whole)


def sharded(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)``, one row for each row of ``docs``.

    ``size`` is the text's UTF-8 length plus ``ROW_BYTES``; null counts as an empty text. Rows of
    equal texts share a shard. Shards are numbered from 0, and slots without gaps from 0 in each.
    With fewer groups than shards, the last shards stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                             F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    cuts = minimax_cuts(rows.groupBy("key").agg(F.sum("size").alias("size")), shards)
    last_keys = F.array(*[F.lit(c).cast("long") for c in cuts]).cast("array<long>")
    placed = rows.withColumn("shard", F.size(F.filter(last_keys, lambda c: c < F.col("key"))))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_PARTS)))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = counts.select("shard", "part", (F.sum("n").over(W.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    slot = F.row_number().over(W.partitionBy("shard", "part").orderBy("id", "text_crc32", "size")) - 1 + F.col("before")
    return (placed.join(F.broadcast(before), ["shard", "part"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", slot.cast("long").alias("slot")))


def document_shards(spark, base: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal bytes."""
    return sharded(read_table(spark, base, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
