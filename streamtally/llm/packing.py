"""Training sequences packed by a grouping genetic algorithm.

Documents become token ids, ended by a separator, and only documents longer than a
sequence are cut. Pieces of full length are sequences of their own. The others are
dealt to islands of bounded size, and each island evolves ways to pack its pieces:
a child takes whole well-filled bins from its parents, as far as their pieces are
still free, and best-fits the displaced rest. Between epochs, an island sees the
best bins of its neighbour and takes those that it has pieces for.

Pieces of equal length are interchangeable, so islands work on lengths alone. Each
island is one short row; its random choices follow from its number, so a task that
runs again gives the same result.
"""

from __future__ import annotations

import base64
import json
import os
import random
import re
import sys
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from streamtally.session import saved
from streamtally.sources.tables import read_table

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 2
ISLAND_PIECES = 6000
EPOCHS = 2
GENERATIONS = 6
POPULATION = 4
ELITES = 400  # bins that an island shows to its neighbour

# How the vocabulary's texts are split before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORDS_KEPT = 300_000  # encoded words that a worker remembers


class TokenIds(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers.

    No token spans the start of a single space between other characters, so texts are
    encoded word by word, and words that were seen before are looked up. Texts with
    a space next to other white space are encoded whole. Two kinds of text are left to the
    tokenizers library: those with one of the tokens that the vocabulary adds to the merged ones,
    such as ``<|endoftext|>``, which get a single id each, and those with a very long run of white
    space, which the faster encoder can't split.
    """

    class Whole(Exception):
        """Raised for words that can't be encoded on their own."""

    _LONG = 20_000
    _LONG_SPACE = re.compile(rf"\s{{{_LONG}}}")

    def __init__(self, tokenizer_dir: str):
        import tiktoken
        self._file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
        with open(self._file, encoding="utf-8") as file:
            added = [token["content"] for token in json.load(file)["added_tokens"]]
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._tokenizer = None
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__()

    def _encoded(self, text: str) -> bytes:
        ids = array("I", self._encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():  # these are never kept, so each of them ends here
            raise self.Whole
        if len(self) >= _WORDS_KEPT:
            self.clear()
        ids = self[word] = self._encoded(" " + word)
        return ids

    def _by_library(self, text: str) -> bytes:
        if self._tokenizer is None:
            from tokenizers import Tokenizer
            self._tokenizer = Tokenizer.from_file(self._file)
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        if self._added.search(text) or len(text) >= self._LONG and self._LONG_SPACE.search(text):
            return self._by_library(text)
        first, *words = text.split(" ")
        if not words or first[-1:].isspace():
            return self._encoded(text)
        try:
            return self._encoded(first) + b"".join(map(self.__getitem__, words))
        except self.Whole:
            return self._encoded(text)


def token_pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each document's ids and the separator, cut if longer than ``capacity``.

    All pieces but the first are of full length. Null counts as an empty text, which is one separator.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = TokenIds(tokenizer_dir)
        end = np.array([SEPARATOR_ID], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(ids_of.of(text.as_py() or "") + end)
                n = len(ids) // 4
                at, number = 0, 0
                while at < n:
                    size = (n - at - 1) % capacity + 1 if at == 0 else capacity
                    rows.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(size)
                    crc.append(zlib.crc32(ids[4 * at:4 * (at + size)]))
                    at, number = at + size, number + 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                              pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, ...]]:
    """Bins of the lengths, taken in the given order, each put where it leaves the least space."""
    by_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    bins, spaces = [], 0  # bit s of spaces: some bin has s left
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            own = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, own = capacity, []
            bins.append(own)
        own.append(length)
        by_space[space - length].append(own)
        spaces |= 1 << space - length
    return [tuple(b) for b in bins]


def crossed(parents: list[list[tuple[int, ...]]], capacity: int, rng: random.Random) -> list[tuple[int, ...]]:
    """A packing of the first parent's lengths with whole well-filled bins of all parents."""
    free = Counter(length for b in parents[0] for length in b)
    child = []
    slack = rng.choice((0, 1, 2, 4))
    for parent in parents[::-1]:
        for b in parent:
            if sum(b) >= capacity - slack and rng.random() < 0.8:
                need = Counter(b) if len(b) > 1 else {b[0]: 1}
                if all(free[length] >= n for length, n in need.items()):
                    for length, n in need.items():
                        free[length] -= n
                    child.append(b)
    rest = sorted(free.elements(), key=lambda length: length + rng.random() * 8, reverse=True)
    return child + best_fit(rest, capacity)


def fitness(bins: list[tuple[int, ...]]) -> tuple[int, int]:
    """Fewer bins are better, then unevenly filled ones, which are nearer to losing one."""
    return -len(bins), sum(sum(b) ** 2 for b in bins)


def evolved(bins: list[tuple[int, ...]], visitors: list[tuple[int, ...]], capacity: int, seed: int) -> list[tuple[int, ...]]:
    """The best packing found of the same lengths; never worse than ``bins``."""
    rng = random.Random(seed)
    least = -(-sum(map(sum, bins)) // capacity)
    population = [bins, *(crossed([bins, visitors], capacity, rng) for _ in range(POPULATION - 1))]
    for _ in range(GENERATIONS):
        population = sorted(population, key=fitness, reverse=True)[:POPULATION]
        if len(population[0]) == least:
            break
        population += [crossed(rng.sample(population, 2), capacity, rng) for _ in range(POPULATION)]
    return max(population, key=fitness)


def _flat(bins: list[tuple[int, ...]]) -> list[int]:
    """Bins one after another, each ended by 0."""
    return [x for b in bins for x in (*b, 0)]


def _bins(flat: list[int]) -> list[tuple[int, ...]]:
    bins, own = [], []
    for x in flat:
        if x:
            own.append(x)
        else:
            bins.append(tuple(own))
            own = []
    return bins


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for island, own, visitors in zip(*(c.to_pylist() for c in batch.columns)):
                bins = _bins(own) if epoch else best_fit(sorted(own, reverse=True), capacity)
                bins = evolved(bins, _bins(visitors or []), capacity, island * EPOCHS + epoch)
                elite = sorted(bins, key=lambda b: (-sum(b), b))[:ELITES]
                yield pa.RecordBatch.from_arrays([pa.array([island], pa.int64()), pa.array([_flat(bins)], pa.list_(pa.int32())),
                                                  pa.array([_flat(elite)], pa.list_(pa.int32()))], names=["island", "bins", "elite"])
    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each bin's places, with how many places of that length the island had before."""
    for batch in batches:
        for island, flat in zip(*(c.to_pylist() for c in batch.columns)):
            seen: Counter = Counter()
            rows = []
            for number, b in enumerate(_bins(flat)):
                at = 0
                for length in b:
                    seen[length] += 1
                    rows.append((island, length, seen[length], (island << 24) + number, at))
                    at += length
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["island", "length", "turn", "sequence_id", "offset"])


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every sequence holds at most ``capacity`` tokens.

    ``pieces`` has ``id``, ``piece`` and ``length`` from 1 to ``capacity``. Rows may repeat. Sequences of one
    full piece have negative ids.
    """
    pieces = saved(pieces, "pieces")
    part = pieces.where(F.col("length") < capacity)
    islands = -(-part.count() // ISLAND_PIECES) or 1
    part = part.withColumn("island", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(islands)))
    state = part.groupBy("island").agg(F.collect_list(F.col("length").cast("int")).alias("bins")).select(
        "island", F.array_sort("bins").alias("bins"), F.lit(None).cast("array<int>").alias("visitors"))
    for epoch in range(EPOCHS):
        # One island is one row, so small partitions keep all cores busy.
        state = saved(state.repartition(min(islands, 4096), "island").mapInArrow(_epoch(capacity, epoch), "island long, bins array<int>, elite array<int>"), "islands")
        visitors = state.select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("elite").alias("visitors"))
        best = state
        state = state.select("island", "bins").join(visitors, "island", "left")
    places = best.select("island", "bins").mapInArrow(_places, "island long, length long, turn long, sequence_id long, offset long")
    turn = F.row_number().over(W.partitionBy("island", "length").orderBy("id", "piece", "ids_crc32")).cast("long")
    shared = part.withColumn("turn", turn).join(places, ["island", "length", "turn"]).select(*pieces.columns, "sequence_id", "offset")
    alone = pieces.where(F.col("length") == capacity).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.unionByName(alone)


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document in ``docs`` and its place in a sequence.

    ``tokenizer_dir`` holds the vocabulary; by default the environment variable TOKENIZER_DIR names it.
    """
    done = packed(token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]))
    return done.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_sequences(spark, base: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packed_documents(read_table(spark, base, "documents"))
