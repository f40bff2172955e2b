"""SentencePiece byte-pair encoding and decoding of whole text columns, by merge rounds over numpy arrays.

The distinct words of many texts lie one after another in one array of symbols. A
round finds the best pair of neighbours of every word, merges all its occurrences at
once from the left, and closes the gaps; words without a pair left drop out. The
result is that of merging one pair at a time: where a merge makes a pair that is at
least as good, the word's later merges wait for the next round.

Models must be of the byte-pair kind with byte fallback, change nothing in a text but
spaces, and put one space in front of it. A null text counts as empty.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces

_SLICE_CHARS = 1 << 20   # texts are encoded in groups of about this many characters
_IDS_KEPT = 1 << 22      # ids of known words that a worker remembers
_WORD_KEPT = 64          # longer words are encoded anew each time
_NONE = np.iinfo(np.int32).max


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length`` of every range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class Lookup:
    """Values of 64-bit keys; unknown keys have the value ``missing``."""

    def __init__(self, entries: dict[int, int], missing: int):
        self.keys = np.array(sorted(entries), np.int64)
        self.values = np.array([*(entries[k] for k in self.keys.tolist()), missing], np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        at[self.keys[np.minimum(at, len(self.keys) - 1)] != keys] = len(self.keys)
        return self.values[at]


class PieceModel:
    """The pieces of one model file, and the words it has encoded before."""

    def __init__(self, file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=file)
        ids = range(model.get_piece_size())
        sample = " A\tﬁ  é "
        if any(map(model.is_unused, ids)) or model.normalize(sample) != SPACE + sample.replace(" ", SPACE):
            raise ValueError(f"{file}: the model has unused pieces or changes texts before it encodes them")
        self.end_id = model.eos_id()
        pieces = {model.id_to_piece(i): i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self._tables(pieces, {p: model.get_score(i) for p, i in pieces.items()})
        self._decoder(model, pieces)
        self._forget()
        longest = max((len(p) for p in pieces if not p.strip(SPACE)), default=1)
        run = pieces.get(SPACE * longest)
        # In a run of more spaces than the longest piece holds, that piece comes first and stays as it is.
        whole = longest > 1 and model.encode(" " * (4 * longest - 1)) == [run] * 4
        self._words = re.compile((f"{SPACE}{{{longest}}}(?={SPACE})|" if whole else "") + f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _tables(self, pieces: dict[str, int], scores: dict[str, float]) -> None:
        """Symbols are the pieces' ids, then single characters that are no piece but part of some."""
        symbols = dict(pieces)
        for char in sorted(set("".join(pieces)) - set(pieces)):
            symbols[char] = max(symbols.values()) + 1
        self.width = max(symbols.values()) + 1  # unknown characters are symbols from here on
        self.ids = len(self.byte_ids) + len(pieces)
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rank, joined, adjacent = {}, {}, {}
        for piece, number in pieces.items():
            for cut in range(1, len(piece)):
                adjacent[ord(piece[cut - 1]) << 32 | ord(piece[cut])] = 1
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    rank[left * self.width + right] = order[scores[piece]]
                    joined[left * self.width + right] = number
        self._rank, self._joined, self._adjacent = Lookup(rank, _NONE), Lookup(joined, -1), Lookup(adjacent, 0)
        self._char = Lookup({ord(s): n for s, n in symbols.items() if len(s) == 1}, -1)
        self._is_piece = np.zeros(self.width, bool)
        self._is_piece[list(pieces.values())] = True
        self._code_of = np.zeros(self.width, np.int64)
        for symbol, number in symbols.items():
            self._code_of[number] = ord(symbol[0])

    def _decoder(self, model, pieces: dict[str, int]) -> None:
        texts = [b""] * model.get_piece_size()
        for piece, number in pieces.items():
            texts[number] = piece.replace(SPACE, " ").encode()
        for byte, number in enumerate(self.byte_ids.tolist()):
            texts[number] = bytes([byte])
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._length = np.array(list(map(len, texts)), np.int64)
        self._start = np.cumsum(self._length) - self._length
        self._opens = np.array([t[:1] == b" " for t in texts])
        self._silent = self._length == 0

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._known_ids, self._known_lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        known = (left < self.width) & (right < self.width)
        return np.where(known, self._rank(np.where(known, left * self.width + right, -1)), _NONE)

    def merged(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All symbols after the last merge, and how many each word has; no word is empty."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        number = np.arange(len(lengths))
        word = np.repeat(number, lengths)
        rank = np.full(len(symbols), _NONE, np.int64)
        same = np.flatnonzero(word[:-1] == word[1:])
        rank[same] = self._pair_rank(symbols[same], symbols[same + 1])
        while len(symbols):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat(rank, starts)
            open_ = best < _NONE
            if not open_.all():
                going = np.repeat(open_, lengths)
                done.append((number[~open_], lengths[~open_], symbols[~going]))
                symbols, rank = symbols[going], rank[going]
                number, lengths, best = number[open_], lengths[open_], best[open_]
                if not len(symbols):
                    break
            word = np.repeat(np.arange(len(lengths)), lengths)
            at = np.flatnonzero(rank == best[word])
            # Of pairs that overlap, every second one merges, counted from the left.
            new_run = np.concatenate(([True], np.diff(at) != 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            made = self._joined(symbols[at] * self.width + symbols[at + 1])
            # A merge is the word's last in this round if it makes a pair that must come next.
            left = symbols[at - 1]
            touching = np.flatnonzero(np.diff(at) == 2) + 1
            left[touching] = made[touching - 1]
            left = np.where((at > 0) & (word[at - 1] == word[at]), left, self.width)
            after = np.minimum(at + 2, len(symbols) - 1)
            right = np.where((at + 2 < len(symbols)) & (word[after] == word[at]), symbols[after], self.width)
            urgent = np.minimum(self._pair_rank(left, made), self._pair_rank(made, right)) <= best[word[at]]
            if urgent.any():
                before = np.cumsum(urgent) - urgent
                first = np.searchsorted(word[at], word[at])
                kept = before == before[first]
                at, made = at[kept], made[kept]
            symbols[at] = made
            left_over = np.ones(len(symbols), bool)
            left_over[at + 1] = False
            lengths = lengths - np.bincount(word[at], minlength=len(lengths))
            position = at - np.arange(len(at))
            symbols, rank, word = symbols[left_over], rank[left_over], word[left_over]
            changed = np.unique(np.concatenate((position, position[position > 0] - 1)))
            inside = changed[changed + 1 < len(symbols)]
            rank[changed] = _NONE
            inside = inside[word[inside] == word[inside + 1]]
            rank[inside] = self._pair_rank(symbols[inside], symbols[inside + 1])
        if not done:
            return symbols, lengths
        number, lengths, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(number)
        starts = np.cumsum(lengths) - lengths
        return symbols[_spread(starts[order], lengths[order])], lengths[order]

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each word has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array(list(map(len, words)), np.int64)
        symbols = self._char(codes)
        symbols = np.where(symbols < 0, self.width + codes, symbols)
        # No merge crosses two characters that are neighbours in no piece, so words are cut there.
        cut = np.ones(len(codes), bool)
        cut[1:] = self._adjacent(codes[:-1] << 32 | codes[1:]) == 0
        cut[np.cumsum(sizes) - sizes] = True
        parts = np.flatnonzero(cut)
        symbols, lengths = self.merged(symbols, np.diff(np.append(parts, len(codes))))
        owner = np.repeat(np.repeat(np.arange(len(words)), np.add.reduceat(cut.astype(np.int64), np.cumsum(sizes) - sizes)), lengths)
        spelled = np.ones(len(symbols), bool)
        spelled[symbols < self.width] = ~self._is_piece[symbols[symbols < self.width]]
        if not spelled.any():
            return symbols, np.bincount(owner, minlength=len(words))
        code = symbols[spelled]
        code = np.where(code < self.width, self._code_of[np.minimum(code, self.width - 1)], code - self.width)
        width = np.ones(len(symbols), np.int64)
        width[spelled] = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
        ids = np.repeat(symbols, width)
        raw = code.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(spelled, width)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        return ids, np.bincount(owner, weights=width, minlength=len(words)).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, each ended by the end id, and how many each text has."""
        if len(self._known_ids) > _IDS_KEPT:
            self._forget()
        words = [self._words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        flat = [word for own in words for word in own]
        known = self._known
        fresh = [word for word in set(flat) if word not in known]
        known_ids, known_lengths = self._known_ids, self._known_lengths
        if fresh:
            fresh.sort(key=len)
            short = sum(len(word) <= _WORD_KEPT for word in fresh)
            ids, lengths = self._encoded(fresh)
            known_ids, known_lengths = np.concatenate((known_ids, ids)), np.concatenate((known_lengths, lengths))
            known.update(zip(fresh, range(len(known), len(known) + len(fresh))))
        index = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        if fresh:
            for word in fresh[short:]:
                del known[word]
            self._known_lengths = known_lengths[:len(known)]
            self._known_ids = known_ids[:self._known_lengths.sum()]
        starts = np.cumsum(known_lengths) - known_lengths
        lengths = known_lengths[index]
        text_of = np.repeat(np.arange(len(texts)), np.array(list(map(len, words)), np.int64))
        per_text = np.bincount(text_of, weights=lengths, minlength=len(texts)).astype(np.int64)
        ids = np.full(per_text.sum() + len(texts), self.end_id, np.int64)
        ends = np.zeros(len(ids), bool)
        ends[np.cumsum(per_text + 1) - 1] = True
        ids[~ends] = known_ids[_spread(starts[index], lengths)]
        return ids, per_text + 1

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each run of ids; control ids say nothing, bytes that are no text become U+FFFD."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        spoken = ~self._silent[ids]
        ids, owner = ids[spoken], owner[spoken]
        sizes = self._length[ids]
        data = self._bytes[_spread(self._start[ids], sizes)].tobytes()
        per_text = np.bincount(owner, weights=sizes, minlength=len(lengths)).astype(np.int64)
        ends = np.cumsum(per_text)
        first = np.searchsorted(owner, np.arange(len(lengths)))
        opens = np.zeros(len(lengths), np.int64)
        opens[per_text > 0] = self._opens[ids[first[per_text > 0]]]
        return [data[a:b].decode(errors="replace") for a, b in zip((ends - per_text + opens).tolist(), ends.tolist())]


def _groups(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive rows that hold about ``most`` together; a larger row is a group of its own."""
    first, held = 0, 0
    for row, size in enumerate(sizes):
        if row > first and held + size > most:
            yield slice(first, row)
            first, held = row, 0
        held += size
    if sizes:
        yield slice(first, len(sizes))


def model_path(tokenizer_dir: str | None = None) -> str:
    """The model's file; by default the environment variable TOKENIZER_DIR names its folder."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids)``: the token ids of every text, ended by the end id. Null and empty texts have it alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            column = batch.column(1)
            for rows in _groups([len(text.as_buffer() or b"") if text.is_valid else 0 for text in column], _SLICE_CHARS):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids, lengths = model.encode([text or "" for text in part.column(1).to_pylist()])
                offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))], names=["id", "ids"])
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` from ``encode_texts`` with the column ``text`` that its ids stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(model_file)
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for rows in _groups(lengths.tolist(), _SLICE_CHARS):
                part = batch.slice(rows.start, rows.stop - rows.start)
                texts = model.decode(part.column(1).flatten().to_numpy(), lengths[rows])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=["id", "ids", "text"])
    return encoded.select("id", "ids").mapInArrow(run, "id long, ids array<int>, text string")


def document_pieces(spark, base: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    model_file = model_path()
    both = decode_ids(encode_texts(read_table(spark, base, "documents"), model_file), model_file)
    return both.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
