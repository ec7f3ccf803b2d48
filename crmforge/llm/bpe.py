"""Byte-level byte-pair encoding of whole texts, and its inverse.

Pieces of equal length class are merged together: a padded matrix holds a piece
in each row, and in every round each row merges its leftmost pair of lowest
rank.  Ranks come from a hash table over pairs of ids, looked up for whole
columns at once; finished rows leave the matrix.  Texts repeat their words, so
tasks encode each distinct piece once and keep a bounded number of them.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crmforge.llm.words import free_name, text_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(np.iinfo(np.int32).max)
WIDEST = 256
CELLS = 1 << 17
KEPT_PIECES = 400_000


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


class BytePairEncoder:
    """Encodes and decodes with the ranks of one vocabulary file; ids are ranks."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        size = max(self.rank.values()) + 1
        tokens = [b""] * size
        for token, rank in self.rank.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.of_byte = np.array([self.rank[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [(a, b, rank) for token, rank in self.rank.items() for k in range(1, len(token))
                 if (a := self.rank.get(token[:k])) is not None and (b := self.rank.get(token[k:])) is not None]
        self._fill_table(np.array(pairs, dtype=np.uint64).reshape(-1, 3))
        self.ids: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        self.ids.clear()
        self.flat, self.begin, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _fill_table(self, pairs: np.ndarray) -> None:
        """Open addressing with linear probing; at most a quarter of the slots is taken."""
        bits = int(4 * len(pairs) + 4).bit_length()
        self.mask, self.shift = np.int64((1 << bits) - 1), np.uint64(64 - bits)
        self.slot_key, self.slot_rank = np.zeros(1 << bits, np.uint64), np.full(1 << bits, NO_RANK)
        keys = (pairs[:, 0] << np.uint64(32) | pairs[:, 1]) + np.uint64(1)
        ranks, slots = pairs[:, 2].astype(np.int32), self._slot(keys)
        while len(keys):
            free = self.slot_key[slots] == 0
            self.slot_key[slots[free]] = keys[free]
            won = self.slot_key[slots] == keys
            self.slot_rank[slots[won]] = ranks[won]
            keys, ranks, slots = keys[~won], ranks[~won], (slots[~won] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids, or NO_RANK; negative ids pair with nothing."""
        keys = (left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64) & np.uint64(0xFFFFFFFF)) + np.uint64(1)
        slots = self._slot(keys)
        found = self.slot_key[slots]
        out = np.where(found == keys, self.slot_rank[slots], NO_RANK)
        open_ = np.flatnonzero((found != keys) & (found != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            found = self.slot_key[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.slot_rank[slots[open_[hit]]]
            open_ = open_[~hit & (found != 0)]
        return out

    def _merge_matrix(self, data: bytes, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of at most ``width`` bytes, after one another, and how many each has."""
        ids = np.full((len(sizes), width), -1, dtype=np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.of_byte[np.frombuffer(data, np.uint8)]
        rank = np.where(ids[:, 1:] >= 0, self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(-1, width - 1), NO_RANK)
        row, done = np.arange(len(sizes)), np.full(ids.shape, -1, dtype=np.int32)
        while len(row):
            at = rank.argmin(axis=1)
            best = rank[np.arange(len(row)), at]
            ended = best == NO_RANK
            if ended.any():
                done[row[ended], :ids.shape[1]] = ids[ended]
                row, ids, rank, at, best = row[~ended], ids[~ended], rank[~ended], at[~ended], best[~ended]
                if not len(row):
                    break
            n, left_over = np.arange(len(row)), np.ones(ids.shape, dtype=bool)
            ids[n, at] = best
            left_over[n, at + 1] = False
            ids = ids[left_over].reshape(len(row), -1)
            left_over[n, at + 1], left_over[n, at] = True, False
            rank = rank[left_over[:, :-1]].reshape(len(row), -1)
            # Only the pairs on either side of the merged one are new.
            for shift in (-1, 0):
                r = np.flatnonzero((at + shift >= 0) & (at + shift < rank.shape[1]))
                c = at[r] + shift
                left, right = ids[r, c], ids[r, c + 1]
                rank[r, c] = np.where(right >= 0, self.pair_ranks(left, right), NO_RANK)
            if ids.shape[1] == 1:
                done[row, 0] = ids[:, 0]
                break
        held = done >= 0
        return done[held], held.sum(axis=1)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges through a heap, for a piece too long for a matrix row."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        pair = lambda i: self.rank.get(token(i) + token(after[i])) if after[i] >= 0 else None
        token = lambda i: self.bytes[self.begins[ids[i]]:self.begins[ids[i]] + self.lengths[ids[i]]].tobytes()
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (r := pair(k)) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all pieces in any order, and where those of each piece begin and how many they are."""
        whole = np.fromiter(map(self.rank.get, pieces, repeat(-1)), np.int32, len(pieces))
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin, count = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        single = np.flatnonzero(whole >= 0)
        begin[single] = np.arange(len(single))
        flat, used = [whole[single]], len(single)

        def keep(members: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
            nonlocal used
            begin[members], count[members] = used + np.cumsum(counts) - counts, counts
            flat.append(ids)
            used += len(ids)

        for i in np.flatnonzero((whole < 0) & (length > WIDEST)).tolist():
            ids = self._merge_long(pieces[i])
            keep(np.array([i]), ids, np.array([len(ids)]))
        # Widths rise by 4 up to 32 and double from there.
        width = np.where(length <= 32, (length + 3) // 4 * 4, 1 << np.ceil(np.log2(np.maximum(length, 1))).astype(np.int64))
        width[(whole >= 0) | (length > WIDEST)] = 0
        for w in np.unique(width[width > 0]).tolist():
            members = np.flatnonzero(width == w)
            for lo in range(0, len(members), CELLS // w):
                some = members[lo:lo + CELLS // w]
                keep(some, *self._merge_matrix(b"".join([pieces[i] for i in some.tolist()]), length[some], w))
        return np.concatenate(flat), begin, count

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts after one another, and the offsets of each text in them."""
        if len(self.ids) > KEPT_PIECES:
            self._reset()
        known = self.ids
        split = [self.split(t) for t in texts]
        pieces = list(chain.from_iterable(split))
        number = np.fromiter(map(known.get, pieces, repeat(-1)), np.int64, len(pieces))
        missing = np.flatnonzero(number < 0).tolist()
        if missing:
            new = list(dict.fromkeys(pieces[i] for i in missing))
            flat, begin, sizes = self.encode_pieces([p.encode() for p in new])
            known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
            self.begin = np.concatenate([self.begin, begin + len(self.flat)])
            self.flat = np.concatenate([self.flat, flat])
            self.sizes = np.concatenate([self.sizes, sizes])
            number[missing] = [known[pieces[i]] for i in missing]
        size = self.sizes[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        flat = self.flat[np.arange(ends[-1]) + np.repeat(self.begin[number] - ends[:-1], size)]
        return flat, ends[np.concatenate([[0], np.cumsum([len(p) for p in split])]).astype(np.int64)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts after one another, and the offsets of each text in them."""
        size = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.bytes[np.arange(ends[-1]) + np.repeat(self.begins[ids] - ends[:-1], size)]
        return data, ends[offsets]


_encoders: dict[int, BytePairEncoder] = {}


def _encoder(ranks: bytes) -> BytePairEncoder:
    """One encoder for each Python worker and vocabulary."""
    key = hash(ranks)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = BytePairEncoder(ranks)
    return _encoders[key]


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text; a null or empty text has none.

    ``into`` gets underscores if the table already has a column of that name.
    """
    into = free_name(docs.columns, into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType(), False))])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            # A block at a time goes back, so a batch of long texts never sits here as ids at once.
            for lo, hi, _, _ in text_blocks(column):
                flat, offsets = encoder.encode(["" if t is None else t for t in column[lo:hi].to_pylist()])
                ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.slice(lo, hi - lo).columns, ids], names=[*batch.schema.names, into])

    return docs.mapInArrow(encoded, schema)


def decode_tokens(docs: DataFrame, ranks: bytes, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of each row stand for; null or no ids give none."""
    into = free_name(docs.columns, into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.BinaryType())])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                lists = part.column(batch.schema.get_field_index(tokens))
                ids = lists.flatten().to_numpy(zero_copy_only=False)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, ends = encoder.decode(ids, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))
                made = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*batch.schema.names, into])

    return docs.mapInArrow(decoded, schema)
