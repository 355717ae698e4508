"""Byte-level byte-pair encoding and decoding with a rank file.

Different text chunks of a task are encoded once, as rows of padded matrices of
similar length.  In each round every row merges its leftmost pair of lowest
rank, found in a hash table of pairs; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm.blocks import Interned, gather, text_blocks
from incidentlens.shipping import ship_package

#: The published split pattern of the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(np.iinfo(np.int32).max)
#: Byte lengths up to which pieces share a matrix; longer ones merge with a heap.
_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
_REMEMBERED = 500_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_AFTER_TEXT = regex.compile(r"(?<=\S)(?= )")
_SPACE_RUN = regex.compile(r"\s ")


class Ranks:
    """A vocabulary of byte strings, numbered by merge rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.size = max(ranks.values(), default=-1) + 1
        tokens = [b""] * self.size
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.bytes, self.lengths = np.frombuffer(b"".join(tokens), dtype=np.uint8), lengths
        self.starts = np.cumsum(lengths) - lengths
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the rank file lacks single bytes: {missing[:5]}")
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self._index(np.fromiter(pairs.keys(), np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs)))

    def _index(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Open addressing with linear probing, filled one probe length at a time."""
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.merged = np.full(1 << bits, _NONE, dtype=np.int32)
        self.probes = 0
        home = ((keys * _SPREAD) >> self.shift).astype(np.int64)
        waiting = np.arange(len(keys))
        while waiting.size:
            slots = (home[waiting] + self.probes) & self.mask
            slots, first = np.unique(slots, return_index=True)
            free = self.merged[slots] == _NONE
            placed = waiting[first[free]]
            self.keys[slots[free]], self.merged[slots[free]] = keys[placed], merged[placed]
            waiting = np.setdiff1d(waiting, placed, assume_unique=True)
            self.probes += 1

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; ``_NONE`` where the vocabulary has none.
        Negative ids stand for padding."""
        keys = (left.astype(np.int64).view(np.uint64) << np.uint64(32)) | right.astype(np.int64).view(np.uint64)
        home = ((keys * _SPREAD) >> self.shift).astype(np.int64)
        out = np.full(keys.shape, _NONE, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        for step in range(self.probes):
            slots = (home[open_] + step) & self.mask
            hit = self.keys[slots] == keys[open_]
            out[open_[hit]] = self.merged[slots[hit]]
            open_ = open_[~hit & (self.merged[slots] != _NONE)]
            if not open_.size:
                break
        return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of ``base64-token rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merge_rows(ranks: Ranks, rows: np.ndarray) -> np.ndarray:
    """Merge every row of a matrix of byte ids (padding -1 at the end) to its tokens."""
    height, width = rows.shape
    done = np.full((height, width), -1, dtype=np.int32)
    live = np.arange(height)
    pair = np.full((height, width), _NONE, dtype=np.int32)
    pair[:, :-1] = ranks.merge(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(height, width - 1)
    columns = np.arange(width)
    while live.size:
        at = pair.argmin(1)
        best = pair[np.arange(len(live)), at]
        ended = best == _NONE
        if ended.any():
            done[live[ended], : rows.shape[1]] = rows[ended]
            keep = ~ended
            live, rows, pair, at, best = live[keep], rows[keep], pair[keep], at[keep], best[keep]
            if not live.size:
                break
        here = np.arange(len(live))
        source = np.minimum(columns + (columns > at[:, None]), width - 1)
        rows, pair = np.take_along_axis(rows, source, 1), np.take_along_axis(pair, source, 1)
        rows[:, -1], pair[:, -1] = -1, _NONE
        rows[here, at] = best
        after = np.minimum(at + 1, width - 1)
        pair[here, at] = ranks.merge(best, np.where(at + 1 < width, rows[here, after], -1))
        inner = at > 0
        pair[here[inner], at[inner] - 1] = ranks.merge(rows[here[inner], at[inner] - 1], best[inner])
    return done


def _merge_long(ranks: Ranks, piece: bytes) -> list[int]:
    """The same merges for one long piece, with a heap of candidate pairs."""
    ids = ranks.of_byte[np.frombuffer(piece, dtype=np.uint8)]
    first = ranks.merge(ids[:-1], ids[1:])
    ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
    end = len(ids)
    heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}

    def offer(i: int) -> None:
        j = after[i]
        if i >= 0 and j < end:
            pair = ids[i], ids[j]
            if pair not in known:
                known[pair] = int(ranks.merge(np.array([pair[0]], np.int32), np.array([pair[1]], np.int32))[0])
            if known[pair] != _NONE:
                heapq.heappush(heap, (known[pair], i, *pair))

    while heap:
        rank, i, a, b = heapq.heappop(heap)
        j = after[i]
        if ids[i] != a or j >= end or ids[j] != b:
            continue
        ids[i], ids[j] = rank, -1
        after[i] = after[j]
        if after[i] < end:
            before[after[i]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    return [t for t in ids if t >= 0]


def encode_pieces(ranks: Ranks, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces one after the other, and how many each has."""
    sizes = np.array([len(p) for p in pieces], dtype=np.int64)
    raw = ranks.of_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
    starts = np.cumsum(sizes) - sizes
    counts = np.zeros(len(pieces), dtype=np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    low = 0
    for width in _WIDTHS:
        chosen = np.flatnonzero((sizes > low) & (sizes <= width))
        low = width
        if chosen.size:
            columns = np.arange(width)
            inside = columns < sizes[chosen, None]
            rows = np.where(inside, raw[np.minimum(starts[chosen, None] + columns, len(raw) - 1)], np.int32(-1))
            merged = _merge_rows(ranks, rows)
            counts[chosen] = (merged >= 0).sum(1)
            found.append((chosen, merged[merged >= 0]))
    for i in np.flatnonzero(sizes > low):
        ids = np.array(_merge_long(ranks, pieces[i]), dtype=np.int32)
        counts[i] = len(ids)
        found.append((np.array([i]), ids))
    out = np.empty(int(counts.sum()), dtype=np.int32)
    ends = np.cumsum(counts)
    for chosen, ids in found:
        take = counts[chosen]
        out[gather(np.arange(len(out)), ends[chosen] - take, take)] = ids
    return out, counts


def _chunks(text: str) -> list[str]:
    """Parts of a text that the split pattern treats separately: each space after
    text starts a new one."""
    if _SPACE_RUN.search(text):
        return [c for c in _AFTER_TEXT.split(text) if c]
    first, *rest = text.split(" ")
    chunks = [" " + r for r in rest]
    return [first, *chunks] if first else chunks


class Encoder:
    """Encodes texts and remembers the chunks it has seen, up to a fixed number."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.chunked = pattern == SPLIT_PATTERN
        self._forget()

    def _forget(self) -> None:
        self.known = Interned()
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each has."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        found = [(_chunks(t) if self.chunked else self.pattern.findall(t)) if t else [] for t in texts]
        at, fresh = self.known.number(list(chain.from_iterable(found)))
        if fresh:
            self._learn(fresh)
        sizes = np.array([len(f) for f in found], dtype=np.int64)
        owner = np.repeat(np.arange(len(texts)), sizes)
        starts = np.cumsum(self.counts) - self.counts
        counts = np.bincount(owner, self.counts[at], len(texts)).astype(np.int64)
        return gather(self.ids, starts[at], self.counts[at]), counts

    def _learn(self, fresh: list[str]) -> None:
        findall, chunked = self.pattern.findall, self.chunked
        parts = [[c] if chunked and (c[1:] if c[0] == " " else c).isalpha() else findall(c) for c in fresh]
        at, pieces = Interned().number(list(chain.from_iterable(parts)))
        ids, counts = encode_pieces(self.ranks, [p.encode("utf-8", "replace") for p in pieces])
        owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        self.ids = np.concatenate([self.ids, gather(ids, (np.cumsum(counts) - counts)[at], counts[at])])
        self.counts = np.concatenate([self.counts, np.bincount(owner, counts[at], len(parts)).astype(np.int64)])


def decode_ids(ranks: Ranks, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all ids one after the other, and how many each has."""
    if ids.size and (ids.min() < 0 or ids.max() >= ranks.size):
        raise ValueError("an id outside the vocabulary can't be decoded")
    sizes = ranks.lengths[ids]
    return gather(ranks.bytes, ranks.starts[ids], sizes), sizes


_held: dict[str, Ranks | Encoder] = {}


def _once(run: str, make: Callable[[], Ranks | Encoder]) -> Ranks | Encoder:
    """What ``make`` gives, made once per Python worker and job."""
    if run not in _held:
        for old in [k for k in _held if k[:3] == run[:3]]:
            del _held[old]
        _held[run] = make()
    return _held[run]


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)


def task_encoder(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Callable[[], Encoder]:
    """A function that gives tasks their encoder, made once per Python worker."""
    shared, job = spark.sparkContext.broadcast(ranks), f"enc{uuid.uuid4().hex}"
    return lambda: _once(job, lambda: Encoder(Ranks(shared.value), pattern))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(<id>, ids)`` for every row of ``docs``: the token ids of its whole text.

    Each match of ``pattern`` is encoded apart and no special tokens are added.
    Null and empty texts have no ids.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    encoder = task_encoder(spark, ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            ids, counts = encoder().encode(texts)
            yield pa.RecordBatch.from_arrays([part.column(0), _lists(counts, pa.array(ids))], names=[id_col, "ids"])

    kind = dict(docs.select(id_col).dtypes)[id_col]
    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its ids in column ``out``; null ids decode to no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared, job = spark.sparkContext.broadcast(ranks), f"dec{uuid.uuid4().hex}"
    kept = [f for f in encoded.schema.fields if f.name != out]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _once(job, lambda: Ranks(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column(names.index(ids_col))
                counts = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
                raw, sizes = decode_ids(vocabulary, lists.flatten().to_numpy())
                total = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
                texts = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(total.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(raw))])
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=[*names, out])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{out}` binary"])
    return encoded.select(*names).mapInArrow(run, schema)
