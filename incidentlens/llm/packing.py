"""Packing of token ids into full training rows.

Documents longer than a row are cut into whole rows and a rest.  Pieces are
placed longest first, each into the open row with the least room that still
takes it; a segment tree over room sizes finds that row.  Each output record is
a matrix of packed rows as little-endian bytes, with what is needed to take the
documents apart again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import text_blocks
from incidentlens.llm.bpe import SPLIT_PATTERN, task_encoder
from incidentlens.shipping import ship_package

ROW_TOKENS = 2048
MATRIX_ROWS = 64
PADDING = 0
#: Tokens that are packed together.  More would pack hardly tighter.
BLOCK_TOKENS = 1_000_000


class RoomIndex:
    """Open rows by free room, with a search for the least sufficient room."""

    def __init__(self, most: int) -> None:
        self.width = 1 << most.bit_length()
        self.open = [0] * (2 * self.width)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and give the row with the least room of at least ``size``."""
        node = size + self.width
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.width
        self._count(room, -1)
        return self.rows[room].pop(), room


def best_fit(sizes: np.ndarray, row_tokens: int) -> np.ndarray:
    """The row each piece goes to, by best fit in order of decreasing size."""
    index, out, rows = RoomIndex(row_tokens), np.empty(len(sizes), dtype=np.int64), 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        row, room = index.take(size) or (rows, row_tokens)
        rows += row == rows
        out[i] = row
        if room > size:
            index.add(row, room - size)
    return out


def _pack(docs: list, ids: np.ndarray, counts: np.ndarray, row_tokens: int, matrix_rows: int, token_type: str) -> Iterator[dict]:
    pieces = -(-counts // row_tokens)
    owner = np.repeat(np.arange(len(counts)), pieces)
    offset = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * row_tokens
    sizes = np.minimum(counts[owner] - offset, row_tokens)
    starts = (np.cumsum(counts) - counts)[owner] + offset
    rows = best_fit(sizes, row_tokens)
    order = np.lexsort((offset, owner, rows))
    owner, offset, sizes, starts, rows = (x[order] for x in (owner, offset, sizes, starts, rows))
    ramp = np.arange(row_tokens, dtype="<u4")
    first = np.searchsorted(rows, np.arange(0, rows[-1] + 1, matrix_rows)).tolist()
    ends = np.cumsum(counts).tolist()
    digests = [xxhash.xxh3_64_intdigest(ids[end - n:end]) - (1 << 63) for end, n in zip(ends, counts.tolist())]
    for a, b in zip(first, [*first[1:], len(rows)]):
        row = rows[a:b] - rows[a]
        height = int(row[-1]) + 1
        before = np.cumsum(sizes[a:b]) - sizes[a:b]
        row_start = before[np.searchsorted(row, row)]
        at = row * row_tokens + before - row_start
        matrix = np.full(height * row_tokens, PADDING, dtype=token_type)
        position = np.zeros(height * row_tokens, dtype="<u4")
        for to, start, size in zip(at.tolist(), starts[a:b].tolist(), sizes[a:b].tolist()):
            matrix[to:to + size] = ids[start:start + size]
            position[to:to + size] = ramp[:size]
        yield {
            "rows": height, "ids": matrix.tobytes(), "position_ids": position.tobytes(), "segment_rows": row.astype(np.int32),
            "cu_seqlens": np.concatenate([[0], np.cumsum(sizes[a:b])]).astype(np.int32),
            "doc_ids": [docs[i] for i in owner[a:b]], "doc_offsets": offset[a:b], "doc_hashes": [digests[i] for i in owner[a:b]],
        }


class _Packer:
    """Gathers the token ids of documents and packs a block of them at a time."""

    def __init__(self, row_tokens: int, matrix_rows: int, token_type: str) -> None:
        self.shape, self.most = (row_tokens, matrix_rows, token_type), np.iinfo(token_type).max
        self.held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        self.tokens = 0

    def add(self, docs: pa.Array, ids: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take some documents; gives records once a block is full."""
        if len(ids) and int(ids.max()) > self.most:
            raise ValueError(f"token id {ids.max()} doesn't fit into {self.shape[2]}")
        self.held.append((docs, ids, counts))
        self.tokens += len(ids)
        if self.tokens >= BLOCK_TOKENS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Records of all that is held."""
        if self.tokens:
            docs = [d for x in self.held for d in x[0].to_pylist()]
            ids, counts = np.concatenate([x[1] for x in self.held]), np.concatenate([x[2] for x in self.held])
            kinds = pa.schema([*_FIELDS[:5], ("doc_ids", pa.list_(self.held[0][0].type)), *_FIELDS[5:]])
            self.held.clear()
            for record in _pack(docs, ids, counts, *self.shape):
                yield pa.RecordBatch.from_pylist([record], schema=kinds)
        self.held.clear()
        self.tokens = 0


_FIELDS = [
    ("rows", pa.int32()), ("ids", pa.binary()), ("position_ids", pa.binary()), ("segment_rows", pa.list_(pa.int32())),
    ("cu_seqlens", pa.list_(pa.int32())), ("doc_offsets", pa.list_(pa.int64())), ("doc_hashes", pa.list_(pa.int64())),
]


def _schema(docs: DataFrame, id_col: str) -> str:
    return (
        "rows int, ids binary, position_ids binary, segment_rows array<int>, cu_seqlens array<int>, "
        f"doc_ids array<{dict(docs.select(id_col).dtypes)[id_col]}>, doc_offsets array<bigint>, doc_hashes array<bigint>"
    )


def pack(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", row_tokens: int = ROW_TOKENS, matrix_rows: int = MATRIX_ROWS,
         token_type: str = "<u4") -> DataFrame:
    """Matrices of packed token ids.

    Each record has up to ``matrix_rows`` rows of ``row_tokens`` ids (``ids``, row
    by row, type ``token_type``), position ids that restart with each segment
    (``<u4``), and per segment its row, the id of its document, where it begins
    there, and a hash of the whole document's ids.  ``cu_seqlens`` are the cumulative
    segment lengths, padding left out; segments follow each other in a row and padding
    ends it.  Every token appears exactly once.  Documents with null or no ids have no
    segment.  Documents that share an id, or have none, stay apart by their hash.  An
    id too large for ``token_type`` is an error.
    """
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(row_tokens, matrix_rows, token_type)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                lists = part.column(1)
                yield from packer.add(part.column(0), lists.flatten().to_numpy(), np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64))
        yield from packer.rest()

    return encoded.select(F.col(id_col), F.col(ids_col)).mapInArrow(run, _schema(encoded, id_col))


def pack_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN,
               row_tokens: int = ROW_TOKENS, matrix_rows: int = MATRIX_ROWS, token_type: str = "<u4") -> DataFrame:
    """The same matrices straight from texts: token ids never leave the task that
    encodes them.  A null text is empty."""
    ship_package(docs.sparkSession)
    encoder = task_encoder(docs.sparkSession, ranks, pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(row_tokens, matrix_rows, token_type)
        for part, texts in text_blocks(batches, "text"):
            yield from packer.add(part.column(0), *encoder().encode(texts))
        yield from packer.rest()

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, _schema(docs, id_col))


def unpack(records: list, row_tokens: int = ROW_TOKENS, token_type: str = "<u4") -> list[tuple]:
    """``(id, token ids)`` of each document, from packed records.

    Documents equal in id and tokens come back as often as they were packed.
    """
    parts: dict[tuple, dict[int, list[np.ndarray]]] = defaultdict(lambda: defaultdict(list))
    for r in records:
        matrix = np.frombuffer(r["ids"], dtype=token_type).reshape(-1, row_tokens)
        used: dict[int, int] = {}
        for row, size, doc, digest, offset in zip(r["segment_rows"], np.diff(r["cu_seqlens"]), r["doc_ids"], r["doc_hashes"], r["doc_offsets"]):
            start = used.get(row, 0)
            parts[doc, digest][offset].append(matrix[row, start:start + size])
            used[row] = start + size
    return [
        (doc, np.concatenate(copy).tolist())
        for (doc, _), found in parts.items() for copy in zip(*(found[offset] for offset in sorted(found)))
    ]
