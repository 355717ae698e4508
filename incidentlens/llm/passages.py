"""Removal of word sequences that stand more than once in a corpus.

A window of many words can only be repeated if both of its halves are.  So short
windows are compared first, and only those repeated at one length are extended to
twice that length, until the wanted length is reached or none is left.

Documents are dealt into parts.  For each length, a part packs the hashes of its
windows into buckets; a bucket answers each part with those that stand more than
once.  Hashes are 32 bits short while they only decide what is looked at again.
Those of the full windows have 64 bits beside their bucket, which comes from an
independent hash, so even in trillions of windows no two are mistaken.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import spare_name
from incidentlens.shipping import ship_package

WINDOW_WORDS = 35
#: Shorter windows are repeated in any language and would rule out little.
SHORTEST_WORDS = 12
#: Bytes of text in a part, and of hashes in a bucket, on average at most.  Each is
#: held by one task.
PART_BYTES, BUCKET_BYTES = 8_000_000, 32_000_000
_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
#: Odd factors of the two independent window hashes.
_FACTORS = ((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (0xD6E8FEB86659FD93, 0xA0761D6478BD642F))
_SENT = "bucket int, part long, hashes binary"
_KNOWN = "part long, hashes binary"


def window_lengths(words: int, shortest: int = SHORTEST_WORDS) -> list[int]:
    """Lengths to compare, each at most twice the one before; the last is ``words``."""
    out = [words]
    while out[0] > 1 and (out[0] + 1) // 2 >= shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def window_hashes(words: np.ndarray, length: int, factors: tuple[int, int]) -> np.ndarray:
    """The hash of the ``length`` words from each position on, built by doubling."""
    out, have = words, 1
    while have < length:
        step = min(have, length - have)
        out = out[:-step] * np.uint64(factors[0]) + out[step:] * np.uint64(factors[1])
        out ^= out >> np.uint64(29)
        out *= np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(32)
        have += step
    return out


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), value_set=pa.array(known)).to_numpy(zero_copy_only=False)


def _read(packed: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype=kind)


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The values as one binary row for each count."""
    ends = np.concatenate([[0], np.cumsum(counts)]) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


class Words:
    """The hashed words of some texts, and where their windows stand."""

    def __init__(self, texts: pa.ChunkedArray) -> None:
        split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
        self.counts = np.fromiter(map(len, split), np.int64, len(split))
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, int(self.counts.sum()))
        self.ends = np.cumsum(self.counts)

    def inside(self, length: int) -> np.ndarray:
        """Whether the window from each position on ends within its text."""
        most = max(len(self.hashes) - length + 1, 0)
        return np.arange(length, length + most) <= np.repeat(self.ends, self.counts)[:most]

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Which words lie in a window that begins at one of ``starts``."""
        change = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        change[starts] += 1
        change[starts + length] -= 1
        return np.cumsum(change[:-1]) > 0


def _send(words: Words, known: np.ndarray | None, before: int, length: int, kind: str, buckets: int) -> tuple[np.ndarray, pa.Array]:
    """Buckets, and the packed hashes for each, of the windows that may be repeated."""
    first, second = (window_hashes(words.hashes, length, f) for f in _FACTORS)
    open_ = words.inside(length)
    if known is not None:
        half = _among(window_hashes(words.hashes, before, _FACTORS[0]).astype("<u4"), known)
        open_ &= half[:len(open_)] & half[length - before:]
    chosen = np.flatnonzero(open_)
    chosen = chosen[np.argsort(first[chosen])]
    ordered = first[chosen]
    # Two of a kind show that it is repeated; more would only make hot buckets.
    chosen = chosen[np.concatenate([np.ones(min(2, len(ordered)), dtype=bool), ordered[2:] != ordered[:-2]])]
    bucket = (second[chosen] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    names, counts = np.unique(bucket, return_counts=True)
    return names, _packed(first[chosen[order]].astype(kind), counts)


def repeated_hashes(sent: DataFrame, kind: str) -> DataFrame:
    """For each part, those of its hashes that a bucket holds more than once."""

    def run(table: pa.Table) -> pa.Table:
        rows = table["hashes"].combine_chunks()
        values = _read(table["hashes"], kind)
        ordered = np.sort(values)
        again = _among(values, np.unique(ordered[1:][ordered[1:] == ordered[:-1]]))
        sizes = pc.binary_length(rows).to_numpy() // values.itemsize
        counts = np.bincount(np.repeat(np.arange(len(sizes)), sizes), again, len(sizes)).astype(np.int64)
        some = counts > 0
        return pa.table({"part": table["part"].filter(pa.array(some)), "hashes": _packed(values[again], counts[some])})

    return sent.groupBy("bucket").applyInArrow(run, _KNOWN)


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """``text`` without the words marked, and without the white space after each."""
    words = _WORD.findall(text)
    lead = text[:len(text) - sum(map(len, words))]
    return lead + b"".join([words[i] for i in np.flatnonzero(~gone)])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS,
                             shortest: int = SHORTEST_WORDS) -> DataFrame:
    """``docs`` without the words of any repeated passage, with ``n_words`` and ``removed``.

    A passage is ``window_words`` consecutive words, parted by ASCII white space,
    whose sequence also begins anywhere else, in the same text or in another.  All
    its occurrences go, each word with the white space after it; windows are judged
    on the texts as given.  ``removed`` lists the stretches taken out as ``(first,
    words)``, counted in words.  A null text stays null and has no words.  Equal
    rows count as different texts, so each loses what it shares; rows without an id
    are treated like all others.  Columns named ``n_words`` or ``removed`` are
    replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    fields = [f for f in docs.schema.fields if f.name not in ("n_words", "removed")]
    names = [f.name for f in fields]
    key = spare_name([*names, "n_words", "removed"], "part")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts, buckets = max(least, size // PART_BYTES), max(least, size // BUCKET_BYTES)
    # Every step below reads exactly these rows, so Spark shuffles the texts once.
    dealt = docs.select(*names, F.pmod(F.xxhash64(id_col, text_col), F.lit(parts)).alias(key)).groupBy(key)
    known = None

    def looked_up(before: int, length: int) -> DataFrame:
        """The packed windows of one length, given what is repeated at the one before."""

        def look(rows: pa.Table, found: pa.Table) -> pa.Table:
            repeated = _read(found["hashes"], "<u4") if before else None
            if not rows.num_rows or (before and not len(repeated)):
                return pa.table({"bucket": pa.array([], pa.int32()), "part": pa.array([], pa.int64()), "hashes": pa.array([], pa.binary())})
            to, hashes = _send(Words(rows[text_col]), repeated, before, length, kinds[length], buckets)
            return pa.table({"bucket": pa.array(to.astype(np.int32)), "part": pa.array(np.full(len(to), rows[key][0].as_py())), "hashes": hashes})

        if before:
            return dealt.cogroup(known.groupBy("part")).applyInArrow(look, _SENT)
        return dealt.applyInArrow(lambda rows: look(rows, rows), _SENT)

    lengths = window_lengths(window_words, shortest)
    kinds = {n: "<u8" if n == window_words else "<u4" for n in lengths}
    for before, length in zip([0, *lengths], lengths):
        known = repeated_hashes(looked_up(before, length), kinds[length])

    def clean(rows: pa.Table, found: pa.Table) -> pa.Table:
        words, texts = Words(rows[text_col]), rows[text_col].cast(pa.binary()).to_pylist()
        again = _among(window_hashes(words.hashes, window_words, _FACTORS[0]), _read(found["hashes"], "<u8"))
        gone = words.covered(np.flatnonzero(again & words.inside(window_words)), window_words)
        spans: list[list[dict]] = []
        for n, (end, count) in enumerate(zip(words.ends.tolist(), words.counts.tolist())):
            mine = gone[end - count:end]
            edges = np.flatnonzero(np.diff(np.concatenate([[False], mine, [False]]))).tolist()
            spans.append([{"first": a, "words": b - a} for a, b in zip(edges[::2], edges[1::2])])
            if edges:
                texts[n] = _cut(texts[n], mine)
        out = {name: rows[name] for name in names}
        out[text_col] = pa.array(texts, pa.binary()).cast(rows.schema.field(text_col).type)
        out["n_words"] = pa.array(words.counts)
        out["removed"] = pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())])))
        return pa.table(out)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["n_words long", "removed array<struct<first:int,words:int>>"])
    return dealt.cogroup(known.groupBy("part")).applyInArrow(clean, schema)
