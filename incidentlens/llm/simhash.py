"""Near-duplicate documents by 64-bit SimHash fingerprints.

A fingerprint is eight bytes.  Three differing bits touch at most three of
them, so two linked fingerprints share at least five positional bytes.  The
inverted index posts each fingerprint under fourteen sets of four byte
positions, chosen so that any five shared bytes hold at least one whole set.
Within a posting list the shared positional bytes of a pair are tallied, pairs
below the guaranteed minimum are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import whole_groups, written
from incidentlens.llm.components import connected_components
from incidentlens.llm.hot_keys import look_up
from incidentlens.shipping import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Sets of four of the eight byte positions whose xor is zero: any three
#: positions lie outside at least one of them.
POSITION_SETS = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BLOCK = 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, unsigned; 0 without words.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    Every shingle counts, repeats included; a text shorter than a shingle is
    one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    histogram = np.zeros((8, 256), dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(last), _BLOCK):
        pairs = zip(first[at:at + _BLOCK].tolist(), last[at:at + _BLOCK].tolist())
        hashes = np.array([digest(joined[i:j], SEED) for i, j in pairs], dtype="<u8")
        by_byte = hashes.view(np.uint8).reshape(-1, 8)
        for k in range(8):
            histogram[k] += np.bincount(by_byte[:, k], minlength=256)
    majority = (histogram @ _BITS).ravel() * 2 > len(last)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint`, as the signed long of the same bits."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def _near(one: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Positions in ``others`` linked with ``one``."""
    differing = one ^ others
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
    kept = np.flatnonzero(shared >= 8 - max_bits)
    return kept[np.bitwise_count(differing[kept]) <= max_bits]


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together all linked fingerprints of one posting list.

    Each fingerprint is compared once with those not yet reached, so a dense
    group of near copies is used up after a few comparisons and yields one link
    per member rather than one per pair.
    """
    left = np.arange(len(prints))
    reached: list[int] = []
    while left.size:
        if not reached:
            reached.append(int(left[0]))
            left = left[1:]
        here = reached.pop()
        near = _near(prints[here], prints[left], max_bits)
        if near.size:
            found = left[near]
            yield np.full(len(found), ids[here]), ids[found]
            reached.extend(found.tolist())
            left = np.delete(left, near)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has one row ``(id, print)`` per distinct fingerprint.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte-position index guarantees links of at most 3 differing bits")
    masks = [sum(0xFF << (8 * p) for p in q) for q in POSITION_SETS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)])
    postings = prints.select("id", "print", F.explode(keys).alias("key"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            keys, ids = group["key"].to_numpy(), group["id"].to_numpy()
            bits = group["print"].to_numpy().view(np.uint64)
            bounds = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
            found = [
                pair
                for k in np.flatnonzero(np.diff(bounds) > 1)
                for pair in _spanning_links(bits[bounds[k]:bounds[k + 1]], ids[bounds[k]:bounds[k + 1]], max_bits)
            ]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return postings.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(<id>, print, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own id
    included.  Texts without words (null, empty, blank) share fingerprint zero
    and are linked like any other.  Rows with a null id get the component of
    their fingerprint; a fingerprint seen only on such rows has none.  Other
    columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    prints = written(
        docs.select(F.col(id_col).cast("long").alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print")), "fingerprints"
    )
    distinct = written(prints.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-fingerprints")
    found = connected_components(link_fingerprints(distinct.where("id is not null"), max_bits))
    groups = distinct.join(found, F.col("id") == F.col("node"), "left").select("print", "copies", F.coalesce("component", "id").alias("component_id"))
    return look_up(prints, groups, ["print"], "copies", prints.count()).select(F.col("id").alias(id_col), "print", "component_id")
