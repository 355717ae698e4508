"""Ranked search: the best documents for each of many texts, by exact scores.

Tasks read blocks of documents.  A bitmap for each query term tells which documents
of the block hold it; side by side, the bitmaps of a query's terms give each document
a mask of matched terms.  All documents with one mask share an upper bound of their
score, so masks are looked at from the highest bound down, until no other can reach
the best documents found so far.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.blocks import gather, written
from incidentlens.shipping import ship_package

BEST = 10
#: Terms of the queries that are looked up in one reading of the documents, so that
#: tasks hold bounded tables.  More terms take more readings.
PASS_TERMS = 500_000
#: Bytes of text and number of documents in a block.
BLOCK_BYTES, BLOCK_DOCS = 8_000_000, 4096
#: ASCII letters in lower case; all that parts terms becomes a space.
_FOLD = bytes(
    ord(chr(c).lower()) if chr(c) in string.ascii_letters + string.digits or c > 127 else 32 for c in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; A-Z in lower case."""
    return text.translate(_FOLD).split() if text else []


class Queries:
    """Queries as numbered terms with how often each holds them."""

    def __init__(self, texts: list[str | None]) -> None:
        self.numbers: dict[bytes, int] = {}
        self.terms: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        for text in texts:
            found = [self.numbers.setdefault(t, len(self.numbers)) for t in terms(text and text.encode("utf-8", "replace"))]
            of, times = np.unique(np.array(found, dtype=np.int64), return_counts=True)
            self.terms.append(of)
            self.times.append(times)


class Block:
    """The query terms that the documents of a block hold."""

    def __init__(self, texts: list[bytes | None], numbers: dict[bytes, int]) -> None:
        split = [terms(t) for t in texts]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        found = np.fromiter(map(numbers.get, chain.from_iterable(split), repeat(-1)), np.int64, int(self.sizes.sum()))
        owner = np.repeat(np.arange(len(split)), self.sizes)[found >= 0]
        pairs, self.times = np.unique(found[found >= 0] * len(split) + owner, return_counts=True)
        self.term, self.doc = np.divmod(pairs, max(len(split), 1))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes | None]]]:
    """Ids and texts of up to ``BLOCK_DOCS`` documents with about ``BLOCK_BYTES``."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            ids.append(id_)
            texts.append(text)
            size += len(text or b"")
            if size >= BLOCK_BYTES or len(ids) == BLOCK_DOCS:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _factor(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * times) // (1000 * times + 8 * length)


class Ranker:
    """Keeps the best documents of each query while blocks go by."""

    def __init__(self, queries: Queries, weights: np.ndarray, docs: int, length: int, best: int) -> None:
        self.queries, self.weights, self.docs, self.length, self.best = queries, weights, docs, length, best
        self.found: list[list[tuple[int, object]]] = [[] for _ in queries.terms]
        self.scored = 0

    def read(self, ids: list, block: Block) -> None:
        """Rank the documents of one block among the best."""
        norm = 25 + (75 * block.sizes * self.docs) // max(self.length, 1)
        factors = _factor(block.times, norm[block.doc])
        present, first, sizes = np.unique(block.term, return_index=True, return_counts=True)
        for n, (of, times) in enumerate(zip(self.queries.terms, self.queries.times)):
            at = np.searchsorted(present, of)
            here = at < len(present)
            here[here] = present[at[here]] == of[here]
            here &= self.weights[of] > 0
            if here.any():
                at, size = first[at[here]], sizes[at[here]]
                row, doc = np.repeat(np.arange(len(at)), size), gather(block.doc, at, size)
                bits, value = np.zeros((len(at), len(ids)), dtype=bool), np.zeros((len(at), len(ids)), dtype=np.int64)
                bits[row, doc], value[row, doc] = True, gather(factors, at, size)
                self._search(n, ids, bits, value, (self.weights[of] * times)[here])

    def _search(self, n: int, ids: list, bits: np.ndarray, value: np.ndarray, weight: np.ndarray) -> None:
        packed = np.ascontiguousarray(np.packbits(bits, axis=0).T)
        masks, of = np.unique(packed.view(np.dtype((np.void, packed.shape[1]))).ravel(), return_inverse=True)
        matched = np.unpackbits(masks.view(np.uint8).reshape(len(masks), -1), axis=1, count=len(bits))
        bounds = matched @ (weight * value.max(1))
        # Documents by falling bound of their mask.
        order = np.argsort(-bounds[of], kind="stable")
        bound, start, step = bounds[of[order]], 0, 4 * self.best
        best = self.found[n]
        while start < len(order) and bound[start] > 0 and (len(best) < self.best or bound[start] >= -best[-1][0]):
            end = min(start + step, len(order))
            some = order[start:end]
            scores = weight @ value[:, some]
            self.scored += len(some)
            best = sorted([*best, *((-s, ids[i]) for s, i in zip(scores.tolist(), some.tolist()) if s > 0)], key=_rank)[:self.best]
            start, step = end, 2 * step
        self.found[n] = best


def _rank(entry: tuple[int, object]) -> tuple:
    return entry[0], entry[1] is not None, entry[1]


def _passes(queries: DataFrame, text_col: str) -> Iterator[list]:
    """The queries in lists with up to about ``PASS_TERMS`` terms."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        held.append(row)
        size += len(terms((row[text_col] or "").encode("utf-8", "replace")))
        if size >= PASS_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id",
           query_text_col: str = "text", best: int = BEST) -> DataFrame:
    """``(<query id>, rank, <id>, score)``: the ``best`` documents for each query.

    The score sums, over the query's terms, the term's rarity times a factor that grows
    with its occurrences in the document and shrinks with the document's length; all in
    whole numbers.  Documents that score 0 are left out; equal scores rank by id, null
    first.  Equal rows of ``queries`` count once, and each different text is a query of
    its own.  A null or empty text has no terms: as a document it is never found, as a
    query it finds nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [dict(d.dtypes)[c] for d, c in ((docs, id_col), (queries, query_id_col))]
    asked = queries.select(F.col(query_id_col).alias("query"), F.col(query_text_col).alias("text")).distinct()
    results = [_pass(texts, some, kinds, best) for some in _passes(asked, "text")] or [
        spark.createDataFrame([], f"query {kinds[1]}, number int, id {kinds[0]}, score long")
    ]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("query", "number").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")


def _pass(texts: DataFrame, asked: list, kinds: list[str], best: int) -> DataFrame:
    """The best documents of each task for some queries, ``(query, number, id, score)``."""
    spark = texts.sparkSession
    queries = Queries([r["text"] for r in asked])
    shared = spark.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value.numbers
        held, docs, length = np.zeros(len(numbers), dtype=np.int64), 0, 0
        for _, some in _blocks(batches):
            block = Block(some, numbers)
            held += np.bincount(block.term, minlength=len(numbers))
            docs += int((block.sizes > 0).sum())
            length += int(block.sizes.sum())
        term = np.concatenate([[-2, -1], np.flatnonzero(held)])
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(np.concatenate([[docs, length], held[held > 0]]))], names=["term", "held"])

    # At most one row for each term of this pass.
    totals = texts.mapInArrow(count, "term long, held long").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    held = dict(zip(totals["term"], totals["held"]))
    docs, length = int(held.get(-2, 0)), int(held.get(-1, 0))
    rarity = np.array([np.floor(1000 * np.log((2 * docs + 2) / (2 * int(held.get(t, 0)) + 1))) for t in range(len(queries.numbers))], dtype=np.int64)
    weights = spark.sparkContext.broadcast(rarity)
    names = [r["query"] for r in asked]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        ranker, kind = Ranker(queries, weights.value, docs, length, best), pa.int64()
        for ids, some in _blocks(batches):
            ranker.read(ids, Block(some, queries.numbers))
        rows = [(n, id_, -score) for n, found in enumerate(ranker.found) for score, id_ in found]
        if rows:
            number, id_, score = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(id_), pa.array(score, kind)], names=["number", "id", "score"])

    ranked = texts.mapInArrow(rank, f"number int, id {kinds[0]}, score long")
    named = spark.createDataFrame(list(enumerate(names)), f"number int, query {kinds[1]}")
    return written(ranked, "ranked").join(named, "number")
