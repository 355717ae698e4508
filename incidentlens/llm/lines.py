"""Removal of passages that occur more than once in a corpus, line by line.

The shortest passages that begin and that end at each line are hashed.  Every
longer passage is made up of them, so a shared passage is found whole and cut
exactly at its ends, whatever stands around it and wherever its parts stand by
themselves.  Neighbouring ones with the same earlier place form a chunk, which is
compared byte for byte with its first occurrence before it is removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.llm.blocks import BLOCK_CHARS, spare_name, text_blocks, written
from incidentlens.shipping import ship_package

#: A passage has at least so many lines.
LEAST_LINES = 2
#: A line of more words is a passage by itself.
LONG_LINE_WORDS = 50
#: Runs of fewer words, such as blank lines or closing brackets, are no passage.
LEAST_WORDS = 10
#: Letters of scripts without spaces between words, and how many make up a word:
#: Chinese and Japanese; Thai, Lao, Tibetan, Burmese, Khmer and their neighbours.
_UNSPACED = (
    (re.compile("[\u3001-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua000-\ua4cf\uf900-\ufaff\uff01-\uff9f\U00020000-\U0003ffff]"), 2),
    (re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf]"), 4),
)
_MAYBE_UNSPACED = re.compile("[\u0e00-\u1bff\u3001-\U0003ffff]")
_FACTOR = 0x9E3779B97F4A7C15


def word_count(line: str) -> float:
    """Words between spaces; where a script has none, its letters count as parts of words."""
    count = 0.0
    if not line.isascii() and _MAYBE_UNSPACED.search(line):
        for letters, a_word in _UNSPACED:
            line, n = letters.subn(" ", line)
            count += n / a_word
    return count + len(line.split())


def shortest_passages(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest passages from each line on and up to each
    line, and of each long line, from the words of every line and the lines of every text."""
    total = np.concatenate([[0.0], np.cumsum(words)])
    at = np.arange(len(words))
    stop = np.repeat(np.cumsum(counts), counts)
    begin = stop - np.repeat(counts, counts)
    end = np.maximum(np.searchsorted(total, total[:-1] + LEAST_WORDS, "left"), at + LEAST_LINES)
    first = np.minimum(np.searchsorted(total, total[1:] - LEAST_WORDS, "right") - 1, at + 1 - LEAST_LINES)
    onward, back, alone = end <= stop, first >= begin, words > LONG_LINE_WORDS
    spans = np.concatenate([at[onward], first[back], at[alone]]) * (len(words) + 1) + np.concatenate([end[onward], at[back] + 1, at[alone] + 1])
    return np.divmod(np.unique(spans), len(words) + 1)


def span_hashes(lines: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of the lines from each ``first`` to ``end``, from the lines' own hashes."""
    one, none = np.ones(1, dtype=np.uint64), np.zeros(1, dtype=np.uint64)
    powers = lambda factor: np.cumprod(np.concatenate([one, np.full(len(lines), factor, dtype=np.uint64)]))
    total = np.concatenate([none, np.cumsum(lines * powers(_FACTOR)[:-1])])
    return (total[end] - total[first]) * powers(pow(_FACTOR, -1, 2**64))[first]


def line_index(docs: DataFrame) -> DataFrame:
    """``(id, first, lines, hash)`` of the shortest passages in ``(id, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            split = [t.split("\n") for t in texts]
            counts = np.array([len(s) for s in split])
            flat = [line for s in split for line in s]
            hashes = np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) for line in flat], dtype=np.uint64)
            words = np.array([word_count(line) for line in flat])
            first, end = shortest_passages(words, counts)
            if len(first):
                owner = np.repeat(np.arange(len(split)), counts)[first]
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owner)), pa.array((first - (np.cumsum(counts) - counts)[owner]).astype(np.int32)),
                    pa.array((end - first).astype(np.int32)), pa.array(span_hashes(hashes, first, end).view(np.int64)),
                ], names=["id", "first", "lines", "hash"])

    return docs.select("id", "text").mapInArrow(run, f"id {dict(docs.dtypes)['id']}, first int, lines int, hash long")


def repeated_chunks(index: DataFrame) -> DataFrame:
    """``(id, first, lines, from_id, from_first)``: runs of lines that seem to stand
    at an earlier place, the one with the smallest id and line."""
    earliest = index.groupBy("hash", "lines").agg(F.count("*").alias("times"), F.min(F.struct("id", "first")).alias("at")).where("times > 1")
    repeats = index.join(earliest, ["hash", "lines"]).where("not (id = at.id and first = at.first)").select(
        "id", "first", (F.col("first") + F.col("lines")).alias("end"), F.col("at.id").alias("from_id"), (F.col("first") - F.col("at.first")).alias("shift")
    )
    # One group holds lines of one document only.
    group = ["id", "from_id", "shift"]
    in_order = Window.partitionBy(*group).orderBy("first", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = repeats.withColumn("starts", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy(*group, "run").agg(F.min("first").alias("first"), F.max("end").alias("end")).select(
        "id", "first", (F.col("end") - F.col("first")).alias("lines"), "from_id", (F.col("first") - F.col("shift")).alias("from_first")
    )


def _blocks(chunks: Iterable[tuple[int, int, str]]) -> Iterator[list[tuple[int, int, str]]]:
    """Lists of chunks with about ``BLOCK_CHARS`` characters at most."""
    held, chars = [], 0
    for chunk in chunks:
        held.append(chunk)
        chars += len(chunk[2])
        if chars > BLOCK_CHARS:
            yield held
            held, chars = [], 0
    if held:
        yield held


def _without(text: str, repeats: list[dict]) -> tuple[str, int]:
    """``text`` without the repeats that it really holds, and the lines removed."""
    lines = text.split("\n")
    kept = np.ones(len(lines), dtype=bool)
    for r in repeats:
        end = r["first"] + r["lines"]
        if "\n".join(lines[r["first"]:end]) == r["chunk"]:
            kept[r["first"]:end] = False
    return "\n".join(lines[i] for i in np.flatnonzero(kept)), int((~kept).sum())


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated chunks taken out of the text, and ``removed_lines``.

    A chunk has several lines and at least ``LEAST_WORDS`` words, or is one line of
    more than ``LONG_LINE_WORDS`` words, as ``word_count`` has them.  The first occurrence of the whole chunk
    stays, even if its parts stand in earlier documents: the one in the document
    with the smallest id, nearest its beginning.  Chunks may overlap;
    every line removed still stands at an earlier place.  Rows with a null id are
    left alone; a null text stays null.  A text of which every line is repeated
    becomes empty.  Rows that share an id are treated as copies of one document.
    A column ``removed_lines`` of ``docs`` is replaced.
    """
    ship_package(docs.sparkSession)
    fields = [f for f in docs.schema.fields if f.name != "removed_lines"]
    names = [f.name for f in fields]
    key, parts = spare_name(names, "key"), spare_name(names, "parts")
    # Both joins below shuffle exactly these rows, so Spark writes the texts once.
    named = docs.select(*names).where(F.col(id_col).isNotNull())
    index = written(line_index(named.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "lines")
    repeats = written(repeated_chunks(index), "chunks")
    wanted = repeats.groupBy(F.col("from_id").alias(key)).agg(F.collect_set(F.struct("from_first", "lines")).alias(parts))

    def quote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int32(), pa.string()]
        for part, texts in text_blocks(batches, text_col):
            for n, (text, places) in enumerate(zip(texts, part.column(len(names)).to_pylist())):
                lines = text.split("\n")
                chunks = ((p["from_first"], p["lines"], "\n".join(lines[p["from_first"]:p["from_first"] + p["lines"]])) for p in places)
                for some in _blocks(chunks):
                    of = part.column(names.index(id_col)).take(pa.array([n] * len(some)))
                    yield pa.RecordBatch.from_arrays([of, *map(pa.array, zip(*some), kinds)], names=["from_id", "from_first", "lines", "chunk"])

    chunks = named.join(wanted, F.col(id_col) == F.col(key)).drop(key).mapInArrow(
        quote, f"from_id {dict(docs.dtypes)[id_col]}, from_first int, lines int, chunk string"
    )
    removals = repeats.join(chunks, ["from_id", "from_first", "lines"]).groupBy(F.col("id").alias(key)).agg(
        F.collect_set(F.struct("first", "lines", "chunk")).alias(parts)
    )
    joined = named.join(removals, F.col(id_col) == F.col(key), "left").drop(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where = names.index(text_col)
        for part, texts in text_blocks(batches, text_col):
            repeats = part.column(len(names)).to_pylist()
            known = part.column(where).is_valid().to_pylist()
            done = [_without(t, r) if r else (t, 0) for t, r in zip(texts, repeats)]
            columns = list(part.columns[:-1])
            columns[where] = pa.array([t if k else None for (t, _), k in zip(done, known)], part.column(where).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array([n for _, n in done], pa.int32())], names=[*names, "removed_lines"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["removed_lines int"])
    unnamed = docs.select(*names).where(F.col(id_col).isNull()).withColumn("removed_lines", F.lit(0))
    return joined.mapInArrow(run, schema).unionByName(unnamed)
