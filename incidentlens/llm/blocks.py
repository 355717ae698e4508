"""Small helpers for Arrow batches inside tasks, and tables kept between stages."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from incidentlens.storage import checkpoint_dir

BLOCK_CHARS = 2_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later stages start from the files, so a lost executor costs no recomputation
    and nothing is computed twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spare_name(names: Iterable[str], name: str) -> str:
    """``name``, lengthened until no column has it."""
    taken = {n.lower() for n in names}
    while name in taken:
        name = f"_{name}"
    return name


def text_blocks(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with at most about ``BLOCK_CHARS`` characters (or a
    single longer text), beside their texts; null reads as empty."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        start = 0
        lengths = np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64)
        total = np.cumsum(lengths)
        while start < batch.num_rows:
            base = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, base + BLOCK_CHARS, "right")))
            part = batch.slice(start, end - start)
            yield part, [t or "" for t in column.slice(start, end - start).to_pylist()]
            start = end


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by a whole-number ``key`` so that no group of equal
    keys is split between two tables."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and (cut or keys[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``values[start:start + length]``, one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


class Interned(dict):
    """Numbers strings in order of arrival."""

    def number(self, words: list[str]) -> tuple[np.ndarray, list[str]]:
        """The number of each word, and the words not seen before in the order of
        their numbers."""
        numbers = np.fromiter(map(self.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        missing = np.flatnonzero(numbers < 0).tolist()
        fresh = list(dict.fromkeys(map(words.__getitem__, missing)))
        self.update(zip(fresh, range(len(self), len(self) + len(fresh))))
        numbers[missing] = [self[words[i]] for i in missing]
        return numbers, fresh
