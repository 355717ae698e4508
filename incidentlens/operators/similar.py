"""Series that developed alike, compared with a little give in time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.shipping import ship_package

#: Months by which two series may be shifted against each other.
SHIFT = 2
#: Relative difference below which two distances are equal.
EQUAL = 1e-9
#: Series in a block; each pair of blocks is compared by one task.
BLOCK_SERIES = 1000


def warped_distances(one: np.ndarray, others: np.ndarray, shift: int = SHIFT) -> np.ndarray:
    """The least total difference over all paths of month pairs, to each row of ``others``."""
    months = len(one)
    before = np.full((2 * shift + 3, len(others)), np.inf)
    for i in range(months):
        now = np.full_like(before, np.inf)
        for k in range(1, 2 * shift + 2):
            j = i + k - 1 - shift
            if 0 <= j < months:
                least = np.minimum(np.minimum(before[k], before[k + 1]), now[k - 1])
                now[k] = np.abs(one[i] - others[:, j]) + (0.0 if i == j == 0 else least)
        before = now
    return before[shift + 1]


def least_distances(one: np.ndarray, others: np.ndarray, shift: int = SHIFT) -> np.ndarray:
    """A lower bound of each distance: how far ``one`` leaves the range of nearby months."""
    padded = np.pad(others, ((0, 0), (shift, shift)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(padded, 2 * shift + 1, axis=1)
    return np.maximum(np.maximum(one - near.max(2), near.min(2) - one), 0).sum(1)


def nearest(one: np.ndarray, others: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` among which the ``wanted`` nearest are, ties included, and their
    distances.  Rows whose lower bound is too large are never compared in full."""
    bounds = least_distances(one, others)
    order = np.argsort(bounds, kind="stable")
    first, rest = order[:2 * wanted], order[2 * wanted:]
    found = warped_distances(one, others[first])
    if len(first) > wanted:
        rest = rest[bounds[rest] <= np.partition(found, wanted - 1)[wanted - 1] * (1 + EQUAL)]
    rows, distances = np.concatenate([first, rest]), np.concatenate([found, warped_distances(one, others[rest])])
    limit = np.partition(distances, wanted - 1)[wanted - 1] if len(rows) > wanted else np.inf
    close = distances <= limit * (1 + EQUAL)
    return rows[close], distances[close]


def similar_series(series: DataFrame, wanted: int = 3) -> DataFrame:
    """``(location, rank, similar_location, distance)``: the nearest others of each series.

    ``series`` has a ``location`` and equally long ``values`` for each.  Equal distances
    rank by name.
    """
    ship_package(series.sparkSession)
    blocks = -(-series.count() // BLOCK_SERIES)
    packed = series.withColumn("block", F.pmod(F.xxhash64("location"), F.lit(max(blocks, 1)))).groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("location", "values"))).alias("held")
    )
    asked = packed.select(F.col("held").alias("asked"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))).alias("block"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asked, held in zip(batch["asked"], batch["held"]):
                names, values = [r["location"] for r in held], np.array([list(r["values"]) for r in held])
                rows = []
                for one in asked:
                    other = np.array([n != one["location"] for n in names])
                    if other.any():
                        at, distances = nearest(np.array(list(one["values"])), values[other], wanted)
                        rows += [(one["location"], names[np.flatnonzero(other)[i]], float(d)) for i, d in zip(at, distances)]
                yield pd.DataFrame(rows, columns=["location", "similar_location", "distance"])

    found = asked.join(packed, "block").select("asked", "held").mapInPandas(run, "location string, similar_location string, distance double")
    by_distance = Window.partitionBy("location").orderBy("distance", "similar_location")
    farther = F.coalesce(F.col("distance") > F.lag("distance").over(by_distance) * (1 + EQUAL), F.lit(False)).cast("int")
    tied = found.withColumn("farther", farther).withColumn("tie", F.sum("farther").over(by_distance))
    ranked = tied.withColumn("rank", F.row_number().over(Window.partitionBy("location").orderBy("tie", "similar_location")))
    return ranked.where(F.col("rank") <= wanted).select("location", "rank", "similar_location", "distance")
