"""One-dimensional k-means tiers of locations by their mean count."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from incidentlens.shipping import ship_package


def best_tiers(values: np.ndarray, weights: np.ndarray, k: int) -> list[int]:
    """First position of each of ``k`` runs of the sorted ``values`` with the
    least sum of squared distances to the run means."""
    values = values - np.average(values, weights=weights)
    w, s, q = (np.concatenate([[0.0], np.cumsum(weights * values ** p)]) for p in range(3))
    n = len(values)
    cost, choice = np.full(n + 1, np.inf), []
    cost[0] = 0.0
    for _ in range(k):
        longer, first = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        # The best start of the last run never falls as its end grows, so the starts
        # found for every other end bound those between them.
        step = 1 << n.bit_length() - 1
        while step:
            ends = np.arange(step, n + 1, 2 * step)
            low = first[ends - step]
            high = np.minimum(np.where(ends + step <= n, first[np.minimum(ends + step, n)], n), ends - 1)
            sizes = high - low + 1
            begin = np.cumsum(sizes) - sizes
            i, end = np.arange(sizes.sum()) + np.repeat(low - begin, sizes), np.repeat(ends, sizes)
            spread = q[end] - q[i] - (s[end] - s[i]) ** 2 / (w[end] - w[i])
            total = cost[i] + np.maximum(spread, 0)
            longer[ends] = np.minimum.reduceat(total, begin)
            least = np.flatnonzero(total == np.repeat(longer[ends], sizes))
            first[ends] = i[least[np.searchsorted(least, begin)]]
            step //= 2
        cost = longer
        choice.append(first)
    out, end = [], n
    for first in reversed(choice):
        end = int(first[end])
        out.append(end)
    return out[::-1]


def kmeans_tiers(points: DataFrame, value: str = "mean_count", max_k: int = 5) -> DataFrame:
    """Cluster points on ``value`` alone into k = min(max_k, distinct values)
    tiers; tier 0 holds the highest centroid.

    Clusters of numbers are runs of the sorted values, so dynamic programming
    finds the best ones.  The driver gets one number per distinct value, so at
    most one per place.  Output: the input columns plus cluster and centroid, the
    centroid being the mean of the cluster's values.
    """
    known = points.where(F.col(value).isNotNull())
    counts = known.groupBy(F.col(value).alias("value")).agg(F.count("*").alias("n")).orderBy("value").toPandas()
    k = min(max_k, len(counts))
    starts = counts["value"].to_numpy()[best_tiers(counts["value"].to_numpy(), counts["n"].to_numpy(), k)] if k else []
    above = sum(((F.col(value) < float(s)).cast("int") for s in starts), F.lit(0))
    numbered = known.withColumn("cluster", above.cast("int"))
    centroids = numbered.groupBy("cluster").agg(F.avg(value).alias("centroid"))
    return numbered.join(centroids, "cluster").select(*points.columns, "cluster", "centroid")


def _hottest_first(values: np.ndarray, max_k: int) -> np.ndarray:
    """Tier of each value, 0 for the highest, in the split with the least sum of
    squares; of equally good splits, the one with the smallest upper tiers."""
    distinct, where, weights = np.unique(-values, return_inverse=True, return_counts=True)
    n, k = len(distinct), min(max_k, len(distinct))
    if k == n:
        return where
    centred = (distinct + values.mean()).astype(np.longdouble)
    w, s, q = (np.concatenate([[0.0], np.cumsum(weights * centred ** p)]) for p in range(3))

    def run_costs(start: int) -> np.ndarray:
        """Sum of squares of the runs from ``start`` to each later end."""
        ends = np.arange(start + 1, n + 1)
        return np.maximum(q[ends] - q[start] - (s[ends] - s[start]) ** 2 / (w[ends] - w[start]), 0)

    # rest[j][i]: least cost of the values from i on in j runs.
    rest = np.full((k + 1, n + 1), np.inf)
    rest[0, n] = 0.0
    for start in range(n - 1, -1, -1):
        rest[1:, start] = (run_costs(start) + rest[:-1, start + 1:]).min(1)
    allowed, start, tiers = rest[k, 0] * (1 + 1e-9), 0, np.zeros(n, dtype=int)
    for tier in range(k):
        costs = run_costs(start)
        length = int(np.argmax(costs + rest[k - tier - 1, start + 1:] <= allowed))
        allowed -= costs[length]
        start += length + 1
        tiers[start:] = tier + 1
    return tiers[where]


def tiers_per_group(points: DataFrame, group: str, max_k: int = 5) -> DataFrame:
    """Add ``tier``, the best split of ``mean_count`` within each ``group``.

    A group holds one row per place of the gazetteer, however many incidents lie
    behind it.
    """
    ship_package(points.sparkSession)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(tier=_hottest_first(rows["mean_count"].to_numpy(), max_k))

    return points.groupBy(group).applyInPandas(split, StructType([*points.schema, StructField("tier", IntegerType())]))
