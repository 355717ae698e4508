"""Stretches with a steady level in many series at once."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from incidentlens.shipping import ship_package

LEAST_ROWS = 12
#: Relative difference below which two splits are equally good.
EQUAL = 1e-9


def best_cuts(values: np.ndarray, least: int = LEAST_ROWS) -> list[int]:
    """Where to cut a series of whole numbers, first row 0 included.

    The split with the least n·ln(SSE/n) + 2k·ln(n) counts, SSE being the squared
    differences from each stretch's mean and k the number of stretches.  Equally good
    splits go to fewer stretches, then to the earlier first cut that differs.
    """
    n = len(values)
    total = np.concatenate([[0], np.cumsum(values.astype(object))])
    squares = np.concatenate([[0], np.cumsum(values.astype(object) ** 2)])

    def spread(a: int, b: int) -> float:
        # Whole numbers up to here, so a constant stretch has a spread of exactly 0.
        return ((b - a) * (squares[b] - squares[a]) - (total[b] - total[a]) ** 2) / (b - a)

    # For the rows from each position on: the least spread in so many stretches, and its cuts.
    ends = {a: (spread(a, n), (a,)) for a in range(n) if n - a >= least or a == 0}
    best, chosen = math.inf, (0,)
    for k in range(1, max(n // least, 1) + 1):
        if k > 1:
            longer = {}
            for a in range(n - k * least + 1):
                for b in range(a + least, n - (k - 1) * least + 1):
                    found = spread(a, b) + ends[b][0]
                    if a not in longer or found < longer[a][0] * (1 - EQUAL):
                        longer[a] = (found, (a, *ends[b][1]))
            ends = longer
        sse, cuts = ends[0]
        if sse == 0:
            return list(cuts)
        score = n * math.log(sse / n) + 2 * k * math.log(n)
        if score < best - EQUAL * abs(best if math.isfinite(best) else 0):
            best, chosen = score, cuts
    return list(chosen)


def steady_stretches(panel: DataFrame) -> DataFrame:
    """The stretches of every location of a panel, with their ends, level and change."""
    ship_package(panel.sparkSession)

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("period")
        counts = series["incident_count"].to_numpy()
        cuts = best_cuts(counts)
        means = [float(part.mean()) for part in np.split(counts, cuts[1:])]
        last = [*cuts[1:], len(counts)]
        periods = series["period"].tolist()
        return pd.DataFrame({
            "location": series["location"].iloc[0], "stretch": range(1, len(cuts) + 1), "first_period": [periods[c] for c in cuts],
            "last_period": [periods[e - 1] for e in last], "months": [e - c for c, e in zip(cuts, last)], "mean_count": means,
            "change": [None, *np.diff(means).tolist()],
        })

    schema = "location string, stretch int, first_period date, last_period date, months bigint, mean_count double, change double"
    return panel.select("location", "period", "incident_count").groupBy("location").applyInPandas(split, schema)
