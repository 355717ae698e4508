"""Exact Shapley attribution of per-location scores to seven features.

Each explained sequence is summarised by the mean of every scaled feature
over its window; the payoff of a feature subset S is the mean score over the
background rows of the point taking S from the explained summary and the
other features from the background row.  With seven features all 128 subsets
are enumerated, so the values are exact (Lundberg and Lee 2017, with the
interventional payoff).  Every training sequence of a location is explained,
and all of them are the background.  Work is grouped per location; a group holds
one row per period of its series.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.operators.sequences import MEAN_NAMES

FEATURE_LABELS = ("count", "lag1", "lag2", "lag3", "trend_index", "month_sin", "month_cos")
MAX_FEATURES = 12

ATTRIBUTION_SCHEMA = "location string, target_period date, feature string, phi double"


def _weights(m: int) -> np.ndarray:
    return np.array([factorial(s) * factorial(m - s - 1) / factorial(m) for s in range(m)])


def exact_shapley(explained: np.ndarray, background: np.ndarray, score: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """phi[e, j] for every explained row e and feature j.

    payoff(S) = mean_b score(x_S, b_{not S}); phi_j = Σ_S w(|S|)·(payoff(S ∪ j) − payoff(S)).
    """
    n_e, m = explained.shape
    if m > MAX_FEATURES:
        raise ValueError(f"exact enumeration handles at most {MAX_FEATURES} features, got {m}")
    masks = np.array(list(product([0, 1], repeat=m)), dtype=bool)  # 2^m × m
    n_b = background.shape[0]
    # rows: (e, mask, b) → mixed point
    mixed = np.where(masks[None, :, None, :], explained[:, None, None, :], background[None, None, :, :])
    values = score(mixed.reshape(-1, m)).reshape(n_e, masks.shape[0], n_b).mean(axis=2)
    index = {tuple(mk): i for i, mk in enumerate(masks)}
    w = _weights(m)
    phi = np.zeros((n_e, m))
    for i, mk in enumerate(masks):
        size = int(mk.sum())
        for j in range(m):
            if not mk[j]:
                with_j = mk.copy()
                with_j[j] = True
                phi[:, j] += w[size] * (values[:, index[tuple(with_j)]] - values[:, i])
    return phi


def attribute(summaries: DataFrame, models: DataFrame | None, scorer_for: Callable) -> DataFrame:
    """Shapley values per explained sequence and feature.

    ``summaries`` has location, target_period and the mean columns;
    ``scorer_for(model_record)`` returns a function scoring summaries (rows of
    seven means).  With ``models`` the scorer is built from each location's
    model row, joined per location by a co-grouped call.
    """
    from incidentlens.shipping import ship_package

    ship_package(summaries.sparkSession)
    cols = list(MEAN_NAMES)

    def solve(location, pdf: pd.DataFrame, model: pd.DataFrame | None) -> pd.DataFrame:
        ex_rows = pdf.sort_values("target_period")
        if len(ex_rows) == 0:
            return pd.DataFrame(columns=["location", "target_period", "feature", "phi"])
        record = None if model is None or len(model) == 0 else model.iloc[0].to_dict()
        solver = scorer_for(record)
        ex = ex_rows[cols].to_numpy(np.float64)
        phi = solver.shapley(ex, ex) if hasattr(solver, "shapley") else exact_shapley(ex, ex, solver)
        periods = np.repeat(ex_rows["target_period"].to_numpy(), len(cols))
        return pd.DataFrame({
            "location": location,
            "target_period": periods,
            "feature": np.tile(np.array(FEATURE_LABELS), len(ex_rows)),
            "phi": phi.reshape(-1),
        })

    # An explicit partition count keeps adaptive execution from folding the
    # small per-location groups into one task.
    parts = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summaries = summaries.repartition(parts, "location")
    if models is None:
        def one(key, pdf):
            return solve(key[0], pdf, None)
        return summaries.groupBy("location").applyInPandas(one, ATTRIBUTION_SCHEMA)

    def both(key, pdf, mdf):
        return solve(key[0], pdf, mdf)

    models = models.repartition(parts, "location")
    return summaries.groupBy("location").cogroup(models.groupBy("location")).applyInPandas(both, ATTRIBUTION_SCHEMA)


def importance_ranking(attributions: DataFrame) -> DataFrame:
    """mean |phi| per (location, feature), ranked 1 = largest, ties by the
    feature order."""
    order = F.create_map(*[F.lit(x) for i, f in enumerate(FEATURE_LABELS) for x in (f, i)])
    means = attributions.groupBy("location", "feature").agg(F.avg(F.abs("phi")).alias("mean_abs"))
    w = Window.partitionBy("location").orderBy(F.desc("mean_abs"), order[F.col("feature")])
    return means.select("location", "feature", "mean_abs", F.row_number().over(w).cast("int").alias("rank"))


class BoosterScorer:
    """Scores a summary by repeating it across the window and predicting;
    its Shapley values come from the per-leaf closed form, which equals the
    enumeration over all feature subsets."""

    def __init__(self, record, window: int):
        from incidentlens.operators import booster

        self.forest = booster.from_record(record)
        self.window = window

    def __call__(self, summaries: np.ndarray) -> np.ndarray:
        from incidentlens.operators import booster

        return booster.predict(self.forest, np.tile(summaries, (1, self.window)))

    def shapley(self, explained: np.ndarray, background: np.ndarray) -> np.ndarray:
        from incidentlens.operators import booster

        m = explained.shape[1]
        groups = np.tile(np.arange(m), self.window)
        return booster.interventional_shapley(
            self.forest, np.tile(explained, (1, self.window)), np.tile(background, (1, self.window)), groups
        )


def booster_scorer(window: int):
    """Builds a ``BoosterScorer`` from each location's model row."""

    def build(record):
        return BoosterScorer(record, window)

    return build
