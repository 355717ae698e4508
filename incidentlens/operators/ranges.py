"""Ranges around forecasts, from how wrong forecasts of held-out months were."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators import booster
from incidentlens.operators.forecast import N_FEATURES, future_counts, restore
from incidentlens.shipping import ship_package

ERROR_SCHEMA = "location string, step int, predicted double, actual double"


def held_out_forecasts(models: DataFrame, inputs: DataFrame, horizon: int) -> DataFrame:
    """What each model says up to ``horizon`` steps ahead of every held-out month, beside
    what came.  No model was fitted on any of these months."""
    ship_package(models.sparkSession)
    months = inputs.where("is_test and x is not null").groupBy(F.col("location").alias("_of")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "x", "actual"))).alias("months")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for m in batch.to_dict("records"):
                forest, actual = booster.from_record(m), [r["actual"] for r in m["months"]]
                for i, month in enumerate(m["months"]):
                    recent = np.array(month["x"], dtype=np.float64).reshape(-1, N_FEATURES)
                    ahead = restore(future_counts(forest, recent, min(horizon, len(actual) - i)), m["lo_count"], m["hi_count"])
                    rows += [(m["location"], step + 1, float(p), actual[i + step]) for step, p in enumerate(ahead)]
            yield pd.DataFrame(rows, columns=["location", "step", "predicted", "actual"])

    return models.join(months, F.col("location").eqNullSafe(F.col("_of"))).drop("_of").mapInPandas(run, ERROR_SCHEMA)


def error_bounds(errors: DataFrame, share: float) -> DataFrame:
    """Per step the errors, in units of ``spread``, that bound ``share`` of them.

    As many errors lie below as above.  One more error than there are is counted, as the
    next one is as likely to be the largest as any.
    """
    tail = (1 - share) / 2
    ratio = (F.col("actual") - F.col("predicted")) / F.col("spread")
    # As a share of all errors, the place of the lower bound from the lowest one.
    counts = {r["step"]: r["count"] for r in errors.groupBy("step").count().collect()}
    bounds = []
    for step, n in sorted(counts.items()):
        low = int((n + 1) * tail) / n
        below, above = errors.where(F.col("step") == step).agg(F.percentile_approx(ratio, [low, 1 - low], 100_000)).first()[0]
        bounds.append((step, min(below, 0.0), max(above, 0.0)))
    return errors.sparkSession.createDataFrame(bounds, "step int, below double, above double")
