"""Risk bands and map colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Thresholds of the observed-mean bands and of the predicted-count bands.
OBSERVED_THRESHOLDS = (50.0, 150.0)
PREDICTED_THRESHOLDS = (50.0, 120.0)

# Colour of each band on the risk map and the gauge.
BAND_COLORS = {"Low": "green", "Medium": "orange", "High": "red"}

# Marker colours of hotspot tiers, taken in turn by tier number.
TIER_COLORS = ("red", "orange", "yellow", "green", "blue", "purple", "cadetblue")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_band(value: Column | str, low: float, high: float) -> Column:
    """Low below ``low``, Medium below ``high``, else High; NULL stays NULL."""
    v = _col(value)
    return F.when(v.isNull() | F.isnan(v), F.lit(None).cast("string")).when(v < low, "Low").when(v < high, "Medium").otherwise("High")


def observed_band(mean_count: Column | str, thresholds=OBSERVED_THRESHOLDS) -> Column:
    return risk_band(mean_count, *thresholds)


def clamp_prediction(pred: Column | str) -> Column:
    """Predicted counts are never negative."""
    return F.greatest(_col(pred).cast("double"), F.lit(0.0))


def predicted_band(pred: Column | str, thresholds=PREDICTED_THRESHOLDS) -> Column:
    """Band of a prediction, from the clamped but unrounded value."""
    return risk_band(clamp_prediction(pred), *thresholds)


def band_color(band: Column | str) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in BAND_COLORS.items() for x in kv])
    return mapping[_col(band)]


def tier_color(cluster: Column | str) -> Column:
    palette = F.array(*[F.lit(c) for c in TIER_COLORS])
    return F.element_at(palette, F.pmod(_col(cluster), F.lit(len(TIER_COLORS))) + 1)
