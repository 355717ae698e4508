"""Display text for maps and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column | str) -> Column:
    """A number with exactly one decimal, rounding its exact binary value half
    to even, and no thousands separator."""
    x = F.col(x) if isinstance(x, str) else x
    return _format_one_decimal(x)


def _format_one_decimal(x: Column) -> Column:
    # format_number with a pattern string uses DecimalFormat(HALF_EVEN) on the
    # exact value of the double, which is how Python's "{:.1f}" rounds.
    return F.call_function("format_number", x.cast("double"), F.lit("0.0"))


def hotspot_popup(location: Column | str, mean_count: Column | str) -> Column:
    loc = F.col(location) if isinstance(location, str) else location
    return F.concat(F.lit("<b>"), loc, F.lit("</b><br>Avg Crimes: "), _format_one_decimal(F.col(mean_count) if isinstance(mean_count, str) else mean_count))


def risk_popup(location: Column | str, band: Column | str, mean_count: Column | str) -> Column:
    loc = F.col(location) if isinstance(location, str) else location
    b = F.col(band) if isinstance(band, str) else band
    m = F.col(mean_count) if isinstance(mean_count, str) else mean_count
    return F.concat(F.lit("<b>"), loc, F.lit("</b><br>Risk: "), b, F.lit("<br>Avg Crimes: "), _format_one_decimal(m))


def feature_popup(location: Column | str, count: Column | str) -> Column:
    loc = F.col(location) if isinstance(location, str) else location
    n = F.col(count) if isinstance(count, str) else count
    return F.concat(loc, F.lit(" — Crimes: "), n.cast("string"))
