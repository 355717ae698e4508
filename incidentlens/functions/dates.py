"""Date and period expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings of an occurrence time, tried in this order; two-digit
# fields, 24-hour clock, a missing time is midnight.
OCCURRENCE_FORMATS = ("MM-dd-yyyy HH:mm", "MM-dd-yyyy", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")

_FIELDS = {"yyyy": r"\d{4}", "MM": r"\d{2}", "dd": r"\d{2}", "HH": r"\d{2}", "mm": r"\d{2}", "ss": r"\d{2}"}
_TOKEN = re.compile("|".join(sorted(_FIELDS, key=len, reverse=True)))


def _pattern_regex(fmt: str) -> tuple[str, dict[str, int]]:
    """Anchored regex for one date pattern, and where each field starts in a text that fits."""
    regex, starts, pos = [], {}, 0
    for m in _TOKEN.finditer(fmt):
        regex.append(re.escape(fmt[pos : m.start()]))
        regex.append(_FIELDS[m.group()])
        starts.setdefault(m.group(), m.start() + 1)
        pos = m.end()
    regex.append(re.escape(fmt[pos:]))
    return "^" + "".join(regex) + r"\z", starts


def parse_with_formats(text: Column | str, formats: Sequence[str] = OCCURRENCE_FORMATS) -> Column:
    """Parse text as ``timestamp_ntz`` with the first format that fits it whole.

    A format fits when the untrimmed text matches its exact shape and the
    fields form a real date and time; anything else, NULL included, gives
    NULL.  No time zone is involved.  Fields have a fixed width, so each is cut
    out by its position; the shape is matched once per format.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = []
    for fmt in formats:
        regex, starts = _pattern_regex(fmt)

        def part(name: str, default: int) -> Column:
            if name not in starts:
                return F.lit(default)
            return F.substring(text, starts[name], len(name)).cast("int")

        stamp = F.try_make_timestamp_ntz(
            part("yyyy", 1), part("MM", 1), part("dd", 1), part("HH", 0), part("mm", 0), part("ss", 0)
        )
        parsed.append(F.when(text.rlike(regex), stamp))
    return F.coalesce(*parsed)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(ts.cast("date"), "month")


def period_from_parts(year: Column | str, month: Column | str | int = 1) -> Column:
    """First day of (year, month); invalid parts give NULL instead of an error."""
    year = F.col(year) if isinstance(year, str) else year
    month = F.lit(month) if isinstance(month, int) else (F.col(month) if isinstance(month, str) else month)
    return F.try_make_timestamp_ntz(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")


def month_sin(month: Column | str) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.sin(month.cast("double") * F.lit(2 * math.pi / 12))


def month_cos(month: Column | str) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.cos(month.cast("double") * F.lit(2 * math.pi / 12))


def month_label(period: Column | str) -> Column:
    """Three-letter English month and four-digit year, such as ``Jan 2025``."""
    return F.date_format(F.col(period) if isinstance(period, str) else period, "MMM yyyy")


def iso_date(period: Column | str) -> Column:
    return F.date_format(F.col(period) if isinstance(period, str) else period, "yyyy-MM-dd")
