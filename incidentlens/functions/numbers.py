"""Numeric parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn a double NaN into NULL; other values pass."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str) -> Column:
    """Text as a double; unparseable text, NULL and NaN give NULL.

    Spark's cast also takes a type suffix, as in ``12d``; that is no number here.
    """
    c = _col(c)
    return nan_to_null(F.when(~c.cast("string").rlike(r"[0-9.][dDfF]\s*\z"), c.try_cast("double")))


def parse_whole_number(c: Column | str) -> Column:
    """Text read as a number and truncated toward zero to an int.

    ``2005.0`` gives 2005; text that is no number, NaN, infinities and values
    outside the int range give NULL.
    """
    return parse_number(c).try_cast("int")
