"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that a CSV export uses for a missing value; compared exactly, untrimmed.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text standing for a missing category inside a code dictionary.
MISSING_CATEGORY = "nan"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str) -> Column:
    """NULL when the text is one of the missing-value tokens, else the text."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def title_case_runs(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of every run of letters.

    Unlike ``initcap`` any non-letter (``&``, ``(``, ``-``, digits) starts a
    new run, so ``A&N ISLANDS`` becomes ``A&N Islands``.  Spaces are kept.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<=\P{L})")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.array_join(capped, "")


def category_text(c: Column | str) -> Column:
    """A category as dictionary text: NULL becomes ``nan``."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING_CATEGORY))


def squeeze_spaces(c: Column | str) -> Column:
    """Drop white space at both ends and turn each inner run into one space;
    white space is Unicode's."""
    return F.regexp_replace(strip_spaces(c), r"(?U)\s+", " ")


def strip_spaces(c: Column | str) -> Column:
    """Drop white space, Unicode's included, at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")
