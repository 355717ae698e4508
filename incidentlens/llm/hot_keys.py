"""Lookups that stay spread over all tasks when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot if more than one in so many rows has it; so there are fewer hot keys than this.
HOT_KEYS = 1000


def look_up(rows: DataFrame, found: DataFrame, keys: list[str], copies: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``found``, which has one row per key.

    ``copies`` is the column of ``found`` that says how many rows have the key, and
    ``total`` the number of all rows.  The few hot keys are broadcast, so their rows stay
    in the tasks that read them; only the other rows are shuffled by key.
    """
    hot = F.col(copies) * HOT_KEYS > total
    often = found.where(hot)
    rest = rows.join(F.broadcast(often.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(often), keys).unionByName(rest.join(found.where(~hot), keys)).drop(copies)
