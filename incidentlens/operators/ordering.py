"""Positions and running totals in a global order, without a single-task sort.

A window with no partition key sends every row to one task.  Instead rows
are range-partitioned on the order, materialised once (so the partition of
each row is fixed, even if executors are lost and work reruns), numbered
within their range, and shifted by the totals of the ranges before them.
Only one row per range crosses to the offset step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incidentlens.storage import cut_lineage


#: Rows that one task gathers at most, about.
TASK_ROWS = 250_000


def together(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows, with rows equal in ``keys`` in one task.

    The number of tasks grows with the rows, so what each of them holds doesn't.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *keys)


def _cols(cs: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    weight: Column | str | None = None,
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the running sum of ``weight`` (1 per row when None) in
    ``order``, restarting for each value of ``keys``; inclusive of the row.

    With ``weight=None`` this is the 1-based row position (``row_number``).
    Ties in ``order`` are broken arbitrarily, so give a total order when
    positions must repeat exactly.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    key_cols = [F.col(k) for k in keys]
    w_value = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    ranged = (
        df.withColumn("_w", w_value)
        .repartitionByRange(n, *key_cols, *order_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    ranged = cut_lineage(ranged)
    local_w = Window.partitionBy("_range", *keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum("_w").over(local_w))
    totals = ranged.groupBy("_range", *keys).agg(F.sum("_w").alias("_range_total"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *keys, F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    cond = [local["_range"] == offsets["_range"]] + [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond, "inner")
    keep = [local[c] for c in df.columns]
    return joined.select(*keep, (offsets["_offset"] + local["_local"]).alias(out))


def positions(df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = (), out: str = "position") -> DataFrame:
    """1-based position of each row in ``order`` within ``keys``."""
    return running_totals(df, order, keys, None, out)
