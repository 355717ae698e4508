"""Profiles of any range of months from small mergeable sketches.

Each month keeps one row per column, with sketches of its values and of how many
differ.  Ranges are profiled by merging these rows; the incidents are not read
again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_start
from incidentlens.functions.numbers import nan_to_null
from incidentlens.operators.panel import with_occurrence

#: Binary logarithm of the buckets that estimate distinct counts (error about 1.6 %).
DISTINCT_BITS = 12
#: Size of the sketches of values (a quartile's rank is off by about 0.5 %).
VALUE_SIZE = 800


def month_sketches(incidents: DataFrame, labels: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """period, column_name, records, present, total, least, greatest, distinct_sketch, value_sketch.

    ``labels`` get distinct counts only, ``numbers`` also quartiles.  Incidents whose
    date cannot be read belong to no month.  Tables of several deliveries can be
    appended to each other, also where they share months.
    """
    dated = with_occurrence(incidents).select(
        month_start("occurred_at").alias("period"), *[F.col(c).cast("string").alias(c) for c in labels],
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in numbers],
    ).where("period is not null")
    rows = []
    for c in (*labels, *numbers):
        number = F.col(c) if c in numbers else F.lit(None).cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.count("*").alias("records"), F.count(c).alias("present"),
            F.sum(number).alias("total"), F.min(number).alias("least"), F.max(number).alias("greatest"),
            F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_BITS).alias("distinct_sketch"),
            (F.kll_sketch_agg_double(c, VALUE_SIZE) if c in numbers else F.lit(None).cast("binary")).alias("value_sketch"),
        ))
    return dated.groupBy("period").agg(F.array(*rows).alias("rows")).select("period", F.inline("rows"))


def range_profiles(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """range_start, range_end, column_name, records, present, distinct_values, mean, min, p25, p50, p75, max.

    ``ranges`` has the first and last month of each range, ``range_start`` and
    ``range_end``.  Distinct values and quartiles are estimates, the rest is exact.
    A range without incidents has no rows; a column without values has NULL
    statistics.
    """
    months = ranges.select("range_start", "range_end").distinct().where("range_start <= range_end").withColumn(
        "period", F.explode(F.sequence("range_start", "range_end", F.expr("interval 1 month")))
    )
    merged = sketches.join(months, "period").groupBy("range_start", "range_end", "column_name").agg(
        F.sum("records").alias("records"), F.sum("present").alias("present"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"),
        F.sum("total").alias("total"), F.min("least").alias("least"), F.max("greatest").alias("greatest"),
        F.kll_merge_agg_double(F.when(F.col("least").isNotNull(), F.col("value_sketch")), VALUE_SIZE).alias("value_sketch"),
    )
    quartile = lambda q: F.when(F.col("least").isNotNull(), F.kll_sketch_get_quantile_double("value_sketch", F.lit(q)))
    return merged.select(
        "range_start", "range_end", "column_name", "records", "present", F.hll_sketch_estimate("distinct_sketch").alias("distinct_values"),
        F.try_divide("total", "present").alias("mean"), F.col("least").alias("min"),
        *[quartile(q).alias(f"p{int(100 * q)}") for q in (0.25, 0.5, 0.75)], F.col("greatest").alias("max"),
    )
