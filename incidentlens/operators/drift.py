"""Whether the values of categorical columns shift from what they were before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.dates import month_start
from incidentlens.functions.text import null_if_token
from incidentlens.storage import cut_lineage

MONTHS = 12
#: Standard deviations beyond which a shift is no chance.
DEVIATIONS = 4.0
#: Values of which a month should have fewer records than this are taken together.
LEAST_EXPECTED = 5
RARE = "rare values"


def value_shifts(records: DataFrame, columns: Sequence[str], arrived: str = "reported_at", months: int = MONTHS, deviations: float = DEVIATIONS) -> DataFrame:
    """``(column_name, period, records, shifted_share, deviation, drifted, most_changed, change)``.

    Each month of arrival is compared with all records of the ``months`` months before,
    so records that arrive late change no earlier row.  ``shifted_share`` is the share of
    the month's records that would need another value to match them.  ``deviation`` says
    how far a likelihood-ratio test lies above what chance brings, in standard
    deviations; it is NULL for a column with one value.  ``most_changed`` is the value
    whose share changed most, NULL being the missing value.  Months without a full
    baseline, or without records, have no row.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), null_if_token(c).alias("value")) for c in columns]))
    counts = cut_lineage(
        records.select(month_start(arrived).alias("month"), values.alias("held")).where("month is not null")
        .groupBy("held.column_name", "month", "held.value").agg(F.count("*").alias("n"))
    )
    first, last = counts.agg(F.add_months(F.min("month"), months), F.max("month")).first()
    # Each count serves its own month, and the baselines of the months after it.
    served = counts.select("*", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("later")).withColumn("period", F.add_months("month", F.col("later")))
    sides = [F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("before")]
    seen = served.where(F.col("period").between(F.lit(first), F.lit(last))).groupBy("column_name", "period", "value").agg(*sides)
    totals = seen.groupBy("column_name", "period").agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before")).where("all_now > 0 and all_before > 0")

    both = F.col("now") + F.col("before")
    part = F.col("all_now") / (F.col("all_now") + F.col("all_before"))
    rare = both * part < LEAST_EXPECTED
    cells = seen.join(totals, ["column_name", "period"]).groupBy(
        "column_name", "period", "all_now", "all_before", rare.alias("rare"), F.when(rare, F.lit(RARE)).otherwise(F.col("value")).alias("value")
    ).agg(F.sum("now").alias("now"), F.sum("before").alias("before"))

    surprise = lambda n, expected: F.when(n > 0, n * F.ln(n / expected)).otherwise(0.0)
    change = F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before")
    ranked = F.struct((-F.round(F.abs(change), 9)).alias("order"), "value", change.alias("change"))
    tested = cells.groupBy("column_name", "period", F.col("all_now").alias("records")).agg(
        (F.sum(F.abs(change)) / 2).alias("shifted_share"),
        (2 * F.sum(surprise(F.col("now"), both * part) + surprise(F.col("before"), both * (1 - part)))).alias("ratio"),
        (F.count("*") - 1).alias("freedom"), F.min(ranked).alias("top"),
    )
    return tested.select(
        "column_name", "period", "records", "shifted_share", _deviation(F.col("ratio"), F.col("freedom")).alias("deviation"), "top"
    ).select(
        "column_name", "period", "records", "shifted_share", "deviation", F.coalesce(F.col("deviation") > deviations, F.lit(False)).alias("drifted"),
        F.col("top.value").alias("most_changed"), F.col("top.change").alias("change"),
    )


def _deviation(ratio: Column, freedom: Column) -> Column:
    """A chi-square value in standard deviations, by the cube root that makes it normal."""
    spread = 2 / (9 * freedom)
    return F.when(freedom > 0, (F.cbrt(F.greatest(ratio, F.lit(0.0)) / freedom) - (1 - spread)) / F.sqrt(spread))
