"""Profiling and cleaning of raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from incidentlens.functions.hashing import digest_parts, exact_digest, row_digest
from incidentlens.operators.encoding import build_dictionary, encode
from incidentlens.operators.ordering import positions, running_totals, together
from incidentlens.storage import cut_lineage, write_once


def _present(df: DataFrame, c: str) -> Column:
    """The column with NaN treated as missing (for floating columns)."""
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return F.when(~F.isnan(col), col)
    return col


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """value, count, position: non-NULL values, largest count first, ties by value."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = positions(counts, [F.desc("count"), F.asc("value")], out="position")
    return ranked.select("value", "count", F.col("position").cast("int").alias("position"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """value, position: distinct non-NULL values in code-point order."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value")).distinct()
    return positions(values, ["value"], out="position").withColumn("position", F.col("position").cast("int"))


def equal_rows_together(df: DataFrame) -> DataFrame:
    """``df`` with equal rows in one task, to be compared there.

    Most rows are different, so comparing them where they are read would only fill the
    memory of these tasks, whose share of a file may be large.
    """
    exact = [f.name for f in df.schema.fields if not isinstance(f.dataType, (DoubleType, FloatType))]
    return together(df, exact or df.columns, df.count())


def drop_duplicates(df: DataFrame) -> DataFrame:
    """One copy of each row; NULL equals NULL and NaN equals NaN."""
    return equal_rows_together(df).dropDuplicates()


#: Types other than string whose values are equal just if their texts are.
_PLAIN = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp_ntz"}


def short_rows(df: DataFrame) -> DataFrame:
    """A hash of each row, beside the columns of types that it leaves out.

    These are equal where the rows are: NULL equals NULL, NaN equals NaN and -0.0 equals 0.0.
    """
    kinds = dict(df.dtypes)
    plain = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if k in ("float", "double") else F.col(c) for c, k in kinds.items() if k in _PLAIN]
    texts = [c for c, k in kinds.items() if k == "string"]
    return df.select(exact_digest(plain, texts).alias("_hash"), *[c for c, k in kinds.items() if k not in _PLAIN | {"string"}])


def duplicate_summary(df: DataFrame) -> DataFrame:
    """rows, distinct_rows, duplicate_rows; NULL equals NULL and NaN equals NaN.

    Only short hashes are brought together, as tasks that read a large share of a file
    would hold whole rows in memory until they are sent.
    """
    rows = short_rows(df)
    groups = together(rows, rows.columns, df.count()).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is present (non-NULL, non-NaN)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _present(df, c).isNotNull()
    return df.where(cond)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: the mean of each column over its present values."""
    return df.agg(*[F.avg(_present(df, c).cast("double")).alias(c) for c in columns])


def impute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Numeric columns become double with NULL and NaN replaced by their mean.

    The means are one row, joined to every row by a broadcast cross join.
    """
    means = column_means(df, columns).select(*[F.col(c).alias(f"_mean_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(means))
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.coalesce(_present(df, c).cast("double"), F.col(f"_mean_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _present(df, c).cast("double").alias("v")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def _moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """column_name, count, mean, std, min, max in one pass over the rows."""
    rows = []
    for c in columns:
        v = _present(df, c).cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
        ))
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def describe(df: DataFrame, columns: Sequence[str], quantiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max per column, exact.

    Quartiles interpolate linearly between the order statistics around
    q·(n−1).  They are found from a per-column histogram of values and its
    running totals, so no task ever holds all values of a column; only the
    few target ranks per column are broadcast.
    """
    # One row per column, used three times below.
    moments = cut_lineage(_moments(df, columns))
    hist = _long_values(df, columns).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    cum = running_totals(hist, ["v"], keys=["column_name"], weight="n", out="cum").withColumn("cum_prev", F.col("cum") - F.col("n"))
    targets = moments.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(i).alias("qi"), (F.lit(q) * (F.col("count") - 1)).alias("h")) for i, q in enumerate(quantiles)])).alias("t"),
    ).select("column_name", "t.qi", "t.h")
    ranks = targets.select(
        "column_name", "qi", "h",
        F.explode(F.array(F.floor("h").cast("long") + 1, F.ceil("h").cast("long") + 1)).alias("rank"),
    ).distinct()
    # ranks holds at most six rows per column, so it is broadcast.
    hits = cum.join(F.broadcast(ranks), "column_name").where((F.col("cum_prev") < F.col("rank")) & (F.col("rank") <= F.col("cum")))
    q = hits.groupBy("column_name", "qi", "h").agg(
        F.min_by("v", "rank").alias("lo"), F.max_by("v", "rank").alias("hi")
    ).select("column_name", "qi", (F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo"))).alias("value"))
    wide = q.groupBy("column_name").pivot("qi", list(range(len(quantiles)))).agg(F.first("value"))
    names = [f"p{int(round(qq * 100))}" for qq in quantiles]
    return moments.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        *[F.col(str(i)).alias(n) for i, n in enumerate(names)],
        "max",
    )


def medians(counts: DataFrame, keys: Sequence[str], value: str, n: str) -> DataFrame:
    """keys, median: the exact median of ``value``, which occurs ``n`` times, per group.

    The middle ranks are found from running totals, so no task ever holds all
    values of a group.  Null values are ignored; null is a key of its own.
    """
    known = counts.where(F.col(value).isNotNull())
    cum = running_totals(known, [value], keys=keys, weight=n, out="_cum")
    sizes = known.groupBy(*keys).agg(F.sum(n).alias("_size")).select(*[F.col(k).alias(f"_{k}") for k in keys], "_size")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    # The middle values are those with at most half of the rows on either side.
    middle = cum.join(sizes, same).where((F.col("_cum") * 2 >= F.col("_size")) & ((F.col("_cum") - F.col(n)) * 2 <= F.col("_size")))
    return middle.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias("median"))


def approx_summary(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """statistic, value: exact count, mean, std, min, max and approximate
    quartiles (``percentile_approx``, rank error about 1/accuracy)."""
    v = _present(df, column).cast("double")
    row = df.select(v.alias("v")).agg(
        F.count("v").cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.max("v").alias("max"),
    )
    stats = F.array(
        *[F.struct(F.lit(n).alias("statistic"), e.alias("value")) for n, e in [
            ("count", F.col("count")), ("mean", F.col("mean")), ("std", F.col("std")), ("min", F.col("min")),
            ("25%", F.col("q")[0]), ("50%", F.col("q")[1]), ("75%", F.col("q")[2]), ("max", F.col("max")),
        ]]
    )
    return row.select(F.inline(stats))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """col_a, col_b, corr for every ordered pair, over rows where both are
    present; zero variance or fewer than two rows give NULL, not an error."""
    exprs = []
    for a in columns:
        for b in columns:
            x = _present(df, a).cast("double")
            y = _present(df, b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            xx, yy = F.when(both, x), F.when(both, y)
            sxy = F.regr_sxy(yy, xx)
            r = F.try_divide(sxy, F.sqrt(F.regr_sxx(yy, xx) * F.regr_syy(yy, xx)))
            exprs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("corr")))
    return df.agg(F.array(*exprs).alias("m")).select(F.inline("m"))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-NULL and NULL counts; with table row and
    duplicate-row counts repeated on each row."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(_present(df, c)).alias(c) for c in df.columns],
    )
    dup = duplicate_summary(df).select(F.col("duplicate_rows"))
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"), F.col(f"`{f.name}`").alias("non_null")) for f in df.schema.fields]
    )
    per_col = counts.select(F.col("_rows").alias("row_count"), F.inline(entries))
    return per_col.crossJoin(dup).select(
        "column_name", "spark_type", "non_null",
        (F.col("row_count") - F.col("non_null")).alias("null_count"),
        "row_count", "duplicate_rows",
    )


def fingerprint(df: DataFrame) -> DataFrame:
    """fingerprint, row_count: a text digest of the multiset of rows.

    Each row's md5 is split into four 32-bit parts that are summed exactly
    (decimal), so the result ignores row order and partitioning but changes
    when any row is added, removed or changed.
    """
    parts = digest_parts(row_digest(df.columns))
    sums = df.select(*[p.alias(f"p{i}") for i, p in enumerate(parts)]).agg(
        F.count(F.lit(1)).alias("row_count"), *[F.coalesce(F.sum(f"p{i}"), F.lit(0)).alias(f"s{i}") for i in range(4)]
    )
    text = F.sha2(F.concat_ws(":", F.col("row_count").cast("string"), *[F.col(f"s{i}").cast("string") for i in range(4)]), 256)
    return sums.select(text.alias("fingerprint"), "row_count")


def clean_table(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, impute numeric means, encode text columns as codes.

    Returns the cleaned table (input column order) and the code dictionary.
    Means, dictionary and output all start from the distinct rows, which are
    therefore written once.
    """
    distinct = write_once(drop_duplicates(df), "distinct_rows")
    imputed = impute_means(distinct, numeric)
    # Imputing leaves text as it is, so the codes need neither the means nor a join with them.
    dictionary = build_dictionary(distinct, text)
    return encode(imputed, dictionary, text), dictionary
