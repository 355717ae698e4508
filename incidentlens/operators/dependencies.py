"""Which columns determine which others, and with how many exceptions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.storage import cut_lineage


def _exceptions(rows: DataFrame, columns: Sequence[str], wanted: list[tuple[str, str, str]], most: float) -> DataFrame:
    """``(determinant, dependent, records, exceptions)`` of the wanted triples whose share
    of exceptions is at most ``most``; a triple names one column twice or two columns,
    then the dependent one.

    Each determinant parts the records into groups; all but the most frequent value of a
    group are exceptions.  ``rows`` holds the values of ``columns`` as one array and how
    often they occur together.
    """
    at = {c: n for n, c in enumerate(columns)}
    triples = F.explode(F.array(*[F.struct(*[F.lit(at[c]).alias(k) for k, c in zip("ijk", triple)]) for triple in wanted]))
    seen = rows.select("held", "n", triples.alias("t")).select("t.*", "n", *[F.get("held", F.col(f"t.{k}")).alias(v) for k, v in zip("ijk", ("first", "second", "value"))])
    counts = seen.dropna().groupBy("i", "j", "k", "first", "second", "value").agg(F.sum("n").alias("n"))
    groups = counts.groupBy("i", "j", "k", "first", "second").agg(F.sum("n").alias("records"), F.max("n").alias("main"))
    found = groups.groupBy("i", "j", "k").agg(F.sum("records").alias("records"), F.sum(F.col("records") - F.col("main")).alias("exceptions"))
    name = lambda c: F.get(F.array(*map(F.lit, columns)), F.col(c))
    determinant = F.when(F.col("i") == F.col("j"), name("i")).otherwise(F.concat(name("i"), F.lit(","), name("j")))
    return found.where(F.col("exceptions") <= F.col("records") * most).select(determinant.alias("determinant"), name("k").alias("dependent"), "records", "exceptions")


def column_dependencies(rows: DataFrame, columns: Sequence[str], key: str, most: float = 0.1) -> DataFrame:
    """Single columns and pairs of columns that determine another column.

    Rows that share ``key`` count once.  Values compare as stored; a record counts where
    all columns of a dependency have a value.  A pair is left out if one of its columns
    alone determines the same column, so such pairs aren't even counted.
    """
    # A digest stands for each value, as texts may be long.
    once = rows.select(key, *[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in columns]).dropDuplicates([key])
    counted = cut_lineage(once.groupBy(*columns).agg(F.count("*").alias("n")).select(F.array(*columns).alias("held"), "n"))
    single = cut_lineage(_exceptions(counted, columns, [(a, a, b) for a in columns for b in columns if a != b], most))
    known = {(r["determinant"], r["dependent"]) for r in single.select("determinant", "dependent").collect()}
    pairs = [
        (a, b, c) for a, b in combinations(columns, 2) for c in columns if c not in (a, b) and (a, c) not in known and (b, c) not in known
    ]
    found = single.unionByName(_exceptions(counted, columns, pairs, most)) if pairs else single
    return found.withColumn("exception_share", F.col("exceptions") / F.col("records"))
