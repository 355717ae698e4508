"""Dictionary encoding: categories to 0-based codes in code-point order.

A dictionary is a DataFrame (column_name, value, code).  Codes are dense
ranks of the distinct values of each column, NULL taken as the text ``nan``;
Spark compares strings by UTF-8 bytes, which is code-point order.  Codes are
assigned with ``ordering.positions``, so even dictionaries of identifiers
(one value per row) are ranked across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.functions.text import category_text, null_if_token
from incidentlens.operators.ordering import positions
from incidentlens.storage import cut_lineage

#: Largest dictionary of one column that every executor may hold, and what one of its
#: entries takes there, long texts left out.
BROADCAST_BYTES, ENTRY_BYTES = 32 << 20, 48


def category_values(df: DataFrame, columns: Sequence[str], tokens_as_missing: bool = False) -> DataFrame:
    """Distinct (column_name, value) pairs, NULL as ``nan``.

    With ``tokens_as_missing`` the missing-value tokens of exports (empty,
    ``NA``, ``None`` ...) also count as missing.
    """
    def text(c: str):
        v = F.col(c).cast("string")
        return category_text(null_if_token(v) if tokens_as_missing else v)

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).distinct()


def build_dictionary(df: DataFrame, columns: Sequence[str], tokens_as_missing: bool = False) -> DataFrame:
    """(column_name, value, code) for each listed column, codes from 0."""
    values = category_values(df, columns, tokens_as_missing)
    ranked = positions(values, ["value"], keys=["column_name"], out="position")
    # Every column that is encoded reads it again.
    return cut_lineage(ranked.select("column_name", "value", (F.col("position") - 1).cast("int").alias("code")))


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    suffix: str = "",
    tokens_as_missing: bool = False,
) -> DataFrame:
    """Replace (or, with ``suffix``, add beside) each column by its code.

    Each column joins its slice of the dictionary on the value, or on its digest if
    the texts are long.  Small slices are broadcast, so that only columns with very many
    values shuffle the rows; these come last, when the other columns are short codes.
    """
    sums = dictionary.groupBy("column_name").agg(F.count("*").alias("values"), F.sum(F.octet_length("value")).alias("bytes"))
    found = sums.collect()
    entry = {r["column_name"]: ENTRY_BYTES * r["values"] for r in found}
    texts = {r["column_name"]: ENTRY_BYTES * r["values"] + r["bytes"] for r in found}
    out = df
    for c in sorted(columns, key=lambda c: texts.get(c, 0)):
        v = F.col(c).cast("string")
        key = category_text(null_if_token(v) if tokens_as_missing else v)
        small = entry.get(c, 0) <= BROADCAST_BYTES
        by = F.md5 if small and texts.get(c, 0) > BROADCAST_BYTES else lambda value: value
        d = dictionary.where(F.col("column_name") == c).select(by(F.col("value")).alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.withColumn(f"_k_{c}", by(key)).join(F.broadcast(d) if small else d, F.col(f"_k_{c}") == F.col(f"_v_{c}"), "left")
        target = f"{c}{suffix}"
        out = out.withColumn(target, F.col(f"_code_{c}")).drop(f"_k_{c}", f"_v_{c}", f"_code_{c}")
    return out.select(*df.columns, *[f"{c}{suffix}" for c in columns if suffix])


def decode(df: DataFrame, code_col: str, dictionary: DataFrame | None, out: str = "location") -> DataFrame:
    """Names for codes from the dictionary that encoded them.

    A code missing from the dictionary, or no dictionary at all, gives the
    code written as decimal text.
    """
    if dictionary is None:
        return df.withColumn(out, F.col(code_col).cast("string"))
    d = dictionary.select(F.col("code").alias("_dcode"), F.col("value").alias("_dvalue"))
    joined = df.join(d, F.col(code_col) == F.col("_dcode"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_dvalue"), F.col(code_col).cast("string"))).drop("_dcode", "_dvalue")


def mapping_join(df: DataFrame, code_col: str, code_table: DataFrame, out: str = "mapped_name") -> DataFrame:
    """Left-join names of an external (value, code) table on the code.

    Every row is kept once per matching code row; unmatched codes get NULL.
    """
    t = code_table.select(F.col("code").alias("_mcode"), F.col("value").alias(out))
    return df.join(t, F.col(code_col) == F.col("_mcode"), "left").drop("_mcode")
