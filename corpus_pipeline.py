"""Turn the table of documents into clean, tokenised training text.

Each stage reads what its predecessor wrote, in this order: language
identification, removal of repeated passages, removal of near copies, removal
of benchmark text, tokenisation.  An empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import bpe, decontaminate, language, lines, simhash
from incidentlens.llm.blocks import spare_name, written
from incidentlens.llm.jobs import token_ranks
from incidentlens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach.

    Each row is judged by its own text, so repeated ids and rows without one don't
    matter.  A text that is null, empty or without letters has no language and goes.
    """
    key = spare_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest")))
    found = language.identify(keyed, language.fit_languages(docs), key).where("rejected")
    return keyed.join(found.select(key), key, "left_anti").select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one.

    All rows stay.  Those without an id keep their text, and rows that share an id
    count as copies of one document.
    """
    cleaned = lines.remove_repeated_chunks(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies.

    Rows equal in id and text are one document.  A document without an id comes after
    those with one.  Rows that share only their id stay if any of them is the first of
    its group.
    """
    number, digest = (spare_name(docs.columns, n) for n in ("number", "digest"))
    late = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    keyed = docs.withColumn(number, F.coalesce(F.col("doc_id").cast("long"), late)).withColumn(digest, F.xxhash64("text"))
    groups = simhash.near_duplicates(keyed, number)
    copies = groups.groupBy(number).agg(F.max(F.col(number) == F.col("component_id")).alias("first")).where("not first")
    # One shuffle of the texts serves both steps.
    single = keyed.repartition(number).dropDuplicates([number, digest])
    return single.join(copies.select(number), number, "left_anti").select(*docs.columns)


def benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark passages, each judged by its own text."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document that is left; a null text has none."""
    return bpe.encode(docs, token_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", known_language),
    ("repeated passages", repeated_passages),
    ("near copies", near_copies),
    ("benchmark text", benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
