"""Whole jobs over the training tables: ``(spark, data_dir) -> DataFrame``.

Each reads every row of its table and applies one operator with the settings
used in production.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.llm import bpe, decontaminate, language, lines, manifest, packing, passages, quality, search, simhash, urls, vectors
from incidentlens.llm.blocks import written
from incidentlens.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
GOOD_SCORE = 0.3
URL_RULES = (
    urls.Rule("net", "/", "block"),
    urls.Rule("example.net", "/en/", "allow"),
    urls.Rule("example.com", "/de/", "block"),
    urls.Rule("org", "/fr/", "allow"),
)


def id_remainder(id_col: str, divisor: int) -> Column:
    """A fixed draw from an id, for held-out rows."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(divisor))


def token_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks from a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed matrices of token ids."""
    return packing.pack_texts(read_table(spark, data_dir, "documents"), token_ranks(), token_type="<u2")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    featured = written(quality.with_features(read_table(spark, data_dir, "documents")), "text-features")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    model = quality.fit_quality(featured, read_table(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(featured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with checksums of both results."""
    ranks = token_ranks()
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    report = decontaminate.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return report.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 3) == 1, F.lit(False))
    found = language.identify(docs, language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that stand elsewhere."""
    return lines.remove_repeated_chunks(read_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages of 35 words are gone."""
    cleaned = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    kept = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return cleaned.select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["words"]).alias("n_removed"),
        F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"), "removed",
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash tree over all documents, checked against a copy in which the text of every
    third document has lost its capitals."""
    docs = read_table(spark, data_dir, "documents")
    rest = ("doc_id", "source", "lang", "n_chars")
    small = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = docs.select("doc_id", "lang", manifest.row_hash(*rest, "text").alias("leaf"), F.when(id_remainder("doc_id", 3) == 0, manifest.row_hash(*rest, small)).alias("changed"))
    proven = manifest.prove(leaves, "lang", ["doc_id"])
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_hash("proof").alias("proof_sha256"), manifest.fold(F.coalesce("changed", "leaf"), "proof").alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
