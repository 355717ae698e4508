"""Removal of benchmark passages from training text, with Spark functions only.

A window is so many consecutive words of a benchmark item.  Wherever a window
occurs, it covers at least one whole block of half its length that starts at a
multiple of that length.  So only those blocks of a text are looked up in a
hash set of the benchmark's word sequences, and only around a hit are the full
windows compared, word for word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import spare_name

WINDOW_WORDS = 13
#: Size up to which the benchmark's hash set, or its windows, are sent to every executor;
#: a larger set is joined by a shuffle of the texts' block hashes.
BROADCAST_BYTES = 64_000_000
#: What a row of a hash table takes besides its text.
_ROW_BYTES = 24
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words before A-Z are lower-cased.
_RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_RAW_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column | str) -> Column:
    """ASCII letters in lower case, digits and all other non-ASCII characters, as
    an array of runs; empty for null."""
    plain = F.translate(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, _GAP), "")


def _block(size: int) -> int:
    return (size + 1) // 2


def _small(df: DataFrame, text_bytes: Column) -> bool:
    held = df.agg(F.sum(text_bytes + _ROW_BYTES)).first()[0]
    return (held or 0) <= BROADCAST_BYTES


def _windows(benchmark: DataFrame, item_col: str, text_col: str, window_words: int) -> DataFrame:
    """``(item, words, size, start)`` for every window of every item."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(text_col).alias("words")).where("size(words) > 0 and item is not null")
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(window_words)))
    return sized.select("item", "words", "size", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("size"))).alias("start"))


def occurrences(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, start, size, items)``: where windows of the benchmark occur in ``docs``,
    as word numbers from 0, and the items they come from."""
    windows = _windows(benchmark, item_id_col, item_text_col, window_words)
    passages = windows.select(
        F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ").alias("passage"), "item"
    ).groupBy("passage").agg(F.collect_set("item").alias("items"))
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    half = F.floor((F.col("size") + 1) / 2).cast("int")
    within = F.explode(F.sequence(F.lit(0), F.col("size") - half)).alias("shift")
    grams = windows.select("words", "size", "start", half.alias("half"), within).select(
        "size", F.xxhash64("size", F.slice("words", F.col("start") + F.col("shift") + 1, F.col("half"))).alias("gram")
    ).distinct().select("gram")

    blocks = [
        F.expr(
            f"transform(filter(sequence(0, size(words) div {_block(n)}), b -> (b + 1) * {_block(n)} <= size(words)), "
            f"b -> struct({n} as size, int(b * {_block(n)}) as at, xxhash64({n}, slice(words, int(b * {_block(n)}) + 1, {_block(n)})) as gram))"
        )
        for n in sizes or [window_words]
    ]
    texts = docs.select(F.col(id_col).alias("id"), words(text_col).alias("words"))
    # In a shuffle, a digest stands for the words, as a text has many blocks.  It
    # also tells apart texts that share an id or have none.
    small, digest = _small(grams, F.lit(0)), F.xxhash64("words").alias("digest")
    whole = "words" if small else "digest"
    # An outer explode: for an inner one Spark would first test that the array
    # isn't empty, below the step that makes the words, and so split every text anew.
    looked_up = texts.select("id", whole if small else digest, F.concat(*blocks).alias("blocks")).select("id", whole, F.explode_outer("blocks").alias("block")).select(
        "id", whole, "block.size", "block.at", "block.gram"
    )
    near = looked_up.join(F.broadcast(grams) if small else grams, "gram")
    if not small:
        hits = near.groupBy("id", "digest").agg(F.collect_set(F.struct("size", "at")).alias("hits"))
        split = texts.select(F.col("id").alias("text_id"), "words", digest.alias("text_digest"))
        found = split.join(hits, F.col("text_id").eqNullSafe(F.col("id")) & (F.col("text_digest") == F.col("digest")))
        near = found.select("id", "words", F.explode_outer("hits").alias("hit")).select("id", "words", "hit.size", "hit.at")
    near = near.where("size(words) >= size")
    first = F.greatest(F.col("at") - (F.col("size") - F.floor((F.col("size") + 1) / 2).cast("int")), F.lit(0))
    last = F.least(F.col("at"), F.size("words") - F.col("size"))
    candidates = near.where(first <= last).select("id", "words", "size", F.explode_outer(F.sequence(first, last)).alias("start")).select(
        "id", "start", "size", F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ").alias("passage")
    )
    passage_bytes = F.aggregate("items", F.octet_length("passage"), lambda n, item: n + F.octet_length(item) + _ROW_BYTES)
    return candidates.join(F.broadcast(passages) if _small(passages, passage_bytes) else passages, "passage").select("id", "start", "size", "items")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(<id>, n_words, hit_words, items, contaminated)`` for every row of ``docs``.

    ``hit_words`` are the numbers of the words inside any occurrence of a window;
    ``items`` the ids, as sorted text, of the benchmark items found.  A document
    is contaminated when at least a twentieth of its words are hit.  A null or
    empty text has no words and is never contaminated; benchmark items without
    id or words are skipped.  Rows that share an id share their hits.
    """
    found = occurrences(docs, benchmark, id_col, text_col, item_id_col, item_text_col, window_words)
    spans = F.flatten(F.transform(F.collect_set(F.struct("start", "size")), lambda s: F.sequence(s["start"], s["start"] + s["size"] - 1)))
    hits = found.groupBy("id").agg(
        F.array_distinct(spans).alias("hit_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )
    counted = docs.select(F.col(id_col).alias("_row"), F.coalesce(F.regexp_count(text_col, F.lit(_RAW_WORD)), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.size("hit_words")
    return counted.join(hits, F.col("_row").eqNullSafe(F.col("id")), "left").select(
        F.col("_row").alias(id_col), "n_words",
        F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ).withColumn("contaminated", (n_hit > 0) & (n_hit * 20 >= F.col("n_words")))


def _own_report(docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, names: dict[str, str]) -> tuple[DataFrame, str, DataFrame]:
    """``docs`` with a key of their id and text, its name, and the report by that key."""
    key = spare_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")))
    return keyed, key, contamination(keyed, benchmark, key, text_col, **names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names: str) -> DataFrame:
    """``docs`` without its contaminated documents.

    Each row is judged by its own text, whether or not others share its id or it has none.
    """
    keyed, key, report = _own_report(docs, benchmark, id_col, text_col, names)
    return keyed.join(report.where("contaminated").select(key), key, "left_anti").select(*docs.columns)


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **names: str) -> DataFrame:
    """``docs`` with every word inside a benchmark passage, and the separators
    after it, cut from the text.

    Each row loses what its own text holds, whether or not others share its id or it has none.
    """
    keyed, key, report = _own_report(docs, benchmark, id_col, text_col, names)
    found = report.where("size(hit_words) > 0").select(key, F.struct("n_words", "hit_words").alias("passages")).dropDuplicates([key])
    text = F.col(text_col)
    parts = F.regexp_extract_all(text, F.lit(f"{_RAW_WORD}{_RAW_GAP}*"), F.lit(0))
    places = F.array_except(F.sequence(F.lit(0), F.col("passages.n_words").cast("int") - 1), F.col("passages.hit_words"))
    rest = F.concat(F.regexp_extract(text, f"^{_RAW_GAP}*", 0), F.array_join(F.transform(places, lambda i: F.get(parts, i)), ""))
    return keyed.join(found, key, "left").withColumn(text_col, F.when(F.col("passages").isNull(), text).otherwise(rest)).select(*docs.columns)
