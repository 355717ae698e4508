"""Allow or block web addresses by rules, and by the words in their names.

Host names often run words together.  They are split into the most likely
words by a unigram model of the crawled pages' own text, and a multinomial
naive Bayes model over host and path words, learned from the addresses that
the rules decide, judges the rest.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import written
from incidentlens.shipping import ship_package

#: Letters of the longest word that is looked for in a name.
LONGEST_WORD = 24


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


def _lowered(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of a url; both empty when it is null or has no ``://``."""
    found = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lowered(found(1)), found(2)


def matched_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """The longest rule whose host is the url's or a parent of it and whose path
    begins the url's, as ``(rule, verdict)``; null without one."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((F.col(host) == r.host) | F.col(host).endswith(f".{r.host}")) & F.col(path).startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(pages: DataFrame, html_col: str) -> DataFrame:
    """``(word, n)`` over the text between the tags of all pages, for words in a-z."""
    text = F.lower(F.regexp_replace(html_col, "<[^>]*>", " "))
    return pages.select(F.explode(F.split(text, r"[^\p{L}]+")).alias("word")).where(f"word rlike '^[a-z]{{1,{LONGEST_WORD}}}$'").groupBy("word").agg(F.count("*").alias("n"))


def best_split(name: str, words: dict[str, float], unknown: float) -> list[str]:
    """The most likely words that make up ``name`` (Viterbi).

    ``words`` has log probabilities; a stretch that is no known word costs
    ``unknown`` and as much again as ten for each letter.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        score, start = max(
            (best[s] + words.get(name[s:end], unknown - math.log(10) * (end - s)), s) for s in range(max(0, end - LONGEST_WORD), end)
        )
        best.append(score)
        back.append(start)
    out, end = [], len(name)
    while end:
        out.append(name[back[end]:end])
        end = back[end]
    return out[::-1]


def segment_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``(name, words)`` for each distinct ``name`` of letters a-z.

    Only the words that occur inside a name are brought to it, by a join on its
    parts, so the vocabulary may have any size.
    """
    ship_package(names.sparkSession)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] + 1
    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    sizes = F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("start") + 1))).alias("size")
    parts = names.where("name != ''").distinct().select("name", starts).select("name", "start", sizes).select(
        "name", F.substring("name", F.col("start"), F.col("size")).alias("word")
    ).distinct()
    known = parts.join(counts, "word", "left").groupBy("name").agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, known: pd.Series) -> pd.Series:
        unknown = -math.log(total)
        return pd.Series([best_split(n, {w["word"]: math.log(w["n"] / total) for w in k}, unknown) for n, k in zip(name, known)])

    return known.select("name", split("name", "known").alias("words"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(<id>, host, path, rule, verdict, block_score)`` for every page.

    The rule's verdict holds where one fits.  Elsewhere ``block_score``, the log
    odds of block against allow, decides; above 0 blocks.  Addresses are scored
    once per host and path with numbers made alike.  A null url, or one without
    ``://``, has an empty host and path and is judged by the share of blocked
    addresses alone.  If the rules decide no address, all others are allowed.
    """
    host, path = host_and_path(url_col)
    sites = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumns(
        {"found": matched_rule(rules), "shape": F.regexp_replace("path", "[0-9]+", "0")}
    )
    shapes = written(sites.groupBy("host", "shape", F.col("found.verdict").alias("verdict")).agg(F.count("*").alias("n")), "url-shapes")
    names = shapes.select("host").distinct().select("host", F.explode(F.array_distinct(F.split("host", "[^a-z]+"))).alias("name")).where("name != ''")
    words = segment_names(names.select("name"), written(word_counts(pages, html_col), "word-counts"))
    host_words = names.join(words, "name").groupBy("host").agg(F.flatten(F.collect_list("words")).alias("words"))
    path_words = F.array_remove(F.split(_lowered(F.col("shape")), "[^a-z0-9]+"), "")
    tokens = written(
        shapes.join(host_words, "host", "left").select(
            "host", "shape", "verdict", "n",
            F.explode(F.concat(
                F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host:"), w)),
                F.transform(path_words, lambda w: F.concat(F.lit("path:"), w)),
            )).alias("token"),
        ), "url-tokens",
    )
    blocked, allowed = (F.coalesce(F.sum(F.when(F.col("verdict") == v, F.col("n"))), F.lit(0)) for v in ("block", "allow"))
    seen = tokens.groupBy("token").agg(blocked.alias("b"), allowed.alias("a"))
    sums = seen.agg(F.coalesce(F.sum("b"), F.lit(0)), F.coalesce(F.sum("a"), F.lit(0)), F.count("*")).first()
    urls = shapes.agg(blocked, allowed).first()
    weight = F.log((F.col("b") + 1) / (sums[0] + sums[2] + 1)) - F.log((F.col("a") + 1) / (sums[1] + sums[2] + 1))
    prior = math.log((urls[0] + 1) / (urls[1] + 1))
    scores = tokens.select("host", "shape", "token", "verdict").join(seen.select("token", weight.alias("weight")), "token").groupBy("host", "shape", "verdict").agg(
        F.sum("weight").alias("weight")
    ).groupBy("host", "shape").agg(F.max("weight").alias("weight"))
    block_score = F.coalesce("weight", F.lit(0.0)) + prior
    return sites.join(scores, ["host", "shape"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(block_score > 0, "block").otherwise("allow")).alias("verdict"), block_score.alias("block_score"),
    )
