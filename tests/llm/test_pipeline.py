"""All stages of the corpus pipeline over small made-up tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

BENCHMARK = " ".join(f"quiz{i}" for i in "abcdefghijklmnop")
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, digest int"


def prose(rng, letters, n=42):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    languages = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    return [(i, "web", lang, 0, prose(rng, letters), 1) for i, (lang, letters) in enumerate(list(languages.items()) * 40)]


def run(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, BENCHMARK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path, rows):
    first, second = rows[0][4], rows[2][4]
    menu = "\n".join(" ".join(rows[4][4].split()[i:i + 6]) for i in range(0, 42, 6))
    odd = [
        (100, None, None, None, first, None),  # copy of document 0
        (101, "web", "aa", 0, f"{rows[6][4]} {BENCHMARK}", 1),  # benchmark text
        (102, "web", None, 0, None, 1),
        (103, "web", "aa", 0, " 12 34 ", 1),  # no letters, so no language
        (104, "web", "aa", 0, f"{rows[8][4][::-1]}\n{menu}", 1),
        (105, "web", "aa", 0, f"{rows[10][4][::-1]}\n{menu}", 1),  # repeats the passage of 104
        (None, "web", "aa", 0, second, 1),  # copy of document 2
        (None, "web", "aa", 0, rows[12][4][::-1], 1),
        (None, "web", "aa", 0, rows[12][4][::-1], 1),  # the same row again
        rows[14],  # a repeated row
    ]
    found = run(spark, tmp_path, rows + odd)
    assert found.columns == ["doc_id", "ids", "n_tokens"]
    left = [r["doc_id"] for r in found.collect()]
    assert sorted(i for i in left if i is not None) == [*range(80), 104, 105]
    assert left.count(None) == 1
    sizes = {r["doc_id"]: r["n_tokens"] for r in found.collect()}
    assert sizes[105] < sizes[104]


def test_stages_pass_on_an_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0
