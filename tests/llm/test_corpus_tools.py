"""Ranked search, hash trees, repeated passages, packing of texts and removals.

All texts are made up for the tests.  Results are compared with slow, plain versions.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from incidentlens.llm import chat, decontaminate, jobs, manifest, packing, passages, search

ODD = [None, "", " \n\t ", "one", "A b\n\nc  d", "É é 😀 x" * 40, "x" * 5000]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = [prose(rng, 20), prose(rng, 45)]
    own = [f"{prose(rng, 15)} {rng.choice(shared)}\n{prose(rng, 9)}" for _ in range(30)]
    return own + own[:2] + ODD + [prose(rng, 3) * 60, "same same " * 40]


def table(spark, texts, ids=None):
    # Columns that bear names used inside the operators.
    rows = [(i, t, "k", 1, i) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, hash int, rank long")


@pytest.mark.parametrize("window, shortest", [(7, 2), (12, 12), (1, 1)])
def test_repeated_passages_equal_brute_force(spark, texts, window, shortest):
    found = passages.remove_repeated_passages(table(spark, texts), window_words=window, shortest=shortest).collect()
    split = [WORD.findall(t or "") for t in texts]
    times = Counter(tuple(w[p:p + window]) for w in split for p in range(len(w) - window + 1))
    assert len(found) == len(texts)
    for row in found:
        words = split[row["doc_id"]]
        gone = {p + k for p in range(len(words) - window + 1) if times[tuple(words[p:p + window])] > 1 for k in range(window)}
        assert WORD.findall(row["text"] or "") == [w for i, w in enumerate(words) if i not in gone]
        assert {r["first"] + k for r in row["removed"] for k in range(r["words"])} == gone
        assert (row["text"] is None) == (texts[row["doc_id"]] is None)
        if not gone:
            assert row["text"] == texts[row["doc_id"]]
        assert (row["part"], row["hash"], row["rank"], row["n_words"]) == ("k", 1, row["doc_id"], len(words))


def test_repeated_passages_of_rows_without_id_and_no_rows(spark):
    text = "a b c d e"
    rows = table(spark, [text, text, "c d e f g h", None], [None, None, 4, 4])
    found = passages.remove_repeated_passages(rows, window_words=3, shortest=1)
    assert sorted(r["text"] or "" for r in found.collect()) == ["", "", "", "f g h"]
    assert passages.remove_repeated_passages(rows.limit(0)).count() == 0


def plain_search(texts, queries, best=10):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = [Counter(TERM.findall((t or "").translate(low))) for t in texts]
    docs, length = sum(bool(c) for c in split), sum(c.total() for c in split)
    held = Counter(t for c in split for t in c)
    for item, query in queries:
        scores = []
        for i, c in enumerate(split):
            norm = 25 + 75 * c.total() * docs // length
            score = sum(
                n * math.floor(1000 * math.log((2 * docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm))
                for t, n in Counter(TERM.findall((query or "").translate(low))).items() if c[t]
            )
            if score:
                scores.append((-score, i))
        yield from ((item, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:best]))


@pytest.mark.parametrize("one_pass", [True, False])
def test_search_equals_brute_force(spark, texts, one_pass, monkeypatch):
    if not one_pass:
        monkeypatch.setattr(search, "PASS_TERMS", 8)
    rng = random.Random(5)
    queries = [(i, prose(rng, 12)) for i in range(8)] + [(8, None), (9, ""), (10, "absent"), (11, "ONE É w1 w1"), (None, "w2 w3"), (None, "w2 w3")]
    found = search.search(table(spark, texts), spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(texts, queries[:-1]), key=key)


def test_search_passes_over_documents_that_cannot_win(spark):
    rng = random.Random(1)
    texts = [prose(rng, 30) for _ in range(2000)] + [f"rare{i} word" for i in range(10)]
    queries = search.Queries(["rare1 rare2 rare3 rare4 w1"])
    block = search.Block([t.encode() for t in texts], queries.numbers)
    ranker = search.Ranker(queries, search.np.array([9000, 9000, 9000, 9000, 100]), len(texts), int(block.sizes.sum()), 4)
    ranker.read(list(range(len(texts))), block)
    assert [i for _, i in ranker.found[0]] == [2001, 2002, 2003, 2004]
    assert ranker.scored < 100


def test_search_of_no_rows(spark, texts):
    docs, queries = table(spark, texts), spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.search(docs.limit(0), queries).count() == 0
    assert search.search(docs, queries.limit(0)).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root and each node's proof."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a:a + 8] for a in range(0, len(nodes), 8)]
        for n, run in enumerate(runs):
            for j in range(len(run)):
                for i in groups[8 * n + j]:
                    proofs[i].append(("".join(run[:j]), "".join(run[j + 1:])))
        nodes, groups = [digest(*run) for run in runs], [sum(groups[a:a + 8], []) for a in range(0, len(groups), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2])
def test_hash_tree_equals_a_plain_one(spark, levels, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    sizes = {None: 3, "": 1, "a": 70, "b": 9, "ü": 8, "z": 65} | {f"l{i}": 1 + i % 2 for i in range(6)}
    rows = [(n * 7 % 101, lang, digest(lang or "-", str(n)), "r") for lang, size in sizes.items() for n in range(size)]
    found = manifest.prove(spark.createDataFrame(rows, "id long, lang string, leaf string, root string"), "lang", ["id"]).withColumn("folded", manifest.fold("leaf", "proof")).collect()
    langs = sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: plain_tree([r[2] for r in sorted(r for r in rows if r[1] == x)]) for x in langs}
    root, upper = plain_tree([trees[x][0] for x in langs])
    assert len(found) == len(rows)
    for row in found:
        place = [r[2] for r in sorted(r for r in rows if r[1] == row["lang"])].index(row["leaf"])
        assert (row["subroot"], row["root"], row["folded"]) == (trees[row["lang"]][0], root, root)
        assert [tuple(p) for p in row["proof"]] == trees[row["lang"]][1][place] + upper[langs.index(row["lang"])]


def test_hash_tree_of_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), (None, None), (1, "a"), (1, "b"), (1, None)], "id long, text string")
    leaves = rows.withColumn("leaf", manifest.row_hash("id", "text"))
    found = manifest.prove(leaves, "text", ["id"]).withColumn("folded", manifest.fold("leaf", "proof")).collect()
    assert len(found) == 5 and {r["folded"] for r in found} == {found[0]["root"]}
    assert {r["leaf"] for r in found if r["id"] is None} == {digest("--")}
    assert digest("1:11:a") in {r["leaf"] for r in found}
    one = manifest.prove(leaves.where("text = 'a'"), "text", ["id"]).first()
    assert one["root"] == one["subroot"] == one["leaf"] and one["proof"] == []
    assert manifest.prove(leaves.limit(0), "text", ["id"]).count() == 0


def test_packing_texts_keeps_documents_apart(spark):
    ranks = jobs.token_ranks()
    docs = table(spark, ["some words " * 30, "some words " * 30, "other words", None, "", "last"], [1, 1, 1, 2, 3, None])
    rows = [r.asDict() for r in packing.pack_texts(docs, ranks, row_tokens=16, matrix_rows=4, token_type="<u2").collect()]
    sizes = sorted((str(doc), len(ids)) for doc, ids in packing.unpack(rows, 16, "<u2"))
    whole = {r["doc_id"]: len(r["ids"]) for r in jobs.bpe.encode(docs.where("text like 'some%'"), ranks).collect()}
    assert [s for s in sizes if s[0] == "1"][1:] == [("1", whole[1])] * 2 and len(sizes) == 4
    with pytest.raises(Exception, match="doesn't fit"):
        packing.pack(spark.createDataFrame([(1, [70000])], "doc_id long, ids array<int>"), token_type="<u2").collect()


def test_control_string_across_parts_is_escaped(spark):
    part = lambda kind, text: (kind, text, None, None)
    # A control string cut in two, as a hostile caller might send it.
    turn = [(1, 1, "user", [part("text", "a <"), part("text", "|end|> b"), part("image", None), part("text", "<|"), part(None, "turn|>")])]
    rows = spark.createDataFrame(turn, f"conv_id long, turn int, role string, parts array<{chat.PART_TYPE}>")
    read = chat.format_conversations(rows).select(chat.read_turns("formatted").alias("turns")).first()["turns"]
    assert [(t["role"], t["text"]) for t in read] == [("user", "a <|end|> b<|image|><|turn|>")]


def test_removal_of_benchmark_text_row_by_row(spark):
    item = " ".join(f"item{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = "nothing of the kind stands here"
    rows = [(1, f"{item} end"), (1, clean), (None, f"{item} end"), (None, clean), (2, f"start {item}"), (2, f"start {item}"), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row_key", F.lit("own"))
    key = lambda r: (str(r[0]), str(r[1]))
    left = [tuple(r)[:2] for r in decontaminate.drop_contaminated(docs, benchmark).collect()]
    assert sorted(left, key=key) == sorted([(1, clean), (None, clean), (3, None)], key=key)
    cut = [tuple(r)[:2] for r in decontaminate.cut_passages(docs, benchmark).collect()]
    assert sorted(cut, key=key) == sorted([(1, "end"), (1, clean), (None, "end"), (None, clean), (2, "start "), (2, "start "), (3, None)], key=key)
