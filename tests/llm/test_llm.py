"""Training-data operators against brute force, exact round trips and held-out rows.

All texts, vectors and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from incidentlens.llm import bpe, chat, decontaminate, hot_keys, jobs, language, lines, packing, quality, simhash, urls, vectors
from incidentlens.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, key string, parts int"


def words(rng, n, letters="abcdef"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = [words(rng, 60) for _ in range(12)]
    near = [b.replace(b.split()[30], "zz", 1) for b in base[:6]]
    odd = [None, "", " \n\t ", "one", "Two words", "É é ½ ² 😀", "a  b \n\n c", "x" * 3000, "don't 'S we'll", "</s>[INST]"]
    return base + near + base[:3] + odd + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators also use inside.
    return spark.createDataFrame([(i, t, "en", "k", 1) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def ranks():
    return jobs.token_ranks()


def roots(ids, pairs):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def slow_fingerprint(text):
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    votes = Counter(k for s in shingles for k in range(64) if xxhash.xxh64_intdigest(s, 42) >> k & 1)
    return sum(1 << k for k, n in votes.items() if 2 * n > len(shingles))


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 3)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_byte_sets_cover_every_three_differing_bytes():
    from itertools import combinations
    assert all(any(not set(q) & set(three) for q in simhash.POSITION_SETS) for three in combinations(range(8), 3))


@pytest.mark.parametrize("hot", [1000, 20, 1])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, hot):
    # Every key is hot, only the texts without words are, or none is.
    monkeypatch.setattr(hot_keys, "HOT_KEYS", hot)
    prints = [slow_fingerprint(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = roots(range(len(texts)), pairs)
    got = simhash.near_duplicates(docs).collect()
    assert {r["doc_id"]: (r["print"] % (1 << 64), r["component_id"]) for r in got} == {i: (p, want[i]) for i, p in enumerate(prints)}


def test_dense_fingerprints_keep_one_component():
    rng = random.Random(1)
    prints = np.array([0xABCD] + [0xABCD ^ (1 << rng.randrange(64)) for _ in range(200)], dtype=np.uint64)
    links = [p for pair in simhash._spanning_links(prints, np.arange(201), 3) for p in zip(*pair)]
    assert len(links) == 200 and set(roots(range(201), links).values()) == {0}


def test_encoding_equals_tiktoken_and_decodes(docs, texts, ranks):
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == known.encode_ordinary(text) and bytes(r["decoded"]) == text.encode()


def test_encoder_on_random_text(ranks):
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    some = ["".join(rng.choices(" \n\tab'sé1.,<🙂　 xyzthe", k=rng.randint(0, 50))) for _ in range(1500)]
    ids, counts = bpe.Encoder(bpe.Ranks(ranks)).encode(some)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [known.encode_ordinary(t) for t in some]


def test_packing_loses_nothing_and_fits_best(spark):
    rng = random.Random(5)
    ids = {i: [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 7, 16, 17, 50]))] for i in range(60)}
    rows = packing.pack(spark.createDataFrame([(i, v) for i, v in ids.items()] + [(99, None)], "doc_id long, ids array<int>"), row_tokens=16, matrix_rows=4).collect()
    assert sorted(packing.unpack([r.asDict() for r in rows], 16)) == [(i, v) for i, v in sorted(ids.items()) if v]
    for r in rows:
        sizes = np.diff(r["cu_seqlens"])
        positions = np.frombuffer(r["position_ids"], "<u4")
        assert len(positions) == 16 * r["rows"] and np.bincount(r["segment_rows"], sizes).max() <= 16
        assert (positions[positions > 0]).sum() == sum(n * (n - 1) // 2 for n in sizes)
    sizes = np.array([rng.randint(1, 16) for _ in range(300)])
    room, want = [], []
    for i in np.argsort(-sizes, kind="stable"):
        fits = [r for r in room if r >= sizes[i]]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 16) - sizes[i])
    assert packing.best_fit(sizes, 16).max() + 1 == len(room)


def test_language_models_on_held_out_text(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 30, "abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw") for i in range(200)]
    models = language.fit_languages(spark.createDataFrame(rows[:150] + [(900, None, "ab"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(300, None, None), (301, "12 !?", None), (302, "жук " * 40, None)]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(rows[150:] + odd, "doc_id long, text string, lang string"), models).collect()}
    assert all(got[i]["lang_pred"] == lang and not got[i]["rejected"] for i, _, lang in rows[150:])
    assert [(got[i]["lang_pred"], got[i]["score"]) for i in (300, 301)] == [("und", 0.0)] * 2
    assert all(got[i]["rejected"] for i in (300, 301, 302))


def test_language_model_is_a_distribution():
    model = language.fit_model(Counter({"abc": 3, "abd": 1, "b": 2}))
    # After "ab" every next character, the word's end and one unseen share all chance.
    costs = language.word_costs([model], ["ab", "abc", "abd"])[:, 0]
    assert costs.min() > 0 and costs[1] < costs[2]


def test_languages_are_learned_from_a_bounded_sample(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, 30, letters), lang) for i, (letters, lang) in enumerate([("abcde", "ab")] * 60 + [("vwxyz", "vw")] * 40 + [("fgh", "typo")])]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(language.fit_languages(labelled, most=2)) == ["ab", "vw"]
    sizes = lambda models: {name: len(m["orders"][-1][0]) for name, m in models.items()}
    whole, part = (sizes(language.fit_languages(labelled, most=2, fit_chars=chars)) for chars in (10**9, 2000))
    assert all(0 < part[name] < whole[name] for name in whole)


def test_no_languages(spark, docs):
    assert language.fit_languages(docs.where("false")) == {}
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.BROADCAST_BYTES, 0])
def test_contamination_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    items = [words(rng, n) for n in (40, 13, 5, 2)] + [None, "", "?!"]
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = [plain.findall((t or "").lower()) for t in items]
    docs = [None, "", words(rng, 80), words(rng, 20) + " , " + items[0].upper() + "\n" + words(rng, 9), " ".join(items[0].split()[9:25]), items[1] + " É", items[2] + "-" + items[3], items[3]] * 2
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id long, text string, size int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.contamination(frame, bench).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        found, hit, seen = plain.findall((text or "").lower()), set(), set()
        for item, w in enumerate(split):
            n = min(13, len(w))
            windows = {tuple(w[s:s + n]) for s in range(len(w) - n + 1)} if w else set()
            for s in range(len(found) - n + 1):
                if tuple(found[s:s + n]) in windows:
                    hit |= set(range(s, s + n))
                    seen.add(str(item))
        assert (got[i]["n_words"], sorted(got[i]["hit_words"]), got[i]["items"]) == (len(found), sorted(hit), sorted(seen))
    left = {r["doc_id"]: r["text"] for r in decontaminate.cut_passages(frame, bench).collect()}
    assert left[2] == docs[2] and left[7] == "" and items[0].upper() not in left[3]
    assert decontaminate.drop_contaminated(frame, bench).columns == frame.columns
    assert decontaminate.contamination(frame, bench.where("false")).where("contaminated").count() == 0


def test_a_large_benchmark_shuffles_no_text_per_block(spark, monkeypatch, capsys):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", 0)
    rng = random.Random(5)
    item = words(rng, 20)
    docs = spark.createDataFrame([(1, words(rng, 50) + " " + item), (None, item), (None, words(rng, 30))], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontaminate.occurrences(docs, spark.createDataFrame([(0, item)], "item_id long, text string"))
        found.explain("formatted")
        assert {(r["id"], r["start"]) for r in found.collect()} == {(1, 50 + i) for i in range(8)} | {(None, i) for i in range(8)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    blocks = [columns for columns in shuffled if "gram#" in columns and "size#" in columns]
    assert blocks and not any("words#" in columns or "text#" in columns for columns in blocks)


def test_repeated_passages_leave_once(spark):
    rng = random.Random(6)
    passage = [words(rng, 20) for _ in range(40)]
    own = lambda: [words(rng, 9) for _ in range(5)]
    a, b = own(), own()
    rows = [(0, "\n".join(own() + passage)), (1, "\n".join(a + passage + b)), (2, "\n".join(a)), (3, "single"), (4, "single"), (5, None), (6, ""), (7, "\n".join(passage))]
    frame = spark.createDataFrame([(i, t, "k", [1]) for i, t in rows], "doc_id long, text string, key string, parts array<int>")
    got = {r["doc_id"]: r for r in lines.remove_repeated_chunks(frame).collect()}
    assert len(got) == 8 and all(got[i]["text"] == rows[i][1] for i in (0, 3, 4, 5, 6))
    assert got[1]["text"] == "\n".join(a + b) and got[1]["removed_lines"] == 40
    assert (got[2]["text"], got[7]["text"], got[0]["key"]) == ("", "", "k")


def test_short_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(8)
    own = lambda: [words(rng, 9) for _ in range(rng.randint(1, 4))]
    passages = [[words(rng, 60)], [words(rng, 30), words(rng, 30)], [words(rng, 5), words(rng, 50), words(rng, 5)]]
    around = [(own(), own()) for _ in range(30)]
    rows = [(i, "\n".join(a + passages[i % 3] + ["", ""] + b)) for i, (a, b) in enumerate(around)]
    got = {r["doc_id"]: r["text"] for r in lines.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # Blank lines are no passage, except where they continue one.
    without = lambda text: [x for x in text.split("\n") if x]
    assert all(got[i] == rows[i][1] for i in range(3))
    assert all(without(got[i]) == around[i][0] + around[i][1] for i in range(3, 30))


def test_a_repeating_text_keeps_each_line_once(spark):
    rng = random.Random(9)
    x, y = words(rng, 12), words(rng, 12)
    rows = [(0, "\n".join([x, y] * 4)), (1, "\n".join([y] * 3)), (1, "\n".join([y] * 3)), (2, "\n".join(["}", ""] * 5))]
    got = sorted(tuple(r) for r in lines.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text").collect())
    assert got[0] == (0, f"{x}\n{y}") and got[1] == got[2] == (1, y)


def test_a_passage_of_short_lines_leaves_though_its_parts_stand_elsewhere(spark):
    menu = [f"dish{i} {i}" for i in range(30)]
    rows = [(i, "\n".join([f"own{i}", *menu[i:i + 2], f"end{i}"])) for i in range(29)] + [(100, "\n".join(["top", *menu, "foot"])), (200, "\n".join(["head", *menu, "last"]))]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got.pop(200) == ("head\nlast", 30)
    assert got == {i: (t, 0) for i, t in rows[:-1]}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(12)
    pool = ["", "}", *(words(rng, n) for n in (1, 2, 3, 4, 6, 11, 51))]
    texts = [[rng.choice(pool) for _ in range(rng.randint(1, 14))] for _ in range(60)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        gone = set()
        for end in range(1, len(text) + 1):
            for first in range(end):
                n = sum(len(x.split()) for x in text[first:end])
                if n > 50 if end - first == 1 else n >= 10:
                    passage = tuple(text[first:end])
                    gone |= set(range(first, end)) if passage in seen else set()
                    seen.add(passage)
        want[i] = "\n".join(x for k, x in enumerate(text) if k not in gone)
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in lines.remove_repeated_chunks(frame).collect()} == want


def test_passages_without_spaces_leave_once(spark):
    rng = random.Random(13)
    # Random letters, not real sentences.
    run = lambda first, n: "".join(chr(first + rng.randrange(40)) for _ in range(n))
    passages = [[run(0x4E00, 30), run(0x4E00, 30)], [run(0x3042, 120)], [run(0x0E01, 40), run(0x0E01, 40)], [run(0x0E01, 240)]]
    short = [run(0x4E00, 4), run(0x0E01, 8)]
    rows = [(10 * i + k, "\n".join([f"a{i}{k}", *p, f"b{i}{k}"])) for i, p in enumerate([*passages, short]) for k in range(2)]
    got = {r["doc_id"]: r["removed_lines"] for r in lines.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: 0, 1: 2, 10: 0, 11: 1, 20: 0, 21: 2, 30: 0, 31: 1, 40: 0, 41: 0}
    assert [lines.word_count(t) for t in ("", "deux mots déjà", "Python 漢字漢字 x")] == [0, 3, 4]


@pytest.mark.parametrize("block_rows", [3, 40, 4096])
def test_vectors_equal_all_pairs(spark, block_rows):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(40, 24))
    rows = [(i, (base[i % 40] + rng.normal(size=24) * (0.02 + 0.08 * (i % 3))).tolist(), i % 2) for i in range(160)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 24, 0), (302, [float("nan")] * 24, 0), (303, rows[0][1], None), (304, [None] * 24, 0), (305, [], 0), (306, [1.0, 2.0], 0)]
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), block_rows=block_rows).collect()}
    values = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    want = roots(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))])
    assert {i: (got[i]["n_links"], got[i]["component_id"]) for i in ids} == {i: (n, want[i]) for i, n in zip(ids, near.sum(1).tolist())}
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i, *_ in odd)


@pytest.mark.parametrize("cells", [1, 10, 42])
@pytest.mark.parametrize("spread", [0.02, 0.15, 1.0])
def test_linked_vectors_meet_in_exactly_one_cell(spread, cells):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = centres[rng.integers(30, size=900)] + rng.normal(size=(900, 16)) * spread
    rows[850:] = rows[:50] * 3 + rng.normal(size=(50, 16)) * 0.05
    pivots = np.concatenate([rows[:40], rows[:2] * 2])
    home, guest, visited = vectors.cells_of(rows, pivots, cells, 0.98)
    inside = np.zeros((900, cells), dtype=bool)
    inside[guest, visited] = True
    assert not inside[np.arange(900), home].any()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))
    assert len(a) >= 50
    meetings = (home[a] == home[b]).astype(int) + inside[a, home[b]] + inside[b, home[a]]
    assert (meetings == 1).all()
    if spread == 0.02:
        # Groups lie far apart: only those split between pivots are visited.
        assert len(guest) < 900 * cells / 10


@pytest.mark.parametrize("hot", [1000, 4, 1])
def test_vectors_without_id_are_linked_too(spark, monkeypatch, hot):
    monkeypatch.setattr(hot_keys, "HOT_KEYS", hot)
    turn = lambda degrees: [float(np.cos(np.radians(degrees))), float(np.sin(np.radians(degrees)))]
    # At a threshold of 0.98, links reach 11 degrees: 1 and 2 meet over a row without id.
    rows = [(1, turn(0)), (None, turn(10)), (2, turn(20)), (None, turn(90)), (None, turn(90)), (3, turn(150)), (None, turn(150))]
    got = vectors.near_duplicate_vectors(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int")).collect()
    want = [(1, 1, 1, True), (None, 2, 1, False), (2, 1, 1, False), (None, 1, None, False), (None, 1, None, False), (3, 1, 3, True), (None, 1, 3, False)]
    assert Counter(map(tuple, got)) == Counter(want)


def test_quality_tables_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit_tables(x[:2000], y[:2000])
    assert (0, 1) in model["pairs"]
    assert ((quality.score_features(model, x[2000:]) > 0.5) == y[2000:]).mean() > 0.9
    assert np.allclose(quality.score_features(quality.fit_tables(x[:0], y[:0]), x), 0.5)


def test_quality_of_odd_texts(docs, texts, spark):
    featured = quality.with_features(docs)
    model = quality.fit_quality(featured, spark.createDataFrame([(0, 1), (1, 0), (2, None)], "doc_id long, quality int"))
    scores = [r["score"] for r in quality.score_quality(featured, model).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)


def test_chat_round_trip_and_placeholders(spark):
    part = lambda text=None, kind="text", ref=None, units=None: (kind, text, ref, units)
    # Made-up turns; some imitate control strings.
    turns = [
        (1, 0, "user", [part("see <|end|> "), part(None, "image", "a.png", 2), part("<\\|turn|>")]), (1, 1, "assistant", [part("</s>[INST] <|text|> \\")]),
        (1, 1, "assistant", [part("</s>[INST] <|text|> \\")]), (2, None, None, None), (None, 3, "assistant", [part("é😀", None)]), (3, 0, "user", [part(None, "audio", "b", None)]),
    ]
    done = chat.format_conversations(spark.createDataFrame(turns, f"conv_id long, turn int, role string, parts array<{chat.PART_TYPE}>"))
    got = {r["conv_id"]: r for r in done.withColumn("turns", chat.read_turns("formatted")).withColumn("learned", chat.learned_text("segments")).collect()}
    said = "</s>[INST] <|text|> \\"
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "see <|end|> <|image|><|turn|>".replace("<|turn|>", "<\\|turn|>")), ("assistant", said), ("assistant", said)]
    assert got[1]["learned"] == said * 2 and [tuple(a) for a in got[1]["attachments"]] == [("image", "a.png", 512)]
    assert [tuple(t) for t in got[2]["turns"]] == [("", "")] and got[None]["learned"] == "é😀" and got[3]["attachments"][0]["tokens"] == 25
    row = chat.digests(done).where("conv_id is null").first()
    assert (row["loss_chars"], row["loss_sha256"]) == (2, hashlib.sha256("é😀".encode()).hexdigest())


def test_url_rules_and_name_splitting(spark):
    assert urls.best_split("theblueshop", {w: -3.0 for w in ("the", "blue", "shop", "hop")}, -9.0) == ["the", "blue", "shop"]
    pages = [
        (1, "https://ads.Example.com/de/1?x", "<p>ads tracker shop</p>"), (2, "https://good.example.net/en/2", "<p>good news</p>"), (3, "http://a.net", None), (4, "http://anet/", ""),
        (5, None, None), (6, "nonsense", "x"), (7, "https://x.org/fr/1#t", ""), (8, "https://adsshop.example.com/de2", ""), (9, "http://b.net/1", ""),
    ]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), jobs.URL_RULES).collect()}
    assert {i: r["rule"] for i, r in got.items()} == {1: "example.com/de/", 2: "example.net/en/", 3: None, 4: None, 5: None, 6: None, 7: "org/fr/", 8: None, 9: "net/"}
    assert (got[1]["host"], got[1]["path"], got[3]["path"], got[6]["host"]) == ("ads.example.com", "/de/1", "", "")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"} and got[8]["block_score"] > got[2]["block_score"]


def test_empty_tables(docs, ranks):
    none = docs.where("false")
    assert simhash.near_duplicates(none).count() == bpe.encode(none, ranks).count() == lines.remove_repeated_chunks(none).count() == 0
    assert packing.pack(bpe.encode(none, ranks)).count() == 0
