"""Fitted models and name splitting, held against slow and plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pytest

from incidentlens.llm import language, quality, urls


def test_names_get_their_likeliest_split():
    rng = random.Random(5)
    for _ in range(150):
        words = {"".join(rng.choices("ab", k=rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(6)}
        name, unknown = "".join(rng.choices("abc", k=rng.randint(1, 9))), -10.0

        def chance(parts):
            return sum(words.get(p, unknown - math.log(10) * len(p)) for p in parts)

        splits = [
            [name[a:b] for a, b in zip((0, *cuts), (*cuts, len(name)))] for k in range(len(name)) for cuts in combinations(range(1, len(name)), k)
        ]
        found = urls.best_split(name, words, unknown)
        assert "".join(found) == name and chance(found) == pytest.approx(max(map(chance, splits)))


class PlainKneserNey:
    """Interpolated Kneser-Ney over characters, from dictionaries."""

    def __init__(self, words: Counter):
        self.letters = {c for w in words for c in w} | {"$"}
        self.counts = [Counter() for _ in range(language.ORDER)]
        top = language.ORDER - 1
        for word, n in words.items():
            for before, char in self.places(word):
                self.counts[top][before, char] += n
        for k in range(top - 1, -1, -1):
            longer = {(before[-k - 1:], char) for before, char in self.counts[top]}
            self.counts[k] = Counter((before[1:], char) for before, char in longer)

    @staticmethod
    def places(word: str):
        padded = "^" * (language.ORDER - 1) + word + "$"
        return [(padded[i - language.ORDER + 1:i], padded[i]) for i in range(language.ORDER - 1, len(padded))]

    def chance(self, before: str, char: str) -> float:
        share = 1 / (len(self.letters) + 1)
        for k, counts in enumerate(self.counts):
            context = before[len(before) - k:]
            seen = {c: n for (b, c), n in counts.items() if b == context}
            if seen:
                whole = sum(seen.values())
                share = max(seen.get(char, 0) - language.DISCOUNT, 0) / whole + language.DISCOUNT * len(seen) / whole * share
        return share


def test_language_costs_equal_plain_kneser_ney():
    rng = random.Random(2)
    words = Counter("".join(rng.choices("abcd", [5, 3, 2, 1], k=rng.randint(1, 6))) for _ in range(200))
    plain, model = PlainKneserNey(words), language.fit_model(words)
    wanted = [*list(words)[:40], "dddd", "abz", "z", "zzabcd"]
    costs = language.word_costs([model], wanted)[:, 0]
    assert np.allclose(costs, [-sum(math.log(plain.chance(*place)) for place in plain.places(w)) for w in wanted])
    # All known characters, the word's end and one unseen character share all chance.
    for before in map("".join, product("^abz", repeat=3)):
        assert sum(plain.chance(before, c) for c in [*plain.letters, "unseen"]) == pytest.approx(1)


def test_tree_steps_have_the_greatest_gain():
    rng = np.random.default_rng(4)

    def leaf(gradient, weight):
        return gradient.sum() ** 2 / (weight.sum() + quality.SHRINK), gradient.sum() / (weight.sum() + quality.SHRINK)

    for _ in range(60):
        g, w = rng.normal(size=7), rng.random(7)
        trees = []
        for a, b in combinations_with_replacement(range(1, 8), 2):
            parts = [slice(0, a), slice(a, b), slice(b, 7)]
            steps = np.concatenate([np.full(p.stop - p.start, leaf(g[p], w[p])[1]) for p in parts])
            trees.append((sum(leaf(g[p], w[p])[0] for p in parts), steps))
        assert np.allclose(quality._tree_steps(g, w), max(trees, key=lambda t: t[0])[1])

        g, w = rng.normal(size=(5, 5)), rng.random((5, 5))
        trees = []
        for a, b in product(range(1, 5), repeat=2):
            parts = [(r, c) for r in (slice(0, a), slice(a, 5)) for c in (slice(0, b), slice(b, 5))]
            steps = np.empty((5, 5))
            for p in parts:
                steps[p] = leaf(g[p], w[p])[1]
            trees.append((sum(leaf(g[p], w[p])[0] for p in parts), steps))
        gain, steps = max(trees, key=lambda t: t[0])
        found, found_gain = quality._cross_steps(g, w)
        assert np.allclose(found, steps) and found_gain == pytest.approx(gain - leaf(g, w)[0])


def test_quality_scores_add_up_table_entries():
    rng = np.random.default_rng(6)
    x = rng.random((400, 3))
    model = quality.fit_tables(x[:300], (x[:300, 0] * x[:300, 1] > 0.25).astype(float), rounds=10, pairs=2)
    for row, score in zip(x[300:], quality.score_features(model, x[300:])):
        total = model["base"] + sum(model["tables"][f][sum(c <= row[f] for c in cuts)] for f, cuts in enumerate(model["cuts"]))
        small = [sum(c <= row[f] for c in cuts) for f, cuts in enumerate(model["coarse"])]
        total += sum(table[small[a], small[b]] for (a, b), table in zip(model["pairs"], model["pair_tables"]))
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
