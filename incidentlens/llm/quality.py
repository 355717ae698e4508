"""Document quality as a generalised additive model with pairwise interactions.

Each text becomes a few numbers.  Training cycles through them, fitting a
shallow tree on one at a time at a small learning rate, and adds the tree's
steps to that feature's lookup table; the pairs that explain most of what is
left get small two-way tables in the same way.  A score is a sum of table
entries, so every decision can be read off the tables.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import text_blocks
from incidentlens.shipping import ship_package

FEATURES = (
    "log_words", "word_length", "distinct_words", "top_word", "repeated_next", "upper", "punctuation", "symbols", "digits",
    "spaces", "marked_ends", "repeated_lines", "line_words", "sentence_ends",
)
#: Labelled rows, about, that a model is fitted on.
FIT_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 5
ROUNDS = 150
RATE = 0.1
SHRINK = 1.0
_SYMBOLS = np.frombuffer(b"#$%&*+<=>@[\\]^_`{|}~", dtype=np.uint8)
_PUNCTUATION = np.frombuffer(b"!\"'(),-./:;?", dtype=np.uint8)


def text_features(text: str) -> list[float]:
    """The numbers in ``FEATURES`` for one whole text; all 0 when it is blank."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    size, n = len(text), len(words)
    counts = Counter(words)
    lines = text.split("\n")
    ends = sum(c for w, c in counts.items() if not w[-1].isalnum())
    return [
        float(np.log1p(n)),
        (size - n + 1) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        raw[65:91].sum() / size,
        raw[_PUNCTUATION].sum() / size,
        raw[_SYMBOLS].sum() / size,
        raw[48:58].sum() / size,
        raw[[9, 10, 13, 32]].sum() / size,
        ends / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
        raw[[33, 46, 63]].sum() / n,
    ]


def with_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id>, features)`` for every row of ``docs``; a null text counts as empty."""
    ship_package(docs.sparkSession)
    kind = dict(docs.select(id_col).dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, "text"):
            values = pa.array([text_features(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(0), values], names=[id_col, "features"])

    return docs.select(F.col(id_col), F.col(text_col).alias("text")).mapInArrow(run, f"`{id_col}` {kind}, features array<double>")


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient ** 2 / (weight + SHRINK)


def _tree_steps(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Step per bin of the best tree with up to three leaves over ordered bins."""
    left_g, left_w = np.cumsum(gradient), np.cumsum(weight)
    total_g, total_w = left_g[-1], left_w[-1]
    i, j = np.triu_indices(len(gradient))
    value = (
        _gain(left_g[i], left_w[i]) + _gain(left_g[j] - left_g[i], left_w[j] - left_w[i]) + _gain(total_g - left_g[j], total_w - left_w[j])
    )
    best = int(value.argmax())
    steps = np.empty(len(gradient))
    for start, end in ((0, i[best] + 1), (i[best] + 1, j[best] + 1), (j[best] + 1, len(gradient))):
        if end > start:
            steps[start:end] = gradient[start:end].sum() / (weight[start:end].sum() + SHRINK)
    return steps


def _cross_steps(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps and gain of the best tree that cuts each axis of a two-way table once."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    n = len(gradient)
    i, j = (x.ravel() for x in np.meshgrid(np.arange(1, n), np.arange(1, n), indexing="ij"))
    corners = [
        (x[i, j], x[i, n] - x[i, j], x[n, j] - x[i, j], x[n, n] - x[i, n] - x[n, j] + x[i, j]) for x in (g, w)
    ]
    value = sum(_gain(a, b) for a, b in zip(*corners))
    best = int(value.argmax())
    steps = np.empty((n, n))
    a, b = i[best], j[best]
    for (rows, columns), top, bottom in zip(
        ((slice(0, a), slice(0, b)), (slice(0, a), slice(b, n)), (slice(a, n), slice(0, b)), (slice(a, n), slice(b, n))), *corners
    ):
        steps[rows, columns] = top[best] / (bottom[best] + SHRINK)
    return steps, float(value[best] - _gain(g[n, n], w[n, n]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_tables(features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, pairs: int = PAIRS) -> dict:
    """Lookup tables for 0/1 ``labels`` from a matrix of features."""
    positive = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(positive / (1 - positive)))
    width = features.shape[1]
    cuts = [np.unique(np.quantile(features[:, f], np.arange(1, BINS) / BINS)) if len(features) else np.empty(0) for f in range(width)]
    coarse = [c[np.unique(np.linspace(0, len(c) - 1, min(PAIR_BINS - 1, len(c))).astype(int))] if len(c) else c for c in cuts]
    tables = np.zeros((width, BINS))
    model = {"base": base, "cuts": cuts, "coarse": coarse, "tables": tables, "pairs": [], "pair_tables": np.zeros((0, PAIR_BINS, PAIR_BINS))}
    if len(np.unique(labels)) < 2:
        return model
    bins = np.stack([np.searchsorted(c, features[:, f], "right") for f, c in enumerate(cuts)])
    score = np.full(len(labels), base)

    def residual(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = _sigmoid(score)
        return np.bincount(at, labels - chance, size), np.bincount(at, chance * (1 - chance), size)

    for _ in range(rounds):
        for f in range(width):
            steps = RATE * _tree_steps(*residual(bins[f], BINS))
            tables[f] += steps
            score += steps[bins[f]]
    small = np.stack([np.searchsorted(c, features[:, f], "right") for f, c in enumerate(coarse)])
    square = PAIR_BINS, PAIR_BINS
    cells = {p: small[p[0]] * PAIR_BINS + small[p[1]] for p in combinations(range(width), 2)}

    def cross(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        return _cross_steps(*(x.reshape(square) for x in residual(cells[pair], PAIR_BINS ** 2)))

    chosen = sorted(cells, key=lambda p: -cross(p)[1])[:pairs]
    pair_tables = np.zeros((len(chosen), *square))
    for _ in range(rounds):
        for k, pair in enumerate(chosen):
            steps = RATE * cross(pair)[0]
            pair_tables[k] += steps
            score += steps.ravel()[cells[pair]]
    return model | {"pairs": chosen, "pair_tables": pair_tables}


def score_features(model: dict, features: np.ndarray) -> np.ndarray:
    """Chance of label 1 for each row: the base, one entry per feature and one per pair."""
    total = np.full(len(features), model["base"])
    for f, cuts in enumerate(model["cuts"]):
        total += model["tables"][f][np.searchsorted(cuts, features[:, f], "right")]
    small = [np.searchsorted(c, features[:, f], "right") for f, c in enumerate(model["coarse"])]
    for (a, b), table in zip(model["pairs"], model["pair_tables"]):
        total += table[small[a], small[b]]
    return _sigmoid(total)


def fit_quality(featured: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", fit_rows: int = FIT_ROWS) -> dict:
    """Fit on the labelled rows of ``featured``.

    At most about ``fit_rows`` of them are used, drawn by a hash of their id, so
    what reaches the driver is bounded.  Rows without id or label teach nothing;
    without any labelled row every score is one half.
    """
    known = featured.join(labels.select(id_col, F.col(label_col).cast("double").alias("label")).where("label is not null"), id_col)
    rows = known.select("features", "label", F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("draw"))
    share = min(1.0, fit_rows / max(1, labels.where(F.col(label_col).isNotNull()).count()))
    drawn = rows.where(F.col("draw") < int(share * (1 << 30))).select("features", "label").toPandas()
    features = np.array(drawn["features"].tolist(), dtype=np.float64).reshape(-1, len(FEATURES))
    return fit_tables(features, (drawn["label"].to_numpy(dtype=np.float64) > 0).astype(np.float64))


def score_quality(featured: DataFrame, model: dict, id_col: str = "doc_id") -> DataFrame:
    """``(<id>, score)`` for every row of ``featured``; score is between 0 and 1."""
    kind = dict(featured.select(id_col).dtypes)[id_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column(1).flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score_features(model, features))], names=[id_col, "score"])

    return featured.select(id_col, "features").mapInArrow(run, f"`{id_col}` {kind}, score double")
