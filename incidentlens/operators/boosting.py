"""Multiclass boosted trees, fitted across the cluster from histograms.

Features are cut into at most 256 bins, and rows that fall into the same bins
become one row with a weight per class.  In each round tasks sum the gradients of
their rows per node and bin; only these sums, whose number doesn't depend on the
rows, reach the driver, which picks the splits of one tree per class.  Scores are
written every few rounds, so a task never applies more than the newest trees.

Unordered features split their values by mean gradient, so that one split can part any
set of values from the rest.  Several models can be fitted in the same passes, each
without one fold of the rows.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.shipping import ship_package
from incidentlens.storage import cut_lineage

BINS = 256
ROUNDS, DEPTH, RATE = 100, 3, 0.1
#: Added to the second derivatives of a leaf, and of a value when values are ordered.
LEAF_WEIGHT, VALUE_WEIGHT = 1.0, 10.0
LEAST_GAIN = 1e-6
#: Rounds after which the scores of all rows are written.
KEPT_ROUNDS = 10


@dataclass
class Binning:
    """For each feature either the upper bounds of its bins or the values with a bin
    of their own; all other values share bin 0."""

    features: list[str]
    bounds: dict[str, list[float]] = field(default_factory=dict)
    values: dict[str, list[int]] = field(default_factory=dict)

    def column(self, feature: str) -> Column:
        """The bin of a feature's value; null is in bin 0."""
        value = F.col(feature)
        if feature in self.bounds:
            above = F.aggregate(F.array(*map(F.lit, self.bounds[feature])), F.lit(1), lambda n, b: n + (value > b).cast("int"))
            return F.coalesce(above, F.lit(0))
        found = F.array_position(F.array(*map(F.lit, self.values[feature])), value.cast("long"))
        return F.coalesce(found.cast("int"), F.lit(0))


def fit_bins(rows: DataFrame, unordered: Sequence[str], ordered: Sequence[str]) -> Binning:
    """Bins of equal share for ordered features; for unordered ones a bin for each of
    the most frequent values."""
    out = Binning([*unordered, *ordered])
    shares = [i / (BINS - 1) for i in range(1, BINS - 1)]
    for name, found in zip(ordered, rows.approxQuantile(list(ordered), shares, 0.001) if ordered else []):
        out.bounds[name] = sorted(set(found))
    for name in unordered:
        counts = rows.where(F.col(name).isNotNull()).groupBy(F.col(name).cast("long").alias("value")).count()
        out.values[name] = [r["value"] for r in counts.orderBy(F.desc("count"), "value").limit(BINS - 1).collect()]
    return out


@dataclass
class Booster:
    """Fitted trees: for each round arrays over models, classes and nodes."""

    binning: Binning
    base: np.ndarray  # models × classes
    rounds: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)  # feature, left bins, value

    def only(self, model: int) -> Booster:
        """One of the models."""
        one = slice(model, model + 1)
        return Booster(self.binning, self.base[one], [tuple(part[one] for part in trees) for trees in self.rounds])

    def scores(self, bins: np.ndarray, start: np.ndarray, since: int = 0) -> np.ndarray:
        """``start`` (rows × models × classes) plus the trees from round ``since`` on."""
        out = start.copy()
        rounds = self.rounds[since:]
        if rounds and rounds[0][0].shape[2] <= 8:
            for added in _leaf_values(bins, rounds):
                out += added
            return out
        for feature, left, value in rounds:
            for m in range(out.shape[1]):
                for k in range(out.shape[2]):
                    out[:, m, k] += value[m, k][_descend(bins, feature[m, k], left[m, k])]
        return out


def _leaf_values(bins: np.ndarray, rounds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
    """For each round what its trees, of at most 8 splits, add to the scores.

    All trees are applied at once: a table per feature says for each bin at which splits
    it turns right, one bit a split, and these bits lead to the leaf.
    """
    feature, left, value = (np.stack(part) for part in zip(*rounds))
    shape, splits = feature.shape[:3], feature.shape[3]
    feature, left, value = feature.reshape(-1, splits), left.reshape(-1, splits, BINS), value.reshape(-1, splits + 1)
    trees = np.arange(len(feature))
    right = np.zeros((bins.shape[1], BINS, len(trees)), dtype=np.uint8)
    for node in range(splits):
        right[feature[:, node], :, trees] |= (~left[:, node]).astype(np.uint8) << node
    leaf, turns = np.zeros(1 << splits, dtype=np.int64), np.arange(1 << splits)
    for _ in range((splits + 1).bit_length() - 1):
        leaf = 2 * leaf + 1 + (turns >> leaf & 1)
    leaves = value[:, leaf - splits].ravel()
    taken = right[0][bins[:, 0]]
    for f in range(1, bins.shape[1]):
        taken |= right[f][bins[:, f]]
    found = leaves[taken + (trees << splits)].reshape(len(bins), *shape)
    for n in range(shape[0]):
        yield found[:, n]


def _descend(bins: np.ndarray, feature: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The node that each row reaches below the given levels, counted within its level."""

    def below(node: int, width: int) -> np.ndarray | int:
        """The same for the subtree of ``node``, with ``width`` nodes at its end."""
        if width == 1:
            return 0
        half = width // 2
        return np.where(left[node][bins[:, feature[node]]], below(2 * node + 1, half), half + below(2 * node + 2, half))

    return np.broadcast_to(below(0, len(feature) + 1), len(bins)).astype(np.int64)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Shares of the classes, along the last axis."""
    raised = np.exp(scores - scores.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


def _sums(booster: Booster, since: int, levels: tuple[np.ndarray, np.ndarray], classes: int):
    """A task's sums of gradients per slot (model, class, node, feature, bin)."""
    models, features = len(booster.base), len(booster.binning.features)
    nodes = levels[0].shape[2] + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, models, classes, features, nodes * BINS))
        for bins, weights, fold, start in _arrays(batches, features, models, classes):
            share = softmax(booster.scores(bins, start, since))
            for m in range(models):
                own = np.where(fold[:, None] == m, 0.0, weights)
                used = own.sum(1)
                for k in range(classes):
                    p = share[:, m, k]
                    slope, bend = used * p - own[:, k], used * p * (1 - p)
                    node = _descend(bins, levels[0][m, k], levels[1][m, k]) * BINS
                    for f in range(features):
                        slot = node + bins[:, f]
                        total[0, m, k, f] += np.bincount(slot, slope, nodes * BINS)
                        total[1, m, k, f] += np.bincount(slot, bend, nodes * BINS)
        flat = total.reshape(2, -1)
        some = np.flatnonzero(flat[1])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(flat[0, some]), pa.array(flat[1, some])], names=["slot", "first", "second"])

    return run


def _packed(*arrays: np.ndarray) -> pa.RecordBatch:
    """Bins, weights, folds and scores of many rows as one row, which is read far faster."""
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], names=["bins", "weights", "fold", "scores"])


def _arrays(batches: Iterator[pa.RecordBatch], features: int, models: int, classes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """What :func:`_packed` packed."""
    for batch in batches:
        for row in zip(*batch.columns):
            bins, weights, fold, start = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(row, (np.uint8, float, np.int32, float)))
            yield bins.reshape(-1, features), weights.reshape(-1, classes), fold, start.reshape(-1, models, classes)


def _start(base: np.ndarray):
    """Packed rows that start with the scores ``base``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8)
            yield _packed(bins, batch.column(1).flatten().to_numpy(), batch.column(2).to_numpy(), np.broadcast_to(base, (len(batch), *base.shape)))

    return run


def best_splits(first: np.ndarray, second: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature and left bins of the best split of each node.

    ``first`` and ``second`` are sums of derivatives (nodes × features × bins).  A node
    without a useful split sends all rows left.
    """
    ratio = np.where(ordered[:, None], np.arange(BINS), first / (second + VALUE_WEIGHT))
    order = np.argsort(ratio, axis=2, kind="stable")
    g, h = (np.cumsum(np.take_along_axis(x, order, 2), 2) for x in (first, second))
    rest_g, rest_h = g[:, :, -1:] - g, h[:, :, -1:] - h
    gain = g**2 / (h + LEAF_WEIGHT) + rest_g**2 / (rest_h + LEAF_WEIGHT) - g[:, :, -1:] ** 2 / (h[:, :, -1:] + LEAF_WEIGHT)
    gain = np.where((h >= LEAF_WEIGHT) & (rest_h >= LEAF_WEIGHT), gain, 0.0)
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(1)
    feature, cut = np.divmod(best, BINS)
    nodes = np.arange(len(gain))
    left = np.zeros((len(gain), BINS), dtype=bool)
    np.put_along_axis(left, order[nodes, feature], np.arange(BINS) <= cut[:, None], 1)
    left[flat[nodes, best] <= LEAST_GAIN] = True
    return feature, left


def fit_boosted(rows: DataFrame, unordered: Sequence[str], ordered: Sequence[str], classes: int, label: str = "label", fold: str | None = None,
                folds: int = 1, rounds: int = ROUNDS, depth: int = DEPTH, rate: float = RATE) -> Booster:
    """Boost one tree per class and round on the multiclass log loss of all rows.

    ``label`` numbers the classes from 0.  With ``fold``, ``folds`` models are fitted,
    model ``i`` without the rows of fold ``i``.  Equal rows give equal models.
    """
    ship_package(rows.sparkSession)
    binning = fit_bins(rows, unordered, ordered)
    packed = F.unhex(F.concat(*[F.lpad(F.hex(binning.column(f)), 2, "0") for f in binning.features]))
    # Finding a bin costs more than counting a row, so equal rows are counted first.
    data = rows.select(*binning.features, F.col(label).cast("int").alias("_label"), (F.col(fold) if fold else F.lit(-1)).cast("int").alias("_fold"))
    data = data.groupBy(*data.columns).agg(F.count("*").alias("_n")).select(packed.alias("bins"), "_label", F.col("_fold").alias("fold"), "_n")
    # Rows in the same bins have the same scores, whatever their class.
    weights = F.array(*[F.sum(F.when(F.col("_label") == k, F.col("_n")).otherwise(0)).cast("double") for k in range(classes)])
    data = cut_lineage(data.groupBy("bins", "fold").agg(weights.alias("weights")).select("bins", "weights", "fold"))
    counts = np.zeros((folds, classes))
    for r in data.groupBy("fold").agg(F.array(*[F.sum(F.get("weights", F.lit(k))) for k in range(classes)]).alias("n")).collect():
        counts[[m for m in range(folds) if m != r["fold"]]] += r["n"]
    booster = Booster(binning, np.log((counts + 1) / (counts + 1).sum(1, keepdims=True)))
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    spread = data.repartition(max(tasks, data.rdd.getNumPartitions()), "bins")
    state = cut_lineage(spread.mapInArrow(_start(booster.base), "bins binary, weights binary, fold binary, scores binary"))
    in_order, since = np.array([f in binning.bounds for f in binning.features]), 0
    for n in range(rounds):
        if n - since == KEPT_ROUNDS:
            state, since = cut_lineage(_advance(state, booster, since, classes)), n
        booster.rounds.append(_grow(state, booster, since, classes, in_order, depth, rate))
    return booster


def _advance(state: DataFrame, booster: Booster, since: int, classes: int) -> DataFrame:
    """``state`` with scores that hold all trees so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, weights, fold, start in _arrays(batches, len(booster.binning.features), len(booster.base), classes):
            yield _packed(bins, weights, fold, booster.scores(bins, start, since))

    return state.mapInArrow(run, state.schema)


def _grow(state: DataFrame, booster: Booster, since: int, classes: int, ordered: np.ndarray, depth: int, rate: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree per model and class; each level takes one pass over the rows."""
    models, features = len(booster.base), len(ordered)
    feature, left = np.zeros((models, classes, 0), dtype=np.int64), np.zeros((models, classes, 0, BINS), dtype=bool)
    for level in range(depth):
        nodes = 1 << level
        sums = state.mapInArrow(_sums(booster, since, (feature, left), classes), "slot long, first double, second double")
        found = sums.groupBy("slot").agg(F.sum("first").alias("first"), F.sum("second").alias("second")).toArrow()
        total = np.zeros((2, models * classes * features * nodes * BINS))
        for i, name in enumerate(("first", "second")):
            total[i, found["slot"].to_numpy()] = found[name].to_numpy()
        # models, classes, features, nodes, bins: each node needs its features together.
        first, second = total.reshape(2, models * classes, features, nodes, BINS).transpose(0, 1, 3, 2, 4).reshape(2, -1, features, BINS)
        best, goes_left = best_splits(first, second, ordered)
        feature = np.concatenate([feature, best.reshape(models, classes, nodes)], 2)
        left = np.concatenate([left, goes_left.reshape(models, classes, nodes, BINS)], 2)
    # The sums of the last level, parted by its splits, give the leaves.
    g, h = (np.take_along_axis(x, best[:, None, None], 1)[:, 0] for x in (first, second))
    sides = [-(g * side).sum(1) / ((h * side).sum(1) + LEAF_WEIGHT) for side in (goes_left, ~goes_left)]
    return feature, left, rate * np.stack(sides, 1).reshape(models, classes, -1)


def predict_boosted(booster: Booster, rows: DataFrame, keep: Sequence[str], fold: str | None = None) -> DataFrame:
    """``keep`` columns with ``probabilities``, one per class; with ``fold``, from the
    model fitted without that fold.  Rows in the same bins are predicted once."""
    spark, names = rows.sparkSession, list(keep)
    ship_package(spark)
    shared = spark.sparkContext.broadcast(booster)
    packed = F.unhex(F.concat(*[F.lpad(F.hex(booster.binning.column(f)), 2, "0") for f in booster.binning.features]))
    data = rows.select(*names, packed.alias("_bins"), (F.col(fold) if fold else F.lit(0)).cast("int").alias("_model"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [shared.value.only(m) for m in range(len(shared.value.base))]
        for batch in batches:
            bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint8).reshape(-1, len(shared.value.binning.features))
            which, share = batch.column(1).to_numpy(), np.empty((len(bins), shared.value.base.shape[1]))
            for m in np.unique(which):
                own = bins[which == m]
                share[which == m] = softmax(models[m].scores(own, np.broadcast_to(models[m].base, (len(own), *models[m].base.shape)))[:, 0])
            ends = np.arange(len(bins) + 1, dtype=np.int32) * share.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(share.ravel()))], names=["_bins", "_model", "probabilities"])

    # Packed bins are so short that many of them would share a task.
    different = data.select("_bins", "_model").distinct().repartition(4 * spark.sparkContext.defaultParallelism, "_bins", "_model")
    scored = different.mapInArrow(run, "_bins binary, _model int, probabilities array<double>")
    return data.join(scored, ["_bins", "_model"]).select(*names, "probabilities")


def save_boosted(booster: Booster, spark: SparkSession, path: str) -> None:
    """Write the bins, base scores and trees as three small tables below ``path``."""
    bins = [(n, f, booster.binning.bounds.get(f), booster.binning.values.get(f)) for n, f in enumerate(booster.binning.features)]
    trees = [
        (n, m, k, feature[m, k].tolist(), bytearray(np.packbits(left[m, k]).tobytes()), value[m, k].tolist())
        for n, (feature, left, value) in enumerate(booster.rounds) for m in range(len(booster.base)) for k in range(booster.base.shape[1])
    ]
    for name, rows, schema in (
        ("bins", bins, "number int, feature string, bounds array<double>, `values` array<long>"),
        ("base", [(m, row.tolist()) for m, row in enumerate(booster.base)], "model int, scores array<double>"),
        ("trees", trees, "round int, model int, class int, features array<int>, left_bins binary, leaves array<double>"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(posixpath.join(path, name))


def load_boosted(spark: SparkSession, path: str) -> Booster:
    """What :func:`save_boosted` wrote."""
    bins, base, trees = (spark.read.parquet(posixpath.join(path, name)) for name in ("bins", "base", "trees"))
    found = bins.orderBy("number").collect()
    binning = Binning([r["feature"] for r in found], {r["feature"]: r["bounds"] for r in found if r["bounds"] is not None},
                      {r["feature"]: r["values"] for r in found if r["values"] is not None})
    out = Booster(binning, np.array([r["scores"] for r in base.orderBy("model").collect()]))
    rows = trees.orderBy("round", "model", "class").collect()
    per_round = out.base.size
    for at in range(0, len(rows), per_round):
        some = rows[at:at + per_round]
        feature = np.array([r["features"] for r in some])
        left = np.stack([np.unpackbits(np.frombuffer(r["left_bins"], np.uint8)).reshape(-1, BINS).astype(bool) for r in some])
        shaped = [x.reshape(*out.base.shape, *x.shape[1:]) for x in (feature, left, np.array([r["leaves"] for r in some]))]
        out.rounds.append(tuple(shaped))
    return out
