"""Random forests for classification, fitted across the cluster from histograms.

Features are numbers of bins, and equal rows come as one weighted row.  For each level
of all trees, tasks sum the weights of their rows per node, bin and class; the sums of
some nodes of one tree then meet in a task that picks their splits.  Only the splits,
whose number doesn't depend on the rows, reach the driver.

How often a tree draws a row follows from the row's content, so equal rows and seeds
give equal forests, however the rows are spread.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentlens.shipping import ship_package
from incidentlens.storage import cut_lineage

BINS = 128
#: Nodes of a tree whose sums meet in one group.
NODES = 64
LEAST_GAIN = 1e-9
#: Poisson draws with mean 1 for all 16-bit numbers.
DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


@dataclass
class Forest:
    """Complete trees: a row goes right where its bin is above ``cut``.

    Nodes are numbered level by level.  ``shares`` holds the class shares of the nodes
    below the last level (trees × nodes × classes).
    """

    binner: Bucketizer
    feature: np.ndarray
    cut: np.ndarray
    shares: np.ndarray

    def probabilities(self, bins: np.ndarray) -> np.ndarray:
        """Mean class shares over all trees for ``bins`` (features × rows)."""
        total = np.zeros((bins.shape[1], self.shares.shape[2]))
        every = np.arange(bins.shape[1])
        for feature, cut, shares in zip(self.feature, self.cut, self.shares):
            total += shares[descend(bins, every, feature, cut)]
        return total / len(self.shares)


def descend(bins: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """The node that each of ``rows`` reaches below the given levels, counted within its level."""
    flat, start = bins.ravel(), feature.astype(np.int64) * bins.shape[1]
    node = np.zeros(len(rows), dtype=np.int64)
    for level in range((len(feature) + 1).bit_length() - 1):
        here = slice((1 << level) - 1, (2 << level) - 1)
        node = 2 * node + (flat[start[here][node] + rows] > cut[here][node])
    return node


def _node_sums(feature: np.ndarray, cut: np.ndarray, growing: np.ndarray, classes: int, multipliers: np.ndarray) -> Callable:
    """A task's weights per growing node, feature, bin and class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        *columns, label, weight, number = [c.to_numpy() for c in pa.Table.from_batches(parts).columns]
        bins, number = np.stack(columns), number.view(np.uint64)
        for t in range(len(growing)):
            nodes = np.flatnonzero(growing[t])
            if not len(nodes):
                continue
            drawn = DRAWN[(number * multipliers[t]) >> np.uint64(48)]
            rows = np.flatnonzero(drawn)
            place = np.full(growing.shape[1], -1)
            place[nodes] = np.arange(len(nodes))
            node = place[descend(bins, rows, feature[t], cut[t])]
            rows, node = rows[node >= 0], node[node >= 0]
            used, slot = drawn[rows] * weight[rows], node * (BINS * classes) + label[rows]
            size = len(nodes) * BINS * classes
            sums = np.stack([np.bincount(slot + b[rows] * np.int64(classes), used, size).reshape(len(nodes), -1) for b in bins], 1)
            for first in range(0, len(nodes), NODES):
                flat = sums[first:first + NODES].ravel()
                some = np.flatnonzero(flat)
                if len(some):
                    yield pa.RecordBatch.from_pylist([{"tree": t, "first": first, "slots": some.astype(np.int32).tobytes(), "sums": flat[some].tobytes()}], SUMS)

    return run


SUMS = pa.schema([("tree", pa.int32()), ("first", pa.int32()), ("slots", pa.binary()), ("sums", pa.binary())])


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The feature, cut, gain in Gini impurity and class weights on either side of the
    best split of each node, from weights per node, feature, bin and class."""
    left = sums.cumsum(2)
    whole = left[:, :, -1:]
    right = whole - left

    def purity(x: np.ndarray) -> np.ndarray:
        size = x.sum(-1)
        return np.divide((x**2).sum(-1), size, out=np.zeros_like(size), where=size > LEAST_GAIN)

    gain = ((purity(left) + purity(right) - purity(whole)) / whole.sum(-1)).reshape(len(sums), -1)
    best = gain.argmax(1)
    feature, cut = np.divmod(best, sums.shape[2])
    each = np.arange(len(sums))
    return feature, cut, gain[each, best], left[each, feature, cut], right[each, feature, cut]


def _split_nodes(features: int, classes: int) -> Callable:
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        total = np.zeros(NODES * features * BINS * classes)
        for slots, sums in zip(table["slots"], table["sums"]):
            total[np.frombuffer(slots.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer())
        total = total.reshape(NODES, features, BINS, classes)
        used = np.flatnonzero(total[:, 0].any((1, 2)))
        feature, cut, gain, left, right = best_splits(total[used])
        return pa.table({
            "tree": pa.array([key[0].as_py()] * len(used), pa.int32()), "place": pa.array(used + key[1].as_py(), pa.int32()), "feature": pa.array(feature, pa.int32()),
            "cut": pa.array(cut, pa.int32()), "gain": pa.array(gain), "left": pa.array(list(left)), "right": pa.array(list(right)),
        })

    return run


def fit(rows: DataFrame, binner: Bucketizer, label: str, trees: int, depth: int, seed: int, tasks: int) -> Forest:
    """Fit ``rows`` of bins, ``label``, ``weight`` and ``part``, which tells equal rows apart."""
    ship_package(rows.sparkSession)
    names = binner.getOutputCols()
    number = F.xxhash64(F.lit(seed), *names, label, "part").alias("number")
    data = rows.select(*[F.col(n).cast("byte") for n in names], F.col(label).cast("int"), F.col("weight").cast("double"), number)
    # Neighbours reach the same nodes, so each task has sums for few of them.
    data = cut_lineage(data.repartitionByRange(tasks, *names, label, "number").sortWithinPartitions(*names, label, "number"))
    counts = {r[0]: r[1] for r in data.groupBy(label).agg(F.sum("weight")).collect()}
    classes = max(counts) + 1
    multipliers = np.random.default_rng(seed).integers(0, 1 << 63, trees, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    feature, cut = np.zeros((trees, 0), np.uint8), np.zeros((trees, 0), np.uint8)
    held = np.tile([float(counts.get(k, 0)) for k in range(classes)], (trees, 1, 1))
    growing = np.ones((trees, 1), bool)
    for _ in range(depth):
        if not growing.any():
            break
        sums = data.mapInArrow(_node_sums(feature, cut, growing, classes, multipliers), "tree int, first int, slots binary, sums binary")
        found = sums.groupBy("tree", "first").applyInArrow(
            _split_nodes(len(names), classes), "tree int, place int, feature int, cut int, gain double, left array<double>, right array<double>"
        ).where(F.col("gain") > LEAST_GAIN).toArrow()
        # A node without a split passes its rows on to the left.
        level = np.zeros((2, *growing.shape), np.uint8)
        level[1] = BINS
        below, grows = np.zeros((trees, 2 * growing.shape[1], classes)), np.zeros((trees, 2 * growing.shape[1]), bool)
        below[:, ::2] = held
        if len(found):
            tree, place = found["tree"].to_numpy(), found["place"].to_numpy()
            # Places count the growing nodes of a tree.
            before = growing.sum(1).cumsum() - growing.sum(1)
            node = np.nonzero(growing)[1][before[tree] + place]
            level[0, tree, node], level[1, tree, node] = found["feature"].to_numpy(), found["cut"].to_numpy()
            for side, name in enumerate(("left", "right")):
                weights = np.array(found[name].to_pylist())
                below[tree, 2 * node + side] = weights
                grows[tree, 2 * node + side] = (weights > LEAST_GAIN).sum(1) > 1
        feature, cut = np.concatenate([feature, level[0]], 1), np.concatenate([cut, level[1]], 1)
        held, growing = below, grows
    return Forest(binner, feature, cut, held / np.maximum(held.sum(2, keepdims=True), LEAST_GAIN))


def predict(forest: Forest, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``prediction`` of highest probability, the first one of equals.
    Rows in the same bins are predicted once."""
    spark, names = rows.sparkSession, forest.binner.getOutputCols()
    ship_package(spark)
    shared = spark.sparkContext.broadcast((forest.feature, forest.cut, forest.shares))
    binned = forest.binner.transform(rows).select(*rows.columns, *[F.col(n).cast("byte").alias(n) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Forest(None, *shared.value)
        for batch in batches:
            best = model.probabilities(np.stack([c.to_numpy() for c in batch.columns])).argmax(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int32())], names=[*names, "prediction"])

    different = binned.select(*names).distinct().repartition(4 * spark.sparkContext.defaultParallelism, *names)
    scored = different.mapInArrow(run, ", ".join([*[f"{n} byte" for n in names], "prediction int"]))
    return binned.join(scored, names).select(*rows.columns, "prediction")


def save(forest: Forest, spark: SparkSession, path: str) -> None:
    """Write the bins and one row per tree below ``path``."""
    forest.binner.write().save(posixpath.join(path, "bins"))
    trees = [(n, f.tolist(), c.tolist(), s.tolist()) for n, (f, c, s) in enumerate(zip(forest.feature, forest.cut, forest.shares))]
    spark.createDataFrame(trees, "tree int, features array<int>, cuts array<int>, shares array<array<double>>").write.parquet(posixpath.join(path, "trees"))


def load(spark: SparkSession, path: str) -> Forest:
    """What :func:`save` wrote."""
    trees = spark.read.parquet(posixpath.join(path, "trees")).orderBy("tree").collect()
    feature, cut = (np.array([r[name] for r in trees], np.uint8) for name in ("features", "cuts"))
    return Forest(Bucketizer.load(posixpath.join(path, "bins")), feature, cut, np.array([r["shares"] for r in trees]))
