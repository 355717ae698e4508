"""A compact gradient-boosted regression tree learner in NumPy.

Squared-error boosting (Friedman 2001) with second-order leaf weights and
L2 regularisation (Chen and Guestrin 2016): start from the mean target, grow
each tree depth-first to ``max_depth`` by the split of largest gain, and
set each leaf to −G/(H + λ) shrunk by the learning rate.  A split sends a
row left when its value is below the next larger training value, and ties in
gain go to the lower feature index.  It fits one small series (tens to
hundreds of rows) per call, inside a grouped pandas function, so a cluster
fits thousands of series side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIN_GAIN = 1e-6


@dataclass
class Forest:
    base: float
    tree_start: np.ndarray  # int32, first node of each tree
    feature: np.ndarray  # int32, -1 at leaves
    threshold: np.ndarray  # float64
    left: np.ndarray  # int32, absolute node index
    right: np.ndarray  # int32
    value: np.ndarray  # float64, leaf output (already shrunk)


def _grow(X, g, rows, depth, max_depth, lam, min_child, lr, nodes, update):
    """Append the subtree over ``rows`` to ``nodes`` and write each leaf's
    output for its training rows into ``update``; return the node index."""
    me = len(nodes)
    nodes.append([-1, 0.0, -1, -1, 0.0])
    G = g[rows].sum()
    H = float(rows.size)
    best = None
    if depth < max_depth and rows.size >= 2 * min_child:
        Xn = X[rows]
        order = np.argsort(Xn, axis=0, kind="stable")
        vals = np.take_along_axis(Xn, order, axis=0)
        cg = np.cumsum(g[rows][order], axis=0)[:-1]
        hl = np.arange(1, rows.size, dtype=np.float64)[:, None]
        hr = H - hl
        valid = (vals[1:] > vals[:-1]) & (hl >= min_child) & (hr >= min_child)
        gain = cg**2 / (hl + lam) + (G - cg) ** 2 / (hr + lam) - G**2 / (H + lam)
        gain = np.where(valid, gain, -np.inf)
        flat = gain.T.ravel()
        i = int(np.argmax(flat))
        if np.isfinite(flat[i]) and flat[i] > MIN_GAIN:
            feat, pos = divmod(i, rows.size - 1)
            best = (feat, vals[pos + 1, feat])
    if best is None:
        nodes[me][4] = -lr * G / (H + lam)
        update[rows] = nodes[me][4]
        return me
    feat, thr = best
    go_left = X[rows, feat] < thr
    nodes[me][0], nodes[me][1] = feat, thr
    nodes[me][2] = _grow(X, g, rows[go_left], depth + 1, max_depth, lam, min_child, lr, nodes, update)
    nodes[me][3] = _grow(X, g, rows[~go_left], depth + 1, max_depth, lam, min_child, lr, nodes, update)
    return me


def _predict_tree(forest: Forest, start: int, X: np.ndarray) -> np.ndarray:
    node = np.full(X.shape[0], start, dtype=np.int64)
    while True:
        feat = forest.feature[node]
        inner = feat >= 0
        if not inner.any():
            return forest.value[node]
        idx = np.nonzero(inner)[0]
        go_left = X[idx, feat[idx]] < forest.threshold[node[idx]]
        node[idx] = np.where(go_left, forest.left[node[idx]], forest.right[node[idx]])


def fit(X: np.ndarray, y: np.ndarray, n_trees: int = 100, max_depth: int = 6, learning_rate: float = 0.1,
        reg_lambda: float = 1.0, min_child_weight: float = 1.0) -> Forest:
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    base = float(y.mean()) if y.size else 0.0
    pred = np.full(y.shape, base)
    starts, nodes = [], []
    all_rows = np.arange(y.size)
    update = np.zeros(y.shape)
    for _ in range(n_trees):
        starts.append(len(nodes))
        _grow(X, pred - y, all_rows, 0, max_depth, reg_lambda, min_child_weight, learning_rate, nodes, update)
        pred = pred + update
    arr = np.array(nodes, dtype=np.float64).reshape(-1, 5)
    return Forest(base, np.array(starts, np.int32), arr[:, 0].astype(np.int32), arr[:, 1],
                  arr[:, 2].astype(np.int32), arr[:, 3].astype(np.int32), arr[:, 4])


def predict(forest: Forest, X: np.ndarray) -> np.ndarray:
    X = np.asarray(X, dtype=np.float64)
    out = np.full(X.shape[0], forest.base)
    for start in forest.tree_start:
        out += _predict_tree(forest, int(start), X)
    return out


def to_record(forest: Forest) -> dict:
    return {
        "base": forest.base,
        "tree_start": forest.tree_start.tolist(),
        "feature": forest.feature.tolist(),
        "threshold": forest.threshold.tolist(),
        "left": forest.left.tolist(),
        "right": forest.right.tolist(),
        "value": forest.value.tolist(),
    }


def from_record(rec) -> Forest:
    return Forest(
        float(rec["base"]),
        np.asarray(rec["tree_start"], np.int32),
        np.asarray(rec["feature"], np.int32),
        np.asarray(rec["threshold"], np.float64),
        np.asarray(rec["left"], np.int32),
        np.asarray(rec["right"], np.int32),
        np.asarray(rec["value"], np.float64),
    )


FOREST_SCHEMA = (
    "base double, tree_start array<int>, feature array<int>, threshold array<double>, "
    "left array<int>, right array<int>, value array<double>"
)


def leaf_paths(forest: Forest) -> list[tuple[float, list[tuple[int, float, bool]]]]:
    """Every leaf as (value, [(feature, threshold, goes_left), ...])."""
    out = []
    for start in forest.tree_start:
        stack = [(int(start), [])]
        while stack:
            node, path = stack.pop()
            f = int(forest.feature[node])
            if f < 0:
                out.append((float(forest.value[node]), path))
                continue
            thr = float(forest.threshold[node])
            stack.append((int(forest.left[node]), path + [(f, thr, True)]))
            stack.append((int(forest.right[node]), path + [(f, thr, False)]))
    return out


def interventional_shapley(forest: Forest, explained: np.ndarray, background: np.ndarray, group_of: np.ndarray) -> np.ndarray:
    """Exact Shapley values of the interventional game, averaged over the
    background: phi[e, g] for explained rows e and feature groups g.

    For one explained row x, one background row b and one leaf, the mixed
    point (x on the players in S, b elsewhere) reaches the leaf exactly when
    S holds every group whose split only x satisfies (A) and none whose split
    only b satisfies (R).  That game has the closed-form Shapley values
    (|A|−1)!|R|!/(|A|+|R|)! for members of A and −|A|!(|R|−1)!/(|A|+|R|)!
    for members of R; ensembles and background rows add linearly.
    ``group_of`` maps each model column to its player.
    """
    from math import factorial

    n_groups = int(group_of.max()) + 1
    n_e, n_b = explained.shape[0], background.shape[0]
    phi = np.zeros((n_e, n_groups))
    bits = np.array([1 << g for g in range(n_groups)], dtype=np.int64)
    popcount = np.array([bin(i).count("1") for i in range(1 << n_groups)])
    fact = [factorial(i) for i in range(n_groups + 1)]
    size = n_groups + 1
    table_a = np.zeros((size, size))
    table_r = np.zeros((size, size))
    for a in range(size):
        for r in range(size - a):
            if a > 0:
                table_a[a, r] = fact[a - 1] * fact[r] / fact[a + r]
            if r > 0:
                table_r[a, r] = -fact[a] * fact[r - 1] / fact[a + r]
    for value, path in leaf_paths(forest):
        if value == 0.0:
            continue
        a_mask = np.zeros((n_e, n_b), dtype=np.int64)
        r_mask = np.zeros((n_e, n_b), dtype=np.int64)
        alive = np.ones((n_e, n_b), dtype=bool)
        for col, thr, left in path:
            xs = (explained[:, col] < thr) == left
            bs = (background[:, col] < thr) == left
            g = bits[group_of[col]]
            only_x = xs[:, None] & ~bs[None, :]
            only_b = ~xs[:, None] & bs[None, :]
            alive &= xs[:, None] | bs[None, :]
            a_mask |= np.where(only_x, g, 0)
            r_mask |= np.where(only_b, g, 0)
        alive &= (a_mask & r_mask) == 0
        a_n = popcount[a_mask]
        r_n = popcount[r_mask]
        coef_a = np.where(alive, table_a[a_n, r_n], 0.0)
        coef_r = np.where(alive, table_r[a_n, r_n], 0.0)
        for g in range(n_groups):
            in_a = (a_mask & bits[g]) != 0
            in_r = (r_mask & bits[g]) != 0
            contrib = np.where(in_a, coef_a, 0.0) + np.where(in_r, coef_r, 0.0)
            phi[:, g] += value * contrib.mean(axis=1)
    return phi
