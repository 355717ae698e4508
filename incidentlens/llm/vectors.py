"""Near-duplicate embeddings by quantised tile products.

Vectors with equal labels gather around pivots, some of the vectors themselves,
and each cell holds those of several pivots.  Two linked vectors have one cell, or
are close enough to the plane between their pivots that one of them visits the
other's cell; so no others are compared.  Cells are dealt into blocks, and each
pair of blocks is one unit of work.  A unit multiplies the vectors rounded to
signed bytes.  The
rounding error of each vector is known, so the product comes with a strict
error bound; only pairs that may reach the threshold are computed again in
double precision.  Equal vectors are compared once and counted as many times
as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import whole_groups, written
from incidentlens.llm.components import connected_components
from incidentlens.llm.hot_keys import look_up
from incidentlens.shipping import ship_package

THRESHOLD = 0.98
BLOCK_ROWS = 4096
#: Most pivots of one label, about, and vectors for each.  Labels with more vectors
#: have larger cells, which take more blocks.
PIVOTS = 2048
PIVOT_ROWS = 64
_TILE = 1024
_SLICE = 512
#: Components whose byte products sum exactly in single precision.
_EXACT = 1024


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows of length one, whatever the size of their components."""
    level = rows / np.abs(rows).max(1, keepdims=True)
    return level / np.linalg.norm(level, axis=1, keepdims=True)


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    whole = lists.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def cells_of(vectors: np.ndarray, pivots: np.ndarray, cells: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The home of each vector, which is the cell of its nearest pivot; then the
    vectors and cells of all visits.

    A vector visits each cell before its own that has a pivot whose vectors it may
    be linked with: one from which it is no farther than a link is long, measured
    to the plane halfway to its own pivot.  Of two linked vectors with different
    homes, the one with the later home thus visits the other's, and never the
    reverse.  No vector is in more than ``cells`` cells.
    """
    home = np.zeros(len(vectors), dtype=np.int64)
    visits = np.zeros((len(vectors), 1), dtype=bool)
    if min(cells, len(pivots)) > 1:
        pivots = _unit(pivots)
        # A cell holds the pivots nearest to one of the first pivots.
        leader = (pivots @ pivots[:cells].T).argmax(1)
        order = np.argsort(leader, kind="stable")
        pivots = pivots[order]
        _, first, cell = np.unique(leader[order], return_index=True, return_inverse=True)
        visits = np.zeros((len(vectors), len(first)), dtype=bool)
        between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0)) * np.sqrt(max(2 - 2 * threshold, 0)) + 1e-6
        for start in range(0, len(vectors), _SLICE):
            rows = slice(start, start + _SLICE)
            near = _unit(vectors[rows]) @ pivots.T
            nearest = near.argmax(1)
            close = near.max(1)[:, None] - near <= between[nearest]
            home[rows] = cell[nearest]
            visits[rows] = np.logical_or.reduceat(close, first, axis=1) & (np.arange(len(first)) < home[rows, None])
    return home, *np.nonzero(visits)


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signed-byte vectors, their scales, the length of each rounding error and
    the length of each rounded vector, for rows of length one."""
    scale = np.abs(unit).max(1) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    restored = rounded * scale[:, None]
    return rounded, scale, np.linalg.norm(unit - restored, axis=1), np.linalg.norm(restored, axis=1)


def _byte_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT):
        total += a[:, k:k + _EXACT].astype(np.float32) @ b[:, k:k + _EXACT].astype(np.float32).T
    return total


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs with cosine of at least ``threshold``; with
    ``same`` both sides are one block and each pair comes once."""
    sides = []
    for rows in (left, left if same else right):
        unit = _unit(rows)
        sides.append((unit, *quantise(unit)))
    (u, a, sa, ea, _), (v, b, sb, eb, lb) = sides
    for i in range(0, len(u), _TILE):
        for j in range(i if same else 0, len(v), _TILE):
            p, q = slice(i, i + _TILE), slice(j, j + _TILE)
            most = _byte_products(a[p], b[q]) * sa[p, None] * sb[None, q] + eb[None, q] + ea[p, None] * lb[None, q] + 1e-9
            x, y = np.nonzero(most >= threshold)
            x, y = x + i, y + j
            if same:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 1 << 16):
                c, d = x[k:k + (1 << 16)], y[k:k + (1 << 16)]
                sure = np.einsum("ij,ij->i", u[c], v[d]) >= threshold
                if sure.any():
                    yield c[sure], d[sure]


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least node of each node's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            return root


def _compare(group: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links and link counts within one pair of blocks.

    Only links that join a component together are kept; the others show in the
    counts, so the output grows with the vectors and not with the pairs.  ``side``
    is 0 throughout if a block is paired with itself, else -1 or 1."""
    side = group["side"].to_numpy()
    order = np.argsort(side, kind="stable")
    ids, copies = group["id"].to_numpy()[order], group["copies"].to_numpy()[order]
    values = _matrix(group["vector"])[order]
    same = side[0] == 0
    cut = int((side <= 0).sum())
    root, counts = np.arange(len(ids)), np.zeros(len(ids), dtype=np.int64)
    if same or 0 < cut < len(ids):
        for a, b in linked_pairs(values[:cut], values[cut:], threshold, same):
            b = b if same else b + cut
            np.add.at(counts, a, copies[b])
            np.add.at(counts, b, copies[a])
            root = _roots(len(ids), np.concatenate([a, np.arange(len(ids))]), np.concatenate([b, root]))
    found = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[root[found]]), pa.array(counts[found])], names=["id", "joined", "links"])


def _usable(vector: str) -> F.Column:
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.col("label").isNotNull() & plain & F.exists(vector, lambda x: x != 0)


def _in_cells(distinct: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """``(id, copies, vector, kind, cell, home)``: each vector in its home cell and
    in those it visits.

    ``kind`` stands for the label and the length of the vector.  A kind that fills
    one block has one cell.  Vectors are dealt evenly over tasks, each of which
    gets the pivots of its kind, so a label with very many rows is split.
    """
    kinds = distinct.select("id", "copies", "vector", F.xxhash64("label", F.size("vector")).alias("kind"))
    sizes = kinds.groupBy("kind").agg(F.count("*").alias("rows")).withColumn("deals", F.ceil(F.col("rows") / block_rows).cast("int"))
    dealt = kinds.join(sizes, "kind").withColumn("deal", F.pmod(F.xxhash64("id"), "deals").cast("int"))
    # Pivots are drawn by a hash of the id.
    draw = F.pmod(F.xxhash64(F.lit("pivot"), "id"), "rows")
    pivots = dealt.where((F.col("deals") > 1) & (draw < F.least(F.ceil(F.col("rows") / PIVOT_ROWS), F.lit(PIVOTS)))).select(
        F.col("id").alias("pivot"), F.col("vector").alias("centre"), F.col("kind").alias("of_kind"),
        F.explode(F.sequence(F.lit(0), F.col("deals") - 1)).alias("for_deal"),
    )
    kind_of_vector = distinct.schema["vector"].dataType.simpleString()

    def place(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(rows):
            return pa.table({n: pa.array([], t) for n, t in [*zip(rows.schema.names, rows.schema.types), ("cell", pa.int32()), ("home", pa.bool_())]})
        centres = _matrix(pivots.sort_by("pivot")["centre"]) if len(pivots) else np.zeros((0, 1))
        home, guest, visited = cells_of(_matrix(rows["vector"]), centres, rows["deals"][0].as_py(), threshold)
        placed = rows.take(pa.array(np.concatenate([np.arange(len(rows)), guest])))
        return placed.append_column("cell", pa.array(np.concatenate([home, visited]), pa.int32())).append_column(
            "home", pa.array(np.arange(len(placed)) < len(rows))
        )

    return dealt.select("id", "copies", "vector", "kind", "deals", "deal").groupBy("kind", "deal").cogroup(pivots.groupBy("of_kind", "for_deal")).applyInArrow(
        place, f"id long, copies long, vector {kind_of_vector}, kind long, deals int, deal int, cell int, home boolean"
    ).drop("deals", "deal")


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(<id>, n_links, component_id, kept)`` for every row.

    Two rows are linked when their labels are equal and the cosine of their
    vectors is at least ``threshold``.  Rows with a null label, or a vector that
    is null, empty, zero or holds null or non-finite components, have no links;
    vectors of different lengths are never linked.  ``component_id`` is the
    smallest id reachable over links, ``kept`` marks the row that has it.  Rows
    with a null id are linked like any other; a component of such rows alone has
    no id.
    """
    ship_package(rows.sparkSession)
    table = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = F.coalesce(_usable("vector"), F.lit(False))
    groups = ["label", "vector"]
    # A vector that only rows with a null id have goes by its hash.
    distinct = written(
        table.where(usable).groupBy(*groups).agg(F.min("id").alias("least"), F.count("*").alias("copies")).withColumn("id", F.coalesce("least", F.xxhash64(*groups))), "vectors"
    )

    cells = written(_in_cells(distinct, threshold, block_rows), "vector-cells")
    blocks = cells.groupBy("kind", "cell").agg(
        *[F.ceil(F.count_if(who) / block_rows).cast("int").alias(name) for name, who in [("homes", F.col("home")), ("guests", ~F.col("home"))]]
    ).where("homes > 0")
    # Blocks of visitors are numbered after those at home, and meet only the latter.
    dealt = cells.join(blocks, ["kind", "cell"]).withColumn(
        "block", F.when(F.col("home"), F.pmod(F.xxhash64("id"), "homes")).otherwise(F.col("homes") + F.pmod(F.xxhash64("id"), "guests")).cast("int")
    )
    partner = F.explode(F.sequence(F.lit(0), F.when(F.col("home"), F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1))
    units = dealt.select("id", "copies", "vector", "kind", "cell", "block", partner.alias("other")).select(
        "id", "copies", "vector", F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
        F.xxhash64("kind", "cell", F.least("block", "other"), F.greatest("block", "other")).alias("unit"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "unit"):
            keys = table["unit"].to_numpy()
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(bounds, bounds[1:]):
                yield _compare(table.slice(start, end - start), threshold)

    links = written(units.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, "id long, joined long, links long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "id", "joined")
    member = written(
        distinct.select("id", "least").join(components, F.col("id") == F.col("node"), "left").join(counts, "id", "left")
        .select("id", "least", F.coalesce("component", "id").alias("component"), F.coalesce("links", F.lit(0)).alias("links")),
        "vector-groups",
    )
    # A component may go by the hash of a vector; its rows get its smallest id, if it has any.
    named = member.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
    grouped = written(look_up(member, named, ["component"], "members", member.count()).select("id", "links", "component_id"), "named-vector-groups")
    results = distinct.join(grouped, "id").select(*groups, "copies", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    known = look_up(table.where(usable), results, groups, "copies", total).select("id", "n_links", "component_id")
    alone = table.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(F.col("id").alias(id_col), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))
