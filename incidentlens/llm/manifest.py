"""Proof of what a dataset holds: a tree of hashes over all rows, with Spark functions only.

Rows of one group, in order, are cut into aligned blocks, and each block hashes its
own tree.  Then the blocks exchange hashes in rounds: those whose subtrees are
neighbours swap their roots, each hashes the common ancestor itself and keeps what it
heard as the next level of its proof.  After the last round every block knows the root
and its own way up, so nothing has to be handed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.blocks import written
from incidentlens.operators.ordering import positions
from incidentlens.storage import cut_lineage

FANOUT = 8
#: Levels of the tree inside a block, which so holds up to 512 rows.
BLOCK_LEVELS = 3
_PROOF = "array<struct<before:string,after:string>>"


def row_hash(*columns: Column | str) -> Column:
    """SHA-256 of the values as text, each after its length in bytes; ``-`` is null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda h, level: F.sha2(F.concat(level["before"], h, level["after"]), 256))


def proof_hash(proof: Column | str) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf's level up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _joined(hashes: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(hashes, start, length), "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(_joined(nodes, i * FANOUT + 1, F.lit(FANOUT)), 256))


def _blocks(leaves: DataFrame, group: Column, order: list[Column], leaf: Column) -> DataFrame:
    """``(group, block, rows, level0, ..., top)``: aligned blocks with the levels of
    their trees.  A level above a single last node is null."""
    named = leaves.select(group.alias("group"), F.struct(*order, leaf).alias("order"), F.struct(*leaves.columns).alias("row"), leaf.alias("leaf"))
    size = FANOUT**BLOCK_LEVELS
    placed = positions(named, ["order"], ["group"]).withColumn("block", F.floor((F.col("position") - 1) / size))
    blocks = placed.groupBy("group", "block").agg(F.sort_array(F.collect_list(F.struct("position", "leaf", "row"))).alias("rows"))
    blocks = blocks.withColumn("level0", F.col("rows.leaf"))
    for k in range(BLOCK_LEVELS):
        # Only the first block can be the only one; the others go all the way up.
        below = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(below.isNotNull() & ((F.col("block") > 0) | (F.size(below) > 1)), _parents(below)))
    top = F.coalesce(*[F.col(f"level{k}") for k in range(BLOCK_LEVELS, -1, -1)])
    return blocks.withColumn("top", F.get(top, F.lit(0)))


def _exchange(state: DataFrame, parent: Column, place: Column, going: Column) -> DataFrame:
    """One round: each block hears the roots of its neighbouring subtrees.

    ``lane`` numbers the ``members`` of a subtree.  A block hears the member in its own
    lane of each neighbour; members of a smaller one serve several lanes.
    """
    here = state.select("*", parent.alias("parent"), place.alias("place"))
    widest = here.groupBy("parent").agg(F.max("members").alias("width"))
    said = here.join(widest, "parent").select(
        "parent", "place", "hash", "members", F.explode(F.sequence(F.col("lane"), F.col("width") - 1, F.col("members"))).alias("lane")
    )
    heard = said.groupBy("parent", "lane").agg(F.sort_array(F.collect_list(F.struct("place", "hash", "members"))).alias("run"))
    before = F.filter("run", lambda n: n["place"] < F.col("place"))
    after = F.filter("run", lambda n: n["place"] > F.col("place"))
    count = lambda nodes: F.aggregate(nodes, F.lit(0).cast("long"), lambda n, x: n + x["members"])
    level = F.struct(F.array_join(before["hash"], "").alias("before"), F.array_join(after["hash"], "").alias("after"))
    return cut_lineage(here.join(heard, ["parent", "lane"]).select(
        "group", "block", "number", "blocks", "subroot",
        (F.col("lane") + count(before)).alias("lane"), count(F.col("run")).alias("members"),
        F.when(going, F.sha2(F.array_join("run.hash", ""), 256)).otherwise(F.col("hash")).alias("hash"),
        F.when(going, F.concat("proof", F.array(level))).otherwise(F.col("proof")).alias("proof"),
    ))


def _upper_proofs(blocks: DataFrame) -> DataFrame:
    """``(group, block, subroot, root, upper)`` for every block."""
    tops = blocks.select("group", "block", "top")
    groups = positions(tops.groupBy("group").agg(F.count("*").alias("blocks")), ["group"], out="number").withColumnRenamed("group", "named")
    groups = cut_lineage(groups.withColumn("number", F.col("number") - 1))
    most = groups.agg(F.max("blocks"), F.count("*")).first()
    state = tops.join(groups, F.col("group").eqNullSafe(F.col("named"))).select(
        "group", "block", "number", "blocks", F.lit(None).cast("string").alias("subroot"), F.lit(0).cast("long").alias("lane"),
        F.lit(1).cast("long").alias("members"), F.col("top").alias("hash"), F.array().cast(_PROOF).alias("proof"),
    )
    over = lambda column, width: F.floor(F.col(column) / width)
    width = 1
    while width < (most[0] or 0):
        parent = F.struct("number", over("block", width * FANOUT).alias("node"))
        state = _exchange(state, parent, over("block", width) % FANOUT, F.col("blocks") > width)
        width *= FANOUT
    state, width = state.withColumn("subroot", F.col("hash")), 1
    while width < most[1]:
        state = _exchange(state, over("number", width * FANOUT), over("number", width) % FANOUT, F.lit(True))
        width *= FANOUT
    return state.select("group", "block", "subroot", F.col("hash").alias("root"), F.col("proof").alias("upper"))


def prove(leaves: DataFrame, group_col: str, order_cols: list[str], leaf_col: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``proof``.

    Within a group, leaves follow each other by ``order_cols`` (null first), equal
    ones by their hash.  While there are several nodes, every eight in a row are
    hashed into one; what remains is the group's ``subroot``.  Subroots, in the order
    of their groups (null first), give the ``root`` in the same way.  ``proof`` has one
    ``(before, after)`` for each level: the joined hashes of the other nodes in the
    run, both empty for a run of one.  An empty table has no rows and no root.
    Columns of ``leaves`` named like a result are replaced.
    """
    results = ("subroot", "root", "proof")
    leaves = leaves.drop(*results)
    blocks = written(_blocks(leaves, F.col(group_col), [F.col(c) for c in order_cols], F.col(leaf_col)), "blocks")
    upper = _upper_proofs(blocks).withColumnsRenamed({"group": "of", "block": "at"})

    def level(k: int, i: Column) -> Column:
        nodes, node = F.col(f"level{k}"), F.floor(i / FANOUT**k).cast("int")
        place = node % FANOUT
        return F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(
            _joined(nodes, node - place + 1, place).alias("before"), _joined(nodes, node + 2, FANOUT - 1 - place).alias("after")
        ))

    rows = F.transform("rows", lambda r, i: F.struct(r["row"].alias("row"), F.array_compact(F.array(*[level(k, i) for k in range(BLOCK_LEVELS)])).alias("proof")))
    # An outer explode: before an inner one Spark would build all proofs twice.
    found = blocks.join(upper, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select(
        "subroot", "root", "upper", F.explode_outer(rows).alias("leaf")
    )
    return found.select("leaf.row.*", "subroot", "root", F.concat("leaf.proof", "upper").alias("proof"))
