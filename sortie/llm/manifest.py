"""A hash tree over a dataset, and proofs that check every row against its root.

Each tree of rows (those of one source, say) is hashed run by run up to its subroot, and the
subroots make a tree of their own, whose root stands for the whole dataset.  Rows are taken in
blocks that are whole subtrees.  A block has most siblings that its rows' proofs need; the few
others, the same for all its rows, are named by their place in the tree and fetched once.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from sortie.operators.joins import bounded_broadcast, materialize

# Nodes that are hashed into one.
ARITY = 3

_NODES = "tree string, level int, position bigint, size bigint, digest string"


def digest(parts: list[str]) -> str:
    """Hash of the concatenated parts, as lower-case hex."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column | str) -> Column:
    """Hash of a row's values.  Each has its length before it, so values can't run into each other."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` within ``tree`` by ``order``, from 0, and the tree's ``size``.

    Rows are sorted across tasks by tree and order, so no task holds a whole tree; a small table of
    the rows that each task has of each tree tells where a task's first one stands.
    """
    kept = materialize(rows).withColumn("_tie", F.monotonically_increasing_id())
    ranked = kept.repartitionByRange("tree", *order, "_tie").sortWithinPartitions("tree", *order, "_tie")
    ranked = materialize(ranked.drop("_tie").withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", 33)
    counts = ranked.groupBy("tree", task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    before = F.sum("_n").over(W.partitionBy("tree").orderBy("_task")) - F.col("_n")
    counts = counts.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(W.partitionBy("tree")).alias("size"))
    placed = ranked.withColumn("_task", task).join(bounded_broadcast(counts), ["tree", "_task"])
    return placed.withColumn("position", F.col("_at") + F.col("_shift")).drop("_task", "_at", "_shift")


def _subtree(digests: list[str], size: int, span: int) -> list[list[str]]:
    """The nodes of a block, level by level, in a tree that has ``size`` nodes beside the block's lowest."""
    levels = [digests]
    while size > 1 and len(levels) <= span:
        below, size = levels[-1], -(-size // ARITY)
        levels.append([digest(below[i : i + ARITY]) for i in range(0, len(below), ARITY)])
    return levels


def _tops(nodes: DataFrame, span: int, inner: bool) -> DataFrame:
    """The top node of each block of ``nodes``, or all nodes above them if ``inner``."""

    def hash_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, level, first, size = (block[c][0].as_py() for c in ("tree", "level", "position", "size"))
        levels = _subtree(block["digest"].to_pylist(), size, span)
        made = []
        for up, row in enumerate(levels):
            if up and (inner or up == len(levels) - 1) or len(levels) == 1:
                made += [(tree, level + up, first // ARITY**up + i, -(-size // ARITY**up), x) for i, x in enumerate(row)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*made), (pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()))], names=["tree", "level", "position", "size", "digest"])

    block = F.floor(F.col("position") / ARITY**span).alias("block")
    return nodes.groupBy("tree", block).applyInArrow(hash_block, _NODES)


def _upper_nodes(nodes: DataFrame, level: int, span: int) -> DataFrame:
    """``nodes``, those of ``level`` or a tree's only one, and every node above them."""
    found = rising = nodes
    while not (rising := rising.where((F.col("level") == level) & (F.col("size") > 1))).isEmpty():
        rising = materialize(_tops(rising, span, inner=True))
        found = found.union(rising)
        level += span
    return materialize(found)


def _way_up(blocks: DataFrame, nodes: DataFrame, stage: int) -> DataFrame:
    """What each block (name, block) needs above the node at (tree, level, position), one row for each.

    On every level that has several nodes, these are the siblings in the same run.  They
    are looked up in ``nodes``; the node itself has a row without a digest.
    """
    way = blocks.where("size > 1").withColumn("up", F.explode(F.sequence(F.lit(0), F.ceil(F.log(float(ARITY), "size")).cast("int") + 1)))
    step = F.pow(F.lit(float(ARITY)), "up")
    way = way.withColumns({"own": F.floor(F.col("position") / step), "wide": F.ceil(F.col("size") / step)}).where("wide > 1")
    start = F.col("own") - F.col("own") % ARITY
    way = way.withColumn("position", F.explode(F.sequence(start, start + ARITY - 1)))
    way = way.where("position < wide").select("name", "block", "tree", (F.col("level") + F.col("up")).alias("level"), "position", (F.col("position") == F.col("own")).alias("own"))
    fetched = way.where("not own").join(bounded_broadcast(nodes.drop("size")), ["tree", "level", "position"])
    columns = [F.col("name").alias("tree"), "block", F.lit(stage).alias("stage"), "level", "position"]
    return fetched.select(*columns, "digest").union(way.where("own").select(*columns, F.lit(None).cast("string")))


def prove_rows(rows: DataFrame, tree: str, key: str, leaf: str = "leaf", found: str = "found", span: int = 7) -> DataFrame:
    """Check each row's digest against the root of a hash tree over all rows.

    ``leaf`` is the digest that a row had when the tree was made (see ``row_digest``), and
    ``found`` the one it has now.  Rows with equal ``tree`` ascend by ``key`` and make a tree: while
    several nodes remain, every three neighbours, or what is left of them, are hashed into one.  The
    subroots, ordered by ``tree``, make a tree likewise.  Missing keys and trees come first; rows that
    share a key are ordered by ``leaf``.

    Returns ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` (the siblings on the way to the root,
    level by level, from left to right) and ``folded``, the root that ``found`` and the proof
    give: it equals ``root`` only if the row is unchanged.  An empty table gives no rows.
    A block has ``3 ** span`` rows.
    """
    # Trees by name, such that a missing one is first.
    name = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.col(found).alias("found"))
    leaves = materialize(_numbered(leaves, ["key", "digest"]))
    level = F.lit(0).alias("level")
    tops = materialize(_tops(leaves.select("tree", level, "position", "size", "digest"), span, inner=False))
    inside = _upper_nodes(tops, span, span)
    subroots = inside.where("size = 1").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = materialize(_numbered(subroots, ["name"]))
    across = _upper_nodes(subroots.select("tree", level, "position", "size", "digest"), 0, span)
    top = across.where("size = 1").first()

    blocks = tops.select(F.col("tree").alias("name"), F.col("position").alias("block"), "tree", "level", "position", "size")
    outer = blocks.select("name", "block").join(bounded_broadcast(subroots.drop("digest")), "name").withColumn("level", F.lit(0))
    above = _way_up(blocks, inside, 0).union(_way_up(outer, across, 1))

    def expand(block: pa.Table, siblings: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        levels = _subtree(block["digest"].to_pylist(), block["size"][0].as_py(), span)
        # On each level above the block: the run of siblings, and the block's own place in it.
        runs: dict[tuple[int, int], list[str | None]] = {}
        for x in siblings.sort_by([("stage", "ascending"), ("level", "ascending"), ("position", "ascending")]).to_pylist():
            runs.setdefault((x["stage"], x["level"]), []).append(x["digest"])
        sides = [(stage, run[: run.index(None)], run[run.index(None) + 1 :]) for (stage, _), run in runs.items()]
        shared = [s for _, left, right in sides for s in left + right]

        subroot = levels[-1][0]
        for stage, left, right in sides:
            subroot = subroot if stage else digest([*left, subroot, *right])
        proofs, folded = [], []
        for i, node in enumerate(block["found"].to_pylist()):
            proof = []
            for row in levels[:-1]:
                start = i - i % ARITY
                left, right = row[start:i], row[i + 1 : start + ARITY]
                proof += left + right
                node = digest([*left, node, *right])
                i //= ARITY
            for _, left, right in sides:
                node = digest([*left, node, *right])
            proofs.append(proof + shared)
            folded.append(node)
        return pa.table({"key": block["key"], "leaf": block["digest"], "subroot": pa.array([subroot] * len(block), pa.string()), "proof": pa.array(proofs, pa.list_(pa.string())), "folded": pa.array(folded, pa.string())})

    kind = leaves.schema["key"].dataType.simpleString()
    blocked = leaves.withColumn("block", F.floor(F.col("position") / ARITY**span))
    proved = blocked.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(expand, f"key {kind}, leaf string, subroot string, proof array<string>, folded string")
    return proved.select(F.col("key").alias(key), "leaf", "subroot", F.lit(top["digest"] if top else "").alias("root"), "proof", "folded")
