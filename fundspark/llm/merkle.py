"""A manifest of a dataset as a tree of hashes, with a proof for every row.

Rows are hashed to leaves, and each group of rows forms a tree over its leaves
in order: two neighbours are hashed into one node until one is left. The roots
of the groups form one more tree in the same way. Whoever holds its root can
check any row with the row's proof alone.

Only every eighth level is stored. The nodes between them are computed again
when proofs are taken, within one subtree at a time, and not kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fundspark.functions.joins import attach_row, join_null_safe
from fundspark.functions.ordering import global_row_number
from fundspark.session import reliable_checkpoint

#: Levels from one stored level to the next; a subtree between them has 256 nodes at its foot.
SPAN = 8
NODES = "_tree long, _pos long, _size long, hash string"
# A node one level up is the hash of ``before``, the node's own hash and ``after``.
SIBLINGS = "array<struct<before: string, after: string>>"


def row_hash(fields: Sequence[Column | str]) -> Column:
    """Hash of a row: every field as its length in UTF-8 bytes, a colon and its text, or ``-`` when null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _levels(hashes: list[str], size: int) -> list[list[str]]:
    """The nodes of a subtree level by level, up to the next stored level or the top of a tree of ``size`` nodes."""
    levels = [hashes]
    for _ in range(SPAN if size > 1 << SPAN else (size - 1).bit_length()):
        last = levels[-1]
        levels.append([hashlib.sha256("".join(last[k : k + 2]).encode()).hexdigest() for k in range(0, len(last), 2)])
    return levels


def _subtree_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("_pos")
    tree, pos, size = (nodes.column(c)[0].as_py() for c in ("_tree", "_pos", "_size"))
    root = _levels(nodes.column("hash").to_pylist(), size)[-1][0]
    return pa.table({"_tree": [tree], "_pos": [pos >> SPAN], "_size": [max(1, -(-size >> SPAN)) if size > 1 else 1], "hash": [root]})


def _subtree() -> Column:
    return F.shiftright("_pos", SPAN)


def stored_levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the stored levels above them; the last one holds the root of every tree."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("_size")).first()[0] or 1) > 1:
        below = levels[-1].select("_tree", "_pos", "_size", "hash")
        levels.append(reliable_checkpoint(below.groupBy("_tree", _subtree()).applyInArrow(_subtree_root, NODES)))
    return levels


def _add_siblings(nodes: pa.Table, above: pa.Table, names: list[str]) -> pa.Table:
    """Each node with its siblings inside the subtree, then those of the subtree's root from ``above``."""
    if not nodes.num_rows or not above.num_rows:
        return pa.table({name: [] for name in names})
    nodes = nodes.sort_by("_pos")
    own, levels = np.arange(len(nodes)), _levels(nodes.column("hash").to_pylist(), nodes.column("_size")[0].as_py())
    upper = above.column("siblings")[0].as_py()
    before, after = [], []
    for level in levels[:-1]:
        padded = [*level, ""]
        before.append([level[k - 1] if k & 1 else "" for k in own])
        after.append(["" if k & 1 else padded[k + 1] for k in own])
        own = own >> 1
    count = len(before) + len(upper)
    before += [[step["before"]] * len(nodes) for step in upper]
    after += [[step["after"]] * len(nodes) for step in upper]
    steps = pa.StructArray.from_arrays(
        [pa.array([text for row in zip(*side) for text in row], pa.string()) for side in (before, after)], ["before", "after"])
    siblings = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * count, pa.int32()), steps)
    constant = {c: pa.array([above.column(c)[0].as_py()] * len(nodes), pa.string()) for c in ("subroot", "root")}
    columns = {c: nodes.column(c) for c in nodes.column_names} | constant | {"siblings": siblings}
    return pa.table({name: columns[name] for name in names})


def add_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of the lowest level with ``subroot``, ``root`` and ``siblings`` up to the root.

    ``above`` holds the same columns for the root of every tree (``_tree``, ``_pos`` 0).
    """
    for level in reversed(levels[:-1]):
        kept = {f.name: f.dataType.simpleString() for f in level.schema.fields}
        columns = kept | {"subroot": "string", "root": "string", "siblings": SIBLINGS}
        parents = above.select("_tree", "_pos", "subroot", "root", "siblings").groupBy("_tree", "_pos")
        above = level.groupBy("_tree", _subtree()).cogroup(parents).applyInArrow(
            partial(_add_siblings, names=list(columns)), ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
    return above


def row_proofs(rows: DataFrame, group: str, order: str) -> DataFrame:
    """The manifest of ``rows`` (with their ``hash``) and the proof of each one.

    Leaves of a group ascend by ``order``, then by hash; nulls come first, as a
    group and within one. Repeated rows are leaves of their own. A group may
    hold any share of the rows: only 256 nodes meet in one task. All columns of
    ``rows`` stay but for any named like the new ones: ``subroot`` (of the row's group), ``root`` and
    ``siblings``, from the leaf upwards.
    """
    # Stored first, so that cutting the rows into ranges does not hash them again.
    hashed = reliable_checkpoint(rows.withColumn("_turn", F.monotonically_increasing_id()))
    numbered = global_row_number(hashed, [group, order, "hash", "_turn"], "_row")
    groups = reliable_checkpoint(numbered.groupBy(group).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_size")))
    trees = global_row_number(groups, [group], "_tree")
    leaves = reliable_checkpoint(join_null_safe(numbered, trees, [group]).withColumn("_pos", F.col("_row") - F.col("_start")).drop("_row", "_start", "_turn"))
    levels = stored_levels(leaves)
    subroots = attach_row(levels[-1].drop("_size"), trees.agg(F.count(F.lit(1)).alias("_size")))
    upper = stored_levels(reliable_checkpoint(subroots.select(F.lit(0).cast("long").alias("_tree"), (F.col("_tree") - 1).alias("_pos"), "_size", "hash")))
    top = upper[-1].select("_tree", "_pos", "hash", F.lit(None).cast("string").alias("subroot"), F.col("hash").alias("root"), F.array().cast(SIBLINGS).alias("siblings"))
    roots = add_proofs(upper, top).select((F.col("_pos") + 1).alias("_tree"), F.lit(0).cast("long").alias("_pos"), F.col("hash").alias("subroot"), "root", "siblings")
    return add_proofs(levels, roots).drop("_tree", "_pos", "_size")


def folded_root(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that a row's hash and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(siblings: Column | str = "siblings") -> Column:
    """Hash of a proof: all its siblings from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(siblings, lambda step: F.concat(step["before"], step["after"])), ""), 256)
