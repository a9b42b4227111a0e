"""A manifest of a dataset as persistent Merkle trees.

The rows of a dataset are leaves, in one tree per group; the groups' roots are
the leaves of a top tree. Nodes are hashed in runs of eight. A tree is built in
aligned blocks of four levels, each in a task, and the blocks' roots form the
next, much smaller table, until one node is left.

A changed leaf makes a new version of the trees: only the nodes on its way up are
copied, all others stay shared. What stands beside that way is found in the
leaf's block and, above it, handed down from the blocks of the next tables. A
version thus goes on to the root where its leaf is, and no task sees all versions.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from planmetrics.llm.mapping import stored
from planmetrics.operators.ranking import global_positions

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN**BLOCK_LEVELS


def digest(text: str) -> str:
    """Hexadecimal SHA-256 of a text."""
    return hashlib.sha256(text.encode()).hexdigest()


def record_hash(fields: list[Column]) -> Column:
    """The leaf of a row: the hash of its fields, each as ``-`` if null, else its bytes' number, ``:`` and the value."""
    texts = [field.cast("string") for field in fields]
    told = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*told), 256)


def grow(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes and the ``levels`` above them; every run of eight becomes its hash, also a shorter last one."""
    tree = [nodes]
    for _ in range(levels):
        below = tree[-1]
        tree.append([digest("".join(below[i : i + RUN])) for i in range(0, len(below), RUN)])
    return tree


def neighbours(tree: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """For each level below the top, the joined nodes of the run before and after the one above leaf ``place``."""
    before, after = [], []
    for level in tree[:-1]:
        first = place - place % RUN
        before.append("".join(level[first:place]))
        after.append("".join(level[place + 1 : first + RUN]))
        place //= RUN
    return before, after


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their ``tree`` and its ``height``."""
    ranked = global_positions(rows, [F.asc("tree"), *map(F.asc, order)], "_at")
    trees = ranked.groupBy("tree").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    levels = functools.reduce(Column.__add__, [(F.col("_size") > RUN**i).cast("int") for i in range(21)])
    placed = ranked.join(trees, "tree").withColumns({"position": F.col("_at") - F.col("_first"), "height": levels})
    return placed.drop("_at", "_first", "_size")


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Tables of nodes (``tree``, ``position``, ``node``, ``height``): those given, then the roots of their blocks, up to one per tree."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree, position, left = (block[c][0].as_py() for c in ("tree", "position", "height"))
        root = grow(block["node"].to_pylist(), min(BLOCK_LEVELS, left))[-1][0]
        found = {"tree": tree, "position": position // BLOCK, "node": root, "height": max(0, left - BLOCK_LEVELS)}
        return pa.Table.from_pylist([found], schema)

    schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("node", pa.string()), ("height", pa.int32())])
    tables = [nodes]
    for _ in range(0, nodes.agg(F.max("height")).first()[0] or 0, BLOCK_LEVELS):
        blocks = tables[-1].select(*schema.names).groupBy("tree", _block())
        tables.append(stored(blocks.applyInArrow(top, "tree string, position long, node string, height int"), "merkle_nodes"))
    return tables


def _handed_down(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of ``tables`` with the ways up of its nodes; ``tops`` has those of the trees' roots (position 0)."""

    def add(block: pa.Table, root: pa.Table) -> pa.Table:
        block, above = block.sort_by("position"), root.to_pylist()[0]
        tree = grow(block["node"].to_pylist(), min(BLOCK_LEVELS, block["height"][0].as_py()))
        sides = [neighbours(tree, place) for place in range(len(block))]
        block = block.append_column("before", pa.array([left + above["before"] for left, _ in sides], pa.list_(pa.string())))
        block = block.append_column("after", pa.array([right + above["after"] for _, right in sides], pa.list_(pa.string())))
        for name in ("subroot", "root"):
            block = block.append_column(name, pa.array([above[name]] * len(block), pa.string()))
        return block

    way = ["before", "after", "subroot", "root"]
    for nodes in reversed(tables[:-1] or tables):
        schema = StructType([*nodes.schema.fields, *tops.select(*way).schema.fields])
        above = tops.select("tree", "position", *way).groupBy("tree", F.col("position").alias("block"))
        tops = nodes.groupBy("tree", _block()).cogroup(above).applyInArrow(add, schema)
    return tops


def manifest(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``root``, the ``subroot`` of their group, and the nodes ``before`` and ``after`` their way up.

    There is a tree for each value of the text column ``group``, null included,
    and a top tree over the groups' roots, null first. Leaves stand by ascending
    ``order``, nulls first, equal ones by their hashes; repeated rows are leaves
    of their own. ``before`` and ``after`` hold, level by level, the joined other
    nodes of each run on the way from the leaf to the root, which is what a
    version with another leaf shares with this one. No rows give no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), group), F.lit("-"))  # no other group is named as null is, and null comes first
    rows = leaves.select(F.struct("*").alias("kept"), name.alias("tree"), F.col(order).alias("order"), F.col(leaf).alias("node"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "merkle_leaves")
    tables = _grown(stored(_placed(rows, ["order", "node", "row"]).select("kept", "tree", "position", "node", "height"), "merkle_places"))
    groups = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    groups = _grown(stored(_placed(groups, ["name"]), "merkle_groups"))
    none = F.expr("cast(array() as array<string>)")
    top = groups[-1].select("tree", "position", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    roots = _handed_down(groups, top).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("node").alias("subroot"), "root")
    found = _handed_down(tables, stored(roots, "merkle_roots"))
    return found.select("kept.*", "subroot", "root", "before", "after")


def proof(before: Column, after: Column) -> Column:
    """The other nodes of every run on a leaf's way up, joined from the leaf to the root, left to right."""
    return F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), "")


def version(leaf: Column, before: Column, after: Column) -> Column:
    """The nodes that a version of the trees with this ``leaf`` has of its own, from the leaf to the root; all others are shared."""

    def copy(path: Column, run: Column) -> Column:
        return F.concat(path, F.array(F.sha2(F.concat(run["before"], F.element_at(path, -1), run["after"]), 256)))

    return F.aggregate(F.arrays_zip(before.alias("before"), after.alias("after")), F.array(leaf), copy)
