"""Merkle manifest of a table: one digest that stands for all rows, and a witness for each row.

The rows of each part of the table (a language, say) are the leaves of a binary tree in key order, and
the roots of the parts are the leaves of a last one. A witness lists the sibling digests from a row up
to the root, so that one row can be checked without the others.

Trees grow by appending. A new leaf merges with the open subtrees of its own height, and each merge
extends the witnesses of both sides by the other side's digest. Aligned blocks of leaves are appended
side by side on many tasks; the roots of full blocks are then appended in the same way, level after
level, and what their witnesses gain holds for every leaf of the block.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_by_value
from .staging import staged

ship_by_value(__name__)

# Height of a full block, which holds 2 ** HEIGHT nodes.
HEIGHT = 10


def row_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for a null."""
    text = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def joined_digest(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_nodes(digests: list[str], height: int) -> tuple[str, list[list[str]]]:
    """Root of a tree of this ``height`` after appending ``digests`` one by one, and the witness of each.
    A node without a sibling is hashed alone and adds an empty string to the witnesses below it."""
    witnesses: list[list[str]] = [[] for _ in digests]
    trees: list[tuple[int, int, str]] = []  # open subtrees from tall to short: height, first node, digest

    def extend(first: int, upto: int, sibling: str) -> None:
        for witness in witnesses[first:upto]:
            witness.append(sibling)

    def merge(upto: int) -> None:
        (tall, first, left), (_, middle, right) = trees[-2:]
        extend(first, middle, right)
        extend(middle, upto, left)
        trees[-2:] = [(tall + 1, first, joined_digest(left, right))]

    for i, digest in enumerate(digests):
        trees.append((0, i, digest))
        while len(trees) > 1 and trees[-2][0] == trees[-1][0]:
            merge(i + 1)
    while trees[-1][0] < height:  # nothing more comes: the last subtree is raised to its neighbour
        if len(trees) > 1 and trees[-2][0] == trees[-1][0]:
            merge(len(digests))
        else:
            tall, first, digest = trees[-1]
            extend(first, len(digests), "")
            trees[-1] = (tall + 1, first, joined_digest(digest))
    return trees[0][2], witnesses


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in ``order`` within each ``tree`` and the ``size`` of that tree.

    Nodes are sorted over all tasks at once, so a tree may hold any share of them; places follow from
    the number of nodes of each tree in each sorted partition."""
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = staged(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes").withColumn("task", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "task", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return (rows.join(parts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift"))


def grow_trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``tree``, ``place``, ``size``, ``digest`` and others) with their ``witness`` and the
    ``top`` of their tree."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        height = min(HEIGHT, (block["size"][0].as_py() - 1).bit_length())
        top, witnesses = append_nodes(block["digest"].to_pylist(), height)
        return (block.append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
                .append_column("top", pa.array([top] * len(block), pa.string())))

    nodes = nodes.withColumn("block", F.shiftright("place", HEIGHT))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    grown = staged(nodes.groupBy("tree", "block").applyInArrow(grow, f"{fields}, witness array<string>, top string"), "witnesses")
    if (grown.agg(F.max("block")).first()[0] or 0) == 0:
        return grown.drop("block")
    tops = grown.where(F.col("place") % (1 << HEIGHT) == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << HEIGHT)).alias("size"), F.col("top").alias("digest"))
    above = grow_trees(tops).select("tree", F.col("place").alias("block"), F.col("witness").alias("above"), F.col("top").alias("root"))
    return (grown.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "above"))
            .withColumn("top", F.col("root")).drop("block", "above", "root"))


def build_manifest(docs: DataFrame, leaf: Column, key: str = "doc_id", part: str = "lang", keep: dict[str, Column] | None = None) -> DataFrame:
    """Manifest of ``docs``: ``key``, ``leaf``, ``subroot`` (the root of the row's part), ``root``,
    ``witness`` and ``path``, with the columns of ``keep`` after them.

    ``leaf`` is the digest of a row. The leaves of a part are ordered by key, those of one key by digest,
    null first; rows without a part form one of their own, which comes first. ``witness`` holds the
    sibling of each level from the leaf to the root, empty where there is none, and bit ``i`` of ``path``
    is set where the sibling of level ``i`` stands on the left. An empty table has no rows and no root."""
    keep = keep or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))  # null first, then by bytes
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), F.struct(F.lit(1), *(c.alias(k) for k, c in keep.items())).alias("keep"))
    grown = grow_trees(numbered(staged(leaves, "leaves"), ["key", "digest"]))
    subroots = grown.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("part"), F.col("top").alias("digest"))
    above = grow_trees(numbered(subroots, ["part"])).select(
        F.col("part").alias("tree"), F.col("place").alias("part_place"), F.col("witness").alias("above"), F.col("top").alias("root"))
    path = F.col("place") + F.col("part_place") * F.pow(F.lit(2), F.size("witness")).cast("long")
    return grown.join(above, "tree").select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("witness", "above").alias("witness"), path.alias("path"), *(F.col(f"keep.{k}").alias(k) for k in keep))


def folded_root(leaf: str, witness: str = "witness", path: str = "path") -> Column:
    """The root that a leaf leads to with its witness; another than the manifest's if either was changed."""
    siblings = F.transform(witness, lambda sibling, level: F.struct(
        F.when(F.getbit(F.col(path), level) == 1, sibling).otherwise("").alias("left"),
        F.when(F.getbit(F.col(path), level) == 0, sibling).otherwise("").alias("right")))
    return F.aggregate(siblings, F.col(leaf), lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
