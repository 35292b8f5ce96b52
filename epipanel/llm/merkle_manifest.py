"""Merkle trees over the records of a dataset, with a proof for every record.

The digests of a group's records, in order, are the leaves of a tree: every
three neighbours become the digest of the three, until one is left.  The roots
of all groups, in order, are the leaves of one more tree, and its root stands
for the whole dataset.  A record's witness lists, level by level, the digests
beside it; whoever holds the root can check a record with its witness alone.

A task appends one aligned block of leaves after the other.  Each open subtree
carries the part of the witness that its leaves share, and every neighbour
that is completed later extends it.  The roots of blocks are appended in the
same way, block by block, until each tree has one root; on the way back, each
block hands its own witness to its leaves.  No task holds more than one block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from .batches import groups, map_batches, work_table
from .columns import broadcast_if_small

FAN_OUT = 3
BLOCK_LEVELS = 6
BLOCK = FAN_OUT**BLOCK_LEVELS
BATCH_ROWS = 1000

NODE = "tree bigint, place bigint, members bigint, digest string"
WITNESS = "array<struct<left:string,right:string>>"


class Subtree:
    """A complete subtree: its digest, the digests left and right of it so far, and the subtree it became part of."""

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str):
        self.digest, self.left, self.right, self.parent = digest, "", "", None


class WitnessTree:
    """A tree that grows by appending leaves, and knows what each leaf's witness holds so far."""

    def __init__(self):
        self.open: list[list[Subtree]] = [[]]

    def append(self, digest: str) -> Subtree:
        """Add a leaf at the right end."""
        leaf = Subtree(digest)
        self._place(leaf, 0)
        return leaf

    def close(self, levels: int) -> Subtree:
        """Complete subtrees with too few members, up to a root that many levels above the leaves."""
        for level in range(levels):
            if self.open[level]:
                self._complete(level)
        return self.open[levels][0]

    def _place(self, node: Subtree, level: int) -> None:
        if level == len(self.open):
            self.open.append([])
        siblings = self.open[level]
        for sibling in siblings:
            sibling.right += node.digest
            node.left += sibling.digest
        siblings.append(node)
        if len(siblings) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        parent = Subtree(hashlib.sha256("".join(s.digest for s in siblings).encode()).hexdigest())
        for sibling in siblings:
            sibling.parent = parent
        self._place(parent, level + 1)


def witness(leaf: Subtree) -> list[dict]:
    """The digests left and right of a leaf and of each subtree above it, below the root."""
    steps = []
    while leaf.parent:
        steps.append({"left": leaf.left, "right": leaf.right})
        leaf = leaf.parent
    return steps


def levels_of_block(members: int) -> int:
    """Levels above the leaves of a block, in a tree with that many leaves."""
    if members > BLOCK:
        return BLOCK_LEVELS
    levels = 0
    while members > 1:
        members, levels = -(-members // FAN_OUT), levels + 1
    return levels


def record_digest(*columns: Column | str) -> Column:
    """SHA-256 of a record: of each value its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold(leaf: Column | str, witness: Column | str) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def _numbered(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows with ``tree``, a number that rises with the groups, their ``place`` in the group from 0, and its ``members``.

    Rows are sorted over all tasks and stored.  Equal rows stay in the order
    they are read in, so that any number of them can be divided.
    """
    stored = work_table(spark, rows.withColumn("read", F.monotonically_increasing_id()), "leaves")
    ordered = stored.orderBy(group, *order, "read").drop("read").withColumn("row", F.monotonically_increasing_id())
    ordered = work_table(spark, ordered, "ordered-leaves").withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy(F.col(group).alias("of"), F.col("part").alias("in_part")).agg(F.count("*").alias("count"), F.min("row").alias("first"))
    runs = runs.withColumn("part", F.col("in_part")).select(
        "of", "in_part", F.min("first").over(whole).alias("tree"), F.sum("count").over(whole).alias("members"),
        (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    runs = broadcast_if_small(work_table(spark, runs, "runs-of-leaves"))
    same = F.col(group).eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part"))
    return ordered.join(runs, same).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "of", "in_part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes dealt out by ``block``, those of a block one after the other."""
    nodes = nodes.withColumn("block", F.expr(f"CASE WHEN place < 0 THEN -1 - place ELSE place DIV {BLOCK} END"))
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The root of each block, as a node of the next tree level."""
    schema = to_arrow_schema(StructType.fromDDL(NODE))

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (tree, block), rows in groups(batches, 2):
            grown = WitnessTree()
            for members, digest in rows:
                grown.append(digest)
            yield tree, block, -(-members // BLOCK), grown.close(levels_of_block(members)).digest

    return map_batches(_blocks(nodes).select("tree", "block", "members", "digest"), lambda batches: _packed(roots(batches), schema), NODE)


def _packed(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in Arrow batches of bounded size."""
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*some), schema)], schema=schema)


def _climb(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of these blocks, and so on up to one root for each tree."""
    levels = [nodes, work_table(spark, _block_roots(nodes), "block-roots")]
    while not levels[-1].where("members > 1").isEmpty():
        levels.append(work_table(spark, _block_roots(levels[-1]), "block-roots"))
    return levels


def _descend(levels: list[DataFrame], roots: DataFrame, kept: list[str]) -> DataFrame:
    """The lowest nodes' columns ``kept`` with ``subroot``, ``root`` and ``witness``.

    ``roots`` has these three for the root of each ``tree``, ``place`` 0.
    """
    above = roots
    for level, nodes in reversed(list(enumerate(levels[:-1]))):
        above = _hand_down(nodes, above, kept if level == 0 else ["tree", "place"])
    return above


def _hand_down(nodes: DataFrame, above: DataFrame, kept: list[str]) -> DataFrame:
    """Witnesses of nodes, each from its block and from the witness of the block's root in ``above``.

    The row from ``above`` comes first in its block, so it travels once and
    not with every node.
    """
    types = [nodes.schema[name].dataType.simpleString() for name in kept]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(kept, types)) + f", subroot string, root string, witness {WITNESS}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    heads = above.select("tree", (-1 - F.col("place")).alias("place"), "subroot", "root", "witness")
    mixed = nodes.select("tree", "place", "members", "digest", *(F.col(name).alias(f"kept_{i}") for i, name in enumerate(kept)))
    mixed = _blocks(mixed.unionByName(heads, allowMissingColumns=True))

    def proven(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, ((_, _, subroot, root, steps, *_), *rows) in groups(batches, 2):
            grown = WitnessTree()
            leaves = [grown.append(row[1]) for row in rows]
            grown.close(levels_of_block(rows[0][0]))
            for row, leaf in zip(rows, leaves):
                yield *row[5:], subroot, root, witness(leaf) + steps

    order = ["tree", "block", "members", "digest", "subroot", "root", "witness", *(f"kept_{i}" for i in range(len(kept)))]
    return map_batches(mixed.select(*order), lambda batches: _packed(proven(batches), arrow_schema), schema)


def build_manifest(spark: SparkSession, records: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """All columns of ``records`` with ``subroot``, ``root`` and ``witness``.

    ``digest`` names the column with each record's digest, ``group`` the one
    whose values have trees of their own (null is a group, and the first), and
    ``order`` those that order the records of a group, nulls first.  Records
    that are equal in these follow each other by digest.  Every row is a leaf,
    repeated ones too.  An empty table gives no rows and has no root.  Pass
    only columns that the result needs, since they are sorted and stored.
    """
    names = records.columns
    plain = records.toDF(*(f"c{i}" for i in range(len(names))))
    own = [f"c{names.index(name)}" for name in (group, *order, digest)]
    leaves = _numbered(spark, plain, own[0], own[1:]).withColumn("digest", F.col(own[-1]))
    of_groups = _climb(spark, leaves)
    subroots = of_groups[-1].select(F.lit(0).alias("all"), "digest", F.col("tree").alias("group_tree"))
    of_all = _climb(spark, _numbered(spark, subroots, "all", ["group_tree"]))
    top = of_all[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
                            F.array().cast(WITNESS).alias("witness"))
    proven = _descend(of_all, top, ["group_tree", "digest"])
    proven = proven.select(F.col("group_tree").alias("tree"), F.lit(0).alias("place"), F.col("digest").alias("subroot"), "root", "witness")
    return _descend(of_groups, proven, plain.columns).toDF(*names, "subroot", "root", "witness")
