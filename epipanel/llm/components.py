"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import work_table
from .columns import broadcast_if_small


def _star(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Join each node's neighbours to the smallest of them.

    ``edges`` has ``node`` and ``other``.  Minima are taken before the
    shuffle and stored, so that the join can split the rows of a node with
    very many edges.
    """
    smallest = edges.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    smallest = broadcast_if_small(work_table(spark, smallest, "smallest-links"))
    return edges.join(smallest, "node").select("node", "other", "least")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for each node of ``edges``.

    ``edges`` has two long columns, ``node`` and ``other``; direction,
    repeats and loops don't matter, and no edges give no rows.  Each pass
    hangs larger neighbours, then smaller ones, on the smallest neighbour; the
    edges end as stars around the roots after about as many passes as the
    logarithm of the longest path.
    """
    links = edges.where("node != other").select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    links = work_table(spark, links, "links")
    before = None
    while True:
        now = links.agg(F.count("node"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.union(links.select("other", "node"))
        larger = _star(spark, both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _star(spark, larger.distinct())
        links = smaller.select(F.col("other").alias("node"), F.col("least").alias("other")).union(smaller.select("node", "least"))
        links = work_table(spark, links.where("node != other").distinct(), "links")
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return links.select("node", F.col("other").alias("root")).union(roots)
