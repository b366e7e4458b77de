"""Connected components of a graph given as pairs of integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import saved


def _hang_larger(pairs: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on the least node that it knows."""
    both = pairs.union(pairs.select("lo", "hi")).distinct()
    least = both.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("least"))
    return both.join(least, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))


def _hang_smaller(pairs: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the least of them."""
    least = pairs.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = pairs.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least.select("hi", F.col("least").alias("lo"))).distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in ``links`` but the roots; the root is the component's least node.

    ``links`` holds two columns of integers. Chains shorten by a constant factor in
    each pass, and every step is a join or an aggregation, so neither a long chain
    nor a node with very many links has to fit one task.
    """
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where("hi != lo").distinct()
    pairs = saved(pairs, "links")
    before, now = None, _state(pairs)
    while now != before:
        pairs = saved(_hang_smaller(_hang_larger(pairs)), "links")
        before, now = now, _state(pairs)
    return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
