"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Every
step replaces links by links to the smallest neighbour, so the number of links
never grows and a component never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links to ``(node, root)``: the smallest node reachable.

    Only nodes that have a link to another node are returned. NULL ends and
    links of a node to itself are ignored.
    """
    current = stage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct())
    mark = _mark(current)
    while True:
        current = stage(_small_star(stage(_large_star(current))))
        before, mark = mark, _mark(current)
        if mark == before:
            return current.select(F.col("a").alias("node"),
                                  F.col("b").alias("root"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")))
                 .first())


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a``, itself included; written, so that
    the join with it can be split where one node has very many neighbours."""
    return stage(links.groupBy("a").agg(F.min("b").alias("low"))
                 .select("a", F.least("a", "low").alias("low")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("b").alias("a"),
                                       F.col("a").alias("b")))
    return (both.join(_smallest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    low = _smallest(links)
    moved = (links.join(low, "a").where("b != low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionAll(low.select("a", F.col("low").alias("b"))).distinct()
