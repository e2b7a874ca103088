"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """`node, component` for every node of `edges` (a, b) that is not its component's smallest.

    Alternates the large-star and small-star steps (each node's neighbours are
    re-hung on the smallest of them) until the edges stop changing; the number
    of steps grows with the logarithm of the longest path.  No neighbourhood
    is gathered in one place: the smallest neighbour is a `min`, combined
    before the shuffle.
    """
    stars = scratch.keep(_down(edges.select(F.col("a").alias("node"), F.col("b").alias("component"))))
    mark = _mark(stars)
    while True:
        both = stars.union(stars.select("component", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("low"))
        hung = _down(both.where("component > node").join(lowest, "node").select(
            F.col("component").alias("node"), F.col("low").alias("component")))
        hung = scratch.keep(hung)
        lowest = hung.groupBy("node").agg(F.min("component").alias("low"))
        stars = scratch.keep(_down(
            hung.join(lowest, "node").select(F.col("component").alias("node"), F.col("low").alias("component"))
            .union(lowest.select("node", "low"))))
        before, mark = mark, _mark(stars)
        if mark == before:
            return stars


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller, without loops."""
    return edges.select(F.greatest("node", "component").alias("node"),
                        F.least("node", "component").alias("component")) \
        .where("node != component").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
