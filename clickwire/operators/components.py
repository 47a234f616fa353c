"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwire.config import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(least, "a").where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.union(least.toDF("a", "b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that has a link: root is the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and self-links do not matter.
    Alternating star steps turn each component into a star around its smallest node in a number
    of rounds that grows with the logarithm of its size. A round only groups and joins links;
    no component is ever gathered in one task.
    """
    a, b = links.columns
    state = stored(links.where(f"{a} != {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "components")
    mark = None
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        mark = seen
        state = stored(_small_star(_large_star(state).distinct()).distinct(), "components")
