"""Connected components of a graph given as links between integer nodes.

Alternates two steps until only stars are left: every node passes its smallest
neighbour on to its larger neighbours, then to its smaller ones.  Links shrink
to stars around the smallest node of each component after a few rounds, however
large the component is.  Both steps are aggregations and joins; nothing is
collected, and each round is stored in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.session import pin

LINKS_PER_TASK = 10_000


def _relink(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One step: link the larger (or the smaller) neighbours of a node to its smallest."""
    both = links.select("a", "b")
    if towards_larger:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("least"))
    met = both.join(least, both["a"] == least["node"])
    if towards_larger:
        moved = met.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one link, to a smaller node, or links to larger ones only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).union(
        links.select("b", F.lit(0), F.lit(1)))
    met = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return met.where("smaller + larger > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links (a, b): the smallest node that each node reaches.

    Nodes without a link to another node are not in the result.
    """
    links = pin(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                             F.least("a", "b").alias("b")).distinct(), LINKS_PER_TASK)
    while not _are_stars(links):
        links = pin(_relink(_relink(links, True), False), LINKS_PER_TASK)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
