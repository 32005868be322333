"""Connected components of a link table of any size.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond") rewire every node towards the smallest
node of its neighbourhood until each component is a star around its smallest
member.  Every step is two grouped minima and two joins; nothing is gathered
per component, and each step is stored so that a lost executor costs one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainlex.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns, any order) that is not its component's smallest.

    Links with a null end and links of a node to itself are ignored; repeated links count once.
    """
    one, other = links.columns
    edges = stage(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
                  .where(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col(one) != F.col(other)))
                  .distinct(), "links")
    before = _digest(edges)
    while before[0]:
        edges = stage(_small_star(_large_star(edges)), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.union(edges.select(F.col("root"), F.col("node"))).toDF("node", "near")
    smallest = both.groupBy("node").agg(F.min("near").alias("least_near"))
    return (both.where("near > node").join(smallest, "node")
            .select(F.col("near").alias("node"), F.least("node", "least_near").alias("root")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("node").agg(F.min("root").alias("least_root"))
    moved = (edges.join(smallest, "node").where("root > least_root")
             .select(F.col("root").alias("node"), F.col("least_root").alias("root")))
    return moved.union(smallest).distinct()
