"""Connected components by alternating large and small stars.

Each round points the neighbours of every node at the smallest node it knows, first the
larger neighbours, then the smaller ones.  Distances shrink by a factor each time, so even a
long chain settles after a few rounds, and a node with very many neighbours costs a partial
aggregate and a join that Spark can split.  Rounds end when no edge changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ceres.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame, id_col: str = "id",
                         src: str = "src", dst: str = "dst") -> DataFrame:
    """(``id``, component) for every node: the smallest id reachable over undirected edges."""
    checkpoint_dir(edges.sparkSession)
    stars = (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
             .filter("a != b").distinct().checkpoint())
    before = None
    while (now := _content(stars)) != before:
        before = now
        stars = _small_star(_large_star(stars)).checkpoint()
    return (nodes.select(F.col(id_col).alias("a")).join(stars, "a", "left")
            .select(F.col("a").alias(id_col), F.coalesce("b", "a").alias("component")))


def _content(edges: DataFrame) -> tuple:
    """Row count and hash sum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
