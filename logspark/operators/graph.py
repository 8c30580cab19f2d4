"""Connected components of an edge DataFrame.

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each round is a few group-bys
and joins on vertex ids, converges in O(log^2 n) rounds, and never needs a
whole component in one task.  Every round is checkpointed to the shared
checkpoint folder so the lineage stays short and a lost executor only
repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.session import work_dir


def _canonical(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Undirected edges as (a, b) with a > b, no self loops, no repeats."""
    return (edges.select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b"))
            .filter(F.col("a") != F.col("b")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(mins, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("a").agg(F.min("b").alias("m"))
    joined = e.join(mins, "a")
    moved = joined.filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    centre = mins.select("a", F.col("m").alias("b"))
    return moved.unionByName(centre).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id", src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """(vertex, component): component is the smallest vertex id reachable.

    Isolated vertices are their own component.
    """
    work_dir(vertices.sparkSession)
    e = _canonical(edges, src, dst).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        # Both edge sets are distinct, so they are equal when their sizes
        # match and one holds no edge of the other; the counts read the
        # checkpoints, and only rounds of equal size pay for the comparison.
        same = nxt.count() == e.count() and nxt.exceptAll(e).isEmpty()
        e = nxt
        if same:
            break
    # Converged: every edge joins a vertex to the smallest vertex of its star.
    parent = e.groupBy("a").agg(F.min("b").alias("component"))
    return (vertices.select(F.col(vertex)).distinct()
            .join(parent.withColumnRenamed("a", vertex), vertex, "left")
            .select(vertex, F.coalesce("component", F.col(vertex)).alias("component")))
