"""Connected components of a large edge table in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.session import materialize


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.  The
    number of rounds grows with the logarithm of the graph, not with the length
    of its chains, and there is no limit on rounds.  Minima are pre-aggregated
    before the shuffle, and the joins are plain equi-joins that adaptive
    execution can split when one node has a large share of all edges.

    ``a`` and ``b`` are the end columns, of any one orderable type; edges with a
    NULL end or equal ends are ignored.  Returns (node, component).
    """
    stars = materialize(_oriented(edges, a, b))
    before = None
    while (state := _fingerprint(stars)) != before:
        before = state
        stars = materialize(_link_smaller(_link_larger(stars)))
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        stars.select("lo", "lo").distinct())


def _oriented(edges: DataFrame, a: str, b: str) -> DataFrame:
    return (edges.filter(F.col(a) != F.col(b))
            .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.col("least").alias("lo")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").filter("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).distinct()
