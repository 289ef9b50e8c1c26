"""Iterative graph jobs as DataFrame loops: PageRank and connected components.

Each iteration is a join of the edge table with the current vertex values
followed by an aggregation; the edge table is partitioned once by its join key
and checkpointed, and vertex values are checkpointed into the shared
checkpoint folder after every block of iterations, so lineage (and recovery
after a lost executor) stays short.  Only scalars -- counts and the change
between iterations -- reach the driver.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import text as tx
from botsift.operators.components import connected_components
from botsift.session import cut_lineage, materialize

DAMPING = 0.85


# Edges per partition of the iterated edge table.
EDGES_PER_PARTITION = 1_000_000


def loop_partitions(spark, rows: int, per_partition: int | None = None) -> int:
    """Partitions for an iteration loop: enough for ``rows``, at most the configured shuffle width."""
    per_partition = per_partition or EDGES_PER_PARTITION
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(configured, -(-rows // per_partition)))


@contextmanager
def fixed_partitioning(spark, partitions: int | None = None):
    """Run iteration plans with adaptive execution off.

    The loops below keep the edge table hash-partitioned by its join key and
    produce each new vertex table with the same partitioning, so every
    iteration shuffles only the small aggregated side.  Adaptive execution
    would re-plan those shuffles with different partition counts and make the
    edge table move again on every iteration.
    """
    # A chain of broadcasts would wait for one another; merge joins run within the stages.
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    if partitions is not None:
        keys["spark.sql.shuffle.partitions"] = str(partitions)
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def mention_graph(posts: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): lower-cased screen name -> mentioned handle, summed occurrences."""
    rows = posts.filter(F.col("user.screen_name").isNotNull()).select(
        F.lower(F.col("user.screen_name")).alias("src"),
        F.explode(tx.mention_handles("text")).alias("dst"))
    return rows.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 2e-10,
    block: int = 10,
) -> DataFrame:
    """PageRank over weighted edges; dangling rank is spread evenly; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum_u rank(u) w(u, v) / out(u) + dangling / N).

    Solved through the equivalent linear system x = (1 - d) / N + d * P^T x in
    which dangling nodes simply leak their mass: its solution, divided by its
    sum, is the PageRank vector.  No iteration then needs a global scalar, so
    ``block`` iterations are chained into one plan and run as one job.  Each
    iteration shrinks the error by ``damping`` at least, so the change over a
    block bounds what is left of it; the loop ends when that is below ``tol``
    (L1), and raises an error should rounding prevent it.  Vertices without
    in-edges always hold (1 - d) / N and are left out of the iterated vector.
    """
    spark = edges.sparkSession
    edges = cut_lineage(edges)
    parts = loop_partitions(spark, edges.count())
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("share"))
    with fixed_partitioning(spark, parts):
        norm = cut_lineage(norm.repartition(parts, "src"))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("handle"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        src_x = x.select(F.col("node").alias("src"), F.col("x").alias("src_x"))
        c = norm.join(src_x, "src", "left").groupBy("dst").agg(
            F.sum(F.col("share") * F.coalesce("src_x", F.lit(base))).alias("c"))
        return c.select(F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"))

    def l1_change(a: DataFrame, b: DataFrame) -> float:
        return a.join(b.withColumnRenamed("x", "old"), "node", "full").agg(
            F.sum(F.abs(F.coalesce("x", F.lit(base)) - F.coalesce("old", F.lit(base))))).first()[0] or 0.0

    x = spark.createDataFrame([], "node string, x double")
    shrinks = damping ** block
    enough = math.ceil(math.log(tol / 4) / math.log(damping)) + 2 * block if damping else block
    with fixed_partitioning(spark, parts):
        for _ in range(0, enough, block):
            before = x
            for _ in range(block):
                x = step(x)
            x = materialize(x)
            if l1_change(x, before) * shrinks / (1 - shrinks) < tol:
                break
        else:
            raise RuntimeError(f"PageRank did not settle to {tol} in {enough} iterations")
    ranks = nodes.join(x, "node", "left").select("node", F.coalesce("x", F.lit(base)).alias("x"))
    total = ranks.agg(F.sum("x")).first()[0]
    return ranks.select(F.col("node").alias("handle"), (F.col("x") / F.lit(total)).alias("rank"))


def shared_text_links(texts: DataFrame) -> DataFrame:
    """Distinct (author_id, text_key) links for texts shared by at least two accounts.

    ``text_key`` is the SHA-256 of the text, so the exact text is never a
    shuffle key in the iterations; texts used by one account link nothing and
    are dropped up front.
    """
    links = texts.select("author_id", F.unhex(F.sha2("processed_text", 256)).alias("text_key")).distinct()
    shared = links.groupBy("text_key").agg(F.count(F.lit(1)).alias("_authors")).filter(F.col("_authors") >= 2)
    return links.join(shared.select("text_key"), "text_key")


def linked_accounts(links: DataFrame) -> DataFrame:
    """Components of the author graph in which two authors are linked by a shared text key.

    Every author of a text is linked with its smallest author only, so a text shared by
    many accounts never becomes pairs of accounts.  Returns author_id and component (the
    smallest author_id in it).
    """
    first = links.groupBy("text_key").agg(F.min("author_id").alias("first"))
    found = connected_components(links.join(first, "text_key"), "author_id", "first")
    return found.select(F.col("node").alias("author_id"), "component")
