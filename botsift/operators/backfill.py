"""Reuse stored model outputs for every post with the same text, and list the texts that still need a model run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A text may stand in a third of all posts; its rows are spread over so many groups when joined.
GROUPS = 32


def with_own_output(posts: DataFrame, outputs: DataFrame) -> DataFrame:
    """Each post's own output, if any, and a digest that stands for its text.

    ``posts`` has row_id and processed_text; ``outputs`` has post_row_id (unique), score_id,
    scored_at and predicted_sentiment.  Only posts without an output keep their text.
    """
    own = outputs.select(F.col("post_row_id").alias("row_id"), "score_id", "scored_at", "predicted_sentiment")
    return posts.select("row_id", "processed_text").join(own, "row_id", "left").select(
        "row_id", "score_id", "scored_at", "predicted_sentiment",
        F.sha2(F.col("processed_text").cast("binary"), 256).alias("digest"),
        F.when(F.col("score_id").isNull(), F.col("processed_text")).alias("processed_text"))


def shared_outputs(rows: DataFrame) -> DataFrame:
    """For each text with an output, the latest one (then the larger score_id): digest, found."""
    latest = F.max(F.struct("scored_at", "score_id", "predicted_sentiment"))
    return rows.filter("score_id is not null").groupBy("digest").agg(latest.alias("found"))


def fill_from_same_text(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """(row_id, source, score_id, predicted_sentiment) for every post."""
    group = F.pmod(F.xxhash64("row_id"), F.lit(GROUPS)).cast("int")
    spread = shared.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    own = rows.filter("score_id is not null").select("row_id", F.lit("own").alias("source"), "score_id", "predicted_sentiment")
    others = rows.filter("score_id is null").select("row_id", "digest", group.alias("group"))
    source = F.when(F.col("found").isNotNull(), F.lit("same_text")).otherwise(F.lit("missing"))
    return own.unionByName(others.join(spread, ["digest", "group"], "left").select(
        "row_id", source.alias("source"), F.col("found.score_id").alias("score_id"),
        F.col("found.predicted_sentiment").alias("predicted_sentiment")))


def texts_to_score(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """Each text without any output once, with the number of posts that wait for it."""
    waiting = rows.filter("score_id is null").groupBy("digest").agg(
        F.min("processed_text").alias("processed_text"), F.count(F.lit(1)).alias("waiting_posts"))
    return waiting.join(shared, "digest", "left_anti").select("processed_text", "waiting_posts")
