"""Stored model outputs: validation, latest-score upsert, labelling, model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions import sentiment as st
from botsift.operators.common import broadcast_if_small, pick_per_key
from botsift.operators.sentiment import label_stored_logits

SCORE_ORDER = ["scored_at", "score_id"]
LATEST_COLUMNS = ["post_row_id", "model_id", "score_id", "scored_at", "logits"]


def validation_reasons(logits: DataFrame, models: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: the first failed check of a stored output, NULL when it is valid.

    Checks in order: unknown_model, null_logits, wrong_length, null_element,
    not_finite, and (when ``posts`` is given) unknown_post.
    """
    registry = broadcast_if_small(models.select("model_id", "label_order").withColumn("_known_model", F.lit(True)))
    df = logits.join(registry, "model_id", "left")
    if posts is not None:
        known = posts.select(F.col("row_id").alias("post_row_id")).distinct().withColumn("_known_post", F.lit(True))
        df = df.join(known, "post_row_id", "left")
    else:
        df = df.withColumn("_known_post", F.lit(True))
    lg = F.col("logits")
    reason = (
        F.when(F.col("_known_model").isNull(), F.lit("unknown_model"))
        .when(lg.isNull(), F.lit("null_logits"))
        .when(F.size(lg) != F.size("label_order"), F.lit("wrong_length"))
        .when(F.exists(lg, lambda x: x.isNull()), F.lit("null_element"))
        .when(F.exists(lg, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit("not_finite"))
        .when(F.col("_known_post").isNull(), F.lit("unknown_post"))
    )
    return df.withColumn("reason", reason).drop("_known_model", "_known_post", "label_order")


def valid_logits(logits: DataFrame, models: DataFrame) -> DataFrame:
    """Rows of a registered model with usable logits (label_order attached)."""
    registry = broadcast_if_small(models.select("model_id", "label_order"))
    return logits.join(registry, "model_id", "inner").filter(
        st.usable_logits(F.col("logits"), F.size("label_order")))


def latest_valid_logits(logits: DataFrame, models: DataFrame) -> DataFrame:
    """One row per (post_row_id, model_id): the valid scoring with the latest scored_at, then score_id.

    Invalid rows never replace valid ones; the result does not depend on the
    order rows arrive in, so merging batches in any order gives the same table.
    """
    return pick_per_key(valid_logits(logits, models), ["post_row_id", "model_id"], SCORE_ORDER,
                        latest=True, columns=LATEST_COLUMNS)


def merge_latest_logits(current: DataFrame | None, updates: DataFrame, models: DataFrame) -> DataFrame:
    """Upsert new scorings into a latest-score table keyed by (post_row_id, model_id)."""
    rows = updates.select(*LATEST_COLUMNS)
    if current is not None:
        rows = current.select(*LATEST_COLUMNS).unionByName(rows)
    return latest_valid_logits(rows, models)


def labelled_latest(logits: DataFrame, models: DataFrame) -> DataFrame:
    """Latest valid scoring per (post, model) with its label and confidence."""
    latest = latest_valid_logits(logits, models)
    return label_stored_logits(latest, models)


def model_agreement(labelled: DataFrame) -> DataFrame:
    """Per pair of models, posts both scored validly and how often their labels agree.

    Each post carries at most one row per registered model, so pairing inside
    a post's (bounded) list replaces a self-join on the post id.
    """
    per_post = labelled.groupBy("post_row_id").agg(
        F.collect_list(F.struct("model_id", "predicted_sentiment")).alias("m"))
    pairs = per_post.select(F.inline(F.filter(
        F.flatten(F.transform("m", lambda a: F.transform("m", lambda b: F.struct(
            a["model_id"].alias("model_a"), b["model_id"].alias("model_b"),
            (a["predicted_sentiment"] == b["predicted_sentiment"]).alias("agree"))))),
        lambda p: p["model_a"] < p["model_b"])))
    return pairs.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("agree").alias("agree"),
    ).select("model_a", "model_b", "posts", "agree",
             (F.lit(100.0) * F.col("agree") / F.col("posts")).alias("agree_pct"))


def scoring_coverage(logits: DataFrame, models: DataFrame, posts: DataFrame) -> DataFrame:
    """Per registered model: stored rows, invalid rows, retried posts, posts covered and coverage."""
    registry = broadcast_if_small(models.select("model_id", "model_name", "label_order"))
    checked = logits.join(registry.select("model_id", "label_order"), "model_id", "inner").withColumn(
        "_valid", st.usable_logits(F.col("logits"), F.size("label_order")))
    known = posts.select(F.col("row_id").alias("post_row_id")).distinct().withColumn("_post", F.lit(True))
    per_post = checked.groupBy("model_id", "post_row_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if("_valid").alias("_valid_rows"))
    per_post = per_post.join(known, "post_row_id", "left")
    per_model = per_post.groupBy("model_id").agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.col("_rows") - F.col("_valid_rows")).alias("invalid_rows"),
        F.count_if(F.col("_rows") > 1).alias("retried_posts"),
        F.count_if((F.col("_valid_rows") > 0) & F.col("_post").isNotNull()).alias("posts_scored"),
    )
    models_part = registry.select("model_id", "model_name").join(per_model, "model_id", "left").select(
        "model_id", "model_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "invalid_rows", "retried_posts", "posts_scored")],
        F.lit(False).alias("_total_row"), F.lit(None).cast("bigint").alias("_n"))
    total_part = posts.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit(None).cast("int").alias("model_id"), F.lit(None).cast("string").alias("model_name"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("rows", "invalid_rows", "retried_posts", "posts_scored")],
        F.lit(True).alias("_total_row"), "_n")
    total = F.max("_n").over(Window.partitionBy())
    return models_part.unionByName(total_part).withColumn("_total", total).filter(~F.col("_total_row")).select(
        "model_id", "model_name", "rows", "invalid_rows", "retried_posts", "posts_scored",
        F.when(F.col("_total") > 0, F.lit(100.0) * F.col("posts_scored") / F.col("_total"))
        .otherwise(F.lit(0.0)).alias("coverage_pct"),
    )
