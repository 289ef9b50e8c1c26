"""End-to-end runs that write their results as tables, and the table-maintaining upserts.

Every run takes ``out_dir``; when it is omitted a fresh folder is made under
the session's ``spark.checkpoint.dir``.  Runs write each result once and
derive reports from the written tables, so model inference is never repeated
per report.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import bots, logits as lg, profiles, reports
from botsift.operators.common import pick_per_key
from botsift.operators.sentiment import CallableBackend, analyze_sentiment, sentiment_logits as add_logits, \
    standin_scorer_factory
from botsift.session import new_work_dir
from botsift.sources.posts import flatten_posts
from botsift.sources.tables import VersionedTable, read_posts, read_table

# Prediction columns written by the bot-exclusion run.
PREDICTION_COLUMNS = ("row_id", "tweet_id", "is_bot", "bot_confidence", "features", "detection_method")
# Sentiment prediction columns.
SENTIMENT_COLUMNS = ("text", "processed_text", "sentiment_scores", "predicted_sentiment", "confidence")


def standin_backend() -> CallableBackend:
    """The word-count stand-in scorer run through the model-inference path."""
    return CallableBackend(standin_scorer_factory, name="standin")


def _spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Round-robin spread a frame that arrives in fewer partitions than ``min_partitions``.

    Large inputs already arrive in many scan splits and are left alone; a small
    file read as one split would otherwise run model inference in one task.
    """
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def bot_exclusion_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      threshold: float = 0.5) -> DataFrame:
    """Score every post, write the predictions, write the posts that pass the filter, write counts.

    The kept posts are written from a second pass over the scan: rule scoring
    is a projection, and recomputing it is cheaper than joining the written
    predictions back to the full posts.  Returns the kept posts read back.
    """
    out_dir = out_dir or new_work_dir(spark, "bot-exclusion")
    scored = bots.detect_bots(read_posts(spark, data_dir))
    scored.select(*PREDICTION_COLUMNS).write.parquet(f"{out_dir}/predictions")
    flatten_posts(bots.filter_bots(scored, threshold)).write.parquet(f"{out_dir}/kept_posts")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    reports.bot_counts(predictions).write.parquet(f"{out_dir}/bot_counts")
    return spark.read.parquet(f"{out_dir}/kept_posts")


def full_report_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    backend=None) -> DataFrame:
    """Bot detection and sentiment on all posts, then every report table.

    Writes per-row predictions once, then the four chart reports, the counts
    and the run summary from them.  Returns the bot-versus-real sentiment grid.
    """
    out_dir = out_dir or new_work_dir(spark, "full-report")
    scored = analyze_sentiment(bots.detect_bots(read_posts(spark, data_dir)), backend)
    scored.select(*PREDICTION_COLUMNS, "predicted_sentiment", "confidence", "sentiment_scores") \
        .write.parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    reports.write_reports(predictions, f"{out_dir}/reports")
    reports.bot_counts(predictions).write.parquet(f"{out_dir}/bot_counts")
    reports.analysis_summary(predictions).write.parquet(f"{out_dir}/analysis_summary")
    return spark.read.parquet(f"{out_dir}/reports/sentiment_comparison")


def write_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four chart reports as tables; returns their rows read back, tagged by report."""
    out_dir = out_dir or new_work_dir(spark, "reports")
    scored = analyze_sentiment(bots.detect_bots(read_posts(spark, data_dir)))
    return reports.write_reports(scored, out_dir)


def sentiment_logits(spark: SparkSession, data_dir: str, backend, max_tokens: int = 512) -> DataFrame:
    """Three logits per post from the named classifier, on normalized text truncated to ``max_tokens``."""
    posts = _spread(read_posts(spark, data_dir).select("row_id", "text"),
                    spark.sparkContext.defaultParallelism)
    return add_logits(posts, backend, max_tokens=max_tokens).select(
        "row_id", "processed_text", "logits")


def word_count_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits of the word-count stand-in, where no model is deployed: they say nothing about a model's accuracy."""
    return sentiment_logits(spark, data_dir, CallableBackend(partial(standin_scorer_factory, 512)))


def word_count_inference_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inference run with the word-count stand-in in place of a model."""
    return sentiment_inference_run(spark, data_dir, standin_backend())


def sentiment_inference_run(spark: SparkSession, data_dir: str, backend, out_dir: str | None = None) -> DataFrame:
    """Normalize and label every post by distributed batch inference; write one prediction per post."""
    out_dir = out_dir or new_work_dir(spark, "sentiment-inference")
    posts = _spread(read_posts(spark, data_dir).select("row_id", "text"),
                    spark.sparkContext.defaultParallelism)
    predicted = analyze_sentiment(posts, backend)
    predicted.select("row_id", *SENTIMENT_COLUMNS).write.parquet(f"{out_dir}/sentiment_predictions")
    return spark.read.parquet(f"{out_dir}/sentiment_predictions")


# ------------------------------------------------------------------ upserts


def merge_bot_predictions(current: DataFrame | None, posts: DataFrame) -> DataFrame:
    """Merge scored deliveries into a prediction table keyed by post id.

    Each id keeps the prediction of its latest delivery (latest ingested_at,
    then larger row_id); rows with a NULL id are not merged.  The merge is
    associative and idempotent.
    """
    cols = ["id", "row_id", "ingested_at", "is_bot", "bot_confidence"]
    new = bots.detect_bots(posts).filter(F.col("id").isNotNull()).select(*cols)
    rows = new if current is None else current.select(*cols).unionByName(new)
    return pick_per_key(rows, ["id"], ["ingested_at", "row_id"], latest=True, columns=cols)


def upsert_bot_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every delivery into the post-id-keyed prediction table and return the table."""
    table = VersionedTable(spark, f"{out_dir or new_work_dir(spark, 'bot-predictions')}/bot_predictions")
    return table.write(merge_bot_predictions(table.read(), read_posts(spark, data_dir)))


def merge_author_profiles_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the newest observation of each account into the current-profile table."""
    table = VersionedTable(spark, f"{out_dir or new_work_dir(spark, 'profiles')}/current_profiles")
    return table.write(profiles.merge_profiles(table.read(), read_table(spark, data_dir, "author_snapshots")))


def upsert_model_logits_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge stored scorings into the latest-score table keyed by (post_row_id, model_id)."""
    table = VersionedTable(spark, f"{out_dir or new_work_dir(spark, 'latest-logits')}/latest_logits")
    models = read_table(spark, data_dir, "scoring_models")
    return table.write(lg.merge_latest_logits(table.read(), read_table(spark, data_dir, "model_logits"), models))


def author_profile_history_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the versioned profile history table (one open version per account)."""
    path = f"{out_dir or new_work_dir(spark, 'profile-history')}/profile_history"
    profiles.profile_history(read_table(spark, data_dir, "author_snapshots")).write.parquet(path)
    return spark.read.parquet(path)


def validate_model_logits_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route stored outputs to a clean table or to quarantine with a reason; returns the reasons."""
    out_dir = out_dir or new_work_dir(spark, "logit-validation")
    checked = lg.validation_reasons(read_table(spark, data_dir, "model_logits"),
                                    read_table(spark, data_dir, "scoring_models"),
                                    read_table(spark, data_dir, "social_posts"))
    checked.write.parquet(f"{out_dir}/checked")
    routed = spark.read.parquet(f"{out_dir}/checked")
    routed.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/clean")
    routed.filter(F.col("reason").isNotNull()).write.parquet(f"{out_dir}/quarantine")
    return routed.select("score_id", "reason")
