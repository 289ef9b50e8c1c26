"""Jobs that train a sentiment model on human labels, and that spread stored model outputs over equal texts."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import sentiment as st
from botsift.functions.text import normalize_text
from botsift.operators import annotations as ann
from botsift.operators import backfill
from botsift.operators import logits as lg
from botsift.operators import text_classifier as tc
from botsift.operators.activity import dedupe_posts
from botsift.operators.sentiment import label_stored_logits, with_prediction
from botsift.plans.models import SENTIMENT_LABEL_SQL, UPSERT_MODEL_LOGITS_SQL
from botsift.plans.posts import POST_SENTIMENT_SQL
from botsift.session import new_work_dir
from botsift.sources.tables import read_posts, read_table


def normalized_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "social_posts").select("row_id", normalize_text("text").alias("processed_text"))


def gold_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each post that has a majority label: row_id, post_id, processed_text and label."""
    votes = ann.sentiment_votes(read_table(spark, data_dir, "sentiment_annotations"))
    gold = ann.sentiment_consensus(votes).filter("consensus is not null").select("post_id", F.col("consensus").alias("label"))
    posts = dedupe_posts(read_posts(spark, data_dir).join(gold, F.col("id") == F.col("post_id"), "left_semi"), ["text"])
    return posts.select("row_id", F.col("id").alias("post_id"), normalize_text("text").alias("processed_text")).join(gold, "post_id")


def is_test_post(post_id: Column) -> Column:
    """Posts held out for testing: those whose id ends in 0 or 5."""
    return F.substring(post_id, -1, 1).isin("0", "5")


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str) -> dict:
    """Train on the training posts; save ``model`` and a one-row ``metrics`` table under ``model_dir``.

    The metrics are the test posts, and the accuracy on them of the model and of the word-count
    scorer (NULL without test posts).
    """
    gold = gold_posts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    tc.train(gold.filter(~is_test_post(F.col("post_id")))).write().save(f"{model_dir}/model")
    test = gold.filter(is_test_post(F.col("post_id")))
    counted = with_prediction(test.withColumn("logits", st.standin_logits(F.col("processed_text"))))
    right = F.avg((F.col("predicted_sentiment") == F.col("label")).cast("double"))
    metrics = tc.predict(PipelineModel.load(f"{model_dir}/model"), test.withColumn("gold", F.col("label")).drop("label")).agg(
        F.count(F.lit(1)).alias("test_posts"),
        F.avg((F.col("predicted_sentiment") == F.col("gold")).cast("double")).alias("model_accuracy")).first().asDict()
    metrics["word_count_accuracy"] = counted.agg(right).first()[0]
    gold.unpersist()
    spark.createDataFrame([metrics], "test_posts long, model_accuracy double, word_count_accuracy double").write.parquet(
        f"{model_dir}/metrics")
    return metrics


def train_sentiment_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the sentiment model on human labels and label every post with it."""
    model_dir = model_dir or new_work_dir(spark, "sentiment-classifier")
    train_and_save(spark, data_dir, model_dir)
    return tc.predict(PipelineModel.load(f"{model_dir}/model"), normalized_posts(spark, data_dir)).select(
        "row_id", "sentiment_scores", "predicted_sentiment", "confidence")


def sentiment_backfill_run(spark: SparkSession, data_dir: str, model_id: int = 1, out_dir: str | None = None) -> DataFrame:
    """Give every post a stored output of the model for its text; write the texts that have none as ``texts_to_score``."""
    out_dir = out_dir or new_work_dir(spark, "sentiment-backfill")
    logits = read_table(spark, data_dir, "model_logits").filter(F.col("model_id") == model_id)
    models = read_table(spark, data_dir, "scoring_models")
    latest = label_stored_logits(lg.latest_valid_logits(logits, models), models)
    backfill.with_own_output(normalized_posts(spark, data_dir), latest).write.parquet(f"{out_dir}/own_outputs")
    rows = spark.read.parquet(f"{out_dir}/own_outputs")
    shared = backfill.shared_outputs(rows)
    backfill.texts_to_score(rows, shared).write.parquet(f"{out_dir}/texts_to_score")
    backfill.fill_from_same_text(rows, shared).write.parquet(f"{out_dir}/post_sentiment")
    return spark.read.parquet(f"{out_dir}/post_sentiment")


# ------------------------------------------------------ reference SQL (DuckDB)

SENTIMENT_BACKFILL_SQL = f"""
WITH own AS (
  SELECT s.row_id, s.processed_text, u.score_id, u.scored_at
  FROM ({POST_SENTIMENT_SQL}) s
  LEFT JOIN (SELECT * FROM ({UPSERT_MODEL_LOGITS_SQL}) WHERE model_id = 1) u ON u.post_row_id = s.row_id
), shared AS (
  SELECT processed_text, arg_max(score_id, (scored_at, score_id)) AS shared_id
  FROM own WHERE score_id IS NOT NULL GROUP BY processed_text
)
SELECT o.row_id,
  CASE WHEN o.score_id IS NOT NULL THEN 'own' WHEN shared_id IS NOT NULL THEN 'same_text' ELSE 'missing' END AS source,
  coalesce(o.score_id, shared_id) AS score_id, l.predicted_sentiment
FROM own o LEFT JOIN shared USING (processed_text)
LEFT JOIN ({SENTIMENT_LABEL_SQL}) l ON l.score_id = coalesce(o.score_id, shared_id)
"""
