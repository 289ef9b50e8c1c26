"""Jobs that train, evaluate and apply the learned bot classifier."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import classifier as clf
from botsift.operators.bots import detect_bots
from botsift.plans.models import labelled_scored_posts
from botsift.session import new_work_dir
from botsift.sources.tables import read_posts


def train_and_save(spark: SparkSession, data_dir: str, model_dir: str) -> dict:
    """Train on the training accounts, save the model and report test-set ROC AUC.

    Writes ``model`` (the fitted pipeline, which records the feature order),
    ``test_predictions`` and a one-row ``metrics`` table under ``model_dir``.
    """
    labelled = labelled_scored_posts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    test_mask = clf.is_test_account(F.col("author_id"))
    model = clf.train(labelled.filter(~test_mask))
    model.write().overwrite().save(f"{model_dir}/model")
    test = clf.bot_probability(PipelineModel.load(f"{model_dir}/model"), labelled.filter(test_mask))
    test.select("row_id", "author_id", "actual", "probability", "bot_confidence") \
        .write.parquet(f"{model_dir}/test_predictions")
    labelled.unpersist()
    written = spark.read.parquet(f"{model_dir}/test_predictions")
    metrics = {
        "model_auc": clf.roc_auc(written, "probability"),
        "rule_auc": clf.roc_auc(written, "bot_confidence"),
        "test_rows": written.count(),
    }
    spark.createDataFrame([metrics], "model_auc double, rule_auc double, test_rows long") \
        .write.parquet(f"{model_dir}/metrics")
    return metrics


def train_bot_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train the classifier; return its bot probability for every held-out test row."""
    model_dir = model_dir or new_work_dir(spark, "bot-classifier")
    train_and_save(spark, data_dir, model_dir)
    return spark.read.parquet(f"{model_dir}/test_predictions").select("row_id", "author_id", "actual", "probability")


def score_bot_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Flag every post with the saved classifier, in the rule detector's prediction shape.

    Trains and saves a model first when ``model_dir`` holds none.
    """
    if model_dir is None:
        model_dir = new_work_dir(spark, "bot-classifier")
        train_and_save(spark, data_dir, model_dir)
    model = PipelineModel.load(f"{model_dir}/model")
    scored = clf.bot_probability(model, detect_bots(read_posts(spark, data_dir)))
    path = f"{model_dir}/predictions-{spark.sparkContext.applicationId}"
    clf.as_predictions(scored).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
