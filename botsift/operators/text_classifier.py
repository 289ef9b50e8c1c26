"""A three-class sentiment model over normalized text, trained with Spark ML.

A text enters as its hashed words and marks, and as the counts of the word-count
scorer, which carry the decision while labels are few.  Training is distributed
(L-BFGS over partitions); the fitted pipeline is applied in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions import sentiment as st

# Runs of letters, digits and '_', and single marks such as emoji.
TOKENS = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"
HASHED_WORDS = 1 << 14
REGULARIZATION = 0.05
ADDED = ("_counted", "_tokens", "_words", "_input", "_raw", "_probability", "_prediction")


def _with_counts(texts: DataFrame) -> DataFrame:
    return texts.withColumn("processed_text", F.coalesce("processed_text", F.lit(""))).withColumn(
        "_counted", array_to_vector(st.standin_logits(F.col("processed_text"))))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the model on rows with ``processed_text`` and ``label`` (negative, neutral or positive)."""
    place = F.array_position(st.labels_literal(), F.col("label")) - 1
    data = _with_counts(labelled).withColumn("label", place.cast("double")).filter("label >= 0")
    if data.isEmpty():
        raise ValueError("no labelled posts to train on")
    return Pipeline(stages=[
        RegexTokenizer(inputCol="processed_text", outputCol="_tokens", pattern=TOKENS, gaps=False),
        HashingTF(inputCol="_tokens", outputCol="_words", numFeatures=HASHED_WORDS, binary=True),
        VectorAssembler(inputCols=["_words", "_counted"], outputCol="_input"),
        LogisticRegression(featuresCol="_input", labelCol="label", regParam=REGULARIZATION, maxIter=50, family="multinomial",
                           rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction"),
    ]).fit(data)


def predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    """Add ``sentiment_scores``, ``predicted_sentiment`` and ``confidence`` to rows with ``processed_text``.

    A label that the model never saw has probability 0; a NULL text counts as empty.
    """
    found = vector_to_array("_probability")
    scored = model.transform(_with_counts(texts)).withColumn(
        "_p", F.transform(F.sequence(F.lit(0), F.lit(len(st.LABELS) - 1)), lambda i: F.coalesce(F.get(found, i), F.lit(0.0))))
    return scored.withColumns({
        "sentiment_scores": st.scores_map(st.labels_literal(), F.col("_p")),
        "predicted_sentiment": st.top_label(F.col("_p"), st.labels_literal()),
        "confidence": F.array_max("_p"),
    }).drop("_p", *ADDED)
