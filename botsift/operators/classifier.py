"""A learned bot classifier on the 23 post features, trained with Spark ML.

Labels are human verdicts on accounts, so the train/test split is by account.
Training is distributed (L-BFGS over partitions); the fitted pipeline is saved
with its input order and applied as a JVM projection.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import scoring as sc
from botsift.functions.features import FEATURE_NAMES
from botsift.operators.common import broadcast_if_small

# Value of detection_method for the learned classifier.
MODEL_METHOD = "ml_model"


def is_test_account(author_id: Column, folds: int = 5) -> Column:
    """Accounts held out for testing: author_id divisible by ``folds``."""
    return F.pmod(author_id, F.lit(folds)) == 0


# Features whose logarithm (of the value plus one) enters the model: counts and ratios.
LOG_FEATURES = (
    "followers_count", "friends_count", "statuses_count", "favourites_count", "listed_count",
    "followers_friends_ratio", "friends_followers_ratio", "statuses_per_day", "text_length",
)
# All other features enter as they are.
PLAIN_FEATURES = tuple(n for n in FEATURE_NAMES if n not in LOG_FEATURES)


def model_inputs() -> list[str]:
    """Model input columns, in order: rule indicators, log-scaled counts, plain features."""
    return ([f"rule_{r.name}" for r in sc.BOT_RULES] + [f"log_{n}" for n in LOG_FEATURES]
            + [f"f_{n}" for n in PLAIN_FEATURES])


def feature_frame(scored: DataFrame) -> DataFrame:
    """Model inputs derived from the 23-feature record of rows carrying ``features``.

    The seven rule indicators let the model re-weigh the hand-set rules; the
    log scale tames heavy-tailed counts.  Every input is a function of the 23
    features only.
    """
    feats = {n: F.col(f"features.{n}") for n in FEATURE_NAMES}
    cols = [sc.rule_fires(r, feats).cast("double").alias(f"rule_{r.name}") for r in sc.BOT_RULES]
    cols += [F.log1p(F.greatest(feats[n].cast("double"), F.lit(0.0))).alias(f"log_{n}") for n in LOG_FEATURES]
    cols += [feats[n].cast("double").alias(f"f_{n}") for n in PLAIN_FEATURES]
    return scored.select("*", *cols)


def account_weights(labelled: DataFrame) -> DataFrame:
    """Row weight 1 / (labelled posts of the account), so each account weighs the same."""
    per_account = labelled.groupBy("author_id").agg(F.count(F.lit(1)).alias("_posts"))
    weights = per_account.select("author_id", (F.lit(1.0) / F.col("_posts")).alias("weight"))
    return labelled.join(broadcast_if_small(weights), "author_id")


def train(labelled: DataFrame, reg: float = 0.01, balance_accounts: bool = False) -> PipelineModel:
    """Fit feature assembly plus regularized logistic regression on labelled rows (``actual``).

    With ``balance_accounts`` every account gets the same total weight.
    """
    data = feature_frame(labelled).withColumn("label", F.col("actual").cast("double"))
    if balance_accounts:
        data = account_weights(data)
    assembler = VectorAssembler(inputCols=model_inputs(), outputCol="fv", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=reg, maxIter=200,
                            predictionCol="pred", probabilityCol="prob", rawPredictionCol="raw")
    if balance_accounts:
        lr.setWeightCol("weight")
    return Pipeline(stages=[assembler, lr]).fit(data)


def bot_probability(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Add ``probability``: the model's probability that the post's author is a bot."""
    out = model.transform(feature_frame(scored))
    return out.withColumn("probability", vector_to_array("prob")[1]).drop(
        "fv", "prob", "raw", "pred", *model_inputs())


def roc_auc(df: DataFrame, score: str, label: str = "actual") -> float | None:
    """Area under the ROC curve of ``score`` against a boolean label (None if one class is missing)."""
    data = df.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("y"))
    classes = data.agg(F.countDistinct("y")).first()[0]
    if classes < 2:
        return None
    # numBins=0 keeps every point of the curve.
    return BinaryClassificationEvaluator(
        rawPredictionCol="s", labelCol="y", metricName="areaUnderROC", numBins=0).evaluate(data)


def as_predictions(probabilities: DataFrame) -> DataFrame:
    """Prediction shape of the rule detector, from the model's probability."""
    return probabilities.select(
        "row_id",
        F.coalesce(F.col("id"), F.lit("unknown")).alias("tweet_id"),
        (F.col("probability") > 0.5).alias("is_bot"),
        F.col("probability").alias("bot_confidence"),
        F.lit(MODEL_METHOD).alias("detection_method"),
    )
