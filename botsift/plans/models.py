"""Jobs over stored sentiment-model outputs and human annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import annotations as ann
from botsift.operators import logits as lg
from botsift.operators.bots import detect_bots
from botsift.operators.common import broadcast_if_small, pick_per_key
from botsift.plans.posts import POST_FEATURES_SQL
from botsift.operators.sentiment import label_stored_logits
from botsift.sources.tables import read_posts, read_table


def _logits(spark, data_dir):
    return read_table(spark, data_dir, "model_logits")


def _models(spark, data_dir):
    return read_table(spark, data_dir, "scoring_models")


# ----------------------------------------------------------- model outputs


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-to-probability map of every stored output of a registered model."""
    return label_stored_logits(_logits(spark, data_dir), _models(spark, data_dir)).select(
        "score_id", "sentiment_scores")


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable label and its probability for every stored output of a registered model."""
    return label_stored_logits(_logits(spark, data_dir), _models(spark, data_dir)).select(
        "score_id", "predicted_sentiment", "confidence")


def validate_model_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored output with the first reason it is unusable, NULL when valid."""
    return lg.validation_reasons(
        _logits(spark, data_dir), _models(spark, data_dir), read_table(spark, data_dir, "social_posts")
    ).select("score_id", "reason")


def upsert_model_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest valid output per (post, model)."""
    return lg.merge_latest_logits(None, _logits(spark, data_dir), _models(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two models give the same label to the same post."""
    return lg.model_agreement(lg.labelled_latest(_logits(spark, data_dir), _models(spark, data_dir)))


def model_scoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: stored rows, invalid rows, retried posts and post coverage."""
    return lg.scoring_coverage(
        _logits(spark, data_dir), _models(spark, data_dir), read_table(spark, data_dir, "social_posts"))


# Quantiles reported for the positive-class probability.
SCORE_QUANTILES = (0.5, 0.9, 0.99)


def approx_score_quantiles(spark: SparkSession, data_dir: str, model_id: int = 1,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the main model's positive probability (rank error 1/accuracy)."""
    latest = lg.labelled_latest(_logits(spark, data_dir).filter(F.col("model_id") == model_id),
                                _models(spark, data_dir))
    p = F.col("sentiment_scores").getItem("positive")
    qs = latest.agg(F.percentile_approx(p, list(SCORE_QUANTILES), accuracy).alias("v"))
    return qs.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(q) for q in SCORE_QUANTILES]).alias("q"), F.col("v").alias("value"))))


def attach_predictions(spark: SparkSession, data_dir: str, model_id: int = 1) -> DataFrame:
    """Each post with its bot prediction and its latest valid sentiment from one model."""
    posts = detect_bots(read_posts(spark, data_dir)).select("row_id", "id", "is_bot", "bot_confidence")
    latest = lg.labelled_latest(_logits(spark, data_dir).filter(F.col("model_id") == model_id),
                                _models(spark, data_dir))
    sent = latest.select(F.col("post_row_id").alias("row_id"), "predicted_sentiment", "confidence")
    return posts.join(sent, "row_id", "inner")


def sentiment_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's accuracy against the human majority label of the posts."""
    votes = ann.sentiment_votes(read_table(spark, data_dir, "sentiment_annotations"))
    gold = ann.sentiment_consensus(votes).filter(F.col("consensus").isNotNull()).select("post_id", "consensus")
    rows = read_table(spark, data_dir, "social_posts").select(F.col("id").alias("post_id"), "row_id")
    gold_rows = rows.join(broadcast_if_small(gold), "post_id").select(
        "post_id", "consensus", F.col("row_id").alias("post_row_id"))
    models = _models(spark, data_dir)
    scored = lg.valid_logits(_logits(spark, data_dir), models).join(
        broadcast_if_small(gold_rows), "post_row_id")
    latest = pick_per_key(scored, ["post_id", "model_id"], lg.SCORE_ORDER, latest=True,
                          columns=["post_id", "model_id", "score_id", "scored_at", "logits", "consensus"])
    labelled = label_stored_logits(latest, models)
    per_model = labelled.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("predicted_sentiment") == F.col("consensus")).alias("correct"))
    return models.select("model_id").join(per_model, "model_id", "left").select(
        "model_id",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
        F.when(F.col("posts") > 0, F.col("correct") / F.col("posts")).alias("accuracy"))


# ------------------------------------------------------------- annotations


def _votes(spark, data_dir):
    return ann.sentiment_votes(read_table(spark, data_dir, "sentiment_annotations"))


def sentiment_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority sentiment label per post with vote counts."""
    return ann.sentiment_consensus(_votes(spark, data_dir))


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotator: how often their labels match the post's majority label."""
    votes = _votes(spark, data_dir)
    return ann.annotator_agreement(votes, ann.sentiment_consensus(votes))


def bot_label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority human bot verdict per account."""
    return ann.bot_consensus(read_table(spark, data_dir, "bot_annotations"))


def labelled_scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-scored posts whose author has a majority human verdict (``actual``)."""
    consensus = ann.bot_consensus(read_table(spark, data_dir, "bot_annotations"))
    return ann.labelled_posts(detect_bots(read_posts(spark, data_dir)), consensus)


def bot_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the rule flag against human verdicts."""
    return ann.confusion(labelled_scored_posts(spark, data_dir), F.col("is_bot"))


def tune_bot_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot-score cut that best matches human verdicts by F1."""
    return ann.best_cut(labelled_scored_posts(spark, data_dir))


def bot_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bot score: share of posts whose author humans judged a bot."""
    return ann.score_calibration(labelled_scored_posts(spark, data_dir))


# ------------------------------------------------------ reference SQL (DuckDB)

# Stored outputs of registered models with validity and softmax probabilities.
STORED_PROBABILITIES_SQL = """
SELECT l.*, m.label_order,
  (l.logits IS NOT NULL AND len(l.logits) = len(m.label_order)
   AND list_bool_and(list_transform(l.logits, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)))) AS valid,
FROM model_logits l JOIN scoring_models m USING (model_id)
"""

LABELLED_OUTPUTS_SQL = f"""
SELECT *,
  CASE WHEN valid THEN list_transform(logits, lambda x: exp(x - list_max(logits))
    / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits))))) END AS p
FROM ({STORED_PROBABILITIES_SQL})
"""

SENTIMENT_SCORES_SQL = f"""
SELECT score_id, CASE WHEN valid THEN map_from_entries(list_zip(label_order, p)) END AS sentiment_scores
FROM ({LABELLED_OUTPUTS_SQL})
"""

SENTIMENT_LABEL_SQL = f"""
SELECT score_id, CASE WHEN valid THEN label_order[list_position(p, list_max(p))] END AS predicted_sentiment,
  CASE WHEN valid THEN list_max(p) END AS confidence
FROM ({LABELLED_OUTPUTS_SQL})
"""

VALIDATE_MODEL_LOGITS_SQL = """
SELECT l.score_id, CASE
  WHEN m.model_id IS NULL THEN 'unknown_model'
  WHEN l.logits IS NULL THEN 'null_logits'
  WHEN len(l.logits) <> len(m.label_order) THEN 'wrong_length'
  WHEN list_bool_or(list_transform(l.logits, lambda x: x IS NULL)) THEN 'null_element'
  WHEN list_bool_or(list_transform(l.logits, lambda x: isnan(x) OR isinf(x))) THEN 'not_finite'
  WHEN p.row_id IS NULL THEN 'unknown_post' END AS reason
FROM model_logits l LEFT JOIN scoring_models m USING (model_id)
LEFT JOIN (SELECT DISTINCT row_id FROM social_posts) p ON p.row_id = l.post_row_id
"""

UPSERT_MODEL_LOGITS_SQL = f"""
SELECT post_row_id, model_id, score_id, scored_at, logits FROM (
  SELECT *, row_number() OVER (PARTITION BY post_row_id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM ({STORED_PROBABILITIES_SQL}) WHERE valid) WHERE rn = 1
"""

LATEST_LABELLED_SQL = f"""
SELECT post_row_id, model_id, score_id, label_order[list_position(p, list_max(p))] AS predicted_sentiment,
  list_max(p) AS confidence, p, label_order FROM (
  SELECT *, row_number() OVER (PARTITION BY post_row_id, model_id ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM ({LABELLED_OUTPUTS_SQL}) WHERE valid) WHERE rn = 1
"""

MODEL_AGREEMENT_SQL = f"""
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS posts,
  count(*) FILTER (WHERE a.predicted_sentiment = b.predicted_sentiment) AS agree,
  100.0::DOUBLE * count(*) FILTER (WHERE a.predicted_sentiment = b.predicted_sentiment) / count(*) AS agree_pct
FROM ({LATEST_LABELLED_SQL}) a JOIN ({LATEST_LABELLED_SQL}) b
  ON a.post_row_id = b.post_row_id AND a.model_id < b.model_id
GROUP BY 1, 2
"""

MODEL_SCORING_COVERAGE_SQL = f"""
SELECT m.model_id, m.model_name, coalesce(s.rows, 0) AS rows, coalesce(s.invalid_rows, 0) AS invalid_rows,
  coalesce(s.retried_posts, 0) AS retried_posts, coalesce(s.posts_scored, 0) AS posts_scored,
  CASE WHEN t.n > 0 THEN 100.0::DOUBLE * coalesce(s.posts_scored, 0) / t.n ELSE 0.0 END AS coverage_pct
FROM scoring_models m
LEFT JOIN (
  SELECT model_id, sum(rows) AS rows, sum(rows - valid_rows) AS invalid_rows,
    count(*) FILTER (WHERE rows > 1) AS retried_posts,
    count(*) FILTER (WHERE valid_rows > 0 AND post_row_id IN (SELECT row_id FROM social_posts)) AS posts_scored
  FROM (SELECT model_id, post_row_id, count(*) AS rows, count(*) FILTER (WHERE valid) AS valid_rows
        FROM ({STORED_PROBABILITIES_SQL}) GROUP BY 1, 2)
  GROUP BY 1) s USING (model_id)
CROSS JOIN (SELECT count(*) AS n FROM social_posts) t
"""

ATTACH_PREDICTIONS_SQL = f"""
SELECT f.row_id, f.id, f.is_bot, f.bot_confidence, l.predicted_sentiment, l.confidence
FROM ({POST_FEATURES_SQL}) f JOIN ({LATEST_LABELLED_SQL}) l ON l.post_row_id = f.row_id AND l.model_id = 1
"""

SENTIMENT_VOTES_SQL = """
SELECT DISTINCT ON (label_id) label_id, post_id, annotator,
  lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) AS vote
FROM sentiment_annotations
WHERE lower(regexp_replace(label, '^\\s+|\\s+$', '', 'g')) IN ('negative', 'neutral', 'positive')
"""

SENTIMENT_LABEL_CONSENSUS_SQL = f"""
SELECT post_id, votes, negative_votes, neutral_votes, positive_votes,
  CASE WHEN (negative_votes = top)::INT + (neutral_votes = top)::INT + (positive_votes = top)::INT = 1 THEN
    CASE WHEN negative_votes = top THEN 'negative' WHEN neutral_votes = top THEN 'neutral' ELSE 'positive' END
  END AS consensus,
  top / votes AS agreement
FROM (
  SELECT *, greatest(negative_votes, neutral_votes, positive_votes) AS top FROM (
    SELECT post_id, count(*) AS votes, count(*) FILTER (WHERE vote = 'negative') AS negative_votes,
      count(*) FILTER (WHERE vote = 'neutral') AS neutral_votes,
      count(*) FILTER (WHERE vote = 'positive') AS positive_votes
    FROM ({SENTIMENT_VOTES_SQL}) GROUP BY post_id))
"""

ANNOTATOR_AGREEMENT_SQL = f"""
SELECT annotator, count(*) AS votes, count(c.consensus) AS judged,
  count(*) FILTER (WHERE v.vote = c.consensus) AS agreed,
  CASE WHEN count(c.consensus) > 0
       THEN 100.0::DOUBLE * count(*) FILTER (WHERE v.vote = c.consensus) / count(c.consensus) END AS agree_pct
FROM ({SENTIMENT_VOTES_SQL}) v LEFT JOIN ({SENTIMENT_LABEL_CONSENSUS_SQL}) c USING (post_id)
GROUP BY annotator
"""

BOT_LABEL_CONSENSUS_SQL = """
SELECT author_id, count(is_bot) AS votes, count(*) FILTER (WHERE is_bot) AS bot_votes,
  CASE WHEN count(is_bot) = 0 THEN NULL
       WHEN 2 * count(*) FILTER (WHERE is_bot) > count(is_bot) THEN true
       WHEN 2 * count(*) FILTER (WHERE is_bot) < count(is_bot) THEN false END AS consensus,
  count(*) FILTER (WHERE is_bot IS NULL) AS unsure
FROM bot_annotations GROUP BY author_id
"""

SENTIMENT_MODEL_EVALUATION_SQL = f"""
WITH gold AS (SELECT post_id, consensus FROM ({SENTIMENT_LABEL_CONSENSUS_SQL}) WHERE consensus IS NOT NULL),
pred AS (
  SELECT g.post_id, g.consensus, o.model_id,
    o.label_order[list_position(o.p, list_max(o.p))] AS label,
    row_number() OVER (PARTITION BY g.post_id, o.model_id ORDER BY o.scored_at DESC, o.score_id DESC) AS rn
  FROM gold g JOIN social_posts s ON s.id = g.post_id
  JOIN ({LABELLED_OUTPUTS_SQL}) o ON o.post_row_id = s.row_id AND o.valid)
SELECT m.model_id, count(p.post_id) AS posts, count(*) FILTER (WHERE p.label = p.consensus) AS correct,
  CASE WHEN count(p.post_id) > 0 THEN count(*) FILTER (WHERE p.label = p.consensus) / count(p.post_id) END AS accuracy
FROM scoring_models m LEFT JOIN (SELECT * FROM pred WHERE rn = 1) p USING (model_id)
GROUP BY m.model_id
"""

LABELLED_POSTS_SQL = f"""
SELECT f.*, c.consensus AS actual FROM ({POST_FEATURES_SQL}) f
JOIN ({BOT_LABEL_CONSENSUS_SQL}) c ON c.author_id = f.author_id AND c.consensus IS NOT NULL
"""

BOT_RULE_EVALUATION_SQL = f"""
SELECT tp, fp, fn, tn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (SELECT count(*) FILTER (WHERE is_bot AND actual) AS tp, count(*) FILTER (WHERE is_bot AND NOT actual) AS fp,
  count(*) FILTER (WHERE NOT is_bot AND actual) AS fn, count(*) FILTER (WHERE NOT is_bot AND NOT actual) AS tn
  FROM ({LABELLED_POSTS_SQL}))
"""

TUNE_BOT_THRESHOLD_SQL = f"""
SELECT cut, tp, fp, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM (
  SELECT c.cut, count(*) FILTER (WHERE l.bot_confidence >= c.cut AND l.actual) AS tp,
    count(*) FILTER (WHERE l.bot_confidence >= c.cut AND NOT l.actual) AS fp,
    count(*) FILTER (WHERE l.bot_confidence < c.cut AND l.actual) AS fn
  FROM (SELECT DISTINCT bot_confidence AS cut FROM ({LABELLED_POSTS_SQL})) c, ({LABELLED_POSTS_SQL}) l
  GROUP BY c.cut)
ORDER BY f1 DESC NULLS LAST, cut LIMIT 1
"""

BOT_SCORE_CALIBRATION_SQL = f"""
SELECT bot_confidence, count(*) AS posts, count(*) FILTER (WHERE actual) AS judged_bot,
  count(*) FILTER (WHERE actual) / count(*) AS bot_rate
FROM ({LABELLED_POSTS_SQL}) GROUP BY bot_confidence
"""
