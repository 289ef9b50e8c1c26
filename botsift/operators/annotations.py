"""Human annotations: vote cleaning, majority labels, and evaluation against them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botsift.functions.sentiment import LABELS
from botsift.operators.common import broadcast_if_small

# Largest number of labelled accounts shipped whole to every task when joining verdicts to posts.
LABELLED_ACCOUNTS_BROADCAST_LIMIT = 1_000_000


def sentiment_votes(annotations: DataFrame) -> DataFrame:
    """One row per distinct label_id whose cleaned label is a vote, with ``vote``.

    Rows sharing a label_id are copies.  A label is trimmed and lower-cased;
    only negative, neutral and positive are votes.
    """
    cleaned = F.lower(F.regexp_replace(F.col("label"), r"^\s+|\s+$", ""))
    return (
        annotations.dropDuplicates(["label_id"])
        .withColumn("vote", cleaned)
        .filter(F.col("vote").isin(*LABELS))
    )


def _consensus(counts: dict[str, Column], votes: Column) -> tuple[Column, Column]:
    top = F.greatest(*counts.values())
    winners = sum((F.when(c == top, 1).otherwise(0) for c in counts.values()), F.lit(0))
    label = F.lit(None).cast("string")
    for name, c in counts.items():
        label = F.when(c == top, F.lit(name)).otherwise(label)
    return F.when(winners == 1, label), top / votes


def sentiment_consensus(votes: DataFrame) -> DataFrame:
    """Per post: vote counts, the label with strictly the most votes (NULL on a tie), agreement."""
    per_post = votes.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("votes"),
        *[F.count_if(F.col("vote") == lab).alias(f"{lab}_votes") for lab in LABELS],
    )
    consensus, agreement = _consensus({lab: F.col(f"{lab}_votes") for lab in LABELS}, F.col("votes"))
    return per_post.select(
        "post_id", "votes", *[f"{lab}_votes" for lab in LABELS],
        consensus.alias("consensus"), agreement.alias("agreement"),
    )


def annotator_agreement(votes: DataFrame, consensus: DataFrame) -> DataFrame:
    """Per annotator: votes, votes on posts with a consensus, and how many match it."""
    joined = votes.join(consensus.select("post_id", "consensus"), "post_id", "left")
    judged = F.col("consensus").isNotNull()
    return joined.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(judged).alias("judged"),
        F.count_if(judged & (F.col("vote") == F.col("consensus"))).alias("agreed"),
    ).select("annotator", "votes", "judged", "agreed",
             F.when(F.col("judged") > 0, F.lit(100.0) * F.col("agreed") / F.col("judged")).alias("agree_pct"))


def bot_consensus(verdicts: DataFrame) -> DataFrame:
    """Per account: votes (non-NULL verdicts), bot votes, majority verdict (NULL on a tie), unsure."""
    per_author = verdicts.groupBy("author_id").agg(
        F.count("is_bot").alias("votes"),
        F.count_if(F.col("is_bot")).alias("bot_votes"),
        F.count_if(F.col("is_bot").isNull()).alias("unsure"),
    )
    twice = F.col("bot_votes") * 2
    consensus = F.when(F.col("votes") == 0, F.lit(None)).when(twice > F.col("votes"), True) \
        .when(twice < F.col("votes"), False)
    return per_author.select("author_id", "votes", "bot_votes", consensus.cast("boolean").alias("consensus"), "unsure")


def labelled_posts(scored: DataFrame, consensus: DataFrame) -> DataFrame:
    """Posts whose author has a non-NULL majority verdict, with ``actual`` = that verdict.

    The verdict table has one row per labelled account; it is broadcast only
    after its size is checked, so a hot account's posts never meet in one
    join task.  Beyond the bound, AQE's skew-join handling splits them.
    """
    known = consensus.filter(F.col("consensus").isNotNull()).select("author_id", F.col("consensus").alias("actual"))
    return scored.join(broadcast_if_small(known, LABELLED_ACCOUNTS_BROADCAST_LIMIT), "author_id", "inner")


def confusion(labelled: DataFrame, predicted: Column) -> DataFrame:
    """One row: tp, fp, fn, tn, precision, recall and F1 of ``predicted`` against ``actual``."""
    a = F.col("actual")
    counts = labelled.agg(
        F.count_if(predicted & a).alias("tp"),
        F.count_if(predicted & ~a).alias("fp"),
        F.count_if(~predicted & a).alias("fn"),
        F.count_if(~predicted & ~a).alias("tn"),
    )
    return counts.select("tp", "fp", "fn", "tn", *_rates())


def _rates() -> list[Column]:
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
        F.when(2 * tp + fp + fn > 0, 2 * tp / (2 * tp + fp + fn)).alias("f1"),
    ]


def score_calibration(labelled: DataFrame, score: str = "bot_confidence") -> DataFrame:
    """Per distinct score: labelled posts, those judged bots, and the share judged bots."""
    return labelled.groupBy(score).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("actual").alias("judged_bot"),
    ).select(score, "posts", "judged_bot", (F.col("judged_bot") / F.col("posts")).alias("bot_rate"))


def best_cut(labelled: DataFrame, score: str = "bot_confidence") -> DataFrame:
    """The score cut (predict bot when score >= cut) with the highest F1, smallest on a tie.

    Candidates are the distinct scores; the per-score counts are aggregated
    first, so the cumulative sums run over that small table only.
    """
    per_score = labelled.groupBy(score).agg(
        F.count_if("actual").alias("_pos"), F.count_if(~F.col("actual")).alias("_neg"))
    above = Window.orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = per_score.select(
        F.col(score).alias("cut"),
        F.sum("_pos").over(above).alias("tp"),
        F.sum("_neg").over(above).alias("fp"),
        (F.sum("_pos").over(everything) - F.sum("_pos").over(above)).alias("fn"),
    )
    rated = cum.select("cut", "tp", "fp", "fn", *_rates())
    return rated.orderBy(F.desc("f1"), F.asc("cut")).limit(1)
