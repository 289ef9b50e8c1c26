"""Verdicts on whole accounts, and reports in which every account weighs the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsift.functions.sentiment import LABELS

# An account is a bot when more than this share of its posts is flagged.
ACCOUNT_CUTOFF = 0.5


def account_verdicts(scored: DataFrame) -> DataFrame:
    """Per account: its posts, those flagged as a bot's, their share and the verdict; posts without an author have none."""
    counts = scored.filter("author_id is not null").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("is_bot").alias("bot_posts"))
    share = F.col("bot_posts") / F.col("posts")
    return counts.withColumn("bot_share", share).withColumn("is_bot_account", share > ACCOUNT_CUTOFF)


def exclude_accounts(scored: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop every post of a bot account; posts without an author are judged on their own."""
    bots = verdicts.filter("is_bot_account").select("author_id")
    return scored.filter("author_id is not null or not is_bot").join(bots, "author_id", "left_anti").select(scored.columns)


def sentiment_by_account_cohort(scored: DataFrame) -> DataFrame:
    """Mean share of each label over the accounts of each cohort, from posts with is_bot and predicted_sentiment."""
    accounts = scored.filter("author_id is not null").groupBy("author_id").agg(
        F.when(F.avg(F.col("is_bot").cast("double")) > ACCOUNT_CUTOFF, F.lit("bot")).otherwise(F.lit("real")).alias("cohort"),
        *[F.avg((F.col("predicted_sentiment") == label).cast("double")).alias(label) for label in LABELS])
    total = accounts.agg(*[c.alias(f"{cohort}_{name}") for cohort in ("real", "bot") for name, c in (
        ("accounts", F.count_if(F.col("cohort") == cohort)),
        *((label, F.avg(F.when(F.col("cohort") == cohort, F.col(label)))) for label in LABELS))])
    return total.select(F.inline(F.array(*[F.struct(
        F.lit(cohort).alias("cohort"), F.lit(label).alias("sentiment"), F.col(f"{cohort}_accounts").alias("accounts"),
        (100 * F.coalesce(f"{cohort}_{label}", F.lit(0.0))).alias("pct")) for cohort in ("real", "bot") for label in LABELS])))
