"""Jobs that judge whole accounts instead of single posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.operators import accounts
from botsift.operators.bots import detect_bots
from botsift.operators.sentiment import analyze_sentiment
from botsift.plans.posts import POST_FEATURES_SQL, POST_SENTIMENT_SQL
from botsift.session import new_work_dir
from botsift.sources.tables import read_posts, read_table


def account_bot_verdicts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a verdict for every account, and as ``kept_posts`` the posts that stay once bot accounts are excluded."""
    out_dir = out_dir or new_work_dir(spark, "account-verdicts")
    scored = detect_bots(read_posts(spark, data_dir))
    accounts.account_verdicts(scored).write.parquet(f"{out_dir}/verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/verdicts")
    stored = read_table(spark, data_dir, "social_posts").columns
    accounts.exclude_accounts(scored, verdicts).select(stored).write.parquet(f"{out_dir}/kept_posts")
    return verdicts


def sentiment_by_account_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment of bot and real accounts, each account weighing the same."""
    return accounts.sentiment_by_account_cohort(analyze_sentiment(detect_bots(read_posts(spark, data_dir))))


# ------------------------------------------------------ reference SQL (DuckDB)

ACCOUNT_BOT_VERDICTS_SQL = f"""
SELECT author_id, count(*) AS posts, count(*) FILTER (WHERE is_bot) AS bot_posts,
  count(*) FILTER (WHERE is_bot) / count(*) AS bot_share, count(*) FILTER (WHERE is_bot) / count(*) > 0.5 AS is_bot_account
FROM (SELECT p.author_id, f.is_bot FROM social_posts p JOIN ({POST_FEATURES_SQL}) f USING (row_id))
WHERE author_id IS NOT NULL GROUP BY author_id
"""

SENTIMENT_BY_ACCOUNT_COHORT_SQL = f"""
WITH labels AS (SELECT unnest(['negative', 'neutral', 'positive']) AS sentiment),
cohorts AS (SELECT unnest(['real', 'bot']) AS cohort),
shares AS (
  SELECT p.author_id, sentiment, avg((s.predicted_sentiment = sentiment)::INT) AS share
  FROM social_posts p JOIN ({POST_SENTIMENT_SQL}) s USING (row_id), labels WHERE p.author_id IS NOT NULL GROUP BY ALL
)
SELECT cohort, sentiment, count(share) AS accounts, 100 * coalesce(avg(share), 0) AS pct
FROM cohorts CROSS JOIN labels LEFT JOIN (
  SELECT *, CASE WHEN is_bot_account THEN 'bot' ELSE 'real' END AS cohort
  FROM shares JOIN ({ACCOUNT_BOT_VERDICTS_SQL}) USING (author_id)
) USING (cohort, sentiment) GROUP BY cohort, sentiment
"""
