"""The streaming jobs run over the stored tables as their landing folder.

Each call processes everything available with a fresh checkpoint under the
session's checkpoint folder and returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botsift.plans.posts import POST_FEATURES_SQL
from botsift.session import new_work_dir
from botsift.sources.tables import table_path
from botsift.streaming import feed as feed_streams
from botsift.streaming import posts as post_streams

POSTS = "social_posts"
FEED = "raw_post_lines"


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post passed on once, first delivery first."""
    return post_streams.stream_dedupe_posts(
        spark, table_path(data_dir, POSTS), new_work_dir(spark, "stream-dedupe"))


def stream_bot_share_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and bot posts per ten-minute window of posting time."""
    return post_streams.stream_bot_share_windows(
        spark, table_path(data_dir, POSTS), new_work_dir(spark, "stream-windows"))


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per hashtag per hour of posting time."""
    return post_streams.stream_hashtag_windows(
        spark, table_path(data_dir, POSTS), new_work_dir(spark, "stream-hashtags"))


def stream_sentiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot-versus-real sentiment grid kept current as posts stream in."""
    return post_streams.stream_sentiment_comparison(
        spark, table_path(data_dir, POSTS), new_work_dir(spark, "stream-sentiment"))


def stream_ingest_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed load run continuously over landed feed files."""
    return feed_streams.stream_ingest_post_lines(
        spark, table_path(data_dir, FEED), new_work_dir(spark, "stream-feed"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Final results once everything has streamed in.

STREAM_BOT_SHARE_WINDOWS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS posts,
  count(*) FILTER (WHERE is_bot) AS bot_posts
FROM (SELECT f.is_bot, p.ingested_at,
        make_timestamp(CAST(floor(epoch_us(p.created_at) / 600000000) * 600000000 AS BIGINT)) AS ws
      FROM ({POST_FEATURES_SQL}) f JOIN social_posts p USING (row_id) WHERE p.created_at IS NOT NULL)
WHERE ingested_at <= ws + INTERVAL 70 MINUTE
GROUP BY ws
"""

STREAM_HASHTAG_WINDOWS_SQL = r"""
SELECT ws AS window_start, tag, count(*) AS posts FROM (
  SELECT DISTINCT row_id, date_trunc('hour', created_at) AS ws, lower(t) AS tag, ingested_at
  FROM social_posts, unnest(regexp_extract_all(coalesce(text, ''), '(?:^|[^\p{L}\p{N}_])#([\p{L}\p{N}_]+)', 1)) u(t)
  WHERE created_at IS NOT NULL)
WHERE ingested_at <= ws + INTERVAL 3 HOUR
GROUP BY 1, 2
"""
