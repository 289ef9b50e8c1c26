"""Jobs over deliveries, posting times and profile observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.operators import activity, profiles
from botsift.operators.bots import detect_bots
from botsift.plans.posts import POST_FEATURES_SQL
from botsift.sources.posts import PROFILE_FIELDS, flatten_posts
from botsift.sources.tables import read_posts, read_table


def deduped_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Post deliveries with repeated deliveries removed (nested profile kept).

    ``columns`` limits the columns carried through the deduplication.
    """
    return activity.dedupe_posts(read_posts(spark, data_dir), columns)


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first delivery of each platform post, profile flattened."""
    return flatten_posts(deduped_posts(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: posts, late and early arrivals, and the largest delay."""
    return activity.late_arrival_report(read_posts(spark, data_dir))


def posting_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: gaps between consecutive posts (min, lower median, max)."""
    return activity.posting_intervals(deduped_posts(spark, data_dir, ["author_id", "created_at"]))


def burst_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that post at least 20 times within one minute."""
    return activity.burst_authors(deduped_posts(spark, data_dir, ["author_id", "created_at"]))


def follower_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower gains of at least 1000 between consecutive profile observations."""
    return profiles.follower_jumps(read_table(spark, data_dir, "author_snapshots"))


def screen_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account renames between consecutive profile observations."""
    return profiles.screen_name_changes(read_table(spark, data_dir, "author_snapshots"))


def merge_author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current profile of every observed account."""
    return profiles.merge_profiles(None, read_table(spark, data_dir, "author_snapshots"))


def author_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned profile history per account."""
    return profiles.profile_history(read_table(spark, data_dir, "author_snapshots"))


def asof_author_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post with its author's latest profile observation at or before the post."""
    posts = read_posts(spark, data_dir).select("row_id", "author_id", "created_at")
    cols = ["snapshot_id", "observed_at", "followers_count", "friends_count", "statuses_count", "screen_name"]
    out = profiles.asof_profiles(posts, read_table(spark, data_dir, "author_snapshots"), cols)
    return out.select("row_id", *[F.col("snap_" + c).alias(c) for c in cols])


def rescore_with_asof_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore bots with the as-of observed profile and flag verdicts that change."""
    posts = detect_bots(read_posts(spark, data_dir)).select(
        "row_id", "author_id", "created_at", "text", "user",
        F.col("bot_confidence").alias("embedded_confidence"), F.col("is_bot").alias("embedded_is_bot"))
    snap_cols = ["snapshot_id", *profiles.SNAPSHOT_PROFILE_FIELDS, "account_created_at"]
    matched = profiles.asof_profiles(posts, read_table(spark, data_dir, "author_snapshots"), snap_cols)
    asof_user = F.when(F.col("snap_snapshot_id").isNotNull(), profiles.profile_from_snapshot()) \
        .otherwise(F.col("user"))
    rescored = detect_bots(matched.withColumn("user", asof_user).withColumn("id", F.lit(None).cast("string")))
    return rescored.select(
        "row_id", "embedded_confidence",
        F.col("bot_confidence").alias("asof_confidence"),
        F.col("is_bot").alias("asof_is_bot"),
        (F.col("is_bot") != F.col("embedded_is_bot")).alias("changed"),
    )


# ------------------------------------------------------ reference SQL (DuckDB)

_FLAT_USER_SQL = ", ".join(f'"user".{f} AS user_{f}' for f in PROFILE_FIELDS)

# First delivery of each post id; NULL ids are all kept (nested profile kept).
DEDUPED_POSTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingested_at, row_id) AS rn FROM social_posts)
WHERE id IS NULL OR rn = 1
"""

DEDUPE_POSTS_SQL = f"""
SELECT row_id, id, author_id, created_at, ingested_at, lang, text, {_FLAT_USER_SQL}
FROM ({DEDUPED_POSTS_SQL})
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS posts,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 3600000000) AS late_posts,
  count(*) FILTER (WHERE ingested_at < created_at) AS early_posts,
  100.0::DOUBLE * count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(created_at) > 3600000000) / count(*)
    AS late_pct,
  max(CAST(trunc((epoch_us(ingested_at) - epoch_us(created_at)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM social_posts GROUP BY 1
"""

POSTING_INTERVAL_STATS_SQL = f"""
SELECT author_id, count(*) AS posts, min(gap) / 1e6 AS min_gap_seconds,
  list_sort(list(gap) FILTER (WHERE gap IS NOT NULL))[CAST(floor((count(gap) - 1) / 2) AS BIGINT) + 1] / 1e6
    AS median_gap_seconds,
  max(gap) / 1e6 AS max_gap_seconds
FROM (
  SELECT author_id, epoch_us(created_at)
    - epoch_us(lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at, row_id)) AS gap
  FROM ({DEDUPED_POSTS_SQL}) WHERE author_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY author_id
"""

BURST_AUTHORS_SQL = f"""
WITH d AS (SELECT author_id, epoch_us(created_at) AS t FROM ({DEDUPED_POSTS_SQL})
           WHERE author_id IS NOT NULL AND created_at IS NOT NULL),
c AS (SELECT author_id, t, count(*) OVER (PARTITION BY author_id ORDER BY t
        RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM d)
SELECT author_id, max(n) AS max_in_minute,
  make_timestamp(min(t) FILTER (WHERE n = mx)) AS burst_start,
  count(*) FILTER (WHERE n >= 20) AS burst_windows
FROM (SELECT *, max(n) OVER (PARTITION BY author_id) AS mx FROM c)
GROUP BY author_id HAVING max(n) >= 20
"""

FOLLOWER_JUMPS_SQL = """
SELECT snapshot_id AS to_snapshot_id, author_id, prev_id AS from_snapshot_id, observed_at,
  prev_f AS followers_before, followers_count AS followers_after, followers_count - prev_f AS gain
FROM (
  SELECT *, lag(snapshot_id) OVER w AS prev_id, lag(followers_count) OVER w AS prev_f
  FROM author_snapshots WHERE followers_count IS NOT NULL
  WINDOW w AS (PARTITION BY author_id ORDER BY observed_at, snapshot_id))
WHERE followers_count - prev_f >= 1000
"""

SCREEN_NAME_CHANGES_SQL = """
SELECT snapshot_id, author_id, observed_at AS changed_at, prev AS old_screen_name, screen_name AS new_screen_name
FROM (
  SELECT *, lag(screen_name) OVER (PARTITION BY author_id ORDER BY observed_at, snapshot_id) AS prev
  FROM author_snapshots WHERE screen_name IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> screen_name
"""

MERGE_AUTHOR_PROFILES_SQL = """
SELECT author_id, snapshot_id, observed_at, screen_name, name, description, followers_count, friends_count,
  statuses_count, favourites_count, listed_count, verified, default_profile, default_profile_image,
  account_created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY observed_at DESC, snapshot_id DESC) AS rn
  FROM author_snapshots) WHERE rn = 1
"""

AUTHOR_PROFILE_HISTORY_SQL = """
WITH s AS (
  SELECT *, lag(snapshot_id) OVER w AS p_id,
    lag(screen_name) OVER w AS p_sn, lag(name) OVER w AS p_n, lag(description) OVER w AS p_d,
    lag(verified) OVER w AS p_v, lag(default_profile) OVER w AS p_dp, lag(default_profile_image) OVER w AS p_dpi
  FROM author_snapshots WINDOW w AS (PARTITION BY author_id ORDER BY observed_at, snapshot_id)),
v AS (
  SELECT * FROM s WHERE p_id IS NULL OR NOT (
    screen_name IS NOT DISTINCT FROM p_sn AND name IS NOT DISTINCT FROM p_n
    AND description IS NOT DISTINCT FROM p_d AND verified IS NOT DISTINCT FROM p_v
    AND default_profile IS NOT DISTINCT FROM p_dp AND default_profile_image IS NOT DISTINCT FROM p_dpi))
SELECT snapshot_id, author_id, observed_at AS valid_from,
  lead(observed_at) OVER (PARTITION BY author_id ORDER BY observed_at, snapshot_id) AS valid_to,
  screen_name, name, description, verified, default_profile, default_profile_image
FROM v
"""

ASOF_AUTHOR_PROFILE_SQL = """
SELECT row_id, snapshot_id, observed_at, followers_count, friends_count, statuses_count, screen_name FROM (
  SELECT p.row_id, s.snapshot_id, s.observed_at, s.followers_count, s.friends_count, s.statuses_count,
    s.screen_name,
    row_number() OVER (PARTITION BY p.row_id ORDER BY s.observed_at DESC NULLS LAST, s.snapshot_id DESC) AS rn
  FROM social_posts p LEFT JOIN author_snapshots s
    ON s.author_id = p.author_id AND s.observed_at <= p.created_at)
WHERE rn = 1
"""

# Posts whose profile is replaced by the as-of snapshot when one matches (NULL fields stay NULL).
_ASOF_POSTS_SQL = """
SELECT row_id, id, author_id, created_at, ingested_at, lang, text,
  CASE WHEN snapshot_id IS NOT NULL THEN {
    'screen_name': s_screen_name, 'name': s_name, 'followers_count': s_followers_count,
    'friends_count': s_friends_count, 'statuses_count': s_statuses_count,
    'favourites_count': s_favourites_count, 'listed_count': s_listed_count, 'verified': s_verified,
    'default_profile': s_default_profile, 'default_profile_image': s_default_profile_image,
    'description': s_description, 'created_at': s_account_created_at}
  ELSE "user" END AS "user"
FROM (
  SELECT p.*, s.snapshot_id, s.screen_name AS s_screen_name, s.name AS s_name,
    s.followers_count AS s_followers_count, s.friends_count AS s_friends_count,
    s.statuses_count AS s_statuses_count, s.favourites_count AS s_favourites_count,
    s.listed_count AS s_listed_count, s.verified AS s_verified, s.default_profile AS s_default_profile,
    s.default_profile_image AS s_default_profile_image, s.description AS s_description,
    s.account_created_at AS s_account_created_at,
    row_number() OVER (PARTITION BY p.row_id ORDER BY s.observed_at DESC NULLS LAST, s.snapshot_id DESC) AS rn
  FROM social_posts p LEFT JOIN author_snapshots s
    ON s.author_id = p.author_id AND s.observed_at <= p.created_at)
WHERE rn = 1
"""

RESCORE_WITH_ASOF_PROFILE_SQL = f"""
WITH embedded AS ({POST_FEATURES_SQL}),
rescored AS ({POST_FEATURES_SQL.replace("FROM social_posts", "FROM (" + _ASOF_POSTS_SQL + ")")})
SELECT e.row_id, e.bot_confidence AS embedded_confidence, a.bot_confidence AS asof_confidence,
  a.is_bot AS asof_is_bot, a.is_bot <> e.is_bot AS changed
FROM embedded e JOIN rescored a USING (row_id)
"""
