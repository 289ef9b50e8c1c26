"""Jobs over the stored post deliveries: normalization, features, bot detection, sentiment.

Each job takes ``(spark, data_dir)``, reads ``social_posts`` from the folder,
and returns its result frame.  All of them are projections or global
aggregations over posts: one scan, no joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsift.functions import features as ft
from botsift.functions import scoring as sc
from botsift.operators import bots, reports
from botsift.operators import text as text_ops
from botsift.operators.common import cohort
from botsift.operators.sentiment import analyze_sentiment as _analyze
from botsift.sources.posts import PROFILE_FIELDS, flatten_posts
from botsift.sources.tables import read_posts


def scored_posts(spark: SparkSession, data_dir: str, backend=None) -> DataFrame:
    """Every post delivery with its bot prediction and sentiment prediction."""
    return _analyze(bots.detect_bots(read_posts(spark, data_dir)), backend)


# ---------------------------------------------------------------- text


def mask_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and the text with every URL replaced by the placeholder."""
    return text_ops.mask_urls(read_posts(spark, data_dir)).select("row_id", "masked_text")


def mask_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and the raw text with every @mention replaced by '@user'."""
    return text_ops.mask_mentions(read_posts(spark, data_dir)).select("row_id", "masked_text")


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and the raw text with whitespace runs collapsed and ends stripped."""
    return text_ops.collapse_whitespace(read_posts(spark, data_dir)).select("row_id", "collapsed_text")


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post column (profile flattened) plus processed_text."""
    return _flat_with(text_ops.normalize_posts(read_posts(spark, data_dir)), "processed_text")


def _flat_with(df: DataFrame, *extra: str) -> DataFrame:
    """The post columns with the profile flattened, then ``extra`` columns."""
    return flatten_posts(df, *extra)


# ------------------------------------------------------------ features


def _feature_job(spark: SparkSession, data_dir: str, cols: dict) -> DataFrame:
    return read_posts(spark, data_dir).select("row_id", *[c.alias(n) for n, c in cols.items()])


def text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven text features of each post's raw text."""
    return _feature_job(spark, data_dir, ft.text_features())


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven profile features, with defaults for absent profile fields."""
    return _feature_job(spark, data_dir, ft.profile_features())


def follow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower/friend ratios with both counts raised to at least 1."""
    return _feature_job(spark, data_dir, ft.follow_ratios())


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder account age (statuses div 10, at least 1) and statuses per day."""
    return _feature_job(spark, data_dir, ft.account_activity())


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two placeholder posting-time features (hour 12, weekday 1)."""
    return _feature_job(spark, data_dir, ft.temporal_features())


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged 23-field feature record of each post."""
    return _feature_job(spark, data_dir, ft.feature_columns())


def account_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real time features: posting hour, weekday, calendar account age, statuses per day."""
    return _feature_job(spark, data_dir, ft.real_time_features())


# --------------------------------------------------------- bot detection


def detect_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot prediction of each post with its features as flat columns."""
    df = bots.detect_bots(read_posts(spark, data_dir))
    return df.select("row_id", "tweet_id", "is_bot", "bot_confidence", "features.*", "detection_method")


def bot_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule score of raw feature records, where absent features take the scorer's defaults."""
    df = bots.score_records(read_posts(spark, data_dir), bots.raw_feature_record())
    return df.select("row_id", "bot_score")


def filter_bots(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The posts the bot filter keeps, with their own columns (profile flattened)."""
    df = bots.filter_bots(bots.detect_bots(read_posts(spark, data_dir)), threshold)
    return _flat_with(df)


def rule_fire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each of the seven rules fires: one pass, seven counters."""
    cols = ft.feature_columns()
    posts = read_posts(spark, data_dir)
    wide = posts.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(sc.rule_fires(r, cols)).alias(r.name) for r in sc.BOT_RULES],
    )
    rows = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.weight).alias("weight"), F.col(r.name).alias("fired"))
        for r in sc.BOT_RULES
    ])
    return wide.select(F.inline(rows), "rows").select(
        "rule", "weight", "fired",
        F.when(F.col("rows") > 0, F.lit(100.0) * F.col("fired") / F.col("rows")).otherwise(F.lit(0.0)).alias("pct"),
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per distinct bot score (at most 128 values), with the share of all posts."""
    from pyspark.sql import Window

    scored = bots.detect_bots(read_posts(spark, data_dir))
    hist = scored.groupBy("bot_confidence").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return hist.select(
        "bot_confidence",
        sc.is_bot(F.col("bot_confidence")).alias("is_bot"),
        "posts",
        (F.lit(100.0) * F.col("posts") / total).alias("pct"),
    )


# Thresholds of the sweep: k / 20 for k = 0..20.
SWEEP_THRESHOLDS = tuple(k / 20 for k in range(21))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts kept and removed by the bot filter at 21 thresholds, from one pass."""
    scored = bots.detect_bots(read_posts(spark, data_dir))
    wide = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(sc.kept_by_filter(F.col("is_bot"), F.col("bot_confidence"), t)).alias(f"k{i}")
          for i, t in enumerate(SWEEP_THRESHOLDS)],
    )
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"k{i}").alias("kept"))
        for i, t in enumerate(SWEEP_THRESHOLDS)
    ])
    return wide.select(F.inline(rows), "rows").select(
        "threshold", "kept", (F.col("rows") - F.col("kept")).alias("removed"))


def author_bot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: posts, bot posts, bot share and bot-score summary."""
    scored = bots.detect_bots(read_posts(spark, data_dir)).filter(F.col("author_id").isNotNull())
    return scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("is_bot")).alias("bot_posts"),
        F.avg("bot_confidence").alias("mean_confidence"),
        F.max("bot_confidence").alias("max_confidence"),
    ).select(
        "author_id", "posts", "bot_posts",
        (F.lit(100.0) * F.col("bot_posts") / F.col("posts")).alias("bot_pct"),
        "mean_confidence", "max_confidence",
    )


def top_bot_authors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most bot posts (top-k per partition, then merged)."""
    from pyspark.sql import Window

    rollup = author_bot_rollup(spark, data_dir).filter(F.col("bot_posts") > 0)
    order = [F.desc("bot_posts"), F.asc("author_id")]
    top = rollup.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "author_id", "bot_posts", "posts",
    )


def hourly_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting hour: posts, bot posts and bot share."""
    scored = bots.detect_bots(read_posts(spark, data_dir)).filter(F.col("created_at").isNotNull())
    return scored.groupBy(F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("is_bot")).alias("bot_posts"),
    ).select("hour", "posts", "bot_posts", (F.lit(100.0) * F.col("bot_posts") / F.col("posts")).alias("bot_pct"))


def cohort_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text habits of bot and real posts, both cohorts from one pass."""
    scored = bots.detect_bots(read_posts(spark, data_dir))
    flag = F.coalesce(F.col("is_bot"), F.lit(False))
    stats = ("text_length", "caps_ratio", "url_count", "hashtag_count", "exclamation_count")
    aggs = []
    for name, cond in (("bot", flag), ("real", ~flag)):
        aggs.append(F.count_if(cond).alias(f"{name}_posts"))
        aggs += [F.avg(F.when(cond, F.col(f"features.{s}"))).alias(f"{name}_{s}") for s in stats]
    wide = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("cohort"), F.col(f"{name}_posts").alias("posts"),
                 *[F.col(f"{name}_{s}").alias(f"mean_{s}") for s in stats])
        for name in ("bot", "real")
    ])
    return wide.select(F.inline(rows))


# ------------------------------------------------------------- sentiment


def analyze_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-field sentiment prediction of each post, by the stand-in scorer."""
    df = _analyze(read_posts(spark, data_dir))
    return df.select("row_id", "text", "processed_text", "sentiment_scores", "predicted_sentiment", "confidence")


# --------------------------------------------------------------- reports


def bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: bot, real and total post counts."""
    return reports.bot_counts(bots.detect_bots(read_posts(spark, data_dir)))


def bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real and bot post counts with percentages."""
    return reports.bot_share(bots.detect_bots(read_posts(spark, data_dir)))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each sentiment label over all posts."""
    return reports.sentiment_distribution(scored_posts(spark, data_dir))


def bot_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment distribution of bot posts."""
    return reports.bot_sentiment(scored_posts(spark, data_dir))


def real_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment distribution with bot posts excluded."""
    return reports.real_sentiment(scored_posts(spark, data_dir))


def sentiment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot-versus-real sentiment grid: how sentiment differs between bots and real users."""
    return reports.sentiment_comparison(scored_posts(spark, data_dir))


def analysis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, bot and real counts and the count per label from raw posts."""
    return reports.analysis_summary(scored_posts(spark, data_dir))


def exclusion_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's share over all posts and over real posts only, and the shift exclusion causes."""
    return reports.exclusion_effect(reports.cohort_label_counts(scored_posts(spark, data_dir)))


def hourly_sentiment_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (hour, cohort, label) and the label's share within the hour and cohort."""
    from pyspark.sql import Window

    scored = scored_posts(spark, data_dir).filter(F.col("created_at").isNotNull())
    counts = scored.groupBy(
        F.date_trunc("hour", "created_at").cast("timestamp_ntz").alias("hour"),
        cohort().alias("cohort"),
        F.col("predicted_sentiment").alias("sentiment"),
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("hour", "cohort"))
    return counts.select("hour", "cohort", "sentiment", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def language_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (lang, cohort, label) and the label's share within the language and cohort."""
    from pyspark.sql import Window

    counts = scored_posts(spark, data_dir).groupBy(
        "lang", cohort().alias("cohort"), F.col("predicted_sentiment").alias("sentiment"),
    ).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang", "cohort"))
    return counts.select("lang", "cohort", "sentiment", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the jobs above return, over the stored tables
# registered as views under their own names.  Tests compare each job with its SQL.

_TEXT_SQL = "coalesce(text, '')"
_UPPER_SQL = (
    r"[\p{Lu}\x{2160}-\x{216F}\x{24B6}-\x{24CF}\x{1F130}-\x{1F149}"
    r"\x{1F150}-\x{1F169}\x{1F170}-\x{1F189}]"
)

# The 23 features, tweet_id, bot_confidence and is_bot of every post.
POST_FEATURES_SQL = f"""
SELECT row_id, id, author_id, created_at, lang, text, tweet_id, {", ".join(ft.FEATURE_NAMES)},
  least((((((((0.0::DOUBLE
    + CASE WHEN followers_count < 10 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN default_profile_image = 1 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN default_profile = 1 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN followers_friends_ratio < 0.1 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN caps_ratio > 0.3 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN url_count > 2 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN has_description = 0 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END), 1.0::DOUBLE) AS bot_confidence,
  least((((((((0.0::DOUBLE
    + CASE WHEN followers_count < 10 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN default_profile_image = 1 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN default_profile = 1 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN followers_friends_ratio < 0.1 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN caps_ratio > 0.3 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN url_count > 2 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN has_description = 0 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END), 1.0::DOUBLE) > 0.5 AS is_bot
FROM (
  SELECT row_id, id, author_id, created_at, lang, text, coalesce(id, 'unknown') AS tweet_id,
    CAST(length({_TEXT_SQL}) AS INTEGER) AS text_length,
    CAST(len(regexp_extract_all({_TEXT_SQL}, 'http')) AS INTEGER) AS url_count,
    CAST(len(regexp_extract_all({_TEXT_SQL}, '@')) AS INTEGER) AS mention_count,
    CAST(len(regexp_extract_all({_TEXT_SQL}, '#')) AS INTEGER) AS hashtag_count,
    len(regexp_extract_all({_TEXT_SQL}, '{_UPPER_SQL}')) / greatest(length({_TEXT_SQL}), 1) AS caps_ratio,
    CAST(len(regexp_extract_all({_TEXT_SQL}, '!')) AS INTEGER) AS exclamation_count,
    CAST(len(regexp_extract_all({_TEXT_SQL}, '[?]')) AS INTEGER) AS question_count,
    coalesce("user".followers_count, 0) AS followers_count,
    coalesce("user".friends_count, 0) AS friends_count,
    coalesce("user".statuses_count, 0) AS statuses_count,
    coalesce("user".favourites_count, 0) AS favourites_count,
    coalesce("user".listed_count, 0) AS listed_count,
    CAST(coalesce("user".verified, false) AS INTEGER) AS verified,
    CAST(coalesce("user".default_profile, true) AS INTEGER) AS default_profile,
    CAST(coalesce("user".default_profile_image, true) AS INTEGER) AS default_profile_image,
    CAST(coalesce("user".description, '') <> '' AS INTEGER) AS has_description,
    CAST(length(coalesce("user".name, '')) AS INTEGER) AS name_length,
    CAST(length(coalesce("user".screen_name, '')) AS INTEGER) AS screen_name_length,
    greatest(coalesce("user".followers_count, 0), 1)::DOUBLE
      / greatest(coalesce("user".friends_count, 0), 1)::DOUBLE AS followers_friends_ratio,
    greatest(coalesce("user".friends_count, 0), 1)::DOUBLE
      / greatest(coalesce("user".followers_count, 0), 1)::DOUBLE AS friends_followers_ratio,
    coalesce("user".statuses_count, 0)::DOUBLE
      / greatest(coalesce("user".statuses_count, 0) // 10, 1)::DOUBLE AS statuses_per_day,
    12 AS hour_of_day, 1 AS day_of_week
  FROM social_posts
)
"""

# Stand-in sentiment of every post: normalized text, softmax probabilities, label.
POST_SENTIMENT_SQL = r"""
SELECT row_id, text, processed_text,
  exp(neg - m) / (exp(neg - m) + exp(0.5 - m) + exp(pos - m)) AS p_negative,
  exp(0.5 - m) / (exp(neg - m) + exp(0.5 - m) + exp(pos - m)) AS p_neutral,
  exp(pos - m) / (exp(neg - m) + exp(0.5 - m) + exp(pos - m)) AS p_positive,
  CASE WHEN neg >= 0.5 AND neg >= pos THEN 'negative' WHEN 0.5 >= pos THEN 'neutral' ELSE 'positive' END
    AS predicted_sentiment
FROM (
  SELECT *, greatest(neg, 0.5, pos) AS m FROM (
    SELECT row_id, text, processed_text,
      len(regexp_extract_all(processed_text, 'terrible|awful'))::DOUBLE AS neg,
      len(regexp_extract_all(processed_text, 'love|great'))::DOUBLE AS pos
    FROM (
      SELECT row_id, text,
        trim(regexp_replace(
          regexp_replace(
            regexp_replace(coalesce(text, ''), 'https?://[!$-_a-z]+', 'http://url.removed', 'g'),
            '@[\p{L}\p{N}_]+', '@user', 'g'),
          '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS processed_text
      FROM social_posts)))
"""

MASK_URLS_SQL = r"""
SELECT row_id, regexp_replace(coalesce(text, ''), 'https?://[!$-_a-z]+', 'http://url.removed', 'g') AS masked_text
FROM social_posts
"""

MASK_MENTIONS_SQL = r"""
SELECT row_id, regexp_replace(coalesce(text, ''), '@[\p{L}\p{N}_]+', '@user', 'g') AS masked_text
FROM social_posts
"""

COLLAPSE_WHITESPACE_SQL = r"""
SELECT row_id, trim(regexp_replace(coalesce(text, ''), '[\t-\r\x1c-\x20\x85\p{Z}]+', ' ', 'g')) AS collapsed_text
FROM social_posts
"""

TEXT_FEATURES_SQL = f"""
SELECT row_id, text_length, url_count, mention_count, hashtag_count, caps_ratio, exclamation_count, question_count
FROM ({POST_FEATURES_SQL})
"""

PROFILE_FEATURES_SQL = f"""
SELECT row_id, followers_count, friends_count, statuses_count, favourites_count, listed_count, verified,
  default_profile, default_profile_image, has_description, name_length, screen_name_length
FROM ({POST_FEATURES_SQL})
"""

FOLLOW_RATIOS_SQL = f"""
SELECT row_id, followers_friends_ratio, friends_followers_ratio FROM ({POST_FEATURES_SQL})
"""

ACCOUNT_ACTIVITY_SQL = """
SELECT row_id, greatest(coalesce("user".statuses_count, 0) // 10, 1) AS account_age_days,
  coalesce("user".statuses_count, 0)::DOUBLE / greatest(coalesce("user".statuses_count, 0) // 10, 1)::DOUBLE
    AS statuses_per_day
FROM social_posts
"""

TEMPORAL_FEATURES_SQL = "SELECT row_id, 12 AS hour_of_day, 1 AS day_of_week FROM social_posts"

FEATURE_TABLE_SQL = f"SELECT row_id, {', '.join(ft.FEATURE_NAMES)} FROM ({POST_FEATURES_SQL})"

DETECT_BOTS_SQL = f"""
SELECT row_id, tweet_id, is_bot, bot_confidence, {', '.join(ft.FEATURE_NAMES)}, 'rule_based' AS detection_method
FROM ({POST_FEATURES_SQL})
"""

ACCOUNT_AGE_FEATURES_SQL = """
SELECT row_id, CAST(hour(created_at) AS INTEGER) AS hour, CAST(isodow(created_at) - 1 AS INTEGER) AS weekday,
  CAST(age AS INTEGER) AS account_age_days, coalesce("user".statuses_count, 0)::DOUBLE / age::DOUBLE AS statuses_per_day
FROM (SELECT *, CASE WHEN created_at IS NOT NULL AND "user".created_at IS NOT NULL THEN
        greatest(date_diff('day', CAST("user".created_at AS DATE), CAST(created_at AS DATE)), 1) END AS age
      FROM social_posts)
"""

BOT_SCORE_SQL = f"""
SELECT row_id, least((((((((0.0::DOUBLE
    + CASE WHEN coalesce("user".followers_count, 0) < 10 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN coalesce(CAST("user".default_profile_image AS INTEGER), 0) = 1 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN coalesce(CAST("user".default_profile AS INTEGER), 0) = 1 THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN coalesce(CASE WHEN "user".followers_count IS NOT NULL AND "user".friends_count IS NOT NULL
         THEN greatest("user".followers_count, 1)::DOUBLE / greatest("user".friends_count, 1)::DOUBLE END, 1.0) < 0.1
         THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN len(regexp_extract_all({_TEXT_SQL}, '{_UPPER_SQL}')) / greatest(length({_TEXT_SQL}), 1) > 0.3
         THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN len(regexp_extract_all({_TEXT_SQL}, 'http')) > 2 THEN 0.15::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN coalesce(CASE WHEN "user".description IS NOT NULL THEN CAST("user".description <> '' AS INTEGER) END, 0) = 0
         THEN 0.1::DOUBLE ELSE 0.0::DOUBLE END), 1.0::DOUBLE) AS bot_score
FROM social_posts
"""

BOT_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE is_bot) AS BIGINT) AS bot_count,
  CAST(count(*) - count(*) FILTER (WHERE is_bot) AS BIGINT) AS real_count,
  CAST(count(*) AS BIGINT) AS total_count
FROM ({POST_FEATURES_SQL})
"""

BOT_SHARE_SQL = f"""
SELECT cohort, n, 100.0::DOUBLE * n / total AS pct FROM (
  SELECT 'real' AS cohort, count(*) FILTER (WHERE NOT is_bot) AS n, count(*) AS total FROM ({POST_FEATURES_SQL})
  UNION ALL
  SELECT 'bot', count(*) FILTER (WHERE is_bot), count(*) FROM ({POST_FEATURES_SQL})
) WHERE total > 0
"""

# Flat post columns (profile as user_ columns) of a post aliased p.
FLAT_POST_SQL = (
    "p.row_id, p.id, p.author_id, p.created_at, p.ingested_at, p.lang, p.text, "
    + ", ".join(f'p."user".{f} AS user_{f}' for f in PROFILE_FIELDS)
)

FILTER_BOTS_SQL = f"""
SELECT {FLAT_POST_SQL}
FROM social_posts p JOIN ({POST_FEATURES_SQL}) f USING (row_id)
WHERE NOT f.is_bot OR f.bot_confidence < 0.5
"""

NORMALIZE_POSTS_SQL = f"""
SELECT {FLAT_POST_SQL}, s.processed_text
FROM social_posts p JOIN ({POST_SENTIMENT_SQL}) s USING (row_id)
"""

ANALYZE_SENTIMENT_SQL = f"""
SELECT row_id, text, processed_text,
  MAP {{'negative': p_negative, 'neutral': p_neutral, 'positive': p_positive}} AS sentiment_scores,
  predicted_sentiment, greatest(p_negative, p_neutral, p_positive) AS confidence
FROM ({POST_SENTIMENT_SQL})
"""

# Every post with is_bot and the stand-in label.
SCORED_POSTS_SQL = f"""
SELECT f.*, s.predicted_sentiment, CASE WHEN f.is_bot THEN 'bot' ELSE 'real' END AS cohort
FROM ({POST_FEATURES_SQL}) f JOIN ({POST_SENTIMENT_SQL}) s USING (row_id)
"""

RULE_FIRE_RATES_SQL = f"""
SELECT rule, weight, fired, CASE WHEN total > 0 THEN 100.0::DOUBLE * fired / total ELSE 0.0 END AS pct FROM (
  SELECT 'R1' AS rule, 0.2::DOUBLE AS weight, count(*) FILTER (WHERE followers_count < 10) AS fired, count(*) AS total FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R2', 0.15, count(*) FILTER (WHERE default_profile_image = 1), count(*) FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R3', 0.1, count(*) FILTER (WHERE default_profile = 1), count(*) FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R4', 0.2, count(*) FILTER (WHERE followers_friends_ratio < 0.1), count(*) FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R5', 0.1, count(*) FILTER (WHERE caps_ratio > 0.3), count(*) FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R6', 0.15, count(*) FILTER (WHERE url_count > 2), count(*) FROM ({POST_FEATURES_SQL})
  UNION ALL SELECT 'R7', 0.1, count(*) FILTER (WHERE has_description = 0), count(*) FROM ({POST_FEATURES_SQL}))
"""

SCORE_HISTOGRAM_SQL = f"""
SELECT bot_confidence, bot_confidence > 0.5 AS is_bot, count(*) AS posts,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM ({POST_FEATURES_SQL}) GROUP BY bot_confidence
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT k / 20 AS threshold,
  count(*) FILTER (WHERE NOT is_bot OR bot_confidence < k / 20) AS kept,
  count(*) - count(*) FILTER (WHERE NOT is_bot OR bot_confidence < k / 20) AS removed
FROM range(21) t(k) LEFT JOIN ({POST_FEATURES_SQL}) f ON true
GROUP BY k
"""

AUTHOR_BOT_ROLLUP_SQL = f"""
SELECT author_id, count(*) AS posts, count(*) FILTER (WHERE is_bot) AS bot_posts,
  100.0::DOUBLE * count(*) FILTER (WHERE is_bot) / count(*) AS bot_pct,
  avg(bot_confidence) AS mean_confidence, max(bot_confidence) AS max_confidence
FROM ({POST_FEATURES_SQL}) WHERE author_id IS NOT NULL GROUP BY author_id
"""

TOP_BOT_AUTHORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY bot_posts DESC, author_id) AS INTEGER) AS rank, author_id, bot_posts, posts
FROM ({AUTHOR_BOT_ROLLUP_SQL}) WHERE bot_posts > 0 ORDER BY bot_posts DESC, author_id LIMIT 20
"""

HOURLY_BOT_SHARE_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS posts, count(*) FILTER (WHERE is_bot) AS bot_posts,
  100.0::DOUBLE * count(*) FILTER (WHERE is_bot) / count(*) AS bot_pct
FROM ({POST_FEATURES_SQL}) WHERE created_at IS NOT NULL GROUP BY 1
"""

COHORT_TEXT_STATS_SQL = f"""
SELECT c.cohort, count(f.row_id) AS posts, avg(f.text_length) AS mean_text_length, avg(f.caps_ratio) AS mean_caps_ratio,
  avg(f.url_count) AS mean_url_count, avg(f.hashtag_count) AS mean_hashtag_count,
  avg(f.exclamation_count) AS mean_exclamation_count
FROM (VALUES ('bot'), ('real')) c(cohort)
LEFT JOIN ({POST_FEATURES_SQL}) f ON (CASE WHEN f.is_bot THEN 'bot' ELSE 'real' END) = c.cohort
GROUP BY c.cohort
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment, count(*) AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT coalesce(predicted_sentiment, 'neutral') AS sentiment FROM ({SCORED_POSTS_SQL}))
GROUP BY sentiment ORDER BY n DESC, sentiment
"""

BOT_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT coalesce(predicted_sentiment, 'neutral') AS sentiment FROM ({SCORED_POSTS_SQL}) WHERE is_bot)
GROUP BY sentiment ORDER BY n DESC, sentiment
"""

REAL_SENTIMENT_SQL = f"""
SELECT sentiment, count(*) AS n, 100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS pct
FROM (SELECT coalesce(predicted_sentiment, 'neutral') AS sentiment FROM ({SCORED_POSTS_SQL}) WHERE NOT is_bot)
GROUP BY sentiment ORDER BY n DESC, sentiment
"""

SENTIMENT_COMPARISON_SQL = f"""
SELECT g.cohort, g.sentiment, coalesce(c.n, 0) AS n,
  CASE WHEN coalesce(sum(c.n) OVER (PARTITION BY g.cohort), 0) > 0
       THEN 100.0::DOUBLE * coalesce(c.n, 0) / sum(c.n) OVER (PARTITION BY g.cohort) ELSE 0.0 END AS pct
FROM (SELECT * FROM (VALUES ('real'), ('bot')) a(cohort), (VALUES ('positive'), ('negative'), ('neutral')) b(sentiment)) g
LEFT JOIN (SELECT cohort, coalesce(predicted_sentiment, 'neutral') AS sentiment, count(*) AS n
           FROM ({SCORED_POSTS_SQL}) GROUP BY 1, 2) c USING (cohort, sentiment)
"""

ANALYSIS_SUMMARY_SQL = f"""
SELECT count(*) AS total_count, count(*) FILTER (WHERE is_bot) AS bot_count,
  count(*) - count(*) FILTER (WHERE is_bot) AS real_count,
  count(*) FILTER (WHERE predicted_sentiment = 'positive') AS positive_count,
  count(*) FILTER (WHERE predicted_sentiment = 'negative') AS negative_count,
  count(*) FILTER (WHERE predicted_sentiment = 'neutral') AS neutral_count
FROM ({SCORED_POSTS_SQL})
"""

HOURLY_SENTIMENT_BY_COHORT_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, cohort, predicted_sentiment AS sentiment, count(*) AS n,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('hour', created_at), cohort) AS pct
FROM ({SCORED_POSTS_SQL}) WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""

LANGUAGE_SENTIMENT_SQL = f"""
SELECT lang, cohort, predicted_sentiment AS sentiment, count(*) AS n,
  100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY lang, cohort) AS pct
FROM ({SCORED_POSTS_SQL}) GROUP BY 1, 2, 3
"""

EXCLUSION_EFFECT_SQL = f"""
SELECT sentiment, all_n, 100.0::DOUBLE * all_n / sum(all_n) OVER () AS all_pct, real_n,
  CASE WHEN sum(real_n) OVER () > 0 THEN 100.0::DOUBLE * real_n / sum(real_n) OVER () ELSE 0.0 END AS real_pct,
  (CASE WHEN sum(real_n) OVER () > 0 THEN 100.0::DOUBLE * real_n / sum(real_n) OVER () ELSE 0.0 END)
    - 100.0::DOUBLE * all_n / sum(all_n) OVER () AS shift_pct
FROM (SELECT coalesce(predicted_sentiment, 'neutral') AS sentiment, count(*) AS all_n,
        count(*) FILTER (WHERE NOT is_bot) AS real_n
      FROM ({SCORED_POSTS_SQL}) GROUP BY 1)
"""
