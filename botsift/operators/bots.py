"""Rule-based bot detection and the bot filter.

Detection is a single projection over each post (no shuffle, no Python):
features are Column expressions, the score is a sum of ``when`` terms.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsift.functions import features as ft
from botsift.functions import scoring as sc

# Value of detection_method for the hand-set rules.
RULE_METHOD = "rule_based"


def with_features(
    df: DataFrame,
    extractors: Mapping[str, ft.Extractor] | None = None,
    as_struct: str | None = None,
) -> DataFrame:
    """Add the merged feature columns, flat or packed into one struct column."""
    cols = ft.feature_columns(extractors)
    if as_struct:
        return df.withColumn(as_struct, F.struct(*[c.alias(n) for n, c in cols.items()]))
    return df.withColumns(cols)


def detect_bots(
    df: DataFrame,
    extractors: Mapping[str, ft.Extractor] | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Add the bot prediction of each post.

    Adds ``tweet_id`` (the id, or 'unknown'), ``features`` (the merged
    feature record), ``bot_confidence`` (the rule score, for real posts too),
    ``is_bot`` (score > 0.5) and ``detection_method``.
    """
    cols = ft.feature_columns(extractors)
    score = sc.bot_score(cols)
    return df.withColumns({
        "tweet_id": F.coalesce(F.col(id_col), F.lit("unknown")),
        "features": F.struct(*[c.alias(n) for n, c in cols.items()]),
        "bot_confidence": score,
    }).withColumns({
        "is_bot": sc.is_bot(F.col("bot_confidence")),
        "detection_method": F.lit(RULE_METHOD),
    })


def raw_feature_record(text: str = "text", user: str = "user") -> dict[str, Column]:
    """The scored features of a post without extractor defaults: absent values stay NULL.

    Used to score records the way the scorer sees missing keys.
    """
    text_cols = ft.text_features(text)
    u = F.col(user)
    followers = u.getField("followers_count")
    friends = u.getField("friends_count")
    desc = u.getField("description")
    return {
        "followers_count": followers,
        "default_profile_image": u.getField("default_profile_image").cast("int"),
        "default_profile": u.getField("default_profile").cast("int"),
        "followers_friends_ratio": F.when(
            followers.isNotNull() & friends.isNotNull(),
            F.greatest(followers, F.lit(1)).cast("double") / F.greatest(friends, F.lit(1)).cast("double"),
        ),
        "caps_ratio": text_cols["caps_ratio"],
        "url_count": text_cols["url_count"],
        "has_description": F.when(desc.isNotNull(), (desc != F.lit("")).cast("int")),
    }


def score_records(df: DataFrame, record: Mapping[str, Column], out: str = "bot_score") -> DataFrame:
    """Score feature records (NULL features take the scorer's defaults)."""
    return df.withColumn(out, sc.bot_score(record))


def filter_bots(
    df: DataFrame,
    threshold: float = 0.5,
    predictions: DataFrame | None = None,
    key: str = "row_id",
) -> DataFrame:
    """Keep posts that are not flagged, or flagged below ``threshold``.

    With ``predictions`` given as a separate table (``key``, ``is_bot``,
    ``bot_confidence``), posts are paired with it by ``key`` and a post with
    no prediction is dropped: a left-semi join against the passing predictions.
    """
    keep = sc.kept_by_filter(F.col("is_bot"), F.col("bot_confidence"), threshold)
    if predictions is None:
        return df.filter(keep)
    return df.join(predictions.filter(keep).select(key), on=key, how="left_semi")
