"""Each post job equals its DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import pytest

from botsift.plans import posts as P
from tests.conftest import assert_same_rows

CASES = [
    (P.mask_urls, P.MASK_URLS_SQL),
    (P.mask_mentions, P.MASK_MENTIONS_SQL),
    (P.collapse_whitespace, P.COLLAPSE_WHITESPACE_SQL),
    (P.normalize_posts, P.NORMALIZE_POSTS_SQL),
    (P.text_features, P.TEXT_FEATURES_SQL),
    (P.profile_features, P.PROFILE_FEATURES_SQL),
    (P.follow_ratios, P.FOLLOW_RATIOS_SQL),
    (P.account_activity, P.ACCOUNT_ACTIVITY_SQL),
    (P.temporal_features, P.TEMPORAL_FEATURES_SQL),
    (P.feature_table, P.FEATURE_TABLE_SQL),
    (P.account_age_features, P.ACCOUNT_AGE_FEATURES_SQL),
    (P.detect_bots, P.DETECT_BOTS_SQL),
    (P.bot_score, P.BOT_SCORE_SQL),
    (P.filter_bots, P.FILTER_BOTS_SQL),
    (P.rule_fire_rates, P.RULE_FIRE_RATES_SQL),
    (P.score_histogram, P.SCORE_HISTOGRAM_SQL),
    (P.threshold_sweep, P.THRESHOLD_SWEEP_SQL),
    (P.author_bot_rollup, P.AUTHOR_BOT_ROLLUP_SQL),
    (P.top_bot_authors, P.TOP_BOT_AUTHORS_SQL),
    (P.hourly_bot_share, P.HOURLY_BOT_SHARE_SQL),
    (P.cohort_text_stats, P.COHORT_TEXT_STATS_SQL),
    (P.analyze_sentiment, P.ANALYZE_SENTIMENT_SQL),
    (P.bot_counts, P.BOT_COUNTS_SQL),
    (P.bot_share, P.BOT_SHARE_SQL),
    (P.sentiment_distribution, P.SENTIMENT_DISTRIBUTION_SQL),
    (P.bot_sentiment, P.BOT_SENTIMENT_SQL),
    (P.real_sentiment, P.REAL_SENTIMENT_SQL),
    (P.sentiment_comparison, P.SENTIMENT_COMPARISON_SQL),
    (P.analysis_summary, P.ANALYSIS_SUMMARY_SQL),
    (P.exclusion_effect, P.EXCLUSION_EFFECT_SQL),
    (P.hourly_sentiment_by_cohort, P.HOURLY_SENTIMENT_BY_COHORT_SQL),
    (P.language_sentiment, P.LANGUAGE_SENTIMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())
