"""Verdicts on accounts and the reports built on them."""

from __future__ import annotations

import pytest

from botsift.operators import accounts
from botsift.plans import accounts as A
from botsift.session import new_work_dir
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("job, sql", [(A.account_bot_verdicts, A.ACCOUNT_BOT_VERDICTS_SQL),
                                      (A.sentiment_by_account_cohort, A.SENTIMENT_BY_ACCOUNT_COHORT_SQL)])
def test_jobs_equal_their_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())


def test_exclusion_drops_whole_accounts(spark):
    """Made-up posts: account 1 has exactly half flagged, account 2 more; one post without author is flagged."""
    rows = [(1, True), (1, False), (2, True), (2, True), (2, False), (None, True), (None, False)]
    scored = spark.createDataFrame(rows, "author_id long, is_bot boolean")
    kept = accounts.exclude_accounts(scored, accounts.account_verdicts(scored)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, True), (1, False), (None, False)], key=str)


def test_kept_posts_are_written_unchanged(spark, small_dir):
    out = new_work_dir(spark, "test-accounts")
    A.account_bot_verdicts(spark, small_dir, out)
    posts = spark.read.parquet(f"{small_dir}/social_posts.parquet")
    kept = spark.read.parquet(f"{out}/kept_posts")
    assert kept.columns == posts.columns and 0 < kept.count() < posts.count()
    assert kept.select("row_id", "text").exceptAll(posts.select("row_id", "text")).isEmpty()


def test_repeating_the_posts_of_one_account_changes_nothing(spark):
    rows = [(1, True, "positive"), (1, True, "neutral"), (2, False, "negative"), (3, False, "positive")]
    report = lambda given: sorted(map(tuple, accounts.sentiment_by_account_cohort(
        spark.createDataFrame(given, "author_id long, is_bot boolean, predicted_sentiment string")).collect()))
    assert report(rows) == report(rows + [rows[3]] * 9)
    assert ("bot", "neutral", 1, 50.0) in report(rows) and ("real", "negative", 2, 50.0) in report(rows)
