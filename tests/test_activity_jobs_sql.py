"""Delivery, posting-pattern and profile jobs equal their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from botsift.plans import activity as A
from tests.conftest import assert_same_rows

CASES = [
    (A.dedupe_posts, A.DEDUPE_POSTS_SQL),
    (A.late_arrival_report, A.LATE_ARRIVAL_REPORT_SQL),
    (A.posting_interval_stats, A.POSTING_INTERVAL_STATS_SQL),
    (A.burst_authors, A.BURST_AUTHORS_SQL),
    (A.follower_jumps, A.FOLLOWER_JUMPS_SQL),
    (A.screen_name_changes, A.SCREEN_NAME_CHANGES_SQL),
    (A.merge_author_profiles, A.MERGE_AUTHOR_PROFILES_SQL),
    (A.author_profile_history, A.AUTHOR_PROFILE_HISTORY_SQL),
    (A.asof_author_profile, A.ASOF_AUTHOR_PROFILE_SQL),
    (A.rescore_with_asof_profile, A.RESCORE_WITH_ASOF_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())
