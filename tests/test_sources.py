"""Reading nested post records with optional fields."""

from __future__ import annotations

import json
import tempfile

from botsift.operators import bots
from botsift.sources.posts import read_post_records


def test_json_records_with_missing_fields(spark):
    # Made-up post records: full, without a profile, with a null profile, with partial
    # profile fields and an unknown key.
    records = [
        {"row_id": 1, "id": "a", "text": "hello there", "created_at": "2026-03-02T10:00:00",
         "user": {"screen_name": "x", "followers_count": 50, "friends_count": 10, "default_profile": False,
                  "default_profile_image": False, "description": "about"}},
        {"row_id": 2, "id": "b", "text": "no profile"},
        {"row_id": 3, "text": "null profile", "user": None},
        {"row_id": 4, "id": "d", "user": {"followers_count": 3}, "retweet_count": 7},
    ]
    path = tempfile.mkdtemp(prefix="records-", dir="/tmp") + "/posts.jsonl"
    with open(path, "w") as f:
        for r in records:
            f.write(json.dumps(r) + "\n")
    df = read_post_records(spark, path)
    assert [f.name for f in df.schema.fields][:8] == [
        "row_id", "id", "author_id", "created_at", "ingested_at", "lang", "text", "user"]
    got = {r["row_id"]: r for r in bots.detect_bots(df).select("row_id", "tweet_id", "bot_confidence", "created_at",
                                                                "features.followers_count").collect()}
    assert got[1]["bot_confidence"] == 0.0 and str(got[1]["created_at"]) == "2026-03-02 10:00:00"
    assert got[2]["bot_confidence"] == 0.5499999999999999
    assert got[3]["tweet_id"] == "unknown" and got[3]["bot_confidence"] == 0.5499999999999999
    assert got[4]["followers_count"] == 3


def test_run_job_by_name(spark, small_dir):
    import pytest

    from botsift.__main__ import find_job, run_job

    out = tempfile.mkdtemp(prefix="job-", dir="/tmp") + "/result"
    result = run_job(spark, "bot_counts", small_dir, out)
    assert spark.read.parquet(out).collect() == result.collect()
    with pytest.raises(SystemExit):
        find_job("no_such_job")
