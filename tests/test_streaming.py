"""Streaming jobs end equal to their batch results, across chunked landing and restarts."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq

from botsift.plans import activity as A
from botsift.plans import feed as FP
from botsift.plans import posts as P
from botsift.plans import streams as S
from botsift.sources.tables import table_path
from botsift.streaming import feed as feed_streams
from botsift.streaming import posts as post_streams
from tests.conftest import assert_same_rows


def test_streams_over_whole_table(spark, sf_dir, duck):
    assert_same_rows(S.stream_dedupe_posts(spark, sf_dir), A.dedupe_posts(spark, sf_dir).collect())
    assert_same_rows(S.stream_sentiment_comparison(spark, sf_dir), P.sentiment_comparison(spark, sf_dir).collect())
    assert_same_rows(S.stream_bot_share_windows(spark, sf_dir),
                     duck.execute(S.STREAM_BOT_SHARE_WINDOWS_SQL).fetchall())
    assert_same_rows(S.stream_hashtag_windows(spark, sf_dir), duck.execute(S.STREAM_HASHTAG_WINDOWS_SQL).fetchall())
    assert_same_rows(S.stream_ingest_post_lines(spark, sf_dir), FP.ingest_post_lines(spark, sf_dir).collect())


def _land(table, landing, parts, start, stop, name):
    """Write rows of ``table`` as numbered chunk files, one after another."""
    n = table.num_rows
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        path = os.path.join(landing, f"{name}-{i:04d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        os.utime(path, (time.time() + i, time.time() + i))


def test_post_streams_survive_restarts(spark, sf_dir, duck):
    table = pq.read_table(table_path(sf_dir, "social_posts")).sort_by("row_id")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    outs = {k: tempfile.mkdtemp(prefix=f"{k}-", dir="/tmp") for k in ("dedupe", "windows", "tags", "grid")}

    def run_all():
        return (
            post_streams.stream_dedupe_posts(spark, landing, outs["dedupe"]),
            post_streams.stream_bot_share_windows(spark, landing, outs["windows"]),
            post_streams.stream_hashtag_windows(spark, landing, outs["tags"]),
            post_streams.stream_sentiment_comparison(spark, landing, outs["grid"]),
        )

    _land(table, landing, 5, 0, 2, "posts")
    run_all()
    _land(table, landing, 5, 2, 5, "posts")
    run_all()
    dedupe, windows, tags, grid = run_all()  # a restart with nothing new changes nothing
    assert_same_rows(dedupe, A.dedupe_posts(spark, sf_dir).collect())
    assert_same_rows(windows, duck.execute(S.STREAM_BOT_SHARE_WINDOWS_SQL).fetchall())
    assert_same_rows(tags, duck.execute(S.STREAM_HASHTAG_WINDOWS_SQL).fetchall())
    assert_same_rows(grid, P.sentiment_comparison(spark, sf_dir).collect())


def test_feed_stream_ignores_relanded_chunks(spark, sf_dir):
    table = pq.read_table(table_path(sf_dir, "raw_post_lines"))
    landing = tempfile.mkdtemp(prefix="feed-landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="feed-out-", dir="/tmp")
    _land(table, landing, 4, 0, 3, "chunk")
    feed_streams.stream_ingest_post_lines(spark, landing, out)
    _land(table, landing, 4, 3, 4, "chunk")
    _land(table, landing, 4, 0, 2, "again")  # the first chunks land a second time
    got = feed_streams.stream_ingest_post_lines(spark, landing, out)
    assert_same_rows(got, FP.ingest_post_lines(spark, sf_dir).collect())
    batch_out = tempfile.mkdtemp(prefix="feed-batch-", dir="/tmp")
    FP.load_feed(spark, FP._lines(spark, sf_dir), f"{batch_out}/posts", f"{batch_out}/quarantine")
    expected_quarantine = spark.read.parquet(f"{batch_out}/quarantine").select("line_id", "reason").collect()
    streamed_quarantine = spark.read.option("basePath", f"{out}/quarantine").parquet(f"{out}/quarantine/batch_id=*")
    assert_same_rows(streamed_quarantine.select("line_id", "reason"), expected_quarantine)
