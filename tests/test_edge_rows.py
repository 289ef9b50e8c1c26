"""Small hand-written rows for the cases that stored tables rarely hold."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botsift.functions.features import real_time_features
from botsift.operators.components import connected_components
from botsift.operators.graph import pagerank
from botsift.plans import activity, feed, posts, streams
from botsift.sources.feed import FEED_LINE_SCHEMA, parse_feed_lines
from botsift.sources.posts import POST_SCHEMA
from botsift.sources.tables import VersionedTable, table_path
from tests.conftest import assert_same_rows, duck_connection


def test_account_age_is_null_when_either_time_is(spark):
    then, now = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 11, 5)

    def post(i, created, signed_up, user=True):
        profile = ("n", None, 1, 1, 40, None, None, None, None, None, None, signed_up) if user else None
        return (i, str(i), i, created, None, "en", "x", profile)

    rows = [post(1, now, then), post(2, None, then), post(3, now, None), post(4, now, None, user=False), post(5, now, now)]
    found = spark.createDataFrame(rows, POST_SCHEMA).select(
        "row_id", *[c.alias(n) for n, c in real_time_features().items()]).collect()
    assert {r.row_id: (r.account_age_days, r.statuses_per_day) for r in found} == {
        1: (10, 4.0), 2: (None, None), 3: (None, None), 4: (None, None), 5: (1, 40.0)}


# Deliberately broken feed lines, made up for the test.
BAD_LINES = ['{"id":"1"} rest', '{"id":"1"}{"id":"2"}', '{"id":"1"},{"id":"2"}', '{"id":"1"}]', '{"id":"1"}} x',
             '{"id":"1"},"q":2', "[1]", "", None, '{"id":']
BAD_TIMES = ["Wed Mar 04 12:30:60 +0000 2026", "Wed Mar 04 12:30:10 +0000 2026\\n", "Mon Feb 30 12:30:10 +0000 2026"]


def test_malformed_feed_lines_are_rejected(spark):
    lines = BAD_LINES + [f'{{"created_at":"{t}"}}' for t in BAD_TIMES] + [
        ' {"id":"1","created_at":"Wed Mar 04 12:30:59 +0000 2026"}\n']
    parsed = parse_feed_lines(spark.createDataFrame([(i, "f", p) for i, p in enumerate(lines)], FEED_LINE_SCHEMA))
    rows = {r.line_id: r for r in parsed.collect()}
    assert [i for i, r in sorted(rows.items()) if r.valid] == [len(lines) - 1]
    assert [i for i, r in sorted(rows.items()) if r.is_object] == list(range(len(BAD_LINES), len(lines)))
    assert all(rows[i].created_at is None for i in range(len(lines) - 1))
    assert rows[len(lines) - 1].created_at == dt.datetime(2026, 3, 4, 12, 30, 59)


def test_a_failed_write_does_not_block_later_ones(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="table-", dir="/tmp"))
    table.write(spark.range(3))
    half = spark._jvm.org.apache.hadoop.fs.Path(f"{table.path}/version=2/part-0")
    half.getFileSystem(spark._jsc.hadoopConfiguration()).create(half).close()
    assert table.read().count() == 3
    assert table.write(spark.range(5)).count() == 5
    assert table.read().count() == 5


@pytest.mark.parametrize("edges", [
    [("a", "b", 1), ("b", "a", 1), ("c", "a", 1)],
    [(f"n{i}", "hub", 1) for i in range(30)] + [("hub", f"n{i}", i + 1) for i in range(30)] + [("n1", "n1", 2), ("n2", "end", 1)],
])
def test_pagerank_with_mutual_mentions_and_a_busy_account(spark, edges):
    names = sorted({e[0] for e in edges} | {e[1] for e in edges})
    w = np.zeros((len(names), len(names)))
    for a, b, n in edges:
        w[names.index(a), names.index(b)] += n
    out = w.sum(axis=1, keepdims=True)
    step = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / len(names))
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * step.T, np.full(len(names), 0.15 / len(names)))
    got = {r.handle: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, w long")).collect()}
    assert np.allclose([got[n] for n in names], exact, atol=1e-9, rtol=0)


def test_components_of_a_long_chain_and_a_large_star(spark):
    edges = [(i, i + 1) for i in range(0, 90)] + [(500, i) for i in range(501, 560)] + [(7, 7), (None, 3), (700, 600)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    expected = {**{i: 0 for i in range(91)}, **{i: 500 for i in range(500, 560)}, 600: 600, 700: 600}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


def test_streams_read_tables_of_several_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    for name in ("social_posts", "raw_post_lines"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(folder, name))
    assert len(pq.ParquetDataset(table_path(folder, "social_posts")).files) == 3
    assert_same_rows(streams.stream_dedupe_posts(spark, folder), activity.dedupe_posts(spark, small_dir).collect())
    assert_same_rows(streams.stream_sentiment_comparison(spark, folder), posts.sentiment_comparison(spark, small_dir).collect())
    assert_same_rows(streams.stream_ingest_post_lines(spark, folder), feed.ingest_post_lines(spark, small_dir).collect())
    duck = duck_connection(small_dir)
    assert_same_rows(streams.stream_bot_share_windows(spark, folder), duck.execute(streams.STREAM_BOT_SHARE_WINDOWS_SQL).fetchall())
    assert_same_rows(streams.stream_hashtag_windows(spark, folder), duck.execute(streams.STREAM_HASHTAG_WINDOWS_SQL).fetchall())


def test_streaming_an_empty_folder_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        streams.post_streams.read_post_stream(spark, tempfile.mkdtemp(prefix="none-", dir="/tmp"))
    assert spark.range(1).select(F.lit(1)).count() == 1
