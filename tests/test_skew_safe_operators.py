"""The bucketed per-key operators equal plain per-key computations, with one account holding a third of rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F
from botsift.operators.sequence import asof_join, lower_median, with_next, with_previous

BASE = dt.datetime(2026, 3, 2)


def _events(spark, n=3000, seed=11):
    """Made-up posting times: account 1 holds a third of the rows, bursts included."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        author = 1 if i % 3 == 0 else rng.randint(2, 60)
        if author == 1 and i < 300:
            t = BASE + dt.timedelta(seconds=i * 0.5)
        else:
            t = BASE + dt.timedelta(seconds=rng.randint(0, 28 * 86400))
        rows.append((i, author, t))
    rows.append((n, None, BASE))
    rows.append((n + 1, 5, None))
    rows.append((n + 2, 1, BASE + dt.timedelta(seconds=10)))  # a tie on time with another row of account 1
    return spark.createDataFrame(rows, "row_id long, author_id long, created_at timestamp_ntz")


def test_previous_and_next_match_lag_and_lead(spark):
    df = _events(spark)
    w = Window.partitionBy("author_id").orderBy("created_at", "row_id")
    valid = df.filter(F.col("author_id").isNotNull() & F.col("created_at").isNotNull())
    expected = {r["row_id"]: (r["p"], r["n"]) for r in valid.select(
        "row_id", F.lag("row_id").over(w).alias("p"), F.lead("row_id").over(w).alias("n")).collect()}
    for r in df.filter(F.col("author_id").isNull() | F.col("created_at").isNull()).collect():
        expected[r["row_id"]] = (None, None)
    for bucket in (60, 3600, 86400):
        prev = with_previous(df, "author_id", ["created_at", "row_id"], ["row_id"], bucket_seconds=bucket)
        both = with_next(prev, "author_id", ["created_at", "row_id"], ["row_id"], bucket_seconds=bucket)
        got = {r["row_id"]: (r["prev_row_id"], r["next_row_id"]) for r in both.collect()}
        assert got == expected


def test_asof_join_matches_brute_force(spark):
    posts = _events(spark)
    rng = random.Random(5)
    snaps = [(100 + k, rng.choice([1, 1, 1, 2, 3, 4, 7]), BASE + dt.timedelta(seconds=rng.randint(-86400, 28 * 86400)))
             for k in range(400)]
    snaps.append((999, 1, snaps[0][2]))  # same time as another snapshot of the account
    snap_df = spark.createDataFrame(snaps, "snapshot_id long, author_id long, observed_at timestamp_ntz")
    got = {r["row_id"]: r["snapshot_id"] for r in asof_join(
        posts, snap_df, "author_id", "created_at", "observed_at", "snapshot_id", ["snapshot_id"],
        bucket_seconds=3600).collect()}
    by_author = {}
    for sid, a, t in snaps:
        by_author.setdefault(a, []).append((t, sid))
    for r in posts.collect():
        cands = [(t, sid) for t, sid in by_author.get(r["author_id"], []) if r["created_at"] is not None and t <= r["created_at"]]
        assert got[r["row_id"]] == (max(cands)[1] if cands else None)


def test_lower_median_matches_numpy(spark):
    rng = random.Random(3)
    rows = [(1 if i % 3 == 0 else rng.randint(2, 40), rng.choice([0, rng.randint(0, 10**12), rng.randint(0, 50)]))
            for i in range(5000)]
    rows.append((77, 2**62 + 5))
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["m"] for r in lower_median(df, "k", "v", "m").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        vs = sorted(vs)
        assert got[k] == vs[(len(vs) - 1) // 2]
    assert len(got) == len(groups)
