"""Feed parsing against a brute-force Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile

import pyarrow.parquet as pq
import pytest

from botsift.plans import feed as FP
from botsift.sources import feed
from botsift.sources.tables import table_path
from tests.conftest import assert_same_rows

_TIME = re.compile(r"^[A-Za-z]{3} ([A-Z][a-z]{2}) (\d{2}) (\d{2}):(\d{2}):(\d{2}) \+0000 (\d{4})$")
_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _time(s):
    m = _TIME.match(s)
    if not m or m.group(1) not in _MONTHS:
        return None
    try:
        return dt.datetime(int(m.group(6)), _MONTHS.index(m.group(1)) + 1, int(m.group(2)),
                           int(m.group(3)), int(m.group(4)), int(m.group(5)))
    except ValueError:
        return None


def _is(kind, v):
    if kind in ("string", "time"):
        return isinstance(v, str)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    return isinstance(v, bool)


def py_parse(payload):
    """(is_object, valid, typed values) of one payload, by the json module."""
    try:
        obj = json.loads(payload) if payload is not None else None
    except ValueError:
        return False, False, None
    if not isinstance(obj, dict):
        return False, False, None
    valid = True
    user = obj.get("user")
    if user is not None and not isinstance(user, dict):
        valid = False
    values = []
    for f in feed.FEED_FIELDS:
        keys = f.path[2:].split(".")
        node = obj
        for k in keys[:-1]:
            node = node.get(k) if isinstance(node, dict) else None
        v = node.get(keys[-1]) if isinstance(node, dict) else None
        if v is None:
            values.append(None)
            continue
        if not _is(f.kind, v):
            valid = False
            values.append(None)
            continue
        if f.kind == "time":
            t = _time(v)
            valid = valid and t is not None
            values.append(t)
        else:
            values.append(v)
    return True, valid, values


def _expected(data_dir, strict):
    t = pq.read_table(table_path(data_dir, "raw_post_lines")).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["line_id"] in seen:
            continue
        seen.add(r["line_id"])
        is_obj, valid, values = py_parse(r["payload"])
        if (valid if strict else is_obj):
            out.append((r["line_id"], r["source_file"], *values))
    return out


def test_strict_load_matches_python(spark, sf_dir):
    assert_same_rows(FP.ingest_post_lines(spark, sf_dir), _expected(sf_dir, strict=True))


def test_lenient_typing_matches_python(spark, sf_dir):
    assert_same_rows(FP.ingest_posts(spark, sf_dir), _expected(sf_dir, strict=False))


def test_reload_adds_nothing(spark, small_dir):
    out = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    lines = FP._lines(spark, small_dir)
    first = FP.load_feed(spark, lines, f"{out}/posts", f"{out}/quarantine")
    second = FP.load_feed(spark, lines, f"{out}/posts", f"{out}/quarantine")
    assert first["posts"] > 0 and first["quarantined"] > 0
    assert second == {"posts": 0, "quarantined": 0}
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.filter("reason IS NULL").count() == 0


def test_feed_quality_counts(spark, sf_dir):
    t = pq.read_table(table_path(sf_dir, "raw_post_lines")).to_pylist()
    valid_ids = {r[0] for r in _expected(sf_dir, strict=True)}
    files = {}
    for r in t:
        f = files.setdefault(r["source_file"], {"lines": 0, "ids": set()})
        f["lines"] += 1
        f["ids"].add(r["line_id"])
    expected = [
        (name, f["lines"], len(f["ids"]), f["lines"] - len(f["ids"]), len(f["ids"] & valid_ids),
         len(f["ids"]) - len(f["ids"] & valid_ids))
        for name, f in files.items()
    ]
    assert_same_rows(FP.feed_quality_report(spark, sf_dir), expected)


@pytest.mark.parametrize("text,expected", [
    ("Wed Mar 04 10:11:12 +0000 2026", dt.datetime(2026, 3, 4, 10, 11, 12)),
    ("Mon Feb 30 09:00:00 +0000 2026", None),
    ("Mon Feb 28 99:00:00 +0000 2026", None),
    ("2026-02-30 25:61:00", None),
    ("yesterday", None),
    ("Wed Mar 04 10:11:12 +0100 2026", None),
])
def test_parse_time(spark, text, expected):
    from pyspark.sql import functions as F

    got = spark.createDataFrame([(text,)], "t string").select(feed.parse_time(F.col("t"))).first()[0]
    assert got == expected
