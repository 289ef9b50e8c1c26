"""Operator-level cases: rule thresholds, edge cases, the full rule grid, properties and plans."""

from __future__ import annotations

import itertools
from functools import partial

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsift.functions import features as ft
from botsift.functions import scoring as sc
from botsift.operators import bots, reports
from botsift.operators import text as text_ops
from botsift.operators.sentiment import (
    CallableBackend, analyze_sentiment, label_stored_logits, sentiment_logits, standin_scorer_factory,
    with_prediction,
)
from botsift.sources.posts import POST_SCHEMA, conform_posts


def _post(i, text, screen_name=None, followers=None, friends=None, statuses=None, defaults=None,
          description=None, verified=None, name=None):
    user = (screen_name, name, followers, friends, statuses, None, None, verified, defaults, defaults,
            description, None)
    return (i, str(i), i, None, None, "en", text, user)


# Made up for the test: a pair of posts for each rule, one just past its threshold and one just short of it,
# with the score of the first.  The second of each pair scores 0.
THRESHOLD_PAIRS = [
    (0.20, dict(followers=9, friends=10), dict(followers=10, friends=10)),
    (0.20, dict(followers=100, friends=1001), dict(followers=100, friends=1000)),
    (0.25, dict(defaults=True), dict(defaults=False)),
    (0.10, dict(text="ABCDefghij"), dict(text="ABCdefghij")),
    (0.15, dict(text="http://a http://b http://c"), dict(text="http://a http://b")),
    (0.10, dict(description=""), dict(description="x")),
]


@pytest.fixture(scope="module")
def samples(spark):
    plain = dict(text="abc", screen_name="n", followers=50, friends=50, statuses=1, defaults=False, description="x")
    posts = [_post(i, **(plain | case)) for i, case in enumerate(c for _, *pair in THRESHOLD_PAIRS for c in pair)]
    return spark.createDataFrame(posts, POST_SCHEMA)


def test_each_rule_fires_just_past_its_threshold(samples):
    scored = bots.detect_bots(samples)
    got = [r["bot_confidence"] for r in scored.sort("row_id").collect()]
    assert got == pytest.approx([x for score, *_ in THRESHOLD_PAIRS for x in (score, 0.0)])
    assert tuple(reports.bot_counts(scored).first()) == (0, len(got), len(got))


def test_only_scores_above_the_cut_are_dropped(spark):
    """Followers, ratio and description together score exactly one half; default flags lift it above."""
    half = dict(text="abc", followers=0, friends=50, defaults=False, description="")
    scored = bots.detect_bots(spark.createDataFrame([_post(1, **half), _post(2, **(half | dict(defaults=True)))], POST_SCHEMA))
    assert [r["is_bot"] for r in scored.sort("row_id").collect()] == [False, True]
    assert [r["row_id"] for r in bots.filter_bots(scored, 0.5).collect()] == [1]
    assert bots.filter_bots(scored, 0.75).count() == 2


NORMALIZATION_CASES = [
    ("see https://a.co/x?y=1&z=2 now", "see http://url.removed now"),
    ("(http://a.co/x), ok", "(http://url.removed ok"),
    ("https://a.co/p#frag", "http://url.removed#frag"),
    ("http://a.co/~bob", "http://url.removed~bob"),
    ("http://a.co/café", "http://url.removedé"),
    ("HTTP://A.CO www.a.co", "HTTP://A.CO www.a.co"),
    ("https://a.co/@bob", "http://url.removed"),
    ("@http://a.co", "@user://url.removed"),
    ("bob@mail.example", "bob@user.example"),
    ("@zoé_1 @ @@x", "@user @ @@user"),
    ("\t a \n\r\n  b 　", "a b"),
    ("", ""),
    (None, ""),
    ("http://" + "a" * 200_000, "http://url.removed"),
]


def test_normalization_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NORMALIZATION_CASES)], "row_id long, text string")
    got = {r["row_id"]: r["processed_text"] for r in text_ops.normalize_posts(df).collect()}
    for i, (_, expected) in enumerate(NORMALIZATION_CASES):
        assert got[i] == expected
    again = text_ops.normalize_posts(df.select("row_id", F.col("row_id").cast("string").alias("x"),
                                                F.lit(None).cast("string").alias("text")))
    assert again.count() == len(NORMALIZATION_CASES)


def test_normalization_is_idempotent(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NORMALIZATION_CASES)], "row_id long, text string")
    once = text_ops.normalize_posts(df).select("row_id", F.col("processed_text").alias("text"))
    twice = text_ops.normalize_posts(once)
    assert twice.filter(F.col("processed_text") != F.col("text")).count() == 0


def test_frame_without_text_is_returned_as_is(spark):
    df = spark.createDataFrame([(1,)], "row_id long")
    assert text_ops.normalize_posts(df).columns == ["row_id"]


def _score_rows(spark, rows):
    df = spark.createDataFrame(rows, POST_SCHEMA)
    return {r["row_id"]: r for r in bots.detect_bots(df).select("row_id", "bot_confidence", "is_bot",
                                                                 "tweet_id", "features.*").collect()}


def test_feature_and_score_edges(spark):
    rows = [
        (1, None, None, None, None, None, None, None),
        _post(2, "x", "n", 9, 1, 0, False, "d"), _post(3, "x", "n", 10, 1, 0, False, "d"),
        _post(4, "x", "n", 10, 101, 0, False, "d"), _post(5, "x", "n", 10, 100, 0, False, "d"),
        _post(6, "ABCDefghij", "n", 10, 1, 0, False, "d"), _post(7, "ABCdefghij", "n", 10, 1, 0, False, "d"),
        _post(8, "httphttphttp", "n", 10, 1, 0, False, "d"), _post(9, "httphttp", "n", 10, 1, 0, False, "d"),
        _post(10, "x", "n", 10, 1, 0, False, ""), _post(11, "x", "n", 10, 1, 0, False, " "),
        _post(12, "x", "n", 0, 0, 0, False, "d"),
        _post(13, "x", "n", 10, 1, 9, False, "d"), _post(14, "x", "n", 10, 1, 19, False, "d"),
        _post(15, "x", "n", 10, 1, 20, False, "d"), _post(16, "x", "n", 10, 1, 29, False, "d"),
    ]
    g = _score_rows(spark, rows)
    assert g[1]["bot_confidence"] == 0.5499999999999999 and g[1]["is_bot"] and g[1]["tweet_id"] == "unknown"
    assert g[2]["bot_confidence"] == 0.2 and g[3]["bot_confidence"] == 0.0
    assert g[4]["bot_confidence"] == 0.2 and g[5]["bot_confidence"] == 0.0
    assert g[6]["bot_confidence"] == 0.1 and g[7]["bot_confidence"] == 0.0
    assert g[8]["bot_confidence"] == 0.15 and g[9]["bot_confidence"] == 0.0
    assert g[10]["bot_confidence"] == 0.1 and g[11]["bot_confidence"] == 0.0
    assert g[12]["followers_friends_ratio"] == 1.0 and g[12]["friends_followers_ratio"] == 1.0
    assert [g[i]["statuses_per_day"] for i in (12, 13, 14, 15, 16)] == [0.0, 9.0, 19.0, 10.0, 14.5]


def test_empty_feature_record_uses_scorer_defaults(spark):
    df = spark.createDataFrame([(1,)], "row_id long")
    record = {f: F.lit(None) for f in sc.SCORER_DEFAULTS}
    assert df.select(sc.bot_score(record)).first()[0] == pytest.approx(0.3)


def test_all_rule_combinations(spark):
    combos = list(itertools.product([0, 1], repeat=7))
    df = spark.createDataFrame([(i, *c) for i, c in enumerate(combos)],
                               "i int, " + ", ".join(f"r{k} int" for k in range(7)))
    # Feature values that make each rule fire (1) or not (0).
    fire = [(9, 10), (1, 0), (1, 0), (0.05, 0.5), (0.5, 0.0), (3, 0), (0, 1)]
    feats = {}
    for k, rule in enumerate(sc.BOT_RULES):
        on, off = fire[k]
        feats[rule.feature] = F.when(F.col(f"r{k}") == 1, F.lit(on)).otherwise(F.lit(off))
    got = {r["i"]: r["s"] for r in df.select("i", sc.bot_score(feats).alias("s")).collect()}
    bots_n = exactly_half = 0
    for i, c in enumerate(combos):
        expected = 0.0
        for k, rule in enumerate(sc.BOT_RULES):
            if c[k]:
                expected += rule.weight
        assert got[i] == min(expected, 1.0)
        bots_n += got[i] > 0.5
        exactly_half += got[i] == 0.5
    assert bots_n == 59 and exactly_half == 10
    assert max(got.values()) == 0.9999999999999999


FILTER_CASES = [
    (1, False, 0.9, 0.5, True), (2, None, 0.9, 0.5, True), (3, True, None, 0.5, True),
    (4, True, 0.6, 0.7, True), (5, True, 0.7, 0.7, False),
]


def test_filter_cases(spark):
    for i, flag, conf, thr, kept in FILTER_CASES:
        df = spark.createDataFrame([(i, flag, conf)], "row_id long, is_bot boolean, bot_confidence double")
        assert (bots.filter_bots(df, thr).count() == 1) is kept


def test_filter_with_separate_predictions_drops_unpaired_posts(spark):
    posts = spark.createDataFrame([(1,), (2,), (3,)], "row_id long")
    preds = spark.createDataFrame([(1, False, 0.1), (2, True, 0.9)], "row_id long, is_bot boolean, bot_confidence double")
    assert sorted(r[0] for r in bots.filter_bots(posts, 0.5, preds).collect()) == [1]


SOFTMAX_CASES = [
    ([1, 2, 3], [0.090031, 0.244728, 0.665241], "positive"),
    ([0, 0.5, 0], [0.274069, 0.451863, 0.274069], "neutral"),
    ([0, 0, 0], [1 / 3] * 3, "negative"),
    ([0, 2, 2], [0.063379, 0.468311, 0.468311], "neutral"),
    ([1, 0.5, 1], [0.383652, 0.232697, 0.383652], "negative"),
    ([1000, 0, -1000], [1, 0, 0], "negative"),
]


def test_softmax_and_label(spark):
    df = spark.createDataFrame([(i, [float(x) for x in c[0]]) for i, c in enumerate(SOFTMAX_CASES)],
                               "i int, logits array<double>")
    got = {r["i"]: r for r in with_prediction(df).collect()}
    for i, (_, probs, label) in enumerate(SOFTMAX_CASES):
        scores = got[i]["sentiment_scores"]
        assert [round(scores[k], 6) for k in ("negative", "neutral", "positive")] == pytest.approx(probs, abs=1e-6)
        assert got[i]["predicted_sentiment"] == label
        assert got[i]["confidence"] == pytest.approx(max(probs), abs=1e-6)


def test_stored_logits_follow_model_label_order(spark):
    models = spark.createDataFrame([(1, ["negative", "neutral", "positive"]), (4, ["positive", "neutral", "negative"])],
                                   "model_id int, label_order array<string>")
    logits = spark.createDataFrame(
        [(1, 1, [0.0, 0.0, 0.0]), (2, 4, [0.0, 0.0, 0.0]), (3, 1, [1.0, None, 2.0]), (4, 1, [float("nan"), 1.0, 2.0]),
         (5, 1, [1.0, 2.0]), (6, 9, [1.0, 2.0, 3.0]), (7, 1, None)],
        "score_id long, model_id int, logits array<double>")
    got = {r["score_id"]: r for r in label_stored_logits(logits, models).collect()}
    assert got[1]["predicted_sentiment"] == "negative" and got[2]["predicted_sentiment"] == "positive"
    for i in (3, 4, 5, 7):
        assert got[i]["predicted_sentiment"] is None and got[i]["sentiment_scores"] is None
    assert 6 not in got


def test_report_edge_cases(spark):
    scored = spark.createDataFrame(
        [(False, "positive"), (None, "positive"), (False, None), (False, "mixed")],
        "is_bot boolean, predicted_sentiment string")
    assert tuple(reports.bot_counts(scored).first()) == (0, 4, 4)
    assert {r["cohort"]: (r["n"], r["pct"]) for r in reports.bot_share(scored).collect()} == {
        "real": (4, 100.0), "bot": (0, 0.0)}
    assert reports.bot_sentiment(scored).count() == 0
    assert [(r["sentiment"], r["n"], r["pct"]) for r in reports.real_sentiment(scored).collect()] == [
        ("positive", 2, 50.0), ("mixed", 1, 25.0), ("neutral", 1, 25.0)]
    grid = {(r["cohort"], r["sentiment"]): (r["n"], r["pct"]) for r in reports.sentiment_comparison(scored).collect()}
    assert grid[("real", "positive")] == (2, pytest.approx(200 / 3))
    assert grid[("real", "negative")] == (0, 0.0)
    assert grid[("real", "neutral")] == (1, pytest.approx(100 / 3))
    assert all(grid[("bot", s)] == (0, 0.0) for s in ("positive", "negative", "neutral"))


def test_empty_reports(spark):
    empty = spark.createDataFrame([], "is_bot boolean, predicted_sentiment string")
    assert tuple(reports.bot_counts(empty).first()) == (0, 0, 0)
    assert reports.bot_share(empty).count() == 0
    assert reports.sentiment_distribution(empty).count() == 0
    assert reports.sentiment_comparison(empty).count() == 6


def test_missing_columns_are_typed_nulls(spark):
    df = conform_posts(spark.createDataFrame([(1, "hi")], "row_id long, text string"))
    assert df.schema["user"].dataType == POST_SCHEMA["user"].dataType
    r = bots.detect_bots(df).first()
    assert r["bot_confidence"] == 0.5499999999999999


# ------------------------------------------------------------ properties

flags = st.one_of(st.none(), st.booleans())
confs = st.one_of(st.none(), st.sampled_from([0.0, 0.15, 0.3, 0.45, 0.5, 0.55, 0.8499999999999999, 0.9999999999999999]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(flags, confs), max_size=30), thresholds=st.tuples(
    st.floats(0, 1), st.floats(0, 1)))
def test_filter_and_count_properties(spark, rows, thresholds):
    df = spark.createDataFrame([(i, f, c) for i, (f, c) in enumerate(rows)],
                               "row_id long, is_bot boolean, bot_confidence double")
    counts = reports.bot_counts(df).first()
    assert counts["bot_count"] + counts["real_count"] == counts["total_count"] == len(rows)
    lo, hi = sorted(thresholds)
    assert bots.filter_bots(df, lo).count() <= bots.filter_bots(df, hi).count()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logits=st.lists(st.lists(st.floats(-50, 50), min_size=3, max_size=3), min_size=1, max_size=10))
def test_probabilities_sum_to_one(spark, logits):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(logits)], "i int, logits array<double>")
    for r in with_prediction(df).collect():
        assert sum(r["sentiment_scores"].values()) == pytest.approx(1.0, abs=1e-12)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    from botsift.sources.tables import read_posts

    posts = read_posts(spark, sf_dir)
    base = reports.sentiment_comparison(analyze_sentiment(bots.detect_bots(posts))).collect()
    for n in (1, 7):
        again = reports.sentiment_comparison(analyze_sentiment(bots.detect_bots(posts.repartition(n)))).collect()
        assert sorted(again) == sorted(base)


# ------------------------------------------------------------ plans


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_operators_stay_in_the_jvm(samples):
    plan = _plan(bots.detect_bots(samples).transform(text_ops.normalize_posts).transform(analyze_sentiment))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_model_inference_is_one_python_node(samples):
    backend = CallableBackend(standin_scorer_factory)
    plan = _plan(analyze_sentiment(samples, backend))
    assert plan.count("ArrowEvalPython") == 1


# ------------------------------------------------------------ inference plumbing


def _word_counter():
    def score(texts):
        return np.array([[len(t.split(" ")), 0.5, 0.0] for t in texts], dtype=np.float64)
    return score


def test_inference_truncates_and_ignores_batching(spark):
    long_text = " ".join(["word"] * 2000)
    df = spark.createDataFrame([(1, long_text), (2, "a b"), (3, None)], "row_id long, text string")
    backend = CallableBackend(partial(standin_scorer_factory, 512))
    for batch in (1, 2, 32):
        got = {r["row_id"]: r["logits"] for r in sentiment_logits(df, backend, batch_size=batch).collect()}
        assert got[1] == [0.0, 0.5, 0.0] and got[3] == [0.0, 0.5, 0.0]
    loved = spark.createDataFrame([(1, " ".join(["x"] * 600) + " love")], "row_id long, text string")
    assert sentiment_logits(loved, backend).first()["logits"] == [0.0, 0.5, 0.0]
    assert sentiment_logits(loved, CallableBackend(standin_scorer_factory)).first()["logits"] == [0.0, 0.5, 1.0]


def test_inference_on_empty_partitions(spark):
    df = spark.createDataFrame([(1, "love it")], "row_id long, text string").repartition(6)
    got = sentiment_logits(df, CallableBackend(standin_scorer_factory)).collect()
    assert len(got) == 1 and got[0]["logits"] == [0.0, 0.5, 1.0]


def test_inference_requires_a_backend(spark):
    df = spark.createDataFrame([(1, "x")], "row_id long, text string")
    with pytest.raises(ValueError):
        sentiment_logits(df, None)


def test_wrong_logit_count_is_an_error(spark):
    def two_logits():
        return lambda texts: np.zeros((len(texts), 2))

    df = spark.createDataFrame([(1, "x")], "row_id long, text string")
    with pytest.raises(Exception, match="expected"):
        sentiment_logits(df, CallableBackend(two_logits)).collect()


def test_real_time_extractors_replace_placeholders(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, "x", dt.datetime(2026, 3, 4, 17, 5))],
                               "row_id long, text string, created_at timestamp_ntz")
    df = conform_posts(df)
    default = bots.detect_bots(df).select("features.hour_of_day", "features.day_of_week").first()
    real = bots.detect_bots(df, ft.REAL_TIME_EXTRACTORS).select(
        "features.hour_of_day", "features.day_of_week", "bot_confidence").first()
    assert tuple(default) == (12, 1)
    assert (real["hour_of_day"], real["day_of_week"]) == (17, 2)
    assert real["bot_confidence"] == bots.detect_bots(df).first()["bot_confidence"]


def test_later_extractor_wins_a_name_clash(spark, samples):
    def loud_text():
        return {"caps_ratio": F.lit(0.9), "shout": F.lit(1)}

    registry = {**ft.DEFAULT_EXTRACTORS, "override": loud_text}
    cols = ft.feature_columns(registry)
    assert list(cols)[:7] == list(ft.FEATURE_NAMES[:7]) and "shout" in cols
    got = {r["row_id"]: r for r in bots.detect_bots(samples, registry).select(
        "row_id", "features.caps_ratio", "bot_confidence").collect()}
    assert all(r["caps_ratio"] == 0.9 for r in got.values())
    assert got[1]["bot_confidence"] == 0.1
