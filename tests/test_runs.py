"""End-to-end runs write their tables; upserts are order-free and idempotent."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from botsift.operators import logits as lg
from botsift.operators import profiles
from botsift.plans import activity as A
from botsift.plans import models as M
from botsift.plans import posts as P
from botsift.plans import runs as R
from botsift.sources.tables import VersionedTable, read_posts, read_table
from tests.conftest import assert_same_rows


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_bot_exclusion_run_writes_predictions_and_kept_posts(spark, sf_dir):
    out = _out()
    kept = R.bot_exclusion_run(spark, sf_dir, out)
    assert_same_rows(kept, P.filter_bots(spark, sf_dir).collect())
    preds = spark.read.parquet(f"{out}/predictions")
    assert preds.count() == read_posts(spark, sf_dir).count()
    counts = spark.read.parquet(f"{out}/bot_counts").first()
    assert counts["bot_count"] + counts["real_count"] == counts["total_count"] == preds.count()


def test_full_report_run_writes_every_report(spark, sf_dir):
    out = _out()
    grid = R.full_report_run(spark, sf_dir, out)
    assert_same_rows(grid, P.sentiment_comparison(spark, sf_dir).collect())
    assert_same_rows(spark.read.parquet(f"{out}/analysis_summary"), P.analysis_summary(spark, sf_dir).collect())
    for name in ("bot_share", "bot_sentiment", "real_sentiment", "sentiment_comparison"):
        assert spark.read.parquet(f"{out}/reports/{name}").count() > 0


def test_write_reports_round_trip(spark, sf_dir):
    got = R.write_reports(spark, sf_dir, _out())
    expected = (
        [("bot_share", r["cohort"], None, r["n"], r["pct"]) for r in P.bot_share(spark, sf_dir).collect()]
        + [("bot_sentiment", "bot", r["sentiment"], r["n"], r["pct"]) for r in P.bot_sentiment(spark, sf_dir).collect()]
        + [("real_sentiment", "real", r["sentiment"], r["n"], r["pct"]) for r in P.real_sentiment(spark, sf_dir).collect()]
        + [("sentiment_comparison", *r) for r in P.sentiment_comparison(spark, sf_dir).collect()]
    )
    assert_same_rows(got, expected)


def test_inference_path_matches_jvm_scorer_on_short_texts(spark, sf_dir):
    udf_path = R.word_count_inference_run(spark, sf_dir).filter(
        F.size(F.split("processed_text", " ")) <= 512)
    jvm = P.analyze_sentiment(spark, sf_dir).join(udf_path.select("row_id"), "row_id", "left_semi")
    assert_same_rows(udf_path.select(*jvm.columns), jvm.collect())


def test_bot_prediction_upsert_is_order_free_and_idempotent(spark, sf_dir):
    posts = read_posts(spark, sf_dir)
    once = R.merge_bot_predictions(None, posts).collect()
    early = posts.filter(F.col("row_id") % 2 == 0)
    late = posts.filter(F.col("row_id") % 2 == 1)
    split = R.merge_bot_predictions(R.merge_bot_predictions(None, late), early)
    assert_same_rows(split, once)
    again = R.merge_bot_predictions(R.merge_bot_predictions(None, posts), posts)
    assert_same_rows(again, once)


def test_versioned_upserts(spark, sf_dir):
    out = _out()
    first = R.upsert_bot_predictions(spark, sf_dir, out).collect()
    second = R.upsert_bot_predictions(spark, sf_dir, out).collect()
    assert sorted(first) == sorted(second)
    assert VersionedTable(spark, f"{out}/bot_predictions").versions() == [1, 2]
    assert_same_rows(R.merge_author_profiles_run(spark, sf_dir, _out()), A.merge_author_profiles(spark, sf_dir).collect())
    assert_same_rows(R.upsert_model_logits_run(spark, sf_dir, _out()), M.upsert_model_logits(spark, sf_dir).collect())


def test_profile_and_logit_merges_are_order_free(spark, sf_dir):
    snaps = read_table(spark, sf_dir, "author_snapshots")
    a, b = snaps.filter(F.col("snapshot_id") % 3 == 0), snaps.filter(F.col("snapshot_id") % 3 != 0)
    assert_same_rows(profiles.merge_profiles(profiles.merge_profiles(None, b), a),
                     profiles.merge_profiles(None, snaps).collect())
    models = read_table(spark, sf_dir, "scoring_models")
    logits = read_table(spark, sf_dir, "model_logits")
    x, y = logits.filter(F.col("score_id") % 2 == 0), logits.filter(F.col("score_id") % 2 == 1)
    assert_same_rows(lg.merge_latest_logits(lg.merge_latest_logits(None, x, models), y, models),
                     lg.merge_latest_logits(None, logits, models).collect())


def test_history_has_one_open_version_per_account(spark, sf_dir):
    hist = R.author_profile_history_run(spark, sf_dir, _out())
    open_versions = hist.filter("valid_to IS NULL").groupBy("author_id").count()
    assert open_versions.filter("count <> 1").count() == 0
    assert open_versions.count() == read_table(spark, sf_dir, "author_snapshots").select("author_id").distinct().count()


def test_logit_validation_routes_every_row(spark, sf_dir):
    out = _out()
    reasons = R.validate_model_logits_run(spark, sf_dir, out)
    clean = spark.read.parquet(f"{out}/clean").count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean + quarantine.count() == reasons.count()
    assert quarantine.filter("reason IS NULL").count() == 0
