"""The learned classifier beats or matches the rule score on held-out accounts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from botsift.operators import classifier as clf
from botsift.plans import classifier as C
from botsift.plans.models import labelled_scored_posts
from botsift.sources.tables import read_posts


def test_held_out_auc_at_least_rule_auc(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="clf-", dir="/tmp")
    metrics = C.train_and_save(spark, sf_dir, out)
    assert metrics["model_auc"] >= metrics["rule_auc"]
    test = C.train_bot_classifier(spark, sf_dir)
    labelled = labelled_scored_posts(spark, sf_dir)
    expected_ids = {r[0] for r in labelled.filter(F.pmod("author_id", F.lit(5)) == 0).select("row_id").collect()}
    got = test.collect()
    assert {r["row_id"] for r in got} == expected_ids
    assert all(0.0 <= r["probability"] <= 1.0 for r in got)
    assert all(r["author_id"] % 5 == 0 for r in got)


def test_scoring_uses_saved_model_for_every_post(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="clf-", dir="/tmp")
    C.train_and_save(spark, sf_dir, out)
    preds = C.score_bot_classifier(spark, sf_dir, out)
    assert preds.columns == ["row_id", "tweet_id", "is_bot", "bot_confidence", "detection_method"]
    assert preds.count() == read_posts(spark, sf_dir).count()
    bad = preds.filter((F.col("bot_confidence") < 0) | (F.col("bot_confidence") > 1)
                       | (F.col("is_bot") != (F.col("bot_confidence") > 0.5))
                       | (F.col("detection_method") != clf.MODEL_METHOD))
    assert bad.count() == 0


def test_training_never_sees_test_accounts(spark, sf_dir):
    labelled = labelled_scored_posts(spark, sf_dir)
    train = labelled.filter(~clf.is_test_account(F.col("author_id")))
    assert train.filter(F.pmod("author_id", F.lit(5)) == 0).count() == 0
