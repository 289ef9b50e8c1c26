"""The trained sentiment model on held-out posts, and reuse of stored outputs for equal texts."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from botsift.operators import backfill
from botsift.operators import text_classifier as tc
from botsift.plans import sentiment_models as S
from botsift.session import new_work_dir
from tests.conftest import assert_same_rows


def test_model_beats_the_word_count_on_held_out_posts(spark, sf_dir):
    out = new_work_dir(spark, "test-sentiment")
    rows = S.train_sentiment_classifier(spark, sf_dir, out).collect()
    metrics = spark.read.parquet(f"{out}/metrics").first()
    assert metrics.test_posts >= 40 and metrics.model_accuracy > metrics.word_count_accuracy
    assert len(rows) == spark.read.parquet(f"{sf_dir}/social_posts.parquet").count()
    for r in rows:
        assert sum(r.sentiment_scores.values()) == pytest.approx(1)
        assert r.confidence == max(r.sentiment_scores.values()) == r.sentiment_scores[r.predicted_sentiment]


def test_learns_words_that_the_word_count_does_not_know(spark):
    """Made-up posts in which one word decides; NULL text is labelled too."""
    words = {"negative": "grotty", "neutral": "table", "positive": "splendid"}
    rows = [(f"this {word} thing {i}", label) for i in range(30) for label, word in words.items()]
    model = tc.train(spark.createDataFrame(rows + [("x", "mixed")], "processed_text string, label string"))
    asked = spark.createDataFrame([("Splendid!",), ("grotty @user",), (None,)], "processed_text string")
    found = tc.predict(model, asked).collect()
    assert [r.predicted_sentiment for r in found[:2]] == ["positive", "negative"]
    assert len(found[2].sentiment_scores) == 3


def test_no_labels_is_an_error(spark):
    with pytest.raises(ValueError, match="no labelled posts"):
        tc.train(spark.createDataFrame([], "processed_text string, label string"))


def test_a_label_without_examples_has_no_probability(spark):
    rows = [("good", "neutral"), ("bad", "negative")] * 5
    model = tc.train(spark.createDataFrame(rows, "processed_text string, label string"))
    assert tc.predict(model, spark.createDataFrame([("good",)], "processed_text string")).first().sentiment_scores["positive"] == 0


def test_backfill_equals_its_sql(spark, sf_dir, duck):
    out = new_work_dir(spark, "test-backfill")
    found = S.sentiment_backfill_run(spark, sf_dir, out_dir=out)
    assert_same_rows(found, duck.execute(S.SENTIMENT_BACKFILL_SQL).fetchall())
    missing = found.filter("source = 'missing'").join(S.normalized_posts(spark, sf_dir), "row_id")
    expected = missing.groupBy("processed_text").agg(F.count(F.lit(1))).collect()
    assert sorted(map(tuple, spark.read.parquet(f"{out}/texts_to_score").collect())) == sorted(map(tuple, expected))


def test_latest_output_of_a_shared_text_is_used(spark):
    """Made-up rows: a third of the posts share one text; ties in time go to the larger score_id."""
    posts = [(i, "copy") for i in range(40)] + [(40, "alone"), (41, "alone "), (42, "")]
    outputs = [(0, 7, datetime(2026, 1, 2), "negative"), (1, 9, datetime(2026, 1, 2), "positive"),
               (2, 11, datetime(2026, 1, 1), "neutral"), (41, 12, datetime(2026, 1, 1), "neutral")]
    rows = backfill.with_own_output(
        spark.createDataFrame(posts, "row_id long, processed_text string"),
        spark.createDataFrame(outputs, "post_row_id long, score_id long, scored_at timestamp, predicted_sentiment string"))
    shared = backfill.shared_outputs(rows)
    found = {r.row_id: tuple(r)[1:] for r in backfill.fill_from_same_text(rows, shared).collect()}
    assert len(found) == len(posts)
    assert found[0] == ("own", 7, "negative") and found[2] == ("own", 11, "neutral")
    assert all(found[i] == ("same_text", 9, "positive") for i in range(3, 40))
    assert found[40] == found[42] == ("missing", None, None)
    assert sorted(map(tuple, backfill.texts_to_score(rows, shared).collect())) == [("", 1), ("alone", 1)]
