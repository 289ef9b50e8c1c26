"""Model-output and annotation jobs equal their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from botsift.plans import models as M
from tests.conftest import assert_same_rows

CASES = [
    (M.sentiment_scores, M.SENTIMENT_SCORES_SQL),
    (M.sentiment_label, M.SENTIMENT_LABEL_SQL),
    (M.validate_model_logits, M.VALIDATE_MODEL_LOGITS_SQL),
    (M.upsert_model_logits, M.UPSERT_MODEL_LOGITS_SQL),
    (M.model_agreement, M.MODEL_AGREEMENT_SQL),
    (M.model_scoring_coverage, M.MODEL_SCORING_COVERAGE_SQL),
    (M.attach_predictions, M.ATTACH_PREDICTIONS_SQL),
    (M.sentiment_label_consensus, M.SENTIMENT_LABEL_CONSENSUS_SQL),
    (M.annotator_agreement, M.ANNOTATOR_AGREEMENT_SQL),
    (M.bot_label_consensus, M.BOT_LABEL_CONSENSUS_SQL),
    (M.sentiment_model_evaluation, M.SENTIMENT_MODEL_EVALUATION_SQL),
    (M.bot_rule_evaluation, M.BOT_RULE_EVALUATION_SQL),
    (M.tune_bot_threshold, M.TUNE_BOT_THRESHOLD_SQL),
    (M.bot_score_calibration, M.BOT_SCORE_CALIBRATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(job(spark, sf_dir), duck.execute(sql).fetchall())


def test_score_quantiles_have_bounded_rank_error(spark, sf_dir, duck):
    got = {r["q"]: r["value"] for r in M.approx_score_quantiles(spark, sf_dir).collect()}
    values = sorted(v for (v,) in duck.execute(
        f"SELECT p[list_position(label_order, 'positive')] FROM ({M.LATEST_LABELLED_SQL}) WHERE model_id = 1"
    ).fetchall())
    n = len(values)
    for q, v in got.items():
        assert v in values
        not_above = sum(1 for x in values if x <= v) / n
        below = sum(1 for x in values if x < v) / n
        assert below - 0.01 <= q <= not_above + 0.01
