"""Score metric jobs against plain SQL statements over the same tables."""

from __future__ import annotations

import pytest

from leakproof.plans import score_sql, scores
from tests.conftest import assert_same_rows, duck

SET = ["run_id", "model", "split"]

CASES = [
    ("confusion_matrix", score_sql.CONFUSION_MATRIX_SQL, SET),
    ("threshold_metrics", score_sql.THRESHOLD_METRICS_SQL, SET),
    ("average_precision", score_sql.AVERAGE_PRECISION_SQL, SET),
    ("roc_auc", score_sql.ROC_AUC_SQL, SET),
    ("threshold_table", score_sql.THRESHOLD_TABLE_SQL, SET + ["threshold"]),
    ("best_fbeta_threshold", score_sql.BEST_FBETA_THRESHOLD_SQL, SET),
    ("recall_constrained_points", score_sql.RECALL_CONSTRAINED_POINTS_SQL, SET + ["recall_floor"]),
    ("fold_metrics_from_scores", score_sql.FOLD_METRICS_FROM_SCORES_SQL, ["run_id", "model", "fold"]),
    ("cv_summary", score_sql.CV_SUMMARY_SQL, ["run_id", "model", "metric"]),
    ("model_selection_gate", score_sql.MODEL_SELECTION_GATE_SQL, ["run_id", "model"]),
    ("score_validity_check", score_sql.SCORE_VALIDITY_CHECK_SQL,
     ["run_id", "model", "split", "session_id", "reason", "n_copies"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(scores, name)(spark, data_dir), duck(data_dir), sql, key)
