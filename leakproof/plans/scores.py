"""Jobs over stored model scores (``scored_rows``): one row per scored session.

A *scored set* is one ``(run_id, model, split)``.  Metric jobs use the *clean*
rows: exact repeated rows counted once, rows with a null label or a null, NaN
or infinite score left out.  All sets are computed in one grouped job; the
per-score histogram and the score curve are persisted once and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.frames import join_large, join_null_safe
from leakproof.operators import calibration as C
from leakproof.operators import evaluation as E
from leakproof.operators import metrics as M
from leakproof.operators.membership import attach_membership_frame
from leakproof.operators.sessions import session_labels
from leakproof.spec import DEFAULT_THRESHOLD, SESSION_SPEC
from leakproof.workspace import fresh_path, materialize, read_table

SET_KEYS = list(M.SET_KEYS)
OOF_KEYS = ["run_id", "model"]
FOLD_KEYS = ["run_id", "model", "fold"]

_SCORE_COLS = ("run_id", "model", "split", "fold", "session_id", "label", "score")


def load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_rows").select(*_SCORE_COLS)


def _curve(clean: DataFrame, keys: list[str]):
    hist = materialize(M.score_histogram(clean, keys))
    curve = materialize(M.score_curve(hist, keys))
    return hist, curve


def _oof(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("split") == "train_cv_oof")


def apply_threshold(spark: SparkSession, data_dir: str,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flag every finite score at ``threshold``; quarantine the rest."""
    decided, quarantine = E.flagged_rows(load_scores(spark, data_dir), threshold)
    quarantine.write.parquet(fresh_path(spark, "score_quarantine"))
    return decided


def confusion_matrix(spark: SparkSession, data_dir: str,
                     threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    distinct = M.distinct_rows(load_scores(spark, data_dir))
    out = M.confusion_counts(distinct, SET_KEYS, threshold, with_dropped=True)
    return out.select(*SET_KEYS, "tn", "fp", "fn", "tp", "n_dropped")


def threshold_metrics(spark: SparkSession, data_dir: str,
                      threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    clean = M.clean_scores(load_scores(spark, data_dir))
    counts = M.confusion_counts(clean, SET_KEYS, threshold)
    return M.with_rates(counts).select(
        *SET_KEYS, "precision", "recall", "f1", "f2", "balanced_accuracy",
        "n_flagged", "flag_rate")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    _, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return M.ranking_metrics(curve, SET_KEYS).select(
        *SET_KEYS, "n_positive", "average_precision")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    _, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return M.ranking_metrics(curve, SET_KEYS).select(
        *SET_KEYS, "n_positive", "n_negative", "roc_auc")


def threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return M.threshold_table(curve, SET_KEYS)


def best_fbeta_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    hist, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return M.best_fbeta(curve, hist, SET_KEYS)


def recall_constrained_points(spark: SparkSession, data_dir: str) -> DataFrame:
    _, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return M.recall_points(curve, SET_KEYS).select(
        *SET_KEYS, "recall_floor", "threshold", "tn", "fp", "fn", "tp",
        "precision", "recall", "f2")


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled out-of-fold AP and AUC with the default, best-F2 and recall-floor points."""
    hist, curve = _curve(_oof(M.clean_scores(load_scores(spark, data_dir))), OOF_KEYS)
    return M.operating_points(curve, hist, OOF_KEYS)


def _fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _oof(M.clean_scores(load_scores(spark, data_dir))).where(F.col("fold").isNotNull())
    hist, curve = _curve(clean, FOLD_KEYS)
    return E.fold_metrics(hist, curve, OOF_KEYS, "fold")


def fold_metrics_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fold_metrics(spark, data_dir)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.cv_summary(_fold_metrics(spark, data_dir), OOF_KEYS)


def model_selection_gate(spark: SparkSession, data_dir: str,
                         incumbent: str | float = "logistic_regression") -> DataFrame:
    summary = E.cv_summary(_fold_metrics(spark, data_dir), OOF_KEYS)
    return E.selection_gate(summary, ["run_id"], incumbent)


def pooled_vs_fold_ap(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = materialize(_oof(M.clean_scores(load_scores(spark, data_dir))))
    _, pooled_curve = _curve(clean, OOF_KEYS)
    pooled = M.ranking_metrics(pooled_curve, OOF_KEYS).select(
        *OOF_KEYS, F.col("average_precision").alias("pooled_ap"))
    hist, curve = _curve(clean.where(F.col("fold").isNotNull()), FOLD_KEYS)
    summary = E.cv_summary(E.fold_metrics(hist, curve, OOF_KEYS, "fold"), OOF_KEYS)
    mean = summary.where(F.col("metric") == "average_precision").select(
        *OOF_KEYS, F.col("mean").alias("mean_fold_ap"))
    out = join_null_safe(pooled, mean, OOF_KEYS, how="left")
    return out.withColumn("difference", F.col("pooled_ap") - F.col("mean_fold_ap"))


def _run_report(scored: DataFrame) -> DataFrame:
    distinct = materialize(M.distinct_rows(scored))
    clean = distinct.where(M.valid_score_row())
    hist, curve = _curve(clean, SET_KEYS)
    return E.run_report(scored, distinct, hist, curve, SET_KEYS)


def run_metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_report(load_scores(spark, data_dir))


def score_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.score_problems(load_scores(spark, data_dir))


def slice_metrics(spark: SparkSession, data_dir: str,
                  slices: tuple[str, ...] = SESSION_SPEC.slices) -> DataFrame:
    """Test-set metrics per scoring run, model, slice column and slice value."""
    test = M.clean_scores(load_scores(spark, data_dir)).where(F.col("split") == "test")
    sessions = read_table(spark, data_dir, "web_sessions").select("session_id", *slices)
    joined = join_large(test, sessions, "session_id")
    long = joined.select(
        "run_id", "model", "label", "score",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("slice_column"), F.col(c).alias("slice_value")) for c in slices
        ])).alias("s"),
    ).select("run_id", "model", "s.slice_column", "s.slice_value", "label", "score")
    keys = ["run_id", "model", "slice_column", "slice_value"]
    hist, curve = _curve(long, keys)
    ranking = M.ranking_metrics(curve, keys)
    point = M.with_rates(M.confusion_from_histogram(hist, keys, DEFAULT_THRESHOLD))
    out = join_null_safe(point, ranking, keys, how="left")
    n_rows = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    n_pos = F.col("tp") + F.col("fn")
    one_class = (n_pos == 0) | (n_pos == n_rows)
    return out.select(
        *keys, n_rows.alias("n_rows"), n_pos.alias("n_positive"),
        (n_pos / n_rows).alias("prevalence"),
        "tn", "fp", "fn", "tp", "precision", "recall", "f1",
        F.when(~one_class, F.col("average_precision")).alias("average_precision"),
        F.when(~one_class, F.col("roc_auc")).alias("roc_auc"),
        F.when(one_class, F.lit("one_class")).otherwise(F.lit("ok")).alias("status"),
    )


def label_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose label disagrees with the session target, or no session."""
    scored = M.distinct_rows(load_scores(spark, data_dir)).select(
        *SET_KEYS, "session_id", "label")
    sessions = session_labels(read_table(spark, data_dir, "web_sessions"), SESSION_SPEC)
    j = join_large(scored, sessions.withColumn("_known", F.lit(True)), "session_id", "left")
    known = F.col("_known").isNotNull()
    target = F.col("target_label")
    problems = F.array(
        F.when(~known, F.lit("unknown_session")),
        F.when(known & target.isNull(), F.lit("invalid_target")),
        F.when(F.col("label").isNull(), F.lit("null_label")),
        F.when(known & target.isNotNull() & F.col("label").isNotNull()
               & (target != F.col("label")), F.lit("label_mismatch")),
    )
    return j.select(
        *SET_KEYS, "session_id",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    ).distinct()


def membership_score_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that scored test sessions out of fold, or train sessions as test."""
    scored = load_scores(spark, data_dir).select(*SET_KEYS, "session_id").distinct()
    sessions = read_table(spark, data_dir, "web_sessions").select("session_id")
    membership = read_table(spark, data_dir, "frozen_membership")
    sides = attach_membership_frame(sessions, membership).withColumnRenamed("split", "side")
    j = join_large(scored, sides, "session_id", "left")
    side, split = F.col("side"), F.col("split")
    out = j.groupBy(*OOF_KEYS).agg(
        F.sum(F.when((split == "train_cv_oof") & (side == "test"), 1).otherwise(0)).cast("long")
        .alias("n_oof_on_test"),
        F.sum(F.when((split == "test") & (side == "train"), 1).otherwise(0)).cast("long")
        .alias("n_test_on_train"),
        F.sum(F.when(side.isNull() | side.isin("missing", "conflict"), 1).otherwise(0)).cast("long")
        .alias("n_unassigned"),
    )
    return out.withColumn(
        "leak_free", (F.col("n_oof_on_test") == 0) & (F.col("n_test_on_train") == 0))


def approx_threshold_table(spark: SparkSession, data_dir: str,
                           max_points: int = 1000) -> DataFrame:
    _, curve = _curve(M.clean_scores(load_scores(spark, data_dir)), SET_KEYS)
    return E.approx_curve(curve, SET_KEYS, max_points)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    out = E.binned_ranking(materialize(M.clean_scores(load_scores(spark, data_dir))), SET_KEYS)
    return out.select(*SET_KEYS, F.col("roc_auc").alias("approx_roc_auc"),
                      F.col("average_precision").alias("approx_average_precision"))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far out-of-fold scores are from probabilities, before and after recalibration.

    The calibrated score of every scored row is written to a table.
    """
    clean = materialize(_oof(M.clean_scores(load_scores(spark, data_dir))).where(F.col("fold").isNotNull()))
    fitted = C.calibrate_out_of_fold(clean, OOF_KEYS)
    clean.join(fitted.select(*FOLD_KEYS, "score", "calibrated"), [*FOLD_KEYS, "score"]).select(
        *FOLD_KEYS, "session_id", "label", "score", "calibrated").write.parquet(fresh_path(spark, "calibrated_scores"))
    return C.calibration_errors(fitted, OOF_KEYS)
