"""Fold-fitted preprocessing, out-of-fold models and their evaluation runs.

Training rows are the sessions whose normalized membership side is ``train``
and whose values cast cleanly; folds come from the group-safe k-fold
assignment.  Every statistic and model of fold ``f`` sees only rows with
``fold != f``; test rows never enter a fit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.frames import join_large, join_null_safe, require_empty
from leakproof.operators import evaluation as E
from leakproof.operators import features as FE
from leakproof.operators import metrics as M
from leakproof.operators import models as MD
from leakproof.operators import sessions as S
from leakproof.operators.membership import attach_membership_frame
from leakproof.operators.stored_model import fit_and_store, score_with_stored
from leakproof.plans import sessions as P
from leakproof.spec import DEFAULT_THRESHOLD, SESSION_SPEC
from leakproof.workspace import fresh_path, materialize

SPEC = SESSION_SPEC
KEY = SPEC.key
K = SPEC.folds


def training_rows(spark: SparkSession, data_dir: str,
                  membership: DataFrame | None = None) -> DataFrame:
    """Typed train rows with their fold, persisted; folds validated first.

    ``membership`` defaults to the stored ``frozen_membership`` table.
    """
    folds = P.fold_assignment(spark, data_dir, "drop", membership)
    checks = P.SP.fold_checks(folds, P.sessions_with_split(spark, data_dir, membership=membership),
                              KEY, K)
    require_empty(checks.where(~F.col("ok") & F.col("check").isin(
        "repeated", "out_of_range", "empty_fold", "one_class_fold", "crossing_group",
        "test_rows")), "fold validation")
    typed, _ = S.typed_frame(P.load_sessions(spark, data_dir), SPEC)
    return materialize(join_large(folds, typed, KEY))


def preprocessor(train: DataFrame) -> FE.FoldPreprocessor:
    return FE.FoldPreprocessor.fit(train, SPEC.numeric, SPEC.categorical, K)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.fold_medians(training_rows(spark, data_dir), SPEC.numeric, K)


def approx_median_impute(spark: SparkSession, data_dir: str,
                         accuracy: int = 10000) -> DataFrame:
    """Per-fold approximate medians: one row per fold and column.

    Each row is exploded once per fold it is a fit row of, then one grouped
    ``percentile_approx`` (a mergeable sketch, rank error 1/accuracy) runs
    over all folds and columns.
    """
    train = training_rows(spark, data_dir)
    fit = train.select(
        F.explode(F.filter(F.array(*[F.lit(f) for f in range(K)]),
                           lambda f: f != F.col("fold"))).alias("fit_fold"),
        *SPEC.numeric,
    )
    cells = fit.select(
        F.col("fit_fold").cast("int").alias("fold"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
            for c in SPEC.numeric])).alias("cell"),
    ).select("fold", "cell.column_name", "cell.value").where(F.col("value").isNotNull())
    return cells.groupBy("fold", "column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    medians = FE.fold_medians(train, SPEC.numeric, K)
    return FE.fold_scaling(train, SPEC.numeric, medians, K)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.fold_modes(training_rows(spark, data_dir), SPEC.categorical, K)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_rows(spark, data_dir)
    modes = FE.fold_modes(train, SPEC.categorical, K)
    return FE.fold_vocabulary(train, SPEC.categorical, modes, K)


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form feature values of each validation row under its fold's fit."""
    train = training_rows(spark, data_dir)
    return preprocessor(train).feature_values(train, KEY, F.col("fold"))


def _scores(train: DataFrame, model: str, forest: MD.ForestSettings) -> DataFrame:
    if model == "prior":
        return MD.prior_scores(train, KEY, K)
    prep = preprocessor(train)
    if model == "logistic_regression":
        return MD.logistic_scores(train, prep, KEY, K)
    return MD.forest_scores(train, prep, KEY, K, forest)


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(training_rows(spark, data_dir), "prior", MD.ForestSettings())


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scores(training_rows(spark, data_dir), "logistic_regression", MD.ForestSettings())


def random_forest(spark: SparkSession, data_dir: str,
                  forest: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    return _scores(training_rows(spark, data_dir), "random_forest", forest)


MODELS = ("prior", "logistic_regression", "random_forest")


def oof_score_table(spark: SparkSession, data_dir: str,
                    forest: MD.ForestSettings = MD.ForestSettings(),
                    membership: DataFrame | None = None) -> DataFrame:
    """One out-of-fold score per train row and model, written and re-read."""
    train = training_rows(spark, data_dir, membership)
    prep = preprocessor(train)
    parts = [
        MD.prior_scores(train, KEY, K).withColumn("model", F.lit("prior")),
        MD.logistic_scores(train, prep, KEY, K).withColumn("model", F.lit("logistic_regression")),
        MD.forest_scores(train, prep, KEY, K, forest).withColumn("model", F.lit("random_forest")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "model", KEY, F.col("fold").cast("int").alias("fold"), "label", "score")
    path = fresh_path(spark, "oof_scores")
    out.write.parquet(path)
    return spark.read.parquet(path)


def oof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return oof_score_table(spark, data_dir)


def model_comparison_run(spark: SparkSession, data_dir: str, incumbent: str = "logistic_regression",
                         forest: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    """Per model and fold: rows, positives, AP, ROC-AUC, balanced accuracy.

    The summary and the selection gate are written beside the fold metrics.
    """
    scores = oof_score_table(spark, data_dir, forest)
    keys = ["model", "fold"]
    hist = materialize(M.score_histogram(scores, keys))
    curve = materialize(M.score_curve(hist, keys))
    folds = materialize(E.fold_metrics(hist, curve, ["model"], "fold"))
    summary = E.cv_summary(folds, ["model"])
    gate = E.selection_gate(summary.withColumn("run_id", F.lit("cv")), ["run_id"], incumbent)
    base = fresh_path(spark, "model_comparison")
    folds.write.parquet(base + "/fold_metrics")
    summary.write.parquet(base + "/summary")
    gate.drop("run_id").write.parquet(base + "/gate")
    return folds.select("model", F.col("fold").cast("int"), F.col("n_rows").cast("long"),
                        "n_positive", "average_precision", "roc_auc", "balanced_accuracy")


_HOLDOUT_SCHEMA = (
    "slice_column string, slice_value string, n_rows bigint, n_positive bigint, tn bigint, "
    "fp bigint, fn bigint, tp bigint, precision double, recall double, f1 double, "
    "average_precision double, roc_auc double")


def forest_fit(settings: MD.ForestSettings) -> Callable[[DataFrame], Model]:
    return lambda rows: MD.forest_model(rows, settings, KEY)


def holdout_evaluation(spark: SparkSession, data_dir: str,
                       forest: MD.ForestSettings = MD.ForestSettings(),
                       membership: DataFrame | None = None) -> DataFrame:
    """Freeze and verify a split, fit once on train, score test once, by slice.

    If any frozen-split check fails the job stops: nothing is fitted and the
    result is empty.  A caller that has verified its own ``membership`` can pass it.
    """
    if membership is None:
        sessions, membership, verified = P.freeze_usable_rows(P.load_sessions(spark, data_dir), SPEC)
        if not verified:
            return spark.createDataFrame([], _HOLDOUT_SCHEMA)
    else:
        sessions = P.load_sessions(spark, data_dir)
    typed, _ = S.typed_frame(sessions, SPEC)
    rows = materialize(join_large(typed, attach_membership_frame(sessions, membership, KEY), KEY))
    path = fresh_path(spark, "holdout_model")
    fit_and_store(rows.where("split = 'train'"), SPEC.numeric, SPEC.categorical, forest_fit(forest), path)
    scored = materialize(score_with_stored(
        rows.where("split = 'test'"), SPEC.numeric, SPEC.categorical, path).select(KEY, "label", *SPEC.slices, "score"))
    long = scored.select(
        "label", "score",
        F.explode(F.array(
            F.struct(F.lit("all").alias("slice_column"), F.lit("all").alias("slice_value")),
            *[F.struct(F.lit(c).alias("slice_column"), F.col(c).alias("slice_value"))
              for c in SPEC.slices])).alias("s"),
    ).select("s.slice_column", "s.slice_value", "label", "score")
    keys = ["slice_column", "slice_value"]
    hist = materialize(M.score_histogram(long, keys))
    curve = M.score_curve(hist, keys)
    ranking = M.ranking_metrics(curve, keys)
    point = M.with_rates(M.confusion_from_histogram(hist, keys, DEFAULT_THRESHOLD))
    out = join_null_safe(point, ranking, keys, how="left")
    n_rows = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    n_pos = F.col("tp") + F.col("fn")
    two = (n_pos > 0) & (n_pos < n_rows)
    result = out.select(
        *keys, n_rows.alias("n_rows"), n_pos.alias("n_positive"), "tn", "fp", "fn", "tp",
        "precision", "recall", "f1",
        F.when(two, F.col("average_precision")).alias("average_precision"),
        F.when(two, F.col("roc_auc")).alias("roc_auc"))
    result = materialize(result)
    result.write.parquet(fresh_path(spark, "holdout_evaluation"))
    return result


def threshold_analysis_run(spark: SparkSession, data_dir: str,
                           forest: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    """Forest out-of-fold scores, the persisted curve and the operating points."""
    train = training_rows(spark, data_dir)
    prep = preprocessor(train)
    scores = MD.forest_scores(train, prep, KEY, K, forest).withColumn("model", F.lit("random_forest"))
    base = fresh_path(spark, "threshold_analysis")
    scores.write.parquet(base + "/oof_scores")
    scores = spark.read.parquet(base + "/oof_scores")
    keys = ["model"]
    hist = materialize(M.score_histogram(scores, keys))
    curve = M.score_curve(hist, keys)
    curve.write.parquet(base + "/curve")
    curve = spark.read.parquet(base + "/curve")
    points = M.operating_points(curve, hist, keys)
    points.write.parquet(base + "/points")
    return points.drop("model")


def score_new_sessions(spark: SparkSession, data_dir: str,
                       forest: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    """Score the sessions that the frozen split doesn't know, and flag likely purchases.

    The forest is fitted on all frozen training rows and stored; the threshold is
    the one with the best F2 on their out-of-fold scores.  A new session's target is
    never read: it may not have one yet.  New sessions whose features don't cast are
    written to a quarantine table, and the scores beside the stored model.
    """
    train = training_rows(spark, data_dir)
    scores = materialize(MD.forest_scores(train, preprocessor(train), KEY, K, forest)
                         .withColumn("model", F.lit("random_forest")))
    hist = materialize(M.score_histogram(scores, ["model"]))
    threshold = M.best_fbeta(M.score_curve(hist, ["model"]), hist, ["model"]).first()["threshold"]

    path = fresh_path(spark, "new_session_scores")
    fit_and_store(train, SPEC.numeric, SPEC.categorical, forest_fit(forest), f"{path}/fitted")
    sessions = P.load_sessions(spark, data_dir)
    new = attach_membership_frame(sessions, P.load_membership(spark, data_dir), KEY).where("split = 'missing'")
    typed, failing = S.typed_frame(join_large(sessions, new.select(KEY), KEY, "left_semi"), SPEC, labelled=False)
    failing.write.parquet(f"{path}/quarantine")
    score_with_stored(typed, SPEC.numeric, SPEC.categorical, f"{path}/fitted").select(
        KEY, "score", F.lit(threshold).cast("double").alias("threshold"),
        (F.col("score") >= threshold).alias("flagged")).write.parquet(f"{path}/scores")
    return spark.read.parquet(f"{path}/scores")
