"""Cross-validation summaries, the selection gate and per-run reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if, join_null_safe, safe_div
from leakproof.operators import metrics as M
from leakproof.spec import DEFAULT_THRESHOLD, GATE_MARGIN
from leakproof.workspace import materialize

FOLD_METRICS = ("average_precision", "roc_auc", "balanced_accuracy")


def fold_metrics(hist: DataFrame, curve: DataFrame, keys: Sequence[str],
                 fold_col: str = "fold") -> DataFrame:
    """Per set and fold: rows, positives, AP, ROC-AUC and balanced accuracy.

    Balanced accuracy counts ``score > 0.5`` as positive (strict), the way a
    class prediction from a probability does.  ``hist`` and ``curve`` are
    grouped by ``keys + [fold_col]``.
    """
    by = [*keys, fold_col]
    ranking = M.ranking_metrics(curve, by)
    strict = M.confusion_from_histogram(hist, by, DEFAULT_THRESHOLD, inclusive=False)
    tp, tn, fn, fp = (F.col(c) for c in ("tp", "tn", "fn", "fp"))
    strict = strict.select(
        *by,
        (tp + tn + fn + fp).alias("n_rows"),
        M.balanced_accuracy(tp, tn, tp + fn, tn + fp).alias("balanced_accuracy"),
    )
    out = join_null_safe(strict, ranking, by, how="left")
    return out.select(
        *by, "n_rows", F.col("n_positive").cast("long").alias("n_positive"),
        "average_precision", "roc_auc", "balanced_accuracy",
    )


def cv_summary(folds: DataFrame, keys: Sequence[str],
               metrics: Sequence[str] = FOLD_METRICS) -> DataFrame:
    """Unweighted mean and population deviation of each metric over folds."""
    long = folds.select(
        *keys,
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics
        ])).alias("m"),
    ).select(*keys, "m.metric", "m.value")
    return long.groupBy(*keys, "metric").agg(
        F.count("value").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
    )


def selection_gate(summary: DataFrame, run_keys: Sequence[str] = ("run_id",),
                   incumbent: str | float = "logistic_regression",
                   margin: float = GATE_MARGIN) -> DataFrame:
    """Accept a challenger only if its mean AP >= the incumbent's + margin.

    ``incumbent`` is a model name (its mean AP in the same run is the bar) or a
    fixed AP value that applies to every run.
    """
    run_keys = list(run_keys)
    ap = summary.where(F.col("metric") == "average_precision").select(
        *run_keys, "model", F.col("mean").alias("challenger_ap"))
    if isinstance(incumbent, str):
        bar = ap.where((F.col("model") == incumbent) & F.col("challenger_ap").isNotNull()).select(
            *run_keys, F.col("challenger_ap").alias("incumbent_ap"))
        challengers = ap.where(F.col("model") != incumbent)
        joined = join_null_safe(challengers, bar, run_keys)
    else:
        joined = ap.withColumn("incumbent_ap", F.lit(float(incumbent)))
    accepted = F.when(
        F.col("challenger_ap").isNotNull(),
        F.col("challenger_ap") >= F.col("incumbent_ap") + F.lit(margin),
    )
    return joined.select(*run_keys, "model", "challenger_ap", "incumbent_ap",
                         accepted.alias("accepted"))


def run_report(scored: DataFrame, distinct: DataFrame, hist: DataFrame, curve: DataFrame,
               keys: Sequence[str] = M.SET_KEYS) -> DataFrame:
    """One evaluation line per set: counts, ranking metrics, the 0.5 point."""
    keys = list(keys)
    totals = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    valid = M.valid_score_row()
    dist = distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_distinct"),
        count_if(~valid).alias("n_invalid"),
        count_if(valid & ((F.col("score") < 0) | (F.col("score") > 1))).alias("n_out_of_range"),
        count_if(valid & F.col("label")).alias("n_positive"),
        count_if(valid & ~F.col("label")).alias("n_negative"),
    )
    ranking = M.ranking_metrics(curve, keys).select(*keys, "average_precision", "roc_auc")
    point = M.with_rates(M.confusion_from_histogram(hist, keys, DEFAULT_THRESHOLD)).select(
        *keys, "precision", "recall", "f1")
    out = join_null_safe(totals, dist, keys)
    out = join_null_safe(out, ranking, keys, how="left")
    out = join_null_safe(out, point, keys, how="left")
    zero = F.lit(0.0)
    return out.select(
        *keys, "n_rows", (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"),
        "n_invalid", "n_out_of_range", "n_positive", "n_negative",
        "average_precision", "roc_auc",
        F.coalesce("precision", zero).alias("precision"),
        F.coalesce("recall", zero).alias("recall"),
        F.coalesce("f1", zero).alias("f1"),
    )


def score_problems(scored: DataFrame, folds: int = 5) -> DataFrame:
    """Every distinct scored row a metric job must refuse, with each reason."""
    copies = scored.groupBy(*scored.columns).agg(F.count(F.lit(1)).alias("n_copies"))
    s, fold, split = F.col("score"), F.col("fold"), F.col("split")
    finite = M.is_finite(s)
    reasons = [
        (F.col("label").isNull(), "null_label"),
        (s.isNull(), "null_score"),
        (s.isNotNull() & F.isnan(s), "nan_score"),
        (s.isNotNull() & (F.abs(s) == F.lit(float("inf"))), "infinite_score"),
        (finite & ((s < 0) | (s > 1)), "out_of_range"),
        (F.col("n_copies") > 1, "repeated_row"),
        (((split == "train_cv_oof") & (fold.isNull() | (fold < 0) | (fold >= folds)))
         | ((split == "test") & fold.isNotNull()), "fold_mismatch"),
    ]
    arr = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in reasons]),
        lambda r: r.isNotNull(),
    )
    return copies.select(
        "run_id", "model", "split", "session_id", F.explode(arr).alias("reason"), "n_copies")


def flagged_rows(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD):
    """Decide each row with a finite score; return (decided, quarantine)."""
    finite = M.is_finite(F.col("score"))
    decided = scored.where(finite).select(
        "run_id", "model", "split", "session_id", "score",
        (F.col("score") >= F.lit(threshold)).alias("flagged"))
    quarantine = scored.where(~finite)
    return decided, quarantine


def approx_curve(curve: DataFrame, keys: Sequence[str], max_points: int = 1000) -> DataFrame:
    """At most ``max_points`` cut points per set from the exact curve.

    A distinct score is kept if it is the highest or lowest of its set or if
    the number of flagged rows crosses a multiple of ``n / (max_points - 3)``
    there; so fewer than 0.2% of the rows (plus one tied score) fall between
    consecutive cut points.
    """
    n = F.col("n_pos") + F.col("n_neg")
    step = n.cast("double") / F.lit(max_points - 3)
    flagged = F.col("tp") + F.col("fp")
    before = flagged - F.col("pos") - F.col("neg")
    keep = (before == 0) | (flagged == n) | (F.floor(flagged / step) > F.floor(before / step))
    kept = curve.where(keep)
    return M.with_rates(kept.select(*keys, "threshold", *M.COUNT_COLS)).select(
        *keys, "threshold", *M.COUNT_COLS, "precision", "recall", "f2")


def binned_ranking(clean: DataFrame, keys: Sequence[str], bins: int = 512) -> DataFrame:
    """Approximate AP and ROC-AUC per set from bins of equal row counts.

    The bin edges are approximate quantiles of the positives' and of the
    negatives' scores, so a bin holds about ``1 / bins`` of either class however
    the scores are spread.  A score equal to an edge has a bin of its own, which
    keeps scores that many rows share exact; other scores in one bin count as
    tied.
    """
    keys = list(keys)
    shares = [k / bins for k in range(bins + 1)]
    edges = clean.groupBy(*keys).agg(*(
        F.coalesce(F.percentile_approx(F.when(of_class, F.col("score")), shares),
                   F.array().cast("array<double>")).alias(name)
        for name, of_class in (("_pos", F.col("label")), ("_neg", ~F.col("label")))
    )).select(*keys, F.array_sort(F.array_distinct(F.concat("_pos", "_neg"))).alias("_edges"))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range((2 * bins + 2).bit_length()))))

    def further(at: Column, step: Column) -> Column:
        edge = F.get("_edges", at + step - 1)
        return F.when(edge <= F.col("score"), at + step).otherwise(at)

    # Binary search for the number of edges that are not above the score.
    found = join_null_safe(M.score_histogram(clean, keys), edges, keys).withColumn(
        "_at", F.aggregate(steps, F.lit(0), further))
    inside = (F.get("_edges", F.col("_at") - 1) < F.col("score")).cast("int")
    binned = found.select(
        *keys, (2 * F.col("_at") + F.coalesce(inside, F.lit(0))).cast("double").alias("score"),
        "pos", "neg",
    ).groupBy(*keys, "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    curve = M.score_curve(materialize(binned), keys, n_buckets=16)
    return M.ranking_metrics(curve, keys)
