"""Threshold and ranking metrics of scored rows, grouped by any keys.

Every function takes rows with a boolean ``label`` and a double ``score`` plus
grouping ``keys`` (a scoring run, a fold, a slice ...), so one job serves all
sets at once.  Ranking metrics come from the *score curve*: one row per set and
distinct score with running counts of positives and negatives at or above it,
built with the bucketed running sum, never with a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if, join_null_safe, safe_div
from leakproof.operators.cumulative import quantile_bucket, running_sum
from leakproof.spec import DEFAULT_THRESHOLD, FBETA, RECALL_FLOORS

SET_KEYS = ("run_id", "model", "split")
COUNT_COLS = ("tn", "fp", "fn", "tp")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_score_row() -> Column:
    """A row a metric may use: a label and a finite score."""
    return F.col("label").isNotNull() & is_finite(F.col("score"))


def distinct_rows(scored: DataFrame) -> DataFrame:
    """Exact repeated rows counted once."""
    return scored.dropDuplicates()


def clean_scores(scored: DataFrame) -> DataFrame:
    """Distinct rows with a label and a finite score."""
    return distinct_rows(scored).where(valid_score_row())


def decision(threshold: float, inclusive: bool = True) -> Column:
    s = F.col("score")
    return s >= F.lit(threshold) if inclusive else s > F.lit(threshold)


def confusion_counts(rows: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD,
                     inclusive: bool = True, with_dropped: bool = False) -> DataFrame:
    """tn, fp, fn, tp per set at ``threshold`` (``score >= t`` unless not inclusive).

    With ``with_dropped`` the input is the distinct rows, invalid rows included;
    they are left out of the counts and reported as ``n_dropped``.
    """
    ok = valid_score_row() if with_dropped else F.lit(True)
    flag = decision(threshold, inclusive)
    label = F.col("label")
    aggs = [
        count_if(ok & ~label & ~flag).alias("tn"),
        count_if(ok & ~label & flag).alias("fp"),
        count_if(ok & label & ~flag).alias("fn"),
        count_if(ok & label & flag).alias("tp"),
    ]
    if with_dropped:
        aggs.append(count_if(~ok).alias("n_dropped"))
    return rows.groupBy(*keys).agg(*aggs)


def fbeta(tp: Column, fp: Column, positives: Column, beta: float) -> Column:
    """F-beta as one division of counts: (1+b^2) tp / (b^2 P + tp + fp)."""
    b2 = beta * beta
    return safe_div(F.lit(1 + b2) * tp, F.lit(b2) * positives + tp + fp)


def balanced_accuracy(tp: Column, tn: Column, positives: Column, negatives: Column) -> Column:
    tpr = tp.cast("double") / positives
    tnr = tn.cast("double") / negatives
    return (
        F.when((positives > 0) & (negatives > 0), (tpr + tnr) / 2)
        .when(positives > 0, tpr)
        .when(negatives > 0, tnr)
    )


def with_rates(df: DataFrame) -> DataFrame:
    """Add precision, recall, f1, f2, balanced_accuracy, n_flagged, flag_rate
    to rows carrying tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLS)
    pos, neg = tp + fn, tn + fp
    return df.select(
        "*",
        safe_div(tp, tp + fp).alias("precision"),
        safe_div(tp, pos).alias("recall"),
        safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        fbeta(tp, fp, pos, FBETA).alias("f2"),
        balanced_accuracy(tp, tn, pos, neg).alias("balanced_accuracy"),
        (tp + fp).alias("n_flagged"),
        safe_div(tp + fp, pos + neg).alias("flag_rate"),
    )


def score_histogram(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Positives and negatives per set and distinct score (ties form one row).

    This is a partial-then-final aggregation, so a hot set is combined map-side;
    every later metric reads this table instead of the rows.
    """
    return clean.groupBy(*keys, "score").agg(
        count_if(F.col("label")).alias("pos"), count_if(~F.col("label")).alias("neg")
    )


def confusion_from_histogram(hist: DataFrame, keys: Sequence[str],
                             threshold: float = DEFAULT_THRESHOLD,
                             inclusive: bool = True) -> DataFrame:
    """tn, fp, fn, tp per set at ``threshold`` from the score histogram."""
    flag = decision(threshold, inclusive)
    return hist.groupBy(*keys).agg(
        F.sum(F.when(~flag, F.col("neg")).otherwise(0)).cast("long").alias("tn"),
        F.sum(F.when(flag, F.col("neg")).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~flag, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(flag, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
    )


def score_curve(hist: DataFrame, keys: Sequence[str], n_buckets: int = 256) -> DataFrame:
    """One row per set and distinct score, highest first.

    Columns: keys, ``threshold`` (the score), ``pos`` and ``neg`` at that score,
    ``tp`` and ``fp`` (rows with score >= threshold), ``n_pos`` and ``n_neg``
    of the set, and the derived ``tn`` and ``fn``.  ``hist`` comes from
    :func:`score_histogram` and should be persisted, as it is read four times.
    """
    keys = list(keys)
    at_score = quantile_bucket(hist, "score", n_buckets)
    cum = running_sum(at_score, keys, ["score"], ["pos", "neg"], descending=True)
    totals = hist.groupBy(*keys).agg(
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg")
    )
    curve = join_null_safe(cum, totals, keys)
    return curve.select(
        *keys,
        F.col("score").alias("threshold"),
        F.col("pos").cast("long").alias("pos"),
        F.col("neg").cast("long").alias("neg"),
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        "n_pos", "n_neg",
    ).withColumns({
        "fn": F.col("n_pos") - F.col("tp"),
        "tn": F.col("n_neg") - F.col("fp"),
    })


def ranking_metrics(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Step-wise average precision and exact ROC-AUC per set from the curve.

    AP = sum over distinct scores of pos/P * tp/(tp+fp); AUC counts a
    positive above a negative as 1 and a tie as 1/2:
    sum over scores of neg * (tp - pos/2) / (P * N).
    """
    agg = curve.groupBy(*keys).agg(
        F.max("n_pos").alias("n_positive"),
        F.max("n_neg").alias("n_negative"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"),
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_auc"),
    )
    p, n = F.col("n_positive"), F.col("n_negative")
    return agg.select(
        *keys, "n_positive", "n_negative",
        F.when(p > 0, F.col("_ap") / p).alias("average_precision"),
        F.when((p > 0) & (n > 0), F.col("_auc") / (p.cast("double") * n)).alias("roc_auc"),
    )


def threshold_table(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All threshold metrics at each distinct score of each set."""
    return with_rates(curve.select(*keys, "threshold", *COUNT_COLS)).select(
        *keys, "threshold", *COUNT_COLS, "precision", "recall", "f1", "f2",
        "balanced_accuracy", "n_flagged", "flag_rate",
    )


_POINT_COLS = ("threshold", "tn", "fp", "fn", "tp", "precision", "recall", "f2")


def best_fbeta(curve: DataFrame, hist: DataFrame, keys: Sequence[str],
               extra_threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per set, the threshold with the best F2 (ties: recall, precision, threshold).

    The curve's distinct scores are the candidates, plus ``extra_threshold``
    with its own counts.  The arg-max is a ``max(struct)`` aggregate, which
    combines map-side, so a hot set costs no more than a small one.
    """
    keys = list(keys)
    extra = confusion_from_histogram(hist, keys, extra_threshold).withColumn(
        "threshold", F.lit(extra_threshold).cast("double"))
    cands = curve.select(*keys, "threshold", *COUNT_COLS).unionByName(
        extra.select(*keys, "threshold", *COUNT_COLS))
    rated = with_rates(cands)
    best = rated.groupBy(*keys).agg(
        F.max(F.struct("f2", "recall", "precision", "threshold", "tn", "fp", "fn", "tp")).alias("b"))
    return best.select(*keys, *[F.col(f"b.{c}").alias(c) for c in _POINT_COLS])


def recall_points(curve: DataFrame, keys: Sequence[str],
                  floors: Sequence[float] = RECALL_FLOORS) -> DataFrame:
    """Per set and recall floor, the best-precision threshold reaching it.

    Each curve row is repeated once per floor it reaches (at most three), then
    reduced with ``max(struct(precision, threshold, ...))``.  Sets with no
    qualifying row get a row of nulls for that floor.
    """
    keys = list(keys)
    rated = with_rates(curve.select(*keys, "threshold", *COUNT_COLS))
    floor_arr = F.array(*[F.lit(float(f)) for f in floors])
    reached = rated.withColumn(
        "recall_floor", F.explode(F.filter(floor_arr, lambda f: F.col("recall") >= f)))
    best = reached.groupBy(*keys, "recall_floor").agg(
        F.max(F.struct("precision", "threshold", "tn", "fp", "fn", "tp", "recall", "f2")).alias("b"))
    best = best.select(*keys, "recall_floor", *[F.col(f"b.{c}").alias(c) for c in _POINT_COLS])
    sets = curve.select(*keys).distinct().withColumn("recall_floor", F.explode(floor_arr))
    return join_null_safe(sets, best, [*keys, "recall_floor"], how="left")


def point_at(hist: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """The operating point at a fixed threshold (score >= t)."""
    counts = confusion_from_histogram(hist, keys, threshold).withColumn(
        "threshold", F.lit(threshold).cast("double"))
    return with_rates(counts).select(*keys, *_POINT_COLS)


def operating_points(curve: DataFrame, hist: DataFrame, keys: Sequence[str],
                     floors: Sequence[float] = RECALL_FLOORS) -> DataFrame:
    """Default (0.5), best-F2 and recall-floor points, with pooled AP and AUC."""
    keys = list(keys)
    default = point_at(hist, keys, DEFAULT_THRESHOLD).withColumn("point", F.lit("default"))
    best = best_fbeta(curve, hist, keys).withColumn("point", F.lit("best_f2"))
    floors_df = recall_points(curve, keys, floors).withColumn(
        "point", F.concat(F.lit("recall_"), F.format_number(F.col("recall_floor"), 1)))
    points = default.unionByName(best).unionByName(floors_df.drop("recall_floor"))
    ranking = ranking_metrics(curve, keys).select(
        *keys,
        F.col("average_precision").alias("pooled_average_precision"),
        F.col("roc_auc").alias("pooled_roc_auc"),
    )
    return join_null_safe(points, ranking, keys, how="left").select(
        *keys, "point", *_POINT_COLS, "pooled_average_precision", "pooled_roc_auc")
