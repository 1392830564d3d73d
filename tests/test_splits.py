"""Exact, group-safe splits and folds, and fold-fitted statistics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from leakproof.operators import features as FE
from leakproof.operators import sessions as S
from leakproof.operators import splits as SP
from leakproof.plans import sessions
from leakproof.spec import SESSION_SPEC as SPEC


def _labelled(spark, data_dir):
    grouped = S.grouped_sessions(sessions.load_sessions(spark, data_dir), SPEC)
    return grouped.where(F.col("target_label").isNotNull())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_holdout_is_exact_group_safe_and_repeatable(spark, request, folder):
    rows = _labelled(spark, request.getfixturevalue(folder))
    groups = SP.group_table(rows, SPEC.key, SPEC.seed, "drop")
    kept = rows.join(groups.select("group_id"), "group_id", "left_semi")
    split = SP.stratified_group_holdout(rows, SPEC.key, 0.2, SPEC.seed, "drop")
    joined = kept.join(split, SPEC.key)
    # Per label, test holds exactly round-half-even(0.2 x rows of the label).
    for r in joined.groupBy("target_label").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).alias("t")).collect():
        assert r["t"] == SP.round_half_even(0.2 * r["n"]), r
    # Every group lies wholly on one side.
    assert joined.groupBy("group_id").agg(F.count_distinct("split").alias("s")).where(
        "s > 1").count() == 0
    # Row order and partitioning do not matter.
    again = SP.stratified_group_holdout(rows.repartition(5, F.rand(3)), SPEC.key, 0.2,
                                        SPEC.seed, "drop")
    assert split.exceptAll(again).count() == 0 and again.exceptAll(split).count() == 0


def test_holdout_quotas_exact_or_refused():
    # Groups of sizes 3, 3 and 2: 4 rows cannot be taken whole, 5 can.
    with pytest.raises(SP.SplitError):
        SP.holdout_quotas({3: 2, 2: 1}, 4, 0.5)
    quotas = SP.holdout_quotas({3: 2, 2: 1}, 5, 0.5)
    assert sum(size * n for size, n in quotas.items()) == 5
    assert all(n <= {3: 2, 2: 1}[size] for size, n in quotas.items())


def greedy_counts(hist: dict[bool, dict[int, int]], k: int) -> list[tuple[int, int]]:
    """One-at-a-time greedy placement: labels ascending, sizes descending,
    each group to the fold with the fewest rows of its label, then fewest
    rows, then the lowest index.  Returns per-fold (negatives, positives)."""
    own = {lab: [0] * k for lab in hist}
    total = [0] * k
    for lab in sorted(hist):
        for size in sorted(hist[lab], reverse=True):
            for _ in range(hist[lab][size]):
                j = min(range(k), key=lambda f: (own[lab][f], total[f], f))
                own[lab][j] += size
                total[j] += size
    return sorted((own.get(False, [0] * k)[f], own.get(True, [0] * k)[f]) for f in range(k))


def quota_counts(hist: dict[bool, dict[int, int]], k: int) -> list[tuple[int, int]]:
    neg, pos = [0] * k, [0] * k
    for label, size, fold, lo, hi in SP.fold_quotas(hist, k):
        (pos if label else neg)[fold] += size * (hi - lo)
    return sorted(zip(neg, pos))


def test_fold_quotas_equal_greedy_placement():
    rng = random.Random(11)
    for _ in range(300):
        hist = {lab: {s: rng.randint(1, 9) for s in rng.sample(range(1, 8), rng.randint(1, 4))}
                for lab in (False, True)}
        k = rng.randint(2, 6)
        assert quota_counts(hist, k) == greedy_counts(hist, k), (hist, k)


def test_fold_quotas_published_counts():
    # Single-row groups: 8,338 negatives and 1,526 positives in 5 folds.
    counts = quota_counts({False: {1: 8338}, True: {1: 1526}}, 5)
    assert sorted(n for n, _ in counts) == [1667, 1667, 1668, 1668, 1668]
    assert sorted(p for _, p in counts) == [305, 305, 305, 305, 306]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_kfold_matches_greedy_and_is_group_safe(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train = sessions.train_groups(spark, data_dir)
    folds = sessions.stratified_group_kfold(spark, data_dir)
    groups = SP.group_table(train, SPEC.key, SPEC.seed, "drop")
    hist = SP.size_histogram(groups)
    placed = train.join(folds, SPEC.key)
    got = sorted((r["neg"], r["pos"]) for r in placed.groupBy("fold").agg(
        F.sum(F.when(~F.col("target_label"), 1).otherwise(0)).alias("neg"),
        F.sum(F.when(F.col("target_label"), 1).otherwise(0)).alias("pos")).collect())
    assert got == greedy_counts(hist, SPEC.folds)
    assert placed.groupBy("group_id").agg(F.count_distinct("fold").alias("n")).where(
        "n > 1").count() == 0
    checks = {r["check"]: r["ok"] for r in sessions.fold_validation(spark, data_dir).collect()}
    assert checks.get("crossing_group", True) and checks.get("test_rows", True)


def test_fitted_statistics_ignore_the_held_out_fold(spark, sf001):
    from leakproof.plans.modeling import training_rows
    train = training_rows(spark, sf001)
    base = {(r["fold"], r["column_name"]): r["median"]
            for r in FE.fold_medians(train, SPEC.numeric, SPEC.folds).collect()}
    # Replace every value of fold 0 with a huge number: the statistics fitted
    # for fold 0 (on the other folds) must not move; the others may.
    changed = train.select(*[
        F.when(F.col("fold") == 0, F.lit(1e9)).otherwise(F.col(c)).alias(c)
        if c in SPEC.numeric else F.col(c) for c in train.columns])
    after = {(r["fold"], r["column_name"]): r["median"]
             for r in FE.fold_medians(changed, SPEC.numeric, SPEC.folds).collect()}
    assert all(after[(0, c)] == base[(0, c)] for c in SPEC.numeric)
    assert any(after[(f, c)] != base[(f, c)] for f in range(1, SPEC.folds) for c in SPEC.numeric)


@pytest.mark.parametrize("job", [
    sessions.approx_group_count, sessions.holdout_leakage, sessions.stratified_group_holdout])
def test_no_session_table_is_sent_whole_to_every_task(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert "SortMergeJoin" in plan
    assert not [line for line in joins if SPEC.key in line or "group_id" in line]
