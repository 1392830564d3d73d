"""Preprocessing fitted per fold, against the same rules worked out row by row."""

from __future__ import annotations

import random
from collections import Counter
from statistics import fmean, median, pstdev

from pyspark.sql import functions as F

from leakproof.operators import features as FE

K = 3


def folded_rows(n: int = 90) -> list[tuple]:
    rng = random.Random(5)
    rows = [(k, k % K, k % 2 == 0, rng.choice([None, 1.0, 2.5, 9.0, -4.0]), rng.choice([None, "b", "a", "é", "Z", "a b"]))
            for k in range(n)]
    # Categories of one fold only: unknown to the statistics of that fold.
    return rows + [(n + f, f, True, 0.5, f"only{f}") for f in range(K)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, fold int, label boolean, size double, kind string")


def expected(rows, fold):
    """Vocabulary, and the feature values of every row, under one fold's fit rows."""
    fit = [r for r in rows if r[1] != fold]
    middle = median(r[3] for r in fit if r[3] is not None)
    sizes = [middle if r[3] is None else r[3] for r in fit]
    counts = Counter(r[4] for r in fit if r[4] is not None)
    mode = min(counts, key=lambda c: (-counts[c], c))
    known = sorted(counts)
    return known, {r[0]: [((middle if r[3] is None else r[3]) - fmean(sizes)) / pstdev(sizes),
                          *(float((r[4] or mode) == c) for c in known)] for r in rows}


def test_vectors_and_long_values_follow_the_fit_rows(spark):
    rows = folded_rows()
    train = frame(spark, rows)
    prep = FE.FoldPreprocessor.fit(train, ["size"], ["kind"], K)
    encoded = prep.encode(train)
    for fold in range(K):
        known, want = expected(rows, fold)
        vocabulary = prep.vocab.where(F.col("fold") == fold).orderBy("position").collect()
        assert [(r["category"], r["position"]) for r in vocabulary] == [(c, i) for i, c in enumerate(known)]
        got = {r["id"]: r["features"].toArray() for r in prep.with_features(encoded, fold).collect()}
        assert got.keys() == want.keys()
        assert all(abs(a - b) < 1e-12 for k in want for a, b in zip(got[k], want[k], strict=True))
        values = {(r["id"], r["feature"]): r["value"] for r in prep.feature_values(train, "id", fold).collect()}
        names = ["size", *(f"kind={c}" for c in known)]
        assert values.keys() == {(k, name) for k in want for name in names}
        assert all(abs(values[k, name] - x) < 1e-12 for k in want for name, x in zip(names, want[k]))


def test_one_pass_gives_each_row_the_values_of_its_own_fold(spark):
    rows = folded_rows()
    train = frame(spark, rows)
    prep = FE.FoldPreprocessor.fit(train, ["size"], ["kind"], K)
    values = prep.feature_values(train, "id", F.col("fold"))
    got = {(r["fold"], r["id"], r["feature"]): r["value"] for r in values.collect()}
    want = {(f, r["id"], r["feature"]): r["value"] for f in range(K)
            for r in prep.feature_values(train.where(F.col("fold") == f), "id", f).collect()}
    assert got == want and len({k[1] for k in got}) == len(rows)


def test_scaling_reads_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        read.add(1)
        return float(x)

    train = spark.range(40).select((F.col("id") % 2).cast("int").alias("fold"), counted("id").alias("x"))
    medians = FE.fold_medians(train, ["x"], 2)
    before = read.value
    assert len(FE.fold_scaling(train, ["x"], medians, 2).collect()) == 2
    assert read.value - before == 40
