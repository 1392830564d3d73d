"""Small hand-worked cases for typing, scaling, path and text rules, and folds."""

from __future__ import annotations

from pyspark.sql import functions as F

from leakproof.functions import text
from leakproof.operators import eventlog, evaluation, features, metrics, runlog, sessions
from leakproof.plans import sessions as jobs
from leakproof.sources.contract_csv import read_contract_csv


def test_scale_of_constant_and_large_values(spark):
    rows = [(k, k % 2, 0.1, 1e9 + k // 2 % 2) for k in range(8)]
    train = spark.createDataFrame(rows, "session_id long, fold int, a double, b double")
    medians = features.fold_medians(train, ["a", "b"], 2)
    got = {(r["fold"], r["column_name"]): r for r in
           features.fold_scaling(train, ["a", "b"], medians, 2).collect()}
    for fold in (0, 1):
        assert got[fold, "a"]["scale"] == 1.0 and abs(got[fold, "a"]["mean"] - 0.1) < 1e-15
        assert got[fold, "b"]["scale"] == 0.5 and got[fold, "b"]["mean"] == 1e9 + 0.5


def test_whole_numbers_keep_all_digits(spark):
    texts = ["9007199254740993", "12.0", "1e3", "1.5", "n/a", " ", "7",
             "1.00000000001", "10e-1", "15e-1", "-0.0", "1.25e2", "1e40", "+.5e1"]
    typed, failed = sessions.numeric_cell("v", True)
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select(typed, failed).collect()
    assert [r[0] for r in rows] == [9007199254740993, 12, 1000, None, None, None, 7,
                                     None, 1, None, 0, 125, None, 5]
    assert [r[1] for r in rows] == [False, False, False, True, True, False, False,
                                     True, False, True, False, False, True, False]


def test_placeholder_between_any_white_space(spark):
    texts = ["\tN/A\n", " ok ", "\u00a0", None]
    rows = spark.createDataFrame([(t,) for t in texts], "v string")
    assert [bool(r[0]) for r in rows.select(eventlog.good_text(F.col("v"))).collect()] == [
        False, True, False, False]


def test_only_leading_backslash_makes_a_run_path_absolute(spark, sf001):
    events = spark.read.parquet(f"{sf001}/run_events.parquet").limit(3)
    for path, bad in (("a\\b.py", 0), ("\\a.py", 3), ("c:/a.py", 3), ("a/b.py", 0)):
        own = events.withColumn("files_changed", F.array(F.lit(path)))
        assert runlog.event_rules(own).where("rule = 'path'").count() == bad


def test_doubled_quotes_are_decoded(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n"say ""hi"", now",1\n"ends in \\",2\n')
    got = read_contract_csv(spark, str(tmp_path / "a.csv"), ["x", "y"]).collect()
    assert sorted(map(tuple, got)) == [("ends in \\", "2"), ('say "hi", now', "1")]


def test_sessions_without_a_fold_are_exactly_those_left_out(spark, sf001):
    rows = jobs.train_groups(spark, sf001)
    folded = jobs.fold_assignment(spark, sf001, "drop").select("session_id")
    left = jobs.left_out_sessions(rows).select("session_id")
    assert left.count() > 0
    assert sorted(r[0] for r in rows.select("session_id").exceptAll(folded).collect()) == sorted(
        r[0] for r in left.collect())


def test_binned_ranking_stays_close_however_scores_are_spread(spark):
    k = F.col("id")
    noise = F.pmod(F.xxhash64("id"), F.lit(1_000_003)) / 1_000_003
    positive = F.pmod(k, F.lit(7)) == 0
    score = noise + F.when(positive, 0.3).otherwise(0.0)
    rows = spark.range(20_000)
    sets = {
        "outlier": F.when(k == 1, 1e6).otherwise(score),
        "narrow": 0.5 + score * 1e-9,
        "ties": F.round(score, 1),
        "constant": F.lit(0.15),
    }
    clean = rows.select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("name"), value.alias("score")) for name, value in sets.items()))
    ).alias("s"), positive.alias("label")).select("s.*", "label")
    near = {r["name"]: r for r in evaluation.binned_ranking(clean, ["name"]).collect()}
    curve = metrics.score_curve(metrics.score_histogram(clean, ["name"]), ["name"])
    exact = metrics.ranking_metrics(curve, ["name"]).collect()
    assert len(exact) == len(near) == 4
    for row in exact:
        for value in ("roc_auc", "average_precision"):
            assert abs(row[value] - near[row["name"]][value]) < 0.005, (row, near[row["name"]])


def test_class_balance_verdict(spark):
    balance = spark.createDataFrame(
        [("TRUE", 3, True), ("FALSE", 9, True), ("true", 2, False), (None, 1, False)],
        "value string, n_rows long, valid boolean")
    assert tuple(jobs.class_balance_verdict(balance).first()) == (False, 2, 3)
    assert tuple(jobs.class_balance_verdict(balance.where("valid")).first()) == (True, 0, 0)


def test_plain_cells_are_typed_like_all_others(spark):
    """Cells that one look tells read the same with a blank before them, which takes the full rule."""
    cells = ["7", "007", "0", "9" * 18, "9" * 19, "9" * 400, "3.25", "12.", ".5", "1e3", "-4", "+4", "1.5.2", "٣", "x", "7\n", "a b", ""]
    rows = spark.createDataFrame([(k, x, f" {x}") for k, x in enumerate(cells)], "k int, own string, spaced string")
    for whole in (True, False):
        own, spaced = sessions.numeric_cell("own", whole), sessions.numeric_cell("spaced", whole)
        for r in rows.select("own", F.array(own[0], spaced[0]).alias("values"), F.array(own[1], spaced[1]).alias("failed")).collect():
            assert r["values"][0] == r["values"][1] and r["failed"][0] == r["failed"][1], r
    for r in rows.select("own", text.blank_to_null("own").alias("a"), text.blank_to_null("spaced").alias("b")).collect():
        assert r["a"] == r["b"] == (r["own"].strip() or None)
