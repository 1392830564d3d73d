"""Round trips: CSV export, membership table and JSON metric report."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leakproof.plans import reports
from leakproof.sources import metric_report as MR
from leakproof.sources.contract_csv import read_contract_csv, write_csv
from leakproof.spec import SESSION_SPEC
from leakproof.workspace import fresh_path, read_table


def test_csv_roundtrip_gives_back_the_table(spark, odd):
    table = read_table(spark, odd, "web_sessions")
    path = fresh_path(spark, "csv_test")
    write_csv(table, path)
    got = reports.csv_contract_scan(spark, path)
    want = table.select(*[F.col(c).cast("string").alias(c) for c in SESSION_SPEC.columns])
    assert got.count() == table.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _write_text(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-csv-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_keeps_blanks_spaces_and_empty_strings(spark):
    path = _write_text('a,b,c\n1,, x \n2,"",\t\n')
    rows = sorted(tuple(r) for r in read_contract_csv(spark, path, ["a", "b", "c"]).collect())
    assert rows == [("1", None, " x "), ("2", "", "\t")]


@pytest.mark.parametrize("text", [
    "a,b,c\n1,2,3\n4,5\n",       # a short line
    "a,b,c\n1,2,3\n4,5,6,7\n",   # a long line
    "A,b,c\n1,2,3\n",            # wrong case
    "a,c,b\n1,2,3\n",            # wrong order
    "1,2,3\n4,5,6\n",            # no header
])
def test_csv_refuses_bad_input(spark, text):
    with pytest.raises(Exception):
        read_contract_csv(spark, _write_text(text), ["a", "b", "c"])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_membership_roundtrip_checks(spark, sf001, odd):
    for folder in (sf001, odd):
        checks = {r["check"]: (r["value"], r["ok"])
                  for r in reports.membership_roundtrip(spark, folder).collect()}
        assert checks["two_sides"] == (2, True)
        assert checks["roundtrip"] == (0, True)
        assert set(checks) == {"two_sides", "bad_split", "repeated_key", "bad_hash", "roundtrip"}
        membership = read_table(spark, folder, "frozen_membership")
        bad = membership.where(~F.col("split").isin("train", "test")).count()
        assert checks["bad_split"] == (bad, bad == 0)


def test_report_roundtrip_all_ok(spark, sf001):
    out = reports.report_roundtrip(spark, sf001)
    assert out.count() > 0 and out.where(~F.col("ok")).count() == 0


def test_report_with_removed_key_or_nan_is_refused(spark, sf001):
    report = reports.run_metric_report(spark, sf001).limit(3).persist()
    keys = [tuple(r[k] for k in MR.REPORT_KEYS) for r in report.collect()]
    path = fresh_path(spark, "report_test")
    MR.write_report(report, path)
    lines = spark.read.text(path)
    # Tamper with the stored records: drop 'recall' from the first one and
    # put NaN into 'precision' of the second one.
    first = F.col("value").contains(f'"run_id":"{keys[0][0]}"') & F.col("value").contains(
        f'"model":"{keys[0][1]}"') & F.col("value").contains(f'"split":"{keys[0][2]}"')
    second = F.col("value").contains(f'"run_id":"{keys[1][0]}"') & F.col("value").contains(
        f'"model":"{keys[1][1]}"') & F.col("value").contains(f'"split":"{keys[1][2]}"')
    tampered = lines.select(
        F.when(first, F.regexp_replace("value", r',"recall":[^,}]*', ""))
        .when(second, F.regexp_replace("value", r'"precision":[^,}]*', '"precision":NaN'))
        .otherwise(F.col("value")).alias("value"))
    bad_path = fresh_path(spark, "report_tampered")
    tampered.write.text(bad_path)
    got = {tuple(r[k] for k in MR.REPORT_KEYS): r["ok"]
           for r in MR.record_checks(report, MR.read_report(spark, bad_path)).collect()}
    assert got[keys[0]] is False and got[keys[1]] is False and got[keys[2]] is True


def test_leaderboard_ok_on_unchanged_and_flags_a_change(spark, sf001):
    path = fresh_path(spark, "accepted")
    reports.write_metric_report(spark, sf001, path)
    board = reports.metric_leaderboard(spark, sf001, path)
    assert board.count() == 2 * reports.run_metric_report(spark, sf001).count()
    assert board.where(~F.col("ok")).count() == 0
    accepted = MR.read_report(spark, path).withColumn(
        "roc_auc", F.col("roc_auc") + F.lit(1e-9))
    changed = reports.leaderboard(accepted, reports.run_metric_report(spark, sf001))
    flagged = changed.where(~F.col("ok")).select("metric").distinct().collect()
    assert [r["metric"] for r in flagged] == ["roc_auc"]
