"""Round trips of stored tables: the CSV export, the frozen membership and the
JSON metric report, plus the leaderboard that checks stored metrics against a
fresh computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.plans.scores import run_metric_report
from leakproof.sources import membership_io as MI
from leakproof.sources import metric_report as MR
from leakproof.sources.contract_csv import read_contract_csv
from leakproof.spec import SESSION_SPEC
from leakproof.workspace import fresh_path, materialize, read_table

LEADERBOARD_TOLERANCE = 1e-12


def csv_contract_scan(spark: SparkSession, csv_path: str) -> DataFrame:
    """Rows of a session export CSV, every value as text, under the closed
    session header; raises on a wrong header or a ragged line."""
    return read_contract_csv(spark, csv_path, SESSION_SPEC.columns)


def membership_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored membership to a fresh path, read it back and check it."""
    membership = read_table(spark, data_dir, "frozen_membership")
    path = fresh_path(spark, "membership")
    MI.write_membership(membership, path)
    written = membership.where(F.col("split").isin(*MI.SIDES))
    return materialize(MI.membership_checks(membership, written, MI.read_membership(spark, path)))


def report_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-run metric report as JSON, read it back, check each record."""
    report = materialize(run_metric_report(spark, data_dir))
    path = fresh_path(spark, "metric_report")
    MR.write_report(report, path)
    return MR.record_checks(report, MR.read_report(spark, path))


def leaderboard(accepted: DataFrame, actual: DataFrame) -> DataFrame:
    """Accepted against recomputed AP and ROC-AUC per scored set.

    ``accepted`` is a report read with :func:`metric_report.read_report`;
    a metric whose key is missing there, or whose value is not finite, is
    not ok.  Both null is ok (a one-class set has no ranking metric).
    """
    def long(df: DataFrame, name: str, with_keys: bool) -> DataFrame:
        items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(name),
                          (F.array_contains("_keys", m) if with_keys else F.lit(True))
                          .alias(f"{name}_present"))
                 for m in MR.RANKING_COLUMNS]
        return df.select(*MR.REPORT_KEYS, F.explode(F.array(*items)).alias("m")).select(
            *MR.REPORT_KEYS, "m.*")

    def finite(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))

    acc = long(accepted, "accepted", True)
    act = long(actual, "actual", False)
    keys = MR.REPORT_KEYS + ["metric"]
    cond = [acc[k].eqNullSafe(act[k]) for k in keys]
    joined = act.join(acc, cond, "full_outer").select(
        *[F.coalesce(act[k], acc[k]).alias(k) for k in keys],
        acc["accepted"], act["actual"], acc["accepted_present"])
    a, b = F.col("accepted"), F.col("actual")
    ok = (F.coalesce(F.col("accepted_present"), F.lit(False)) & (
        (a.isNull() & b.isNull())
        | (finite(a) & finite(b) & (F.abs(b - a) <= LEADERBOARD_TOLERANCE))))
    return joined.select(*keys, "accepted", "actual", F.coalesce(ok, F.lit(False)).alias("ok"))


def metric_leaderboard(spark: SparkSession, data_dir: str, accepted_path: str) -> DataFrame:
    """Stored metrics at ``accepted_path`` checked against a recomputation
    from the scored rows in ``data_dir``."""
    accepted = MR.read_report(spark, accepted_path)
    actual = run_metric_report(spark, data_dir)
    return leaderboard(accepted, actual)


def write_metric_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Compute the per-run metric report and store it as JSON at ``path``."""
    MR.write_report(run_metric_report(spark, data_dir), path)
