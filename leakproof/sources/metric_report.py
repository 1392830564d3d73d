"""Per-run metric reports as JSON records, read back under a fixed schema.

The reader keeps, beside the typed values, the key set of each raw record, so
a missing key is told apart from a null value.  Non-finite numbers are read
as such (JSON ``NaN``) and flagged by the checks, never silently accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_KEYS = ["run_id", "model", "split"]
COUNT_COLUMNS = ["n_rows", "n_repeated", "n_invalid", "n_out_of_range", "n_positive", "n_negative"]
RATE_COLUMNS = ["precision", "recall", "f1"]
RANKING_COLUMNS = ["average_precision", "roc_auc"]
REPORT_COLUMNS = REPORT_KEYS + COUNT_COLUMNS + RANKING_COLUMNS + RATE_COLUMNS
REPORT_SCHEMA = ", ".join(
    [f"{c} string" for c in REPORT_KEYS]
    + [f"{c} bigint" for c in COUNT_COLUMNS]
    + [f"{c} double" for c in RANKING_COLUMNS + RATE_COLUMNS])


def write_report(report: DataFrame, path: str) -> None:
    """Write report rows as JSON lines; nulls are written as explicit nulls."""
    (report.select(*REPORT_COLUMNS).write.mode("errorifexists")
     .option("ignoreNullFields", "false").json(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Typed report rows plus ``_keys``, the key set of each raw record."""
    raw = spark.read.text(path).where(F.trim("value") != "")
    return raw.select(
        F.from_json("value", REPORT_SCHEMA, {"allowNonNumericNumbers": "true"}).alias("r"),
        F.json_object_keys("value").alias("_keys"),
    ).select("r.*", "_keys")


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))


def record_checks(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """``ok`` per record read back: every key present, every value equal to
    the written one, counts and rates finite, AP and ROC-AUC null only where
    the written report has null."""
    present = F.forall(F.array(*[F.lit(c) for c in REPORT_COLUMNS]),
                       lambda k: F.array_contains(F.col("_keys"), k))
    w = written.select(*REPORT_KEYS, *[F.col(c).alias(f"w_{c}") for c in REPORT_COLUMNS
                                       if c not in REPORT_KEYS])
    joined = read_back.join(w, [read_back[k].eqNullSafe(w[k]) for k in REPORT_KEYS], "left") \
        .select(*[read_back[k] for k in REPORT_KEYS], *[read_back[c] for c in REPORT_COLUMNS
                                                         if c not in REPORT_KEYS],
                "_keys", *[w[f"w_{c}"] for c in REPORT_COLUMNS if c not in REPORT_KEYS])
    same = [F.col(c).eqNullSafe(F.col(f"w_{c}")) for c in REPORT_COLUMNS if c not in REPORT_KEYS]
    finite = [F.col(c).isNotNull() for c in COUNT_COLUMNS] + [_finite(c) for c in RATE_COLUMNS]
    ranking = [F.when(F.col(f"w_{c}").isNull(), F.col(c).isNull()).otherwise(_finite(c))
               for c in RANKING_COLUMNS]
    ok = present
    for cond in same + finite + ranking:
        ok = ok & F.coalesce(cond, F.lit(False))
    return joined.select(*REPORT_KEYS, F.coalesce(ok, F.lit(False)).alias("ok"))
