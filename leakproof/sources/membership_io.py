"""Write a frozen split membership and check it after reading it back.

A membership table is written once, train rows then test rows, to a path that
must not exist yet, so a frozen split is never overwritten.  The check reports
bad sides, repeated keys and malformed hashes of the input, and compares the
rows read back with the rows written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if
from leakproof.operators.eventlog import HEX64

MEMBERSHIP_SCHEMA = "split string, source_row_index bigint, row_sha256 string"
SIDES = ("train", "test")


def write_membership(membership: DataFrame, path: str) -> None:
    """Write rows whose split is exactly 'train' or 'test' as Parquet.

    Rows are written partitioned by side (train before test in the listing),
    and the write refuses an existing path.
    """
    valid = membership.where(F.col("split").isin(*SIDES)).select(
        "split", F.col("source_row_index").cast("long"), "row_sha256")
    valid.write.mode("errorifexists").partitionBy("split").parquet(path)


def read_membership(spark: SparkSession, path: str) -> DataFrame:
    """A written membership table with its fixed schema."""
    return spark.read.schema(MEMBERSHIP_SCHEMA).parquet(path).select(
        "split", "source_row_index", "row_sha256")


def membership_checks(membership: DataFrame, written: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row per check: ``(check, value, ok)``.

    two_sides counts distinct sides read back (ok when 2); bad_split,
    repeated_key and bad_hash count offending input rows; roundtrip counts
    rows that differ between what was written and what was read (both ways).
    """
    key = "source_row_index"
    per_key = membership.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    repeated = per_key.where(F.col("n") > 1).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("repeated_key"))
    scan = membership.agg(
        count_if(~F.col("split").isin(*SIDES)).alias("bad_split"),
        count_if(~F.coalesce(F.col("row_sha256").rlike(HEX64), F.lit(False))).alias("bad_hash"),
    )
    sides = read_back.agg(F.count_distinct("split").cast("long").alias("two_sides"))
    cols = ["split", key, "row_sha256"]
    w, r = written.select(cols), read_back.select(cols)
    diff = w.exceptAll(r).unionByName(r.exceptAll(w)).agg(
        F.count(F.lit(1)).cast("long").alias("roundtrip"))
    wide = sides.crossJoin(scan).crossJoin(repeated).crossJoin(diff)
    names = ["two_sides", "bad_split", "repeated_key", "bad_hash", "roundtrip"]
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("value")) for n in names
    ])).alias("c")).select("c.check", "c.value")
    return long.withColumn(
        "ok", F.when(F.col("check") == "two_sides", F.col("value") == 2)
        .otherwise(F.col("value") == 0))
