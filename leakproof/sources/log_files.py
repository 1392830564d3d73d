"""Experiment logs stored as JSON-lines files, taken over whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators import eventlog as EL
from leakproof.sources.file_tree import tree_files
from leakproof.sources.lines import number_lines, read_lines
from leakproof.workspace import materialize


def read_log_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Verdicts on the ``<log_id>.jsonl`` files at ``path``, and the lines of accepted ones.

    A file is refused if its last byte is no newline (it was cut off while being
    written), else for its first line that is not one valid JSON object.  Its size
    tells the first without another read: each line has its bytes and a newline.
    Verdicts hold ``log_id, n_lines, accepted, reason, first_bad_line``; lines hold
    ``log_id, seq, line`` with ``seq`` counted from 1.  An empty file is an accepted
    log without lines; names that begin with ``_`` or ``.`` are no logs.
    """
    log_id = lambda name: F.regexp_replace(name, r"\.jsonl$", "").alias("log_id")
    files = tree_files(spark, path).where(~F.col("path").rlike("^[_.]")).select(log_id("path"), "size")
    log = number_lines(read_lines(spark, path)).select(log_id("name"), F.col("number").alias("seq"), "line")
    counted = log.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("line") + 1).alias("whole_size"))
    faults = EL.scan_violations(EL.parse_lines(log)).groupBy("log_id").agg(
        F.min("seq").alias("bad"), F.min_by("rule", "seq").alias("rule"))
    cut_off = F.coalesce(F.col("size") < F.col("whole_size"), F.lit(False))
    verdicts = materialize(files.join(counted, "log_id", "left").join(faults, "log_id", "left").select(
        "log_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        (~cut_off & F.col("rule").isNull()).alias("accepted"),
        F.when(cut_off, "no_final_newline").otherwise(F.col("rule")).alias("reason"),
        F.when(cut_off, F.col("n_lines")).otherwise(F.col("bad")).alias("first_bad_line")))
    return verdicts, log.join(verdicts.where("accepted").select("log_id"), "log_id", "left_semi")
