"""Data audit and leakage measurements of a labelled table and its split."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.digest import line_pieces, piece_digests
from leakproof.functions.frames import count_if
from leakproof.functions.text import is_blank
from leakproof.spec import TableSpec


def missing_profile(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Blank cells per column (null, empty or only white space), in one pass."""
    agg = sessions.agg(
        F.count(F.lit(1)).alias("_n"),
        *[count_if(is_blank(F.col(c))).alias(c) for c in columns],
    )
    long = agg.select(
        F.col("_n").alias("n_rows"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing")) for c in columns
        ])).alias("m"),
    )
    return long.select(
        "m.column_name", "n_rows", "m.n_missing",
        (F.col("m.n_missing") / F.col("n_rows")).alias("missing_rate"),
    )


def duplicate_rows(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Surplus copies of identical value rows (the key left out).

    Grouping on all values is a partial-then-final aggregation, so one very
    common row profile is combined map-side before the shuffle.
    """
    per = sessions.groupBy(*columns).agg(F.count(F.lit(1)).alias("c"))
    return per.agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.sum(F.when(F.col("c") > 1, F.col("c")).otherwise(0)).cast("long").alias("n_rows_involved"),
    ).select(
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "n_distinct",
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).alias("n_surplus"),
        F.coalesce("n_rows_involved", F.lit(0)).alias("n_rows_involved"),
    )


def class_balance(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per raw target value with share and validity."""
    total = sessions.count()
    per = sessions.groupBy(F.col(spec.target).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    return per.select(
        "value", "n_rows",
        (F.col("n_rows") / F.lit(max(total, 1))).alias("share"),
        F.coalesce(F.col("value").isin(spec.positive, spec.negative), F.lit(False)).alias("valid"),
    )


def feature_groups(grouped: DataFrame, key: str) -> DataFrame:
    """Per feature group: size, label counts and the smallest key."""
    lab = F.col("target_label")
    return grouped.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(lab.isNotNull() & lab).alias("n_positive"),
        count_if(lab.isNotNull() & ~lab).alias("n_negative"),
        count_if(lab.isNull()).alias("n_unlabeled"),
        F.min(key).alias(f"min_{key}"),
    )


def label_conflicts(groups: DataFrame) -> DataFrame:
    return groups.where((F.col("n_positive") > 0) & (F.col("n_negative") > 0)).select(
        "group_id", "n_rows", "n_positive", "n_negative")


def holdout_leakage(grouped_with_split: DataFrame) -> DataFrame:
    """Groups and rows on both sides of a split, and mixed-label groups."""
    rows = grouped_with_split.where(F.col("split").isin("train", "test"))
    lab = F.col("target_label")
    per = rows.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("split") == "train").alias("n_train"),
        count_if(F.col("split") == "test").alias("n_test"),
        count_if(lab.isNotNull() & lab).alias("n_pos"),
        count_if(lab.isNotNull() & ~lab).alias("n_neg"),
    )
    crossing = (F.col("n_train") > 0) & (F.col("n_test") > 0)
    mixed = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    out = per.agg(
        F.count(F.lit(1)).alias("n_groups"),
        count_if(F.col("n_train") > 0).alias("n_train_groups"),
        count_if(F.col("n_test") > 0).alias("n_test_groups"),
        count_if(crossing).alias("n_crossing_groups"),
        F.sum(F.when(crossing, F.col("n")).otherwise(0)).cast("long").alias("n_crossing_rows"),
        count_if(mixed).alias("n_mixed_groups"),
        F.sum(F.when(mixed, F.col("n")).otherwise(0)).cast("long").alias("n_mixed_rows"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in out.columns])


def split_class_counts(labelled: DataFrame) -> DataFrame:
    """Rows per (split, label) with 'all' totals per split, per label and overall."""
    cube = labelled.cube("split", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.grouping_id().alias("_g"))
    return cube.select(
        F.when(F.col("_g").bitwiseAND(2) > 0, F.lit("all")).otherwise(F.col("split")).alias("split"),
        F.when(F.col("_g").bitwiseAND(1) > 0, F.lit("all")).otherwise(F.col("label")).alias("label"),
        "n_rows",
    )


def split_fingerprint(membership: DataFrame, sides: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """One SHA-256 per side over ``index,row_sha256`` lines sorted by index, hash.

    All executors sort the rows and write the text of their own range.  A digest
    needs the whole text in order, so one task per side reads the finished pieces,
    one at a time, and does nothing but hash them.
    """
    order = ["split", "source_row_index", "row_sha256"]
    ordered = membership.where(F.col("split").isin(*sides)).select(*order).repartitionByRange(
        *order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    pieces = ordered.mapInArrow(line_pieces, "split string, part int, piece int, n_rows long, text binary")
    digests = pieces.repartition("split").sortWithinPartitions("split", "part", "piece").mapInArrow(
        piece_digests, "split string, n_rows long, fingerprint string")
    every = membership.sparkSession.createDataFrame([(side,) for side in sides], "split string")
    return every.join(digests, "split", "left").select(
        "split", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("fingerprint", F.lit(hashlib.sha256(b"").hexdigest())).alias("fingerprint"))
