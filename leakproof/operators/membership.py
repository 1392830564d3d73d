"""Frozen split membership: normalizing, attaching and checking coverage.

A membership table holds ``(split, source_row_index, row_sha256)``, one row
per key of the source table.  Stored tables drift: sides spelled ``Train`` or
`` test``, keys listed twice or on both sides, keys that no longer exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if, join_large
from leakproof.functions.text import strip_ws

MEMBER_KEY = "source_row_index"


def normalized_side():
    """'train' or 'test' after trimming and lower-casing, else null (invalid)."""
    side = F.lower(strip_ws(F.col("split")))
    return F.when(side.isin("train", "test"), side)


def membership_sides(membership: DataFrame) -> DataFrame:
    """One row per membership key: its side, 'conflict' for both sides or an
    invalid row, plus the number of membership rows."""
    side = normalized_side()
    per_key = membership.groupBy(MEMBER_KEY).agg(
        count_if(side == "train").alias("_n_train"),
        count_if(side == "test").alias("_n_test"),
        count_if(side.isNull()).alias("_n_invalid"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    resolved = (
        F.when((F.col("_n_invalid") > 0) | ((F.col("_n_train") > 0) & (F.col("_n_test") > 0)),
               F.lit("conflict"))
        .when(F.col("_n_train") > 0, F.lit("train"))
        .otherwise(F.lit("test"))
    )
    return per_key.select(MEMBER_KEY, resolved.alias("split"), "n_rows")


def attach_membership_frame(sessions: DataFrame, membership: DataFrame,
                            key: str = "session_id") -> DataFrame:
    """``(key, split)`` for every session: train, test, conflict or missing."""
    sides = membership_sides(membership).select(F.col(MEMBER_KEY).alias(key), "split")
    return join_large(sessions.select(key), sides, key, "left").select(
        key, F.coalesce(F.col("split"), F.lit("missing")).alias("split"))


def membership_coverage(sessions: DataFrame, membership: DataFrame,
                        key: str = "session_id") -> DataFrame:
    """Keys that are missing, unknown or repeated (n_rows = membership rows)."""
    counts = membership.groupBy(MEMBER_KEY).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.col(MEMBER_KEY).alias(key), "n_rows")
    keys = sessions.select(key).withColumn("_session", F.lit(True))
    j = keys.join(counts, key, "full_outer")
    problems = F.array(
        F.when(F.col("n_rows").isNull(), F.lit("missing")),
        F.when(F.col("_session").isNull(), F.lit("unknown")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
    )
    return j.select(
        key, F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))
