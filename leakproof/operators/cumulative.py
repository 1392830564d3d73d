"""Running sums over a large ordered set without a single-task window.

A window with no partition key (or a key with one hot value) runs in one task.
The helpers here split the order into buckets that are monotone in the sort
key, so the work spreads over ``(keys, bucket)`` partitions:

1. total each ``(keys, bucket)``;
2. take the running sum of those few totals per ``keys`` (the bucket offsets);
3. join the offsets back and add a window sum within ``(keys, bucket)``.

Buckets only affect balance, never results, as long as every bucket holds a
contiguous range of the sort key and equal sort keys share a bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.frames import join_null_safe

BUCKET = "_bucket"


def hash_prefix_bucket(hex_col: str | Column, digits: int = 3) -> Column:
    """Bucket a hex digest by its leading digits (monotone in the digest)."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(F.lower(c), 1, digits), 16, 10).cast("int")


def quantile_bucket(df: DataFrame, col: str, n_buckets: int = 256,
                    relative_error: float = 0.001) -> DataFrame:
    """Add ``_bucket`` from approximate quantile cut points of ``col``.

    The cut points are a small list collected once; the bucket index comes from
    a binary search in the JVM (``Bucketizer``).  ``col`` must hold no NaN.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(col, probs, relative_error) if n_buckets > 1 else []
    splits = [float("-inf")] + sorted({c for c in cuts if c == c}) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET, F.lit(0))
    tmp = "_bucket_value"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET).transform(
        df.withColumn(tmp, F.col(col).cast("double"))
    )
    return bucketed.drop(tmp).withColumn(BUCKET, F.col(BUCKET).cast("int"))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
    bucket: str = BUCKET,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same ``keys`` that
    come before this row in ``order`` (and the row itself if ``inclusive``).

    ``df`` must carry ``bucket``, monotone in ``order`` in the same direction.
    Rows must be unique in ``keys + order`` for the result to be defined.
    """
    keys = list(keys)
    ords = [F.col(o).desc() if descending else F.col(o).asc() for o in order]
    border = F.col(bucket).desc() if descending else F.col(bucket).asc()

    totals = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, bucket).orderBy(*ords).rowsBetween(Window.unboundedPreceding, end)
    joined = join_null_safe(df, offsets, [*keys, bucket])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{prefix}{v}")
          for v in values],
    )
