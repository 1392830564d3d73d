"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (keys kept from the left)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    out = left.join(renamed, on=cond, how=how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
    return out.drop(*[f"_r_{k}" for k in keys])


def join_large(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the data, by sorting both.

    Spark guesses the size of a few columns from the files they come from, and the
    guess can be many times too small.  It would then send a large table whole
    through the driver to every executor.
    """
    return left.join(right.hint("merge"), on, how)


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """``num / den`` as double, or ``default`` when ``den`` is 0 or null."""
    value = num.cast("double") / den.cast("double")
    fallback = F.lit(default).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(value)


def count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def explode_literal(df: DataFrame, name: str, values: Sequence, dtype: str) -> DataFrame:
    """Repeat each row once per value of a short fixed list."""
    arr = F.array(*[F.lit(v).cast(dtype) for v in values])
    return df.withColumn(name, F.explode(arr))


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise if a violation table has any row (fail-fast verdict)."""
    first = violations.limit(1).collect()
    if first:
        raise ValueError(f"{what}: {first[0].asDict()}")
