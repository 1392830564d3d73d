"""Isotonic calibration of out-of-fold scores, each fold by the other folds' rows.

The best non-decreasing fit pools neighbouring scores whose shares of positives are
out of order.  Pooling a range of scores first and then the pools of all ranges gives
the same fit, so a large set's scores are pooled range by range on all executors and
only the pools, far fewer, meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if
from leakproof.workspace import materialize

SCORES_PER_TASK = 500_000


def pool_ranges(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool rows ``keys, low, high, n, pos`` that lie in order within each partition."""
    width = len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, pools = None, []
        for batch in batches:
            done = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if at != row[:width]:
                    done += [at + tuple(p) for p in pools]
                    at, pools = row[:width], []
                pools.append(list(row[width:]))
                # Shares are compared as products of whole numbers, so without rounding.
                while len(pools) > 1 and pools[-2][3] * pools[-1][2] >= pools[-1][3] * pools[-2][2]:
                    _, high, n, pos = pools.pop()
                    pools[-1][1:] = high, pools[-1][2] + n, pools[-1][3] + pos
            schema = batch.schema
            yield as_batch(done, schema)
        if pools:
            yield as_batch([at + tuple(p) for p in pools], schema)

    def as_batch(done: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in done], field.type) for k, field in enumerate(schema)], names=schema.names)

    return rows.select(*keys, "low", "high", "n", "pos").mapInArrow(
        run, rows.select(*keys, "low", "high", "n", "pos").schema)


def isotonic_pools(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fit of each set: ``keys, low, high, value`` and the next pool's start and value."""
    order = [*keys, "low"]
    ranges = hist.select(*keys, F.col("score").alias("low"), F.col("score").alias("high"), "n", "pos")
    some = pool_ranges(ranges.repartitionByRange(*order).sortWithinPartitions(*order), keys)
    pools = pool_ranges(some.repartition(*keys).sortWithinPartitions(*order), keys)
    following = Window.partitionBy(*keys).orderBy("low")
    valued = pools.withColumn("value", F.col("pos") / F.col("n"))
    return valued.select(
        *keys, F.when(F.lag("low").over(following).isNull(), F.lit(float("-inf"))).otherwise(F.col("low")).alias("low"),
        "high", "value", F.lead("low").over(following).alias("next_low"),
        F.lead("value").over(following).alias("next_value"))


def calibrated(score: Column, pool: Column) -> Column:
    """The fit at ``score``: constant within a pool, linear up to the next one."""
    part = (score - pool["high"]) / (pool["next_low"] - pool["high"])
    between = pool["value"] + part * (pool["next_value"] - pool["value"])
    return F.when((score <= pool["high"]) | pool["next_low"].isNull(), pool["value"]).otherwise(between)


def calibrate_out_of_fold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, fold, score, n, pos, calibrated`` for every distinct score of each fold.

    ``scores`` holds ``keys, fold, label, score`` with finite scores.  A fold's fit
    sees the set's other folds only; without any, ``calibrated`` is null.
    """
    keys, by_fold = list(keys), [*keys, "fold"]
    hist = materialize(scores.groupBy(*by_fold, "score").agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("label")).alias("pos")))
    folds = hist.groupBy(*keys).agg(F.collect_set("fold").alias("folds"))
    others = hist.join(folds, keys).withColumn(
        "fold", F.explode(F.array_except("folds", F.array("fold")))).groupBy(*by_fold, "score").agg(
        F.sum("n").alias("n"), F.sum("pos").alias("pos"))
    pools = materialize(isotonic_pools(others, by_fold))

    # Each score meets the last pool that starts at or below it.  Sets with very many
    # scores are dealt into slices, and each slice gets the set's pools.
    sizes = hist.groupBy(*by_fold).agg((F.floor(F.count(F.lit(1)) / SCORES_PER_TASK) + 1).alias("slices"))
    pool = F.struct("high", "value", "next_low", "next_value")
    rows = hist.join(sizes, by_fold).select(
        *by_fold, F.pmod(F.xxhash64("score"), F.col("slices")).alias("slice"), F.col("score").alias("at"),
        F.lit(None).cast(pools.select(pool.alias("p")).schema["p"].dataType).alias("pool"), "score", "n", "pos")
    marks = pools.join(sizes, by_fold).select(
        *by_fold, F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
        F.col("low").alias("at"), pool.alias("pool"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("pos"))
    reached = Window.partitionBy(*by_fold, "slice").orderBy("at", F.col("score").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    met = rows.unionByName(marks).withColumn("pool", F.last("pool", ignorenulls=True).over(reached))
    return materialize(met.where("score is not null").select(
        *by_fold, "score", "n", "pos", calibrated(F.col("score"), F.col("pool")).alias("calibrated")))


def calibration_errors(fitted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Means and Brier scores per set before and after calibration."""
    rows = F.sum("n")
    error = lambda c: F.sum(F.col("pos") * (F.col(c) - 1) ** 2 + (F.col("n") - F.col("pos")) * F.col(c) ** 2) / rows
    return fitted.groupBy(*keys).agg(
        rows.alias("n_rows"), F.sum("pos").alias("n_positive"),
        (F.sum(F.col("score") * F.col("n")) / rows).alias("mean_score"),
        (F.sum(F.col("calibrated") * F.col("n")) / rows).alias("mean_calibrated"),
        error("score").alias("brier_before"), error("calibrated").alias("brier_after"))
