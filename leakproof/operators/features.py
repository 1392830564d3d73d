"""Fold-fitted preprocessing statistics, computed for all folds in one pass.

For fold ``f`` the fit rows are the training rows with ``fold != f``.  Rather
than scanning the table once per fold, each statistic is first aggregated per
*own* fold ``g`` and the fit statistic of ``f`` is the total minus fold ``f``'s
part.  Counts, sums and value frequencies combine this way exactly, so the
exact median, the mode and the one-hot vocabulary come out of one shuffle.
Validation and test rows never contribute to any statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.functions.frames import count_if, join_null_safe
from leakproof.operators.cumulative import BUCKET, quantile_bucket, running_sum
from leakproof.workspace import fresh_path, materialize


def _fold_array(k: int) -> Column:
    return F.array(*[F.lit(i) for i in range(k)])


def _long(frame: DataFrame, columns: Sequence[str], value_type: str) -> DataFrame:
    """(fold, column_name, value) for every cell of ``columns``."""
    return frame.select(
        "fold",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value"))
            for c in columns
        ])).alias("cell"),
    ).select("fold", "cell.column_name", "cell.value")


def _fit_counts(per_value: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Turn per-own-fold counts ``c_0..c_{k-1}`` into fit counts per fold f."""
    total = sum((F.col(f"c_{g}") for g in range(k)), F.lit(0))
    return per_value.select(
        *keys,
        F.explode(F.arrays_zip(
            _fold_array(k).alias("fold"),
            F.array(*[(total - F.col(f"c_{f}")) for f in range(k)]).alias("n"),
        )).alias("z"),
    ).select(*keys, F.col("z.fold").cast("int").alias("fold"), F.col("z.n").cast("long").alias("n")) \
        .where(F.col("n") > 0)


def _value_counts(frame: DataFrame, columns: Sequence[str], value_type: str, k: int) -> DataFrame:
    cells = _long(frame, columns, value_type).where(F.col("value").isNotNull())
    per = cells.groupBy("column_name", "value").agg(
        *[count_if(F.col("fold") == g).alias(f"c_{g}") for g in range(k)])
    return _fit_counts(per, ["column_name", "value"], k)


def fold_medians(train: DataFrame, columns: Sequence[str], k: int,
                 fit_folds: Sequence[int] | None = None) -> DataFrame:
    """Exact median of each numeric column over each fold's fit rows.

    From the per-fold value frequencies, a bucketed running count per
    ``(fold, column)`` finds the two middle values; no group is collected.
    Raises if a column has no value in some fold's fit rows.
    """
    counts = _only(_value_counts(train, columns, "double", k), fit_folds)
    counts = quantile_bucket(counts, "value", 64)
    cum = running_sum(counts, ["fold", "column_name"], ["value"], ["n"])
    totals = counts.groupBy("fold", "column_name").agg(F.sum("n").cast("long").alias("n_used"))
    j = join_null_safe(cum, totals, ["fold", "column_name"])
    lo_rank = F.floor((F.col("n_used") + 1) / 2)
    hi_rank = F.floor(F.col("n_used") / 2) + 1
    med = j.groupBy("fold", "column_name").agg(
        F.min(F.when(F.col("cum_n") >= lo_rank, F.col("value"))).alias("_lo"),
        F.min(F.when(F.col("cum_n") >= hi_rank, F.col("value"))).alias("_hi"),
        F.max("n_used").alias("n_used"),
    )
    out = materialize(med.select("fold", "column_name", ((F.col("_lo") + F.col("_hi")) / 2).alias("median"),
                                 "n_used"))
    _require_all(out, columns, fit_folds or range(k), "median")
    return out


def _only(df: DataFrame, fit_folds: Sequence[int] | None) -> DataFrame:
    return df if fit_folds is None else df.where(F.col("fold").isin(list(fit_folds)))


def _require_all(stats: DataFrame, columns: Sequence[str], folds: Sequence[int], what: str) -> None:
    have = {(r["fold"], r["column_name"]) for r in stats.select("fold", "column_name").collect()}
    missing = [(f, c) for f in folds for c in columns if (f, c) not in have]
    if missing:
        raise ValueError(f"no value to fit the {what} of {missing[0][1]} in fold {missing[0][0]}")


def fold_scaling(train: DataFrame, columns: Sequence[str], medians: DataFrame, k: int,
                 fit_folds: Sequence[int] | None = None) -> DataFrame:
    """Mean and population deviation of each numeric column after median
    imputation, per fold, from per-fold sums combined as total minus own.

    Values are counted from one of the column's medians, so that squares of
    large or constant values do not cancel.
    """
    shifts = medians.groupBy("column_name").agg(F.min("median").alias("shift"))
    cells = _long(train, columns, "double").join(F.broadcast(shifts), "column_name").withColumn(
        "value", F.col("value") - F.col("shift"))
    per = cells.groupBy("column_name").agg(
        *[count_if(F.col("fold") == g).alias(f"rows_{g}") for g in range(k)],
        *[count_if((F.col("fold") == g) & F.col("value").isNotNull()).alias(f"nn_{g}")
          for g in range(k)],
        *[F.sum(F.when(F.col("fold") == g, F.col("value"))).alias(f"s_{g}") for g in range(k)],
        *[F.sum(F.when(F.col("fold") == g, F.col("value") * F.col("value"))).alias(f"q_{g}")
          for g in range(k)],
    )

    def total_minus(prefix: str, f: int) -> Column:
        parts = [F.coalesce(F.col(f"{prefix}_{g}"), F.lit(0)) for g in range(k) if g != f]
        return sum(parts[1:], parts[0]) if parts else F.lit(0)

    fit = per.select(
        "column_name",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("fold"),
                     total_minus("rows", f).cast("double").alias("rows"),
                     total_minus("nn", f).cast("double").alias("nn"),
                     total_minus("s", f).cast("double").alias("s"),
                     total_minus("q", f).cast("double").alias("q"))
            for f in (range(k) if fit_folds is None else fit_folds)
        ])).alias("z"),
    ).select("column_name", "z.*")
    j = fit.join(medians.select("fold", "column_name", "median").join(
        F.broadcast(shifts), "column_name").select(
        "fold", "column_name", "shift", (F.col("median") - F.col("shift")).alias("median")),
        ["fold", "column_name"])
    gaps = F.col("rows") - F.col("nn")
    s = F.col("s") + gaps * F.col("median")
    q = F.col("q") + gaps * F.col("median") * F.col("median")
    mean = s / F.col("rows")
    var = F.greatest(q / F.col("rows") - mean * mean, F.lit(0.0))
    std = F.sqrt(var)
    return j.select(
        F.col("fold").cast("int").alias("fold"), "column_name", (F.col("shift") + mean).alias("mean"), std.alias("std"),
        F.when(std == 0, F.lit(1.0)).otherwise(std).alias("scale"),
    )


def fold_modes(train: DataFrame, columns: Sequence[str], k: int,
               fit_folds: Sequence[int] | None = None) -> DataFrame:
    """Most frequent non-null value per categorical column and fold (ties to
    the smallest value in code-point order)."""
    counts = _only(_value_counts(train, columns, "string", k), fit_folds)
    best = counts.groupBy("fold", "column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("b"))
    out = materialize(best.select("fold", "column_name", F.col("b.value").alias("mode"),
                                  (-F.col("b.neg")).alias("n_mode")))
    _require_all(out, columns, fit_folds or range(k), "mode")
    return out


def fold_vocabulary(train: DataFrame, columns: Sequence[str], modes: DataFrame, k: int,
                    fit_folds: Sequence[int] | None = None) -> DataFrame:
    """Categories seen in each fold's fit rows after mode imputation, with
    their 0-based position in code-point order.

    The categories are sorted on all executors; a position is the number of
    categories in earlier ranges plus the place within the own range.
    """
    counts = _only(_value_counts(train, columns, "string", k), fit_folds).select(
        "fold", "column_name", F.col("value").alias("category"))
    seen = counts.unionByName(
        modes.select("fold", "column_name", F.col("mode").alias("category"))).distinct()
    # Written, so that a recomputed range can't get other borders.
    ranges = materialize(seen.repartitionByRange("fold", "column_name", "category").select(
        "*", F.spark_partition_id().alias(BUCKET), F.lit(1).alias("one")))
    ranked = running_sum(ranges, ["fold", "column_name"], ["category"], ["one"], inclusive=False)
    return ranked.select("fold", "column_name", "category", F.col("cum_one").cast("int").alias("position"))


class FoldPreprocessor:
    """Fitted statistics of every fold, and the feature vectors that follow from them.

    Medians, scales and modes are one row per fold and column and become part of the
    expressions.  The vocabulary grows with the data, so it stays a table: ``encode``
    joins each category's positions to the rows, once for all folds, and the indicators
    become sparse vectors.
    """

    def __init__(self, numeric: Sequence[str], categorical: Sequence[str],
                 medians: DataFrame, scaling: DataFrame, modes: DataFrame, vocab: DataFrame):
        """``vocab`` is read several times and should be a stored table."""
        self.numeric = list(numeric)
        self.categorical = list(categorical)
        self.vocab = vocab
        self.medians = {(r["fold"], r["column_name"]): r["median"] for r in medians.collect()}
        self.scaling = {(r["fold"], r["column_name"]): (r["mean"], r["scale"])
                        for r in scaling.collect()}
        self.modes = {(r["fold"], r["column_name"]): r["mode"] for r in modes.collect()}
        keys = ["fold", "column_name"]
        # Per fold and column: how many categories there are, and where the mode stands.
        self.sizes = {(r["fold"], r["column_name"]): (r["n"], r["place"]) for r in vocab.join(
            F.broadcast(modes.select(*keys, "mode")), keys).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"),
            F.max(F.when(F.col("category") == F.col("mode"), F.col("position"))).alias("place")).collect()}

    @classmethod
    def fit(cls, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
            k: int, fit_folds: Sequence[int] | None = None) -> "FoldPreprocessor":
        spark = train.sparkSession
        medians = fold_medians(train, numeric, k, fit_folds)
        scaling = fold_scaling(train, numeric, medians, k, fit_folds)
        modes = fold_modes(train, categorical, k, fit_folds)
        path = fresh_path(spark, "vocabulary")
        fold_vocabulary(train, categorical, modes, k, fit_folds).write.parquet(path)
        return cls(numeric, categorical, medians, scaling, modes, spark.read.parquet(path))

    def _of_fold(self, values: dict[tuple[int, str], float | str], column: str, fold: int | Column) -> Column:
        """A column's statistic under one fold, or under each row's own."""
        if not isinstance(fold, Column):
            return F.lit(values[(fold, column)])
        return F.create_map(*(F.lit(x) for (f, c), v in values.items() if c == column for x in (f, v)))[fold.cast("int")]

    def numbers(self, fold: int | Column) -> list[Column]:
        """The scaled value of each numeric column, in declared order."""
        means, scales = ({k: v[i] for k, v in self.scaling.items()} for i in (0, 1))
        out = []
        for c in self.numeric:
            x = F.coalesce(F.col(c).cast("double"), self._of_fold(self.medians, c, fold))
            out.append((x - self._of_fold(means, c, fold)) / self._of_fold(scales, c, fold))
        return out

    def encode(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``_places_<column>``: a category's position by fold, null if unknown."""
        for c in self.categorical:
            places = self.vocab.where(F.col("column_name") == c).groupBy(F.col("category").alias("_category")).agg(
                F.map_from_entries(F.collect_list(F.struct("fold", "position"))).alias(f"_places_{c}"))
            rows = rows.join(places, F.col(c) == F.col("_category"), "left").drop("_category")
        return rows

    def with_features(self, encoded: DataFrame, fold: int) -> DataFrame:
        """Rows from ``encode`` with their ``features`` under the fold's statistics.

        The numbers come first, then one indicator per category; a category that the
        fold's fit rows lack has none.
        """
        numbers = [f"_number_{i}" for i in range(len(self.numeric))]
        places = [f"_place_{i}" for i in range(len(self.categorical))]
        blocks = [f"_block_{i}" for i in range(len(self.categorical))]
        sizes = [self.sizes[(fold, c)] for c in self.categorical]
        rows = encoded.select(
            "*", *[x.alias(n) for x, n in zip(self.numbers(fold), numbers)],
            *[F.when(F.col(c).isNull(), F.lit(mode)).otherwise(
                F.coalesce(F.col(f"_places_{c}")[F.lit(fold)], F.lit(-1))).cast("double").alias(p)
              for c, p, (_, mode) in zip(self.categorical, places, sizes)])
        if places:
            # Fitted on the last position of each column, which is all that the encoder learns.
            last = encoded.sparkSession.range(1).select(
                *[F.lit(n - 1.0).alias(p) for p, (n, _) in zip(places, sizes)])
            rows = OneHotEncoder(inputCols=places, outputCols=blocks, handleInvalid="keep").fit(last).transform(rows)
        rows = VectorAssembler(inputCols=numbers + blocks, outputCol="_features", handleInvalid="keep").transform(rows)
        # The width replaces the assembler's list of names, one for each category.
        width = {"ml_attr": {"num_attrs": len(numbers) + sum(n for n, _ in sizes)},
                 "columns": {"numbers": len(numbers), "categories": [n for n, _ in sizes]}}
        return rows.select(*[c for c in encoded.columns if not c.startswith("_places_")],
                           F.col("_features").alias("features", metadata=width))

    def feature_values(self, rows: DataFrame, key: str, fold: int | Column) -> DataFrame:
        """``fold, key, feature, value`` for every feature of every row, zeros included.

        ``fold`` is one for all rows, or a column with each row's own; then one pass over
        the rows serves all folds.
        """
        own = F.lit(fold).cast("int").alias("fold")
        numbers = rows.select(own, key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), x.alias("value"))
            for c, x in zip(self.numeric, self.numbers(fold))])).alias("z")).select("fold", key, "z.*")
        cells = rows.select(own, key, F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), self._of_fold(self.modes, c, fold)).alias("own"))
            for c in self.categorical])).alias("z")).select("fold", key, "z.*")
        known = self.vocab.select("fold", "column_name", "category")
        return numbers.unionByName(cells.join(known, ["fold", "column_name"]).select(
            "fold", key, F.concat_ws("=", "column_name", "category").alias("feature"),
            (F.col("own") == F.col("category")).cast("double").alias("value")))
