"""Screens of a frozen split: near twins across its sides, and drift of new sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.functions.frames import join_large
from leakproof.operators import metrics as M
from leakproof.plans import sessions as P
from leakproof.spec import SESSION_SPEC, TableSpec
from leakproof.workspace import materialize


def profile_digest(columns: list[str]) -> Column:
    """16 bytes that tell the raw values of ``columns`` apart: a quarter of a SHA-256's text."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.array(*columns)), 256)), 1, 16)


def near_twins(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Test rows with train rows that differ from them in exactly one feature.

    ``sessions`` has a ``split``.  Each row gets one digest per feature, of all its
    other features; rows that share it differ in that feature at most.  They are
    counted per value first, so a profile that very many rows share stays small.
    """
    others = lambda c: profile_digest([o for o in spec.features if o != c])
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), others(c).alias("others"))
                      for c in spec.features))
    rows = sessions.where(F.col("split").isin("train", "test")).select(
        spec.key, "split", F.col(spec.target).alias("target"), F.explode(cells).alias("cell")).select(
        spec.key, "split", "target", "cell.*")
    kinds = rows.groupBy("column_name", "others", "value", "target").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test"))
    total = lambda *by: F.sum("train").over(Window.partitionBy("column_name", "others", *by))
    twins = kinds.select(
        "*", (total() - total("value")).alias("n_twins"), (total("target") - F.col("train")).alias("n_same_label")).where(
        "test > 0 and n_twins > 0").select(
        F.struct("column_name", "others", "value", "target").alias("kind"), "n_twins", "n_same_label")
    tested = rows.where("split = 'test'").withColumn("own", F.struct("column_name", "others", "value", "target"))
    return tested.join(twins, F.col("own") == F.col("kind")).select(spec.key, "column_name", "n_twins", "n_same_label")


def near_twin_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near twins of the frozen test sessions, which the exact group check can't see."""
    sides = P.attach_membership(spark, data_dir)
    return near_twins(join_large(P.load_sessions(spark, data_dir), sides, SESSION_SPEC.key), SESSION_SPEC)


def column_drift(sessions: DataFrame, spec: TableSpec) -> DataFrame:
    """Distance between the values of ``split`` train and missing, feature by feature.

    Numbers: the largest gap between the two distribution functions.  Categories:
    half the summed differences of their shares.
    """
    new = F.col("split") == "missing"
    values = P.column_values(sessions.where(F.col("split").isin("train", "missing")), spec, spec.features, "split")
    counts = materialize(values.groupBy("column_name", "number", "category").agg(
        F.count_if(new).alias("pos"), F.count_if(~new).alias("neg")))
    known = F.col("number").isNotNull() | F.col("category").isNotNull()
    sizes = counts.groupBy("column_name").agg(
        *(F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"n_{name}") for c, name in (("neg", "train"), ("pos", "new"))),
        *(F.sum(c).alias(f"all_{name}") for c, name in (("neg", "train"), ("pos", "new"))))
    curve = M.score_curve(materialize(counts.where("number is not null").select(
        "column_name", F.col("number").alias("score"), "pos", "neg")), ["column_name"])
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    numbers = curve.groupBy("column_name").agg(F.max(F.abs(share("tp", "n_pos") - share("fp", "n_neg"))).alias("distance"))
    categories = counts.where("category is not null").join(sizes, "column_name").groupBy("column_name").agg(
        (F.sum(F.abs(share("pos", "n_new") - share("neg", "n_train"))) / 2).alias("distance"))
    every = sessions.sparkSession.createDataFrame([(c,) for c in spec.features], "column_name string")
    count = lambda name: F.coalesce(f"n_{name}", F.lit(0))
    return every.join(sizes, "column_name", "left").join(numbers.unionByName(categories), "column_name", "left").select(
        "column_name", *(count(name).alias(f"n_{name}") for name in ("train", "new")),
        *((1 - share(f"n_{name}", f"all_{name}")).alias(f"gap_{name}") for name in ("train", "new")),
        F.when((count("train") > 0) & (count("new") > 0), F.col("distance")).alias("distance"))


def new_session_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far sessions unknown to the frozen split differ from its training sessions."""
    sides = P.attach_membership(spark, data_dir)
    return column_drift(join_large(P.load_sessions(spark, data_dir), sides, SESSION_SPEC.key), SESSION_SPEC)
