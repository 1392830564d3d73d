"""A CSV export without a key column, keyed by the position of its rows.

A quoted field may hold line breaks, so whether a line begins a row depends on all
quotes before it.  Quotes are counted per block of the file, as lines are; the block
totals tell each block whether it begins inside quotes and how many rows lie before
it.  The file is thus read by many tasks, and only rows of several lines are grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.sources.lines import blocks_before, read_lines
from leakproof.workspace import materialize

_CSV = {"mode": "FAILFAST", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "", "nullValue": "\u0000null\u0000"}


def csv_records(lines: DataFrame) -> DataFrame:
    """``record, text`` of the rows in a file's lines, the header being record 1."""
    inside = Window.partitionBy("file", "block").orderBy("id")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes).withColumn(
        "seen", F.coalesce(F.sum("quotes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    blocks = counted.groupBy("file", "block").agg(
        F.sum("quotes").alias("all"), F.sum(F.col("seen") % 2).alias("odd"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.withColumn("open", F.coalesce(F.sum("all").over(blocks_before()), F.lit(0)) % 2)
    blocks = materialize(blocks.withColumn(
        "earlier", F.coalesce(F.sum(F.when(F.col("open") == 1, F.col("odd")).otherwise(F.col("n") - F.col("odd")))
                              .over(blocks_before()), F.lit(0))))
    if (blocks.agg(F.sum("all")).first()[0] or 0) % 2:
        raise ValueError("the export ends inside a quoted field")
    begins = ((F.col("seen") + F.col("open")) % 2 == 0).cast("long")
    placed = counted.join(blocks.select("file", "block", "open", "earlier"), ["file", "block"]).withColumn(
        "begins", begins).withColumn("record", F.col("earlier") + F.sum("begins").over(inside))
    alone = (F.col("begins") == 1) & (F.col("quotes") % 2 == 0)
    several = placed.where(~alone).groupBy("record").agg(
        F.array_sort(F.collect_list(F.struct("id", "line"))).alias("parts")).select(
        "record", F.array_join("parts.line", "\n").alias("text"))
    return placed.where(alone).select("record", F.col("line").alias("text")).unionByName(several)


def read_keyless_csv(spark: SparkSession, path: str, columns: Sequence[str], key: str) -> DataFrame:
    """All rows of the one CSV file at ``path`` as text, with their 0-based position as ``key``.

    The header must equal ``columns`` in names and order and every row must hold as
    many fields.  An empty field is empty text, never null; all other text stays.
    """
    lines = read_lines(spark, path)
    if lines.select("file").distinct().count() > 1:
        raise ValueError("positions are only defined within one file")
    records = materialize(csv_records(lines))
    schema = ", ".join(f"`{c}` string" for c in columns)
    fields = records.select("record", F.from_csv("text", F.lit(schema), _CSV).alias("fields"))
    empty = lambda c: F.coalesce(F.col("fields")[c], F.lit("")).alias(c)
    rows = materialize(fields.select((F.col("record") - 2).alias(key), F.col("fields").isNull().alias("blank"),
                                     *(empty(c) for c in columns)))
    header = rows.where(F.col(key) == -1).select(*columns).collect()
    if not header or list(header[0]) != list(columns):
        raise ValueError(f"header differs from the declared columns: {header}")
    if not rows.where("blank").isEmpty():
        raise ValueError("the export holds a line without fields")
    return rows.where(F.col(key) >= 0).drop("blank")
