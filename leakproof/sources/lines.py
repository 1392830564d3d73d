"""Text files as numbered lines, read by as many tasks as their size asks for.

A large file is split between tasks, so no task knows how many lines lie before
its own.  Lines are counted per block first; the few block totals then give every
line its number in its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.workspace import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, name, block, id, line``: only a newline ends a line; ``id`` grows within a block."""
    # Names come as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return materialize(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), name.alias("name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))


def blocks_before() -> Window:
    """The blocks before a block in its file: a few rows even for a very large file."""
    return Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``number``, counted from 1 in each file."""
    blocks = lines.groupBy("file", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = blocks.withColumn("earlier", F.coalesce(F.sum("n").over(blocks_before()), F.lit(0)))
    return lines.join(earlier, ["file", "block"]).withColumn(
        "number", F.col("id") - F.col("first") + F.col("earlier") + 1).drop("first", "n", "earlier")
