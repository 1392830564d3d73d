"""Contiguous shards of near-equal byte size, cut from global prefix sums.

Rows are dealt into ranges of ``doc_id``.  Each range's bytes and rows are
totalled, the running sums of those few totals give every range its global
offset, and a window inside each range gives every row its own.  A row belongs
to the shard that its first byte falls into, so shards follow the order of
``doc_id`` and their sizes differ by less than the largest document.

Only DataFrame functions are used.  No window spans more than one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leakproof.workspace import materialize


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the UTF-8 length of the text plus one (a null text counts as
    empty); ``slot`` numbers a shard's rows from 0 in ``doc_id`` order, equal
    ids by checksum and size.  A null ``doc_id`` sorts first.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    order = ["doc_id", "text_crc32", "size"]
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")))
    ranges = materialize(rows.repartitionByRange(*order)
                         .withColumn("part", F.spark_partition_id()))

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("part").agg(F.sum("size").alias("part_bytes"),
                                        F.count(F.lit(1)).alias("part_rows"))
    offsets = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("byte_offset"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("row_offset"),
        F.sum("part_bytes").over(Window.partitionBy()).alias("all_bytes"))

    inside = Window.partitionBy("part").orderBy(*order)
    earlier = inside.rowsBetween(Window.unboundedPreceding, -1)
    first_byte = F.col("byte_offset") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = ranges.join(offsets, "part").select(
        *order,
        (F.col("row_offset") + F.row_number().over(inside) - 1).alias("row"),
        "all_bytes", first_byte.alias("first_byte"))
    placed = materialize(placed.select(
        *order, "row", F.expr(f"first_byte * {n_shards} div all_bytes").cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))
