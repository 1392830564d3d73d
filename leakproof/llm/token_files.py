"""Token files: ids of whole documents, range-coded, in document order.

A token file is a Parquet part file whose rows are frames.  A frame holds whole
documents, up to about ``FRAME_IDS`` ids, coded by ``range_coder``: the list of
documents with their lengths, the order-0 table, and the coded blocks with their
checksums.  Spark writes and reads the files, so they can lie in any store it
reaches, and a lost task leaves no partial file behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakproof.llm.bpe import read_definition
from leakproof.llm.range_coder import decode, encode
from leakproof.llm.token_ids import worker_encoder

FRAME_IDS = 8 << 20
ROWS_AT_ONCE = 500
PARTS = ("table", "sizes", "sums", "coded")
FRAME_SCHEMA = ("file int, frame int, n_ids long, doc_ids array<long>, lengths array<long>, "
                + ", ".join(f"{p} binary" for p in PARTS))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` to each, and write them to ``path``.

    Documents lie in ascending ``doc_id`` order (null first, repeated ids by
    text) within a file and from file to file.  A null text counts as empty.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(definition.value), np.array([end_id], "<u4")
        owners, ids, held, file, frame = [], [], 0, 0, 0

        def write() -> pa.RecordBatch:
            whole = np.concatenate(ids)
            coded = encode(whole)
            row = {"file": [file], "frame": [frame], "n_ids": [len(whole)], "doc_ids": [owners],
                   "lengths": [[len(x) for x in ids]]} | {p: [coded[p]] for p in PARTS}
            return pa.RecordBatch.from_pydict(row, schema=ARROW_SCHEMA)

        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                file = batch.column(2)[0].as_py()
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for owner, own in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                    owners.append(owner)
                    ids.append(np.concatenate([own, end]))
                    held += len(own) + 1
                    if held >= FRAME_IDS:
                        yield write()
                        owners, ids, held, frame = [], [], 0, frame + 1
        if ids:
            yield write()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .select("doc_id", "text", F.spark_partition_id().alias("file")))
    ordered.mapInArrow(run, FRAME_SCHEMA).write.parquet(path)


ARROW_SCHEMA = pa.schema(
    [("file", pa.int32()), ("frame", pa.int32()), ("n_ids", pa.int64()),
     ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
     *((p, pa.binary()) for p in PARTS)])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are unsigned
    32-bit little-endian numbers.  A damaged block raises an error.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # Offsets from totals per file, then per frame: both are few rows.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = frames.groupBy("file").agg(F.sum("n_ids").alias("n")).select(
        F.col("file").alias("_file"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("file").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = frames.select("file", "frame", F.coalesce(
        F.sum("n_ids").over(inside), F.lit(0)).alias("own")).join(
        files, F.col("file") == F.col("_file")).select(
        F.col("file").alias("_file"), F.col("frame").alias("_frame"),
        (F.col("before") + F.col("own")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch.column(batch.schema.get_field_index(name))[row]
                ids = decode({p: get(p).as_py() for p in PARTS}, get("n_ids").as_py())
                sizes = get("lengths").values.to_numpy()
                ends = np.cumsum(sizes)
                own = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [get("doc_ids").values, pa.array(get("start").as_py() + ends - sizes),
                     get("lengths").values, pa.array(own, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    placed = frames.join(F.broadcast(starts), (F.col("file") == F.col("_file"))
                         & (F.col("frame") == F.col("_frame"))).drop("_file", "_frame")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
