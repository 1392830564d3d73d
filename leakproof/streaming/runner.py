"""Run a streaming query over everything available, restartably.

Sinks are folders partitioned by ``batch_id``.  Each micro-batch overwrites
only its own partition, so a batch that is replayed after a failure or a
restart (Structured Streaming replays the last uncommitted batch from the
checkpoint) writes the same rows again instead of adding copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def batch_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch_id`` partition of ``sink``."""
    df.write.mode("overwrite").parquet(batch_path(sink, batch_id))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None):
    """Parquet files at ``path`` as a stream.

    A folder is watched for new files.  A single file is streamed through its
    folder with a filter on its name, since a file stream watches a folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def run_available(stream: DataFrame, checkpoint: str,
                  handle_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append", timeout_seconds: int | None = None) -> None:
    """Process all data available now in micro-batches, then stop.

    The checkpoint records source offsets and operator state, so running again
    with the same checkpoint continues where the last run stopped.
    """
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(handle_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
