"""Real folder trees: write files into one, list all of them, and hash their bytes.

Spark's file sources skip names that begin with ``_`` or ``.``, but a manifest must
name every file.  Folders are listed level by level, and files written and hashed
piece by piece, inside tasks; only paths and digests leave them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.operators.eventlog import bad_path
from leakproof.workspace import materialize

PIECE = 4 << 20


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder.rstrip("/")))


def store_files(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write ``files(path, content)`` below ``folder``; return stored and refused paths.

    Refused are paths that are not portable and relative (``bad_path``), and those
    that other files need as a folder (``is_folder``).
    """
    parts = F.split("path", "/")
    folders = files.where(~bad_path(F.col("path"))).where(F.size(parts) > 1).select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("path"))
    judged = files.join(folders.distinct().withColumn("used", F.lit(True)), "path", "left").withColumn(
        "reason", F.when(bad_path(F.col("path")), "bad_path").when(F.col("used"), "is_folder"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                target = f"{base}/{path}"
                store.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with store.open_output_stream(target) as out:
                    out.write(content.as_py() or b"")
            yield batch.select([0])

    stored = materialize(judged.where("reason is null").select("path", "content").mapInArrow(run, "path string"))
    return stored, judged.where("reason is not null").select("path", "reason")


def tree_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path, size`` of every file below ``folder``; paths are relative, names can be any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{base}/{path}".rstrip("/")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{path}/{x.base_name}".lstrip("/") for x in found], pa.string()),
                     pa.array([x.size for x in found], pa.int64()),
                     pa.array([x.type == fs.FileType.File for x in found], pa.bool_())],
                    names=["path", "size", "is_file"])

    level = spark.createDataFrame([("",)], "path string")
    files = None
    while not level.isEmpty():
        found = materialize(level.repartition("path").mapInArrow(run, "path string, size long, is_file boolean"))
        own = found.where("is_file").select("path", "size")
        files = own if files is None else files.unionByName(own)
        level = found.where("not is_file").select("path")
    return files


def tree_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``path, n_bytes, sha256`` of every file below ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            sizes, sums = [], []
            for path in batch.column(0).to_pylist():
                digest, size = hashlib.sha256(), 0
                with store.open_input_stream(f"{base}/{path}") as source:
                    while piece := source.read(PIECE):
                        digest.update(piece)
                        size += len(piece)
                sizes.append(size)
                sums.append(digest.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.string())],
                names=["path", "n_bytes", "sha256"])

    return materialize(tree_files(spark, folder).select("path").repartition("path").mapInArrow(
        run, "path string, n_bytes long, sha256 string"))
