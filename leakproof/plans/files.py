"""Jobs over stored workspace files and the manifests that record them.

``artifact_files`` holds the stored files (``path``, ``content`` bytes);
``file_manifest`` the recorded hash per workspace file; ``lineage_manifest``
the vendored copies of shared modules; ``experiment_log`` the events whose
artifacts must exist with their logged hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakproof.functions.frames import require_empty
from leakproof.operators import eventlog as EL
from leakproof.operators import files as FI
from leakproof.plans.logs import load_log
from leakproof.sources.file_tree import tree_digests
from leakproof.workspace import fresh_path, read_table


def stored_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    return FI.file_digests(read_table(spark, data_dir, "artifact_files"))


def file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 and size of every stored file."""
    return stored_digests(spark, data_dir)


def manifest_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unlisted, changed, repeated and malformed manifest entries."""
    manifest = read_table(spark, data_dir, "file_manifest")
    return FI.manifest_problems(manifest, stored_digests(spark, data_dir))


def manifest_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendored copies that do not match their recorded lineage."""
    lineage = read_table(spark, data_dir, "lineage_manifest")
    return FI.lineage_problems(lineage, stored_digests(spark, data_dir))


def artifact_manifest_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artifacts named by logged events, checked against the stored files."""
    ev = EL.events(EL.parse_lines(load_log(spark, data_dir)))
    out = FI.artifact_crosscheck(EL.artifacts(ev), stored_digests(spark, data_dir))
    return out.select(F.col("seq").cast("long"), "path", "status")


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Record size and hash of every file below ``folder``, and prove the record.

    The manifest is written, read back and compared with the tree, which is hashed
    again; a file that changed meanwhile stops the job.
    """
    path = fresh_path(spark, "folder_manifest")
    tree_digests(spark, folder).select(
        FI.workspace_of(F.col("path")).alias("manifest_id"), "path", "n_bytes", "sha256").write.parquet(path)
    manifest = spark.read.parquet(path)
    require_empty(FI.manifest_problems(manifest, tree_digests(spark, folder)), "manifest of the folder")
    return manifest
