"""Integrity checks of stored files against recorded hashes.

Stored files arrive as a table ``(path, content, ...)``, as read from storage
with Spark's ``binaryFile`` source or kept as a table.  Every check first
reduces the files to ``(path, n_bytes, sha256)``, so file bytes are hashed
where they are read and never cross a shuffle; only the small digest rows are
joined with the manifests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.operators.eventlog import HEX64, bad_path


def file_digests(files: DataFrame) -> DataFrame:
    """``(path, n_bytes, sha256)`` of every stored file, empty files included."""
    return files.select(
        "path",
        F.length("content").cast("long").alias("n_bytes"),
        F.sha2(F.col("content"), 256).alias("sha256"),
    )


def workspace_of(path: Column) -> Column:
    """First part of a relative path: the workspace a file belongs to."""
    return F.split(path, "/", 2).getItem(0)


def good_hash(h: Column) -> Column:
    return F.coalesce(h.rlike(HEX64), F.lit(False))


def manifest_problems(manifest: DataFrame, digests: DataFrame) -> DataFrame:
    """Every discrepancy between manifests and stored files.

    ``manifest`` is ``(manifest_id, path, sha256)``; ``digests`` is the output
    of :func:`file_digests`.  A stored file belongs to a manifest when its first
    path part is the manifest id.  Result: ``(manifest_id, path, status,
    expected_sha256, actual_sha256)`` with one row per path, status and recorded
    hash: entries that differ in their hash are reported one by one.
    """
    entries = manifest.select("manifest_id", "path", F.col("sha256").alias("expected_sha256"))
    stored = digests.select("path", F.col("sha256").alias("actual_sha256"))
    ids = entries.select("manifest_id").distinct()

    # Entry side: each entry with the stored file of the same path, if any.
    matched = entries.join(stored, "path", "left")
    entry_status = F.array(
        F.when(F.col("actual_sha256").isNull(), F.lit("missing")),
        F.when(F.col("actual_sha256").isNotNull()
               & (F.col("actual_sha256") != F.col("expected_sha256")), F.lit("changed")),
        F.when(bad_path(F.col("path")), F.lit("bad_path")),
        F.when(~good_hash(F.col("expected_sha256")), F.lit("bad_hash")),
    )
    per_entry = matched.select(
        "manifest_id", "path", "expected_sha256", "actual_sha256",
        F.explode(F.filter(entry_status, lambda s: s.isNotNull())).alias("status"))

    listed = entries.groupBy("manifest_id", "path", "expected_sha256").agg(F.count(F.lit(1)).alias("n"))
    often = listed.groupBy("manifest_id", "path").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    repeated = listed.join(often, ["manifest_id", "path"]).join(stored, "path", "left").select(
        "manifest_id", "path", F.lit("duplicate").alias("status"),
        "expected_sha256", "actual_sha256")

    # File side: stored files of a manifested workspace that no entry names.
    in_scope = stored.withColumn("manifest_id", workspace_of(F.col("path"))).join(
        ids, "manifest_id", "left_semi")
    unlisted = in_scope.join(entries.select("manifest_id", "path"),
                             ["manifest_id", "path"], "left_anti").select(
        "manifest_id", "path", F.lit("unlisted").alias("status"),
        F.lit(None).cast("string").alias("expected_sha256"), "actual_sha256")

    cols = ["manifest_id", "path", "status", "expected_sha256", "actual_sha256"]
    return per_entry.select(cols).unionByName(repeated.select(cols)).unionByName(
        unlisted.select(cols)).distinct()


LINEAGE_RELATIONSHIPS = ("exact_copy", "adapted")


def lineage_problems(lineage: DataFrame, digests: DataFrame) -> DataFrame:
    """Problems of vendored copies against the shared modules they came from.

    ``lineage`` is ``(target_path, target_sha256, core_path, core_sha256,
    relationship)``.  Result: distinct ``(target_path, core_path, problem)``.
    """
    stored = digests.select("path", "sha256")
    tgt = stored.select(F.col("path").alias("target_path"), F.col("sha256").alias("stored_target"))
    core = stored.select(F.col("path").alias("core_path"), F.col("sha256").alias("stored_core"))
    # Repeats are counted by aggregation (partial counts before the shuffle)
    # and joined back, so a heavily repeated path is not one window task.
    by_target = lineage.groupBy("target_path").agg(F.count(F.lit(1)).alias("n_target"))
    by_core = lineage.groupBy("core_path").agg(F.count(F.lit(1)).alias("n_core"))
    rows = (lineage.join(by_target, "target_path").join(by_core, "core_path")
            .join(tgt, "target_path", "left").join(core, "core_path", "left"))
    rel = F.col("relationship")
    same = F.col("target_sha256") == F.col("core_sha256")
    problems = F.array(
        F.when(F.col("n_target") > 1, F.lit("duplicate_target")),
        F.when(F.col("n_core") > 1, F.lit("duplicate_core")),
        F.when(F.col("stored_target").isNull(), F.lit("missing_target")),
        F.when(F.col("stored_core").isNull(), F.lit("missing_core")),
        F.when(F.col("stored_target").isNotNull()
               & (F.col("stored_target") != F.col("target_sha256")), F.lit("target_changed")),
        F.when(F.col("stored_core").isNotNull()
               & (F.col("stored_core") != F.col("core_sha256")), F.lit("core_changed")),
        F.when(~rel.isin(*LINEAGE_RELATIONSHIPS), F.lit("bad_relationship")),
        F.when((rel == "exact_copy") & ~same, F.lit("not_identical")),
        F.when((rel == "adapted") & same, F.lit("not_adapted")),
    )
    return rows.select(
        "target_path", "core_path",
        F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"),
    ).distinct()


def artifact_crosscheck(arts: DataFrame, digests: DataFrame) -> DataFrame:
    """Status of each logged artifact ``(seq, path, sha256)`` against storage.

    'bad_path' comes first (such a path is never looked up), then 'missing',
    'changed' (exact text comparison of hashes) or 'ok'.  An event that logs
    the same path twice gives one row, judged on its first listing.
    """
    first = arts.where(F.col("path").isNotNull()).groupBy("log_id", "seq", "path").agg(
        F.min_by("sha256", "position").alias("sha256"))
    stored = digests.select("path", F.col("sha256").alias("stored"))
    return first.join(stored, "path", "left").select(
        "log_id", "seq", "path",
        F.when(bad_path(F.col("path")), F.lit("bad_path"))
        .when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("stored").eqNullSafe(F.col("sha256")), F.lit("ok"))
        .otherwise(F.lit("changed")).alias("status"))
