"""File integrity jobs against SQL statements over the same tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from leakproof.operators import files as FI
from leakproof.plans import file_sql, files
from tests.conftest import assert_same_rows, duck

CASES = [
    ("file_digests", file_sql.FILE_DIGESTS_SQL, ["path"]),
    ("manifest_verify", file_sql.MANIFEST_VERIFY_SQL, ["manifest_id", "path", "status", "expected_sha256"]),
    ("manifest_lineage", file_sql.MANIFEST_LINEAGE_SQL, ["target_path", "core_path", "problem"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name, sql, key):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(files, name)(spark, data_dir), duck(data_dir), sql, key)


def test_digest_of_bytes(spark):
    rows = [("a/_x", bytearray(b"")), ("a/b c", bytearray("é\n".encode())), ("a/z", bytearray(b"\x00\xff"))]
    df = spark.createDataFrame(rows, "path string, content binary")
    got = {r["path"]: (r["n_bytes"], r["sha256"]) for r in FI.file_digests(df).collect()}
    assert got == {p: (len(c), hashlib.sha256(bytes(c)).hexdigest()) for p, c in rows}


def test_manifest_statuses(spark):
    # Made-up workspace files and manifest entries covering each status.
    good = hashlib.sha256(b"x").hexdigest()
    stored = spark.createDataFrame(
        [("w/a", bytearray(b"x")), ("w/b", bytearray(b"y")), ("w/c", bytearray(b"z")),
         ("v/d", bytearray(b"x"))], "path string, content binary")
    manifest = spark.createDataFrame(
        [("w", "w/a", good), ("w", "w/b", good), ("w", "w/gone", good), ("w", "w/a", good),
         ("w", "w/../a", good), ("w", "w/a2", "ABC")], "manifest_id string, path string, sha256 string")
    got = {(r["path"], r["status"]) for r in FI.manifest_problems(
        manifest, FI.file_digests(stored)).collect()}
    assert got == {
        ("w/b", "changed"), ("w/gone", "missing"), ("w/a", "duplicate"), ("w/../a", "bad_path"),
        ("w/../a", "missing"), ("w/a2", "bad_hash"), ("w/a2", "missing"), ("w/c", "unlisted"),
    }


def test_entries_with_different_hashes_are_reported_one_by_one(spark):
    # A made-up file that a manifest lists three times.
    stored = spark.createDataFrame([("w/a", bytearray(b"x"))], "path string, content binary")
    one, two = "1" * 64, "2" * 64
    manifest = spark.createDataFrame([("w", "w/a", one), ("w", "w/a", two), ("w", "w/a", two)],
                                     "manifest_id string, path string, sha256 string")
    got = sorted((r["status"], r["expected_sha256"]) for r in FI.manifest_problems(
        manifest, FI.file_digests(stored)).collect())
    assert got == [("changed", one), ("changed", two), ("duplicate", one), ("duplicate", two)]


def test_artifact_crosscheck_statuses(spark):
    good = hashlib.sha256(b"x").hexdigest()
    stored = FI.file_digests(spark.createDataFrame(
        [("w/a", bytearray(b"x")), ("w/b", bytearray(b"y"))], "path string, content binary"))
    arts = spark.createDataFrame(
        [("l", 1, 0, "w/a", good), ("l", 1, 1, "w/a", "0" * 64), ("l", 1, 2, "w/b", good),
         ("l", 2, 0, "w/none", good), ("l", 2, 1, "/abs", good)],
        "log_id string, seq long, position int, path string, sha256 string")
    got = {(r["seq"], r["path"]): r["status"] for r in FI.artifact_crosscheck(arts, stored).collect()}
    assert got == {(1, "w/a"): "ok", (1, "w/b"): "changed", (2, "w/none"): "missing",
                   (2, "/abs"): "bad_path"}


def test_crosscheck_rows_are_logged_artifacts(spark, sf001):
    out = files.artifact_manifest_crosscheck(spark, sf001)
    assert out.groupBy("seq", "path").count().where(F.col("count") > 1).count() == 0
    assert {r["status"] for r in out.select("status").distinct().collect()} <= {
        "ok", "missing", "changed", "bad_path"}
