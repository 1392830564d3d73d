"""Logs, exports and folder trees as real files.  All contents are made up for the tests."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import random

import pytest

from leakproof.operators import files as FI
from leakproof.plans import files, sessions
from leakproof.sources.file_tree import store_files, tree_digests
from leakproof.sources.keyless_csv import csv_records, read_keyless_csv
from leakproof.sources.lines import number_lines, read_lines
from leakproof.spec import SESSION_SPEC


def test_lines_and_rows_are_numbered_across_blocks(spark, tmp_path):
    rng = random.Random(1)
    rows = [["a", "b"]] + [[rng.choice(["", "x", 'say "hi"', "two\nlines", "a,b\n\n", " é "]), str(k)] for k in range(900)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\n").writerows(rows)
    (tmp_path / "export.csv").write_text(text.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.select("block").distinct().count() > 5
        got = [r["line"] for r in number_lines(lines).orderBy("number").collect()]
        assert got == text.getvalue().split("\n")[:-1]
        assert csv_records(lines).count() == len(rows)
        table = read_keyless_csv(spark, str(tmp_path), ["a", "b"], "place")
        assert [list(r) for r in table.orderBy("place").collect()] == [[k, *r] for k, r in enumerate(rows[1:])]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("text", ["a,c\n1,2\n", "b,a\n1,2\n", "a,b\n1\n", "a,b\n1,2,3\n", 'a,b\n"1,2\n', "a,b\n1,2\n\n3,4\n", ""])
def test_exports_under_another_contract_are_refused(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception):
        read_keyless_csv(spark, str(tmp_path), ["a", "b"], "place").collect()


def test_export_without_keys_is_frozen_by_position(spark, tmp_path):
    columns = SESSION_SPEC.export_columns
    rows = [["line\nbreak" if c == "Month" and k % 9 == 0 else "" if c == "Region" else
             ("TRUE" if k % 4 == 0 else "FALSE") if c == "Revenue" else str(k) for c in columns] for k in range(80)]
    rows += [[*rows[1][:-1], "TRUE"], [*rows[2][:-1], "true"]]
    with open(tmp_path / "export.csv", "w", newline="") as out:
        csv.writer(out, lineterminator="\n").writerows([columns, *rows])
    got = {r["source_row_index"]: r for r in sessions.keyless_export_freeze(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(80)) - {1}
    for k, r in got.items():
        text = json.dumps([k, rows[k]], ensure_ascii=False, separators=(",", ":"))
        assert r["row_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    tests = [k for k, r in got.items() if r["split"] == "test"]
    assert sum(k % 4 == 0 for k in tests) == 4 and sum(k % 4 > 0 for k in tests) == 12


def test_manifest_names_every_file_of_a_tree(spark, tmp_path):
    contents = {"w/_hidden": b"1", "w/.dot/a b": b"", "w/é/ü%20+.txt": b"x" * 10, "v": b"2", "w/sub/deep/er": b"\0"}
    refused = {"w/sub": b"is a folder", "/abs": b"", "w/../up": b"", "w//x": b"", "c:\\x": b""}
    frame = spark.createDataFrame([(p, bytearray(c)) for p, c in (contents | refused).items()], "path string, content binary")
    folder = str(tmp_path / "tree")
    stored, left = store_files(frame, folder)
    assert {r["path"] for r in stored.collect()} == set(contents)
    assert {r["path"]: r["reason"] for r in left.collect()} == {
        p: "is_folder" if p == "w/sub" else "bad_path" for p in refused}
    manifest = files.folder_manifest(spark, folder)
    assert {tuple(r) for r in manifest.collect()} == {
        (p.split("/")[0], p, len(c), hashlib.sha256(c).hexdigest()) for p, c in contents.items()}
    (tmp_path / "tree" / "w" / "_hidden").write_bytes(b"3")
    problems = FI.manifest_problems(manifest, tree_digests(spark, folder)).collect()
    assert [(r["path"], r["status"]) for r in problems] == [("w/_hidden", "changed")]
