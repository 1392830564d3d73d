"""Row and group identities equal SHA-256 of Python's compact JSON."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F

from leakproof.operators import sessions as S
from leakproof.spec import SESSION_SPEC as SPEC
from leakproof.workspace import read_table


def _row_hash(row: dict) -> str:
    values = [row[c] for c in SPEC.export_columns]
    text = json.dumps([row[SPEC.key], values], separators=(",", ":"), ensure_ascii=False)
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def _group_hash(row: dict) -> str:
    values = [row[c] for c in SPEC.group_columns]
    text = json.dumps(values, separators=(",", ":"), ensure_ascii=True)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _tricky_rows(spark, like):
    # Made-up session values for the test: quotes, backslashes, control
    # characters, accents, a no-break space, an astral character and nulls.
    values = ['a"b', "c\\d", "tab\there", "nl\nx", "\x01\x1f", "résumé", "x ", "😀",
              None, "", " ", "plain"]
    rows = []
    for i in range(len(values)):
        row = {c: values[(i + j) % len(values)] for j, c in enumerate(SPEC.export_columns)}
        row[SPEC.key] = 10_000_000 + i
        rows.append(row)
    schema = like.schema
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def test_identities_match_python_json(spark, odd):
    table = read_table(spark, odd, "web_sessions")
    table = table.unionByName(_tricky_rows(spark, table))
    got = {r[SPEC.key]: (r["row_sha256"], r["group_id"]) for r in table.select(
        SPEC.key, S.row_sha256(SPEC).alias("row_sha256"),
        S.group_sha256(SPEC).alias("group_id")).collect()}
    rows = [r.asDict() for r in table.collect()]
    assert len(got) == len(rows)
    wrong = [r[SPEC.key] for r in rows
             if got[r[SPEC.key]] != (_row_hash(r), _group_hash(r))]
    assert not wrong, wrong[:5]


def test_group_id_ignores_label_and_prohibited(spark, odd):
    table = read_table(spark, odd, "web_sessions").limit(50)
    changed = table.withColumn("Revenue", F.lit("x")).withColumn("PageValues", F.lit("9"))
    a = table.select(SPEC.key, S.group_sha256(SPEC).alias("g"))
    b = changed.select(SPEC.key, S.group_sha256(SPEC).alias("g"))
    assert a.exceptAll(b).count() == 0
