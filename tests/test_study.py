"""Fingerprints, candidate models and the protocol on another table."""

from __future__ import annotations

import hashlib
import random

from leakproof.operators import audit


def test_fingerprint_is_the_digest_of_the_sorted_lines(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["train", "train", "test", "Train"]), rng.randrange(10**rng.randrange(1, 12)), f"{rng.getrandbits(256):064x}")
            for _ in range(3000)]
    rows += rows[:50] + [(s, k, "0" * 64) for s, k, _ in rows[:50]]
    table = spark.createDataFrame(rows, "split string, source_row_index long, row_sha256 string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r["split"]: (r["n_rows"], r["fingerprint"]) for r in audit.split_fingerprint(table.repartition(5)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for side in ("train", "test"):
        lines = sorted((k, h) for s, k, h in rows if s == side)
        text = "".join(f"{k},{h}\n" for k, h in lines)
        assert got[side] == (len(lines), hashlib.sha256(text.encode()).hexdigest())
    none = audit.split_fingerprint(table.where("split = 'test'")).where("split = 'train'").first()
    assert (none["n_rows"], none["fingerprint"]) == (0, hashlib.sha256(b"").hexdigest())
