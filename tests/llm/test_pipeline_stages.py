"""The corpus stages on odd rows: nulls, repeated rows, clashing names, no rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline

NAMES = ["_id", "_label", "_score", "_first", "_row", "_llr", "_n_words", "c0", "doc", "n_lines"]
KEEPING = [s for s in corpus_pipeline.STAGES if s[0] != "packing"]


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['the', 'a', 'one'])} word{rng.randrange(500)}" for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of labels, and documents with every name that a stage uses itself."""
    texts = [prose(k) for k in range(40)] + [prose(1), prose(2) + " More.", None, "", "x " * 4000]
    rows = [(k if k != 7 else 6, t, *range(len(NAMES))) for k, t in enumerate(texts)] + [(0, prose(0), *range(len(NAMES)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in NAMES))
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, int(k % 5 > 0), int(k % 7 == 0)) for k in range(40)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


@pytest.mark.parametrize("name,stage", KEEPING, ids=[name for name, _ in KEEPING])
def test_stage_returns_its_columns_unchanged(spark, corpus, name, stage):
    docs, folder = corpus
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = {tuple(r[2:]) for r in kept.collect()}
    assert rows == {tuple(range(len(NAMES)))}
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_near_copies_leave_one_row_of_each_group(spark, corpus):
    docs, folder = corpus
    kept = [r["text"] for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()]
    assert sorted(t for t in kept if t and t.startswith(("the", "a", "one"))) == sorted(
        t for t in kept if t in {prose(k) for k in range(40)})
    assert len(kept) == 43 and None in kept and "" in kept


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_packing_no_documents(spark, corpus):
    docs, folder = corpus
    assert corpus_pipeline.pack(spark, docs.limit(0), folder).count() == 0
