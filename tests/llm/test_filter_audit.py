"""The filter audit against all orders applied one filter at a time.

All texts here are made up for the test.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from leakproof.llm.filter_audit import audit_filters, count_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(row, rows, min_words=200):
    doc_id, _, text = row
    words = WORD.findall(text or "")
    return {
        "A": len(words) < min_words,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
        "D": bool(re.search(r"[#$%&*|]", text or "")),
        "E": any((o[2] or "") == (text or "") and o[0] < doc_id for o in rows),
    }


def apply_in_every_order(rows, labels):
    """One row per part, order and step, from sets of documents."""
    out = {}
    fails = {row: failed(row, rows) for row in set(rows)}
    parts = {row[1] or "" for row in rows}
    shapley = Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            left = [r for r in rows if (r[1] or "") == part]
            everyone = list(left)
            for step, f in enumerate(order, 1):
                gone = [r for r in left if fails[r][f]]
                left = [r for r in left if not fails[r][f]]
                failing = [r for r in everyone if fails[r][f]]
                shapley[part, f] += len(gone)
                lost = [labels.get(r[0], (0, 0)) for r in gone]
                out[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone),
                    sum(sum(fails[r].values()) == 1 for r in failing),
                    sum(q == 1 for q, _ in lost), sum(t == 1 for _, t in lost)]
    return {(p, o, s): tuple(v + [shapley[p, o[s - 1]]]) for (p, o, s), v in out.items()}


def test_equals_filters_applied_in_every_order(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "Ünïcode WORDS \x0b x", "a|b", "plain"]
    for k in range(60):
        words = [f"w{rng.randrange(30 if k % 3 else 900)}" for _ in range(rng.choice([5, 199, 200, 260]))]
        if k % 4 == 0:
            words[::3] = [w.upper() for w in words[::3]]
        if k % 5 == 0:
            words[1] = "50%"
        texts.append(" ".join(words))
    texts += texts[:30:2] + texts[6:9] * 5
    rows = [(k, (None, "", "de", "fr")[rng.randrange(4)], t) for k, t in enumerate(texts)]
    rows += rows[10:12]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, lang string, text string, part int, fails string")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(docs, known).collect()}
    assert got == apply_in_every_order(rows, labels)


def test_counts_words_between_any_white_space():
    assert count_text("Äb\tc  C\x0bc\u00a0D é".encode()) == (5, 5, 2, 13, 0)
    assert count_text(b"") == (0, 0, 0, 0, 0)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).count() == 0
