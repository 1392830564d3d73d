"""SimHash components against their definition and all pairs.

All texts here are made up for the test.
"""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from leakproof.llm.simhash import fingerprint, link_fingerprints, simhash_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k:k + 4] for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(values):
    """The smallest value that links of at most four bits reach, for each value."""
    part = {v: v for v in values}
    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 4 and part[a] != part[b]:
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {v: new if p == old else p for v, p in part.items()}
    return part


@pytest.mark.parametrize("block", [7, 2048])
def test_links_equal_all_pairs(spark, block):
    rng = random.Random(3)
    flip = lambda v, n: v ^ sum(1 << b for b in rng.sample(range(64), n))
    values = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {flip(centre, rng.choice([1, 2, 3, 4, 5, 6, 9])) for _ in range(25)}
        values |= {centre, flip(centre, 4), flip(centre, 5)}
        for _ in range(6):                      # a chain of neighbours four bits apart
            centre = flip(centre, 4)
            values.add(centre)
    signed = lambda v: v - 2**64 if v >> 63 else v
    frame = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    got = {r.node % 2**64: r.component for r in link_fingerprints(frame, block).collect()}
    want = all_pairs(values)
    groups = lambda part: {frozenset(v for v in part if part[v] == p) for p in set(part.values())}
    assert groups(got) == {g for g in groups(want) if len(g) > 1}


def test_documents(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\t", "One", "one", "a b c", "É b\x0bc d e", "x" * 5000]
    for k in range(25):
        words = [f"Word{rng.randrange(400)}" for _ in range(rng.choice([6, 60, 300]))]
        texts += [" ".join(words), "  ".join(words).upper(), " ".join(words[:-1] + ["end"])]
    rows = [(k * 3 % 101 if k % 9 else 500, t, "f", 1) for k, t in enumerate(texts)] + [(None, "one", "f", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string, part int")
    prints = [plain_fingerprint(r[1]) for r in rows]
    part = all_pairs(set(prints))
    least = {}
    for row, own in zip(rows, prints):
        if row[0] is not None:
            least[part[own]] = min(row[0], least.get(part[own], row[0]))
    want = sorted((str(r[0]), f"{p:016x}", least[part[p]]) for r, p in zip(rows, prints))
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash_components(docs).collect()) == want


def test_long_text_is_counted_in_chunks(monkeypatch):
    text = " ".join(f"w{k * k % 97}" for k in range(500))
    monkeypatch.setattr("leakproof.llm.simhash.CHUNK", 64)
    assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_no_documents(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
