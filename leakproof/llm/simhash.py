"""Documents with nearly equal SimHash fingerprints, found by pigeonring filtering.

A fingerprint's 64 bits form a ring of five segments.  If two fingerprints differ
in at most four bits, some segment starts a chain in which the first ``k``
segments together differ in at most ``4 * k / 5`` bits, for every ``k``.  So the
first segment of that chain is equal and the second differs in one bit at most.

1. Each distinct fingerprint gets a key for every start and every quarter of the
   second segment: the bits of both segments without that quarter.  The partner
   shares the key whose quarter holds the differing bit.
2. Fingerprints with a key in common are compared: first by the rest of the
   chain, then by all bits.  Those already joined are not compared again, and
   only links that join two parts are passed on.
3. A key that very many fingerprints share is dealt into blocks.  After a first
   pass within the blocks nearly all of them hang together; only fingerprints
   outside the key's largest part then visit its other blocks.
4. Connected components of the links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.components import connected_components
from leakproof.llm.words import utf8
from leakproof.workspace import materialize

SHINGLE = 4
MOST_BITS = 4
SEGMENT_ENDS = (0, 13, 26, 39, 52, 64)
QUARTERS = 4
CHUNK = 1 << 16
BLOCK = 2_048
TASK_ROWS = 2_000_000


def bits_between(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


def segment(k: int) -> tuple[int, int]:
    """First and last bit of the ring's ``k``-th segment."""
    k %= len(SEGMENT_ENDS) - 1
    return SEGMENT_ENDS[k], SEGMENT_ENDS[k + 1]


def key_masks() -> list[tuple[int, int]]:
    """``start, mask`` of each key: two segments without a quarter of the second."""
    out = []
    for start in range(len(SEGMENT_ENDS) - 1):
        low, high = segment(start + 1)
        cuts = [low + (high - low) * q // QUARTERS for q in range(QUARTERS + 1)]
        for a, b in zip(cuts, cuts[1:]):
            out.append((start, bits_between(*segment(start)) | bits_between(low, high) & ~bits_between(a, b)))
    return out


# Bits of the first k + 1 segments from each start.
CHAINS = np.array([[sum(bits_between(*segment(start + j)) for j in range(k + 1)) for k in range(5)]
                   for start in range(5)], np.uint64)


def fingerprint(text: bytes) -> int:
    """SimHash of the word shingles, repeats included; zero without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(SHINGLE, len(words))
    starts = np.concatenate([[0], ends[:len(words) - width] + 1]).tolist()
    stops = ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42)
                  for a, b in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fp`` of every document, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(utf8(t.as_py())) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if (up == nodes).all():
            return nodes
        nodes = up


def join_parts(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every link the same root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def link_shared_keys(key: np.ndarray, start: np.ndarray, fp: np.ndarray, part: np.ndarray) -> tuple:
    """Links between parts whose fingerprints share a key and lie close together.

    All pairs of rows with one key are looked at, as many places apart as the
    longest run of a key; each part is linked to the smallest it hangs with.
    """
    order = np.argsort(key, kind="stable")
    key, start, fp = key[order], start[order], fp[order].view(np.uint64)
    parts, node = np.unique(part[order], return_inverse=True)
    parent = np.arange(len(parts))
    at, gap = np.arange(len(key)), 0
    while len(at):
        gap += 1
        at = at[at + gap < len(key)]
        at = at[key[at] == key[at + gap]]
        pair = at[roots(parent, node[at]) != roots(parent, node[at + gap])]
        for k in range(2, 5):
            apart = np.bitwise_count((fp[pair] ^ fp[pair + gap]) & CHAINS[start[pair], k])
            pair = pair[apart <= MOST_BITS * (k + 1) // 5]
        join_parts(parent, node[pair], node[pair + gap])
    top = roots(parent, np.arange(len(parts)))
    tied = top != np.arange(len(parts))
    return parts[tied], parts[top[tied]]


def linked_parts(keyed: DataFrame, rows: int) -> DataFrame:
    """``a, b``: links that the rows ``key, start, fp, part`` give, key by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            columns = [np.concatenate([b.column(k).to_numpy(zero_copy_only=False) for b in held]) for k in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in link_shared_keys(*columns)], names=["a", "b"])

    return keyed.select("key", "start", "fp", "part").repartition(
        rows // TASK_ROWS + 1, "key").mapInArrow(run, "a long, b long")


def link_fingerprints(distinct: DataFrame, block: int = BLOCK) -> DataFrame:
    """``node, component`` of all fingerprints ``fp`` that have a link.

    ``distinct`` holds every fingerprint once.  Two are linked when they differ in
    at most four bits.  A key with over ``block`` fingerprints is split.
    """
    signed = lambda mask: F.lit(mask - 2**64 if mask >> 63 else mask).cast("long")
    keys = F.array(*(F.struct(F.lit(start).alias("start"), F.xxhash64(
        F.lit(slot), F.col("fp").bitwiseAND(signed(mask))).alias("key"))
        for slot, (start, mask) in enumerate(key_masks())))
    keyed = distinct.select("fp", F.explode(keys).alias("own")).select("own.key", "own.start", "fp")
    crowded = materialize(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
                          .select(F.col("key").alias("crowd"), F.ceil(F.col("n") / block).alias("blocks")))
    rows = distinct.count() * len(key_masks())
    dealt = keyed.join(crowded, F.col("key") == F.col("crowd"), "left")
    in_block = lambda number: F.when(F.col("crowd").isNull(), F.col("key")).otherwise(F.xxhash64("key", number))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    links = materialize(linked_parts(
        dealt.select(in_block(own).alias("key"), "start", "fp", F.col("fp").alias("part")), rows))
    groups = materialize(connected_components(links))
    if crowded.isEmpty():
        return groups

    placed = materialize(dealt.where("crowd is not null").join(groups, F.col("fp") == F.col("node"), "left").select(
        "key", "start", "fp", "crowd", "blocks", F.coalesce("component", "fp").alias("part")))
    largest = placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n")).groupBy(
        F.col("key").alias("_key")).agg(F.max_by("part", "n").alias("largest"))
    guests = placed.join(largest, F.col("key") == F.col("_key")).where("part <> largest").withColumn(
        "visited", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # Keys without a guest hang together already and need no second look.
    visited = materialize(guests.select(in_block(F.col("visited")).alias("key"), "start", "fp", "part"))
    hosts = placed.select(in_block(own).alias("key"), "start", "fp", "part").join(
        visited.select("key").distinct(), "key", "left_semi")
    more = linked_parts(hosts.unionByName(visited), rows)
    return connected_components(links.unionByName(more))


def simhash_components(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    A fingerprint bit is 1 if it is set in more than half of the 64-bit hashes of
    the lower-cased text's four-word shingles; a text of one to three words is
    one shingle.  Documents link when their fingerprints differ in at most four
    bits, and ``component_id`` is the smallest id that links reach.  Null and
    empty texts have the fingerprint zero and are linked like any others, and so
    are repeated rows.  A null id is never a component's smallest.
    """
    own = materialize(fingerprints(docs))
    distinct = materialize(own.groupBy("fp").agg(F.min("doc_id").alias("least")))
    groups = link_fingerprints(distinct.select("fp"))
    parts = materialize(distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("part")))
    first = parts.groupBy(F.col("part").alias("_part")).agg(F.min("least").alias("component_id"))
    named = parts.join(first, F.col("part") == F.col("_part")).select(F.col("fp").alias("_fp"), "component_id")
    return own.join(named, F.col("fp") == F.col("_fp"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
