"""Drop lines that many documents share, keeping one copy of each.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased.  Keys of at least ``min_chars`` code points that occur in at
least ``min_docs`` documents lose all their lines, except in the document with
the largest ``doc_id`` that holds them.

The distinct hashes of such lines are indexed by a minimal perfect hash in
shards of bounded size.  A shard is a few bit arrays, level after level: a
hash that is alone in its slot of a level sets the slot's bit, the others go on
to the next level, and the rank of a set bit is the line's place in compact
arrays of fingerprints, document counts and keeper ids.  Documents probe these
arrays where they are read; neither lines nor texts are joined or shuffled.

The arrays reach the tasks in slices of at most ``slice_bytes``.  An index that
is larger takes one pass over the documents per slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leakproof.llm.words import mix, utf8
from leakproof.workspace import materialize

WHITE = " \t\n\v\f\r"
SHARD_LINES = 100_000
SLICE_BYTES = 64 << 20
NO_ID = np.iinfo(np.int64).min
_HIGH = (1 << 64) - 1


def line_hashes(text: str | None, min_chars: int) -> tuple[int, list[int], list[int]]:
    """The number of lines, and number and 128-bit hash of each long line."""
    lines = (text or "").split("\n")
    at, hashes = [], []
    for k, line in enumerate(lines):
        if len(line) >= min_chars and len(key := line.strip(WHITE)) >= min_chars:
            at.append(k)
            hashes.append(xxhash.xxh3_128_intdigest(utf8(key).lower()))
    return len(lines), at, hashes


def halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    n = len(hashes)
    return (np.fromiter((h >> 64 for h in hashes), np.uint64, n),
            np.fromiter((h & _HIGH for h in hashes), np.uint64, n))


def count_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Documents and largest id per distinct long line, summed per batch first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[int, list[int]] = {}
            ids = batch.column(0).to_pylist()
            for doc_id, text in zip(ids, batch.column(1)):
                doc_id = NO_ID if doc_id is None else doc_id
                for h in set(line_hashes(text.as_py(), min_chars)[2]):
                    seen = found.get(h)
                    if seen is None:
                        found[h] = [1, doc_id]
                    else:
                        seen[0] += 1
                        seen[1] = max(seen[1], doc_id)
            high, low = halves(list(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                 pa.array([v[0] for v in found.values()], pa.int64()),
                 pa.array([v[1] for v in found.values()], pa.int64())],
                names=["high", "low", "docs", "keeper"])

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "high long, low long, docs long, keeper long")
    return counted.groupBy("high", "low").agg(
        F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))


def slots(keys: np.ndarray, level: int, size: np.ndarray) -> np.ndarray:
    """The slot of each key among ``size`` slots of a level."""
    return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % size).astype(np.int64)


def build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    """The minimal perfect hash and value arrays of one shard's lines."""
    keys = lines["high"].to_numpy().view(np.uint64)
    levels, order, left = [], [], np.arange(len(keys))
    while len(left):
        size = np.uint64((len(left) * 3 // 2 + 63) // 64 * 64)
        at = slots(keys[left], len(levels), size)
        alone = np.bincount(at, minlength=int(size)) == 1
        single = alone[at]
        order.append(left[single][np.argsort(at[single])])
        levels.append(alone)
        left = left[~single]
        if len(levels) > 60:
            raise ValueError("two different lines share a 64-bit hash")
    place = np.concatenate(order)
    return pd.DataFrame({
        "shard": [lines["shard"].iloc[0]],
        "sizes": [[len(x) for x in levels]],
        "bits": [np.packbits(np.concatenate(levels), bitorder="little").tobytes()],
        "prints": [(lines["low"].to_numpy()[place] & 0xFFFFFFFF).astype("<u4").tobytes()],
        "docs": [np.minimum(lines["docs"].to_numpy()[place], 2**32 - 1).astype("<u4").tobytes()],
        "keepers": [lines["keeper"].to_numpy()[place].astype("<i8").tobytes()],
    })


INDEX_SCHEMA = T.StructType([
    T.StructField("shard", T.LongType()), T.StructField("sizes", T.ArrayType(T.LongType())),
    T.StructField("bits", T.BinaryType()), T.StructField("prints", T.BinaryType()),
    T.StructField("docs", T.BinaryType()), T.StructField("keepers", T.BinaryType())])


class LineIndex:
    """Some shards of the index, probed for many hashes at a time."""

    def __init__(self, shards: list, n_shards: int):
        self.n_shards = n_shards
        depth = max(len(s["sizes"]) for s in shards)
        self.size = np.zeros((depth, n_shards), np.uint64)
        self.start = np.zeros((depth, n_shards), np.int64)
        bits, total = [], 0
        for s in shards:
            for level, size in enumerate(s["sizes"]):
                self.size[level, s["shard"]], self.start[level, s["shard"]] = size, total
                total += size
            bits.append(np.frombuffer(s["bits"], np.uint8))
        self.bits = np.concatenate(bits)
        ones = np.bitwise_count(self.bits.view(np.uint64)).astype(np.int64)
        self.rank = np.concatenate([[0], np.cumsum(ones)])
        self.prints = np.concatenate([np.frombuffer(s["prints"], "<u4") for s in shards])
        self.docs = np.concatenate([np.frombuffer(s["docs"], "<u4") for s in shards])
        self.keepers = np.concatenate([np.frombuffer(s["keepers"], "<i8") for s in shards])

    def find(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each line's place in the value arrays, or -1."""
        out = np.full(len(high), -1, np.int64)
        shard = (high >> np.uint64(1)).astype(np.int64) % self.n_shards
        left = np.arange(len(high))
        for level in range(len(self.size)):
            left = left[self.size[level, shard[left]] > 0]
            if not len(left):
                break
            own = shard[left]
            at = self.start[level, own] + slots(high[left], level, self.size[level, own])
            hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            at = at[hit]
            word = self.bits.view(np.uint64)[at >> 6]
            below = word & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            out[left[hit]] = self.rank[at >> 6] + np.bitwise_count(below)
            left = left[~hit]
        found = out >= 0
        same = self.prints[out[found]] == (low[found] & np.uint64(0xFFFFFFFF))
        out[np.flatnonzero(found)[~same]] = -1
        return out


def build_index(docs: DataFrame, min_chars: int, min_docs: int) -> tuple[DataFrame, int]:
    """The shard table of all lines that lose copies, and its number of shards."""
    shared = materialize(count_lines(docs, min_chars).where(F.col("docs") >= min_docs))
    n_shards = shared.count() // SHARD_LINES + 1
    shard = F.shiftrightunsigned("high", 1) % n_shards
    built = shared.withColumn("shard", shard).groupBy("shard").applyInPandas(
        build_shard, INDEX_SCHEMA)
    return materialize(built), n_shards


def slice_shards(index: DataFrame, slice_bytes: int) -> list[list[int]]:
    """Group shards so that the arrays of each group stay within the bound."""
    size = F.length("bits") * 2 + F.length("prints") + F.length("docs") + F.length("keepers")
    groups, room = [], 0
    for row in index.select("shard", size.alias("size")).orderBy("shard").collect():
        if not groups or row["size"] > room:
            groups.append([])
            room = slice_bytes
        groups[-1].append(row["shard"])
        room -= row["size"]
    return groups


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5,
                      slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Return ``docs`` with shared lines removed from ``text``.

    Adds ``n_lines`` (lines before dropping) and ``n_dropped``, both long, in
    place of input columns of these names.  Each row is a document: repeated
    rows count once each, and rows that share the largest ``doc_id`` all keep
    the line.  A null ``doc_id`` is below every other.  A null text stays null
    and has one (empty) line; other columns are passed on unread.
    """
    spark = docs.sparkSession
    index, n_shards = build_index(docs, min_chars, min_docs)
    groups = slice_shards(index, slice_bytes)
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*kept, F.lit(None).cast("long").alias("n_lines"),
                         F.lit(0).cast("long").alias("n_dropped"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in marked.schema])
    for k, group in enumerate(groups or [[]]):
        if k:
            marked = materialize(marked)
        rows = index.where(F.col("shard").isin(group)).collect() if group else []
        arrays = spark.sparkContext.broadcast([r.asDict() for r in rows])
        marked = marked.mapInArrow(_dropper(arrays, n_shards, min_chars), schema)
    return marked


def _dropper(arrays, n_shards: int, min_chars: int):
    """The task function that removes the lines which one slice knows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LineIndex(arrays.value, n_shards) if arrays.value else None
        for batch in batches:
            names = batch.schema.names
            ids, texts = (batch.column(names.index(c)) for c in ("doc_id", "text"))
            before, dropped = (batch.column(names.index(c)).to_pylist()
                               for c in ("n_lines", "n_dropped"))
            counts, places, owners, hashes = [], [], [], []
            out = texts.to_pylist()
            for row, text in enumerate(out):
                n, at, found = line_hashes(text, min_chars)
                counts.append(n if before[row] is None else before[row])
                places += at
                owners += [row] * len(at)
                hashes += found
            if index and hashes:
                owner = np.array(owners)
                at = index.find(*halves(hashes))
                own = ids.cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
                gone = np.flatnonzero((at >= 0) & (index.keepers[at] != own[owner]))
                lost: dict[int, set[int]] = {}
                for k in gone.tolist():
                    lost.setdefault(owners[k], set()).add(places[k])
                for row, drop in lost.items():
                    lines = out[row].split("\n")
                    out[row] = "\n".join(x for k, x in enumerate(lines) if k not in drop)
                    dropped[row] += len(drop)
            new = {"text": pa.array(out, texts.type), "n_lines": pa.array(counts, pa.int64()),
                   "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays(
                [new.get(c, batch.column(k)) for k, c in enumerate(names)], names=names)

    return run
