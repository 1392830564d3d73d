"""Documents whose word shingles overlap: a Jaccard join over parity sketches.

A document is the set of its distinct shingles, as 64-bit hashes.  Its sketch
splits the hash range into segments and keeps the XOR of the hashes in each.
Every hash that only one of two documents has changes one segment, so the number
of segments that differ is at most the size of the symmetric difference, which
the similarity and the sizes bound.  By the pigeonhole principle two similar
documents agree in some of their first segments.  Sketches are compared within
bands of similar size, with as many segments as the band needs.

1. One pass over the texts gives each document's set size and key (equal sets
   share a key), and the first segments of its sketch, dealt by value.
2. Documents that agree in a segment become candidates, and those that agree in
   too few of them are dropped.  Where many documents agree in a segment it is
   *common* and makes no pairs.  A sketch holds more segments than needed, so
   only documents with many common segments can lose a partner that way.  They
   are compared again by all their segments; those that are common throughout
   are tied to one representative per common segment.
3. Candidates that hang together form groups.  Within a group all documents are
   compared, block by block, by the Hamming distance of bit sketches and then by
   their whole sets.  Only links that join two parts are passed on.
4. The links' connected components are the result.

Equal hashes of different shingles or sets are the only source of error; their
chance is about ``n * n / 2**65`` for ``n`` distinct ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.components import connected_components
from leakproof.llm.words import mix, shingle_set, utf8, word_hashes, worker_hashes
from leakproof.workspace import materialize

SHINGLE = 5
COMMON = 8
PART_BYTES = 16 << 20
BLOCK = 256
SMALL_KEYS = 1_000_000
ROWS_AT_ONCE = 1_000
BITS = 4_096
NO_HASHES = np.empty(0, np.uint64)


def most_different(n):
    """The largest symmetric difference of a set of ``n`` and one similar to it.

    With a similarity of 3/4 or more it is at most a seventh of both sizes
    together, and the other set has at most 4/3 of this one's size.
    """
    return n // 3


def spare(n):
    """Segments kept beyond those that the pigeonhole principle needs."""
    return n // 6


def segments(shingles: np.ndarray, whole: bool = False) -> list[np.ndarray]:
    """The sketch's first segments, or all, in each band the document is in.

    Band ``k`` holds sets of ``2**k`` up to ``2**(k + 1)`` hashes, and smaller
    ones that can still be similar to such a set.  A value's lowest bit is the
    band's, so that a document's two bands can be told apart.
    """
    n = len(shingles)
    if n < 3:
        return []
    take = n if whole else most_different(n) + spare(n) + 1
    band = n.bit_length() - 1
    out = []
    for k in (band, band + 1) if 4 * n >= 3 << (band + 1) else (band,):
        # At least four segments per hash: few hashes share one.
        place = shingles >> np.uint64(64 - max(k + 3, 20 if k < 6 else 0))
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        own = np.bitwise_xor.reduceat(shingles, starts)[:take]
        value = mix(own ^ mix(place[starts[:take]] + np.uint64(k << 40)))
        out.append(value & ~np.uint64(1) | np.uint64(k & 1))
    return out


def deal_segments(found: dict[int, np.ndarray], parts: int) -> Iterator[tuple]:
    """The segments of many documents as one row of bytes per part.

    A row holds the part, the values, and how many each document has, with its key.
    Documents without a value in the part are left out: with many parts, they are most.
    """
    if not found:
        return
    values = np.concatenate(list(found.values()))
    owner = np.repeat(np.arange(len(found)), [len(v) for v in found.values()])
    part = ((values >> np.uint64(40)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    keys = np.fromiter(found, np.uint64, len(found))
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p in range(parts):
        own = order[ends[p]:ends[p + 1]]
        if len(own):
            counts = np.bincount(owner[own], minlength=len(found)).astype("<u4")
            some = np.flatnonzero(counts)
            packed = (values[own] & np.uint64(0xFFFFFFFFFF)).view(np.uint8).reshape(-1, 8)[:, :5]
            yield p, packed.tobytes(), counts[some].tobytes(), b"", keys[some].tobytes()


SKETCH_SCHEMA = "part int, a binary, b binary, c binary, d binary"


def sketch_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k in range(5)],
        names=["part", "a", "b", "c", "d"])


def sketch_documents(docs: DataFrame, parts: int) -> DataFrame:
    """Sizes and keys of all documents (part -1) and their segments (other parts).

    Columns hold whole arrays as bytes.  In part -1 they are ids, null marks,
    sizes and keys; elsewhere segment values, counts per document and keys.
    Equal sets among ``ROWS_AT_ONCE`` documents give their segments once; sketching more
    of them together would take many times the memory of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_hashes()
        for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches
                      for start in range(0, whole.num_rows, ROWS_AT_ONCE)):
            sizes = np.zeros(batch.num_rows, np.int64)
            keys = np.zeros(batch.num_rows, np.uint64)
            found: dict[int, np.ndarray] = {}
            for row, text in enumerate(batch.column(1)):
                shingles = shingle_set(word_hashes(utf8(text.as_py()).lower().split(), cache), SHINGLE)
                sizes[row] = len(shingles)
                if len(shingles):
                    folded = np.bitwise_xor.reduce(mix(shingles)) + np.uint64(len(shingles))
                    keys[row] = key = mix(folded[None])[0]
                    if int(key) not in found:
                        found[int(key)] = np.concatenate([NO_HASHES, *segments(shingles)])
            ids = batch.column(0)
            rows = [(-1, ids.fill_null(0).to_numpy().tobytes(),
                     ids.is_null().to_numpy(zero_copy_only=False).tobytes(),
                     sizes.tobytes(), keys.tobytes())]
            yield sketch_batch(rows + list(deal_segments(found, parts)))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SKETCH_SCHEMA)


def document_keys(sketches: DataFrame) -> DataFrame:
    """``doc_id, n, key`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, c, d in zip(*(batch.column(k).to_pylist() for k in range(4))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(a, np.int64), mask=np.frombuffer(b, bool)),
                     pa.array(np.frombuffer(c, np.int64)), pa.array(np.frombuffer(d, np.int64))],
                    names=["doc_id", "n", "key"])

    return sketches.where("part = -1").select("a", "b", "c", "d").mapInArrow(
        run, "doc_id long, n long, key long")


def match_part(rows: list[tuple[bytes, bytes, bytes]]) -> dict[str, np.ndarray]:
    """Agreements within one part: pairs with counts, and common segments.

    A common segment is returned with each key that has it, as ``common`` 1.
    """
    values, keys = [], []
    for packed, counts, owners in rows:
        raw = np.zeros((len(packed) // 5, 8), np.uint8)
        raw[:, :5] = np.frombuffer(packed, np.uint8).reshape(-1, 5)
        own = np.repeat(np.frombuffer(owners, np.int64), np.frombuffer(counts, "<u4"))
        # Values were ordered by part, and stay in document order within it.
        values.append(raw.view(np.int64).ravel())
        keys.append(own)
    value, key = np.concatenate(values), np.concatenate(keys)
    order = np.argsort(value, kind="stable")
    value = value[order]
    same = np.concatenate([[False], value[1:] == value[:-1], [False]])
    shared = same[1:] | same[:-1]
    value, key = value[shared], key[order][shared]
    order = np.lexsort((key, value))
    value, key = value[order], key[order]
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (key[1:] != key[:-1])])[:len(value)]
    value, key = value[new], key[new]
    first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])[:len(value)])
    size = np.diff(first, append=len(value))
    common = np.repeat(size > COMMON, size)
    left, right = [], []
    some = ~common
    for gap in range(1, COMMON):
        pair = np.flatnonzero((value[gap:] == value[:-gap]) & some[gap:])
        left.append(key[pair])
        right.append(key[pair + gap])
    a, b = np.concatenate(left), np.concatenate(right)
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    start = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
    many = np.diff(start, append=len(a))
    return {"common": np.concatenate([np.zeros(len(start), np.int64), np.ones(common.sum(), np.int64)]),
            "a": np.concatenate([a[start], key[common]]), "b": np.concatenate([b[start], value[common]]),
            "n": np.concatenate([many, np.ones(common.sum(), np.int64)])}


def match_segments(sketches: DataFrame, parts: int) -> DataFrame:
    """``common, a, b, n``: pairs of keys that agree in ``n`` segments, and
    (``common`` 1) each key ``a`` with its common segments ``b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if part != at and held:
                    yield pa.RecordBatch.from_pydict(match_part(held))
                    held = []
                at = part
                held.append(row)
        if held:
            yield pa.RecordBatch.from_pydict(match_part(held))

    dealt = sketches.where("part >= 0").select("part", "a", "b", "d").repartition("part")
    return dealt.sortWithinPartitions("part").mapInArrow(run, "common long, a long, b long, n long")


def with_common(found: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``held`` to ``sizes``: common segments of each key, in its fuller band."""
    upper = F.sum(F.col("b").bitwiseAND(F.lit(1)))
    held = found.where("common = 1").groupBy("a").agg(
        F.greatest(upper, F.count(F.lit(1)) - upper).alias("held"))
    return materialize(sizes.join(held, F.col("key") == F.col("a"), "left")
                       .select(*sizes.columns, F.coalesce("held", F.lit(0)).alias("held")))


def similar_pairs(found: DataFrame, known: DataFrame, least: str) -> DataFrame:
    """Pairs of similar size that agree in at least ``least`` segments.

    ``least`` is an expression of both documents' columns of ``known``, after
    ``x_`` and ``y_``.
    """
    side = lambda s: known.select(*(F.col(c).alias(s + c) for c in known.columns))
    pairs = found.where("common = 0").groupBy("a", "b").agg(F.sum("n").alias("agree"))
    return (pairs.join(side("x_"), F.col("a") == F.col("x_key"))
            .join(side("y_"), F.col("b") == F.col("y_key"))
            .where(f"agree >= {least} and 3 * greatest(x_n, y_n) <= 4 * least(x_n, y_n)")
            .select("a", "b"))


def sketch_sets(shingles: DataFrame, parts: int) -> DataFrame:
    """All segments of the given sets, dealt by value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {key & 2**64 - 1: np.concatenate(
                [NO_HASHES, *segments(np.frombuffer(own.as_py(), np.uint64), True)])
                for key, own in zip(batch.column(0).to_pylist(), batch.column(1))}
            yield sketch_batch(list(deal_segments(found, parts)))

    return shingles.select("key", "shingles").mapInArrow(run, SKETCH_SCHEMA)


def crowded_edges(shingles: DataFrame, parts: int) -> DataFrame:
    """Candidates among documents with many common segments.

    All their segments are compared now.  A document that still has more rare
    segments than can differ meets every partner in one of them.  The others
    are mostly made of text that many share: all with a common segment are tied
    to one of them.
    """
    found = materialize(match_segments(materialize(sketch_sets(shingles, parts)), parts))
    known = with_common(found, shingles.select("key", F.col("size").alias("n"), "segments"))
    rare = "{0}segments - {0}held - floor({0}n / 3)"
    near = similar_pairs(found, known, f"greatest(1, {rare.format('x_')}, {rare.format('y_')})")
    crowded = known.where(f"{rare.format('')} <= 0").select("key")
    tied = found.where("common = 1").join(crowded, F.col("a") == F.col("key")).select("a", "b")
    heads = tied.groupBy(F.col("b").alias("segment")).agg(F.min("a").alias("head"))
    return near.unionAll(tied.join(heads, F.col("b") == F.col("segment")).select(
        "a", F.col("head").alias("b")).where("a <> b").distinct())


def bit_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a row of bits, each the parity of the hashes that fall on it."""
    out = np.zeros((len(sets), BITS), np.uint8)
    for row, own in zip(out, sets):
        row[:] = np.bincount((own & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(out, axis=1).view(np.uint64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= 75 * (len(a) + len(b) - both)


def link_block(block: pd.DataFrame) -> pd.DataFrame:
    """Links that join the documents of one block, or of two blocks, into parts.

    Documents that earlier links have joined are not compared any more.
    """
    keys = block["key"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    sides = block["own"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    bits = bit_sketches(sets)
    across = sides.min() != sides.max()
    part = np.arange(len(keys))
    links = []
    for k in range(len(keys) - 1):
        apart = np.bitwise_count(bits[k + 1:] ^ bits[k]).sum(axis=1, dtype=np.int64)
        near = k + 1 + np.flatnonzero(7 * apart <= sizes[k + 1:] + sizes[k])
        if across:
            near = near[sides[near] != sides[k]]
        for other in near.tolist():
            if part[other] != part[k] and similar(sets[k], sets[other]):
                links.append((keys[k], keys[other]))
                part[part == part[other]] = part[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, shingles, size, segments`` of the documents with an id in ``wanted``.

    ``segments`` is the number of segments in the band that has fewer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_hashes()
        for batch in batches:
            sets = [shingle_set(word_hashes(utf8(t.as_py()).lower().split(), cache), SHINGLE)
                    for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3),
                 pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([min(map(len, segments(s, True)), default=0) for s in sets], pa.int64())],
                names=["key", "n", "crowded", "shingles", "size", "segments"])

    few = wanted.count() <= SMALL_KEYS
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(wanted) if few else wanted, F.col("doc_id").eqNullSafe(F.col("_id")))
    return texts.select("key", "text", "n", "crowded").mapInArrow(
        run, "key long, n long, crowded int, shingles binary, size long, segments long")


def near_copy_components(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of lower-cased five-word shingles
    have a Jaccard similarity of 0.75 or more; a text of one to four words is
    one shingle.  ``component_id`` is the smallest id that links reach.  Null
    and empty texts, and texts without words, have no shingles and are linked
    with nothing.  Repeated rows are linked like any copies.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES + 1)
    sketches = materialize(sketch_documents(docs, parts))
    known = materialize(document_keys(sketches))
    sets = known.where("n > 0").groupBy("key").agg(
        F.min("doc_id").alias("_id"), F.first("n").alias("n"))
    found = materialize(match_segments(sketches, parts))
    sizes = with_common(found, sets.select("key", "n"))
    # Similar documents agree in more segments than the smaller one can spare.
    near = materialize(similar_pairs(
        found, sizes, "floor(least(x_n, y_n) / 6) + 1 - least(x_held, y_held)"))
    # A partner may have three quarters of the size, and as much less to spare.
    crowded = sizes.where("held > floor(ceil(n * 3 / 4) / 6)").select("key", F.lit(1).alias("crowded"))
    wanted = near.select(F.col("a").alias("key")).unionAll(near.select(F.col("b").alias("key")))
    wanted = wanted.select("key", F.lit(0).alias("crowded")).unionAll(crowded).groupBy("key").agg(
        F.max("crowded").alias("crowded")).join(sets, "key")
    shingles = materialize(shingle_sets(docs, materialize(wanted)).where("size = n"))
    groups = connected_components(near.unionAll(
        crowded_edges(shingles.where("crowded = 1"), parts)))

    members = materialize(groups.select(F.col("node").alias("key"), "component"))
    blocks = members.groupBy("component").agg((F.floor(F.count(F.lit(1)) / BLOCK) + 1).alias("blocks"))
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    dealt = (members.join(blocks, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .join(shingles.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key"))
             .select("component", F.least("own", "other").alias("i"),
                     F.greatest("own", "other").alias("j"), "key", "own", "shingles"))
    links = dealt.groupBy("component", "i", "j").applyInPandas(link_block, "a long, b long")
    parts_of = connected_components(links).select(F.col("node").alias("_node"), "component")
    linked = known.join(parts_of, F.col("key") == F.col("_node"), "left").select(
        "doc_id", "n", F.coalesce("component", "key").alias("part"))
    first = linked.where("n > 0").groupBy(F.col("part").alias("_part")).agg(
        F.min("doc_id").alias("least"))
    return linked.join(first, (F.col("part") == F.col("_part")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
