"""Pack documents into as few token sequences as can be, with a certificate.

A document longer than a sequence is cut into full pieces, its first piece
taking the remainder.  Pieces are dealt into partitions and packed by best-fit
decreasing.  Dual feasible functions bound from below how many sequences any
packing of the same pieces needs; a partition that meets its bound is done.  The
pieces of the other partitions, and those of each partition's emptiest sequence,
are exchanged: dealt anew and packed again, until one partition is left or a
round gains nothing.

Only piece lengths travel, never texts or ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.llm.bpe import read_definition
from leakproof.llm.token_ids import worker_encoder
from leakproof.workspace import materialize

ROWS_AT_ONCE = 500
PART_PIECES = 2_048
MAX_ROUNDS = 8


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document's pieces."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(definition.value), np.array([end_id], "<u4")
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(first, ROWS_AT_ONCE)
                rows = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, own in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                    ids = np.concatenate([own, end])
                    head = (len(ids) - 1) % capacity + 1
                    for piece, stop in enumerate(range(head, len(ids) + 1, capacity)):
                        start = max(stop - capacity, 0)
                        rows.append((doc_id, piece, start, stop - start,
                                     zlib.crc32(ids[start:stop].tobytes())))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], names=PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


PIECE_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that any packing of these lengths needs.

    A dual feasible function maps lengths so that whatever fits a sequence still
    fits; the mapped total over the capacity is then a bound.  Two families are
    tried: one rounds lengths near the capacity up and short ones to nothing,
    the other rounds to multiples of ``capacity / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int((counts * sizes).sum()) // capacity)
    for low in range(1, capacity // 2 + 1):
        mapped = np.where(sizes > capacity - low, capacity, np.where(sizes < low, 0, sizes))
        best = max(best, -(-int((counts * mapped).sum()) // capacity))
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        # In units of 1 / (k * capacity), so that all stays whole.
        mapped = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * mapped).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its offset there.

    Open sequences are kept by free room; a bit mask of the rooms in use finds
    the tightest one that fits.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, made = 0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fits = mask >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                mask &= ~(1 << room)
        else:
            room, own, made = capacity, made, made + 1
        sequence[k], offset[k] = own, capacity - room
        left = room - size
        if left:
            by_room[left].append(own)
            mask |= 1 << left
    return sequence, offset


def _packer(names: list[str], capacity: int, turn: int, last: bool):
    """The function that packs one partition and marks what to exchange."""

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        used = np.bincount(sequence, lengths)
        if len(used) == least_sequences(lengths, capacity):
            again = np.arange(len(used)) == np.argmin(used)
        else:
            again = used < capacity
        number = (turn << 56) + (int(part["part"].iloc[0]) << 24) + sequence
        return part[names].assign(sequence_id=number, offset=offset,
                                  again=again[sequence] & (not last))

    return pack


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``."""
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    todo, done, before, turn = pieces, [], None, 0
    while True:
        left = todo.count()
        parts = left // PART_PIECES + 1
        last = parts == 1 or turn + 1 == MAX_ROUNDS or left == before

        dealt = todo.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(parts)))
        packed = materialize(dealt.groupBy("part").applyInPandas(
            _packer(names, capacity, turn, last), f"{schema}, sequence_id long, offset long, again boolean"))
        done.append(packed.where("not again").drop("again"))
        if last:
            break
        todo, before, turn = packed.where("again").select(*names), left, turn + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int,
                   capacity: int = 1024) -> DataFrame:
    """Return every piece of every document with its place in a sequence.

    Columns: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Each document is its text's ids and ``end_id``; a null text counts as empty
    and is one piece of one id.  Repeated rows are packed once each.
    """
    pieces = materialize(cut_documents(docs, tokenizer_path, end_id, capacity))
    full = pieces.where(F.col("length") == capacity).select(
        "*", (F.lit(-1) - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return full.unionAll(pack_pieces(pieces.where(F.col("length") < capacity), capacity))
