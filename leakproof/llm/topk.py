"""Exact top-k inner products over a bit-sliced index.

Vectors are turned into small integers.  The index keeps, for each block of
rows, one bitmap per dimension and binary digit, without the lowest digits.  A
query's scores are added up for all rows at once: every bitmap that counts
towards the sum is added by bitwise full adders, three bitmaps of one weight
giving one of the same and one of the next.  The result is again bit-sliced, so
the best rows are selected from its most significant slice downwards.  The
digits left out bound the error; rows within that bound of the k-th best are
resolved by exact integer products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leakproof.workspace import materialize

BLOCK_ROWS = 65_536
QUERY_ROWS = 512
DROPPED_DIGITS = 2


def pack(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, padded with zeros."""
    pad = -flags.shape[-1] % 64
    wide = np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, pad)])
    return np.ascontiguousarray(np.packbits(wide, axis=-1, bitorder="little")).view(np.uint64)


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The positions of the set bits."""
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little")[:n])


def add_bitmaps(columns: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum stacks of bitmaps; ``columns[w]`` holds stacks of weight ``2**w``."""
    out, w = [], 0
    while w < len(columns):
        stack = np.concatenate(columns[w]) if columns[w] else None
        while stack is not None and len(stack) > 1:
            third = max(len(stack) // 3, 1)
            a, b = stack[:third], stack[third:2 * third]
            c = stack[2 * third:3 * third] if len(stack) > 2 else np.uint64(0)
            half = a ^ b
            if w + 1 == len(columns):
                columns.append([])
            columns[w + 1].append((a & b) | (half & c))
            stack = np.concatenate([half ^ c, stack[3 * third:]])
        out.append(None if stack is None else stack[0])
        w += 1
    return out


class Block:
    """The bit-sliced index of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, dropped: int = DROPPED_DIGITS):
        self.ids, self.rows, self.dropped = ids, rows, dropped
        self.low = rows.min(axis=0)
        above = (rows - self.low) >> dropped
        self.digits = max(int(above.max()).bit_length(), 1)
        self.all = pack(np.ones((1, len(rows)), bool))[0]
        self.slices = np.stack([pack((above.T >> d) & 1 == 1) for d in range(self.digits)])

    def coarse(self, query: np.ndarray) -> list[np.ndarray]:
        """Bit slices of the scores, short of the dropped digits and a constant.

        A negative weight counts the complement of a slice instead.
        """
        size = np.abs(query)
        columns: list[list[np.ndarray]] = [[] for _ in range(
            self.digits + max(int(size.max()).bit_length(), 1))]
        turned = np.where((query < 0)[None, :, None], self.all, np.uint64(0))
        slices = self.slices ^ turned
        for bit in range(int(size.max()).bit_length()):
            use = np.flatnonzero((size >> bit) & 1)
            for digit in range(self.digits):
                columns[bit + digit].append(slices[digit][use])
        return add_bitmaps(columns)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than those with id ``own``."""
        open_rows = self.all & ~pack((self.ids == own)[None])[0]
        slices = self.coarse(query)
        # The k-th largest coarse score, from the most significant slice down.
        tied, want, least = open_rows, k, 0
        for w in range(len(slices) - 1, -1, -1):
            if slices[w] is None:
                continue
            ones = tied & slices[w]
            n = int(np.bitwise_count(ones).sum())
            if n >= want:
                tied, least = ones, least + (1 << w)
            else:
                tied, want = tied & ~slices[w], want - n
        # Dropped digits add at most this much to a coarse score.
        slack = int(np.abs(query).sum()) * ((1 << self.dropped) - 1)
        bound = max(least - (slack >> self.dropped) - 1, 0)
        above, equal = np.zeros_like(open_rows), open_rows
        for w in range(max(len(slices), bound.bit_length()) - 1, -1, -1):
            ones = slices[w] if w < len(slices) and slices[w] is not None else np.uint64(0)
            if bound >> w & 1:
                equal = equal & ones
            else:
                above, equal = above | (equal & ones), equal & ~ones
        at = unpack(above | equal, len(self.rows))
        scores = self.rows[at] @ query
        order = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][order], scores[order]


def integer_vectors(vectors: DataFrame, factor: int) -> DataFrame:
    """``vec_id`` and ``floor(factor * x)`` per component, for complete vectors."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor).cast("int"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                         & (F.size("embedding") > 0) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"), value.alias("v"))


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, factor: int = 64,
                       block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: each query's ``k`` best rows.

    ``is_query`` picks the queries by ``vec_id``.  Ties go to the smaller
    ``vec_id``.  Rows with the query's own id are no candidates for it.  Rows
    without an id, without components, or with a null or non-finite component
    take no part; vectors of different lengths are never compared.  A repeated
    query row is answered once per distinct vector; a repeated candidate row
    counts as often as it occurs.
    """
    rows = materialize(integer_vectors(vectors, factor).withColumn("n", F.size("v")))
    blocks = rows.count() // block_rows + 1
    queries = rows.where(is_query).distinct()
    groups = queries.count() // query_rows + 1

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id", "v"), F.lit(groups)))
    first = F.lit(0).cast("long")
    # Each block of the index is sent to every group of queries, and back.
    dealt = dealt.withColumn("part", F.explode(F.sequence(first, F.lit(groups - 1).cast("long"))))
    asked = asked.withColumn("block", F.explode(F.sequence(first, F.lit(blocks - 1).cast("long"))))

    def search(right: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(right) and len(left):
            block = Block(right["vec_id"].to_numpy(), np.stack(right["v"]).astype(np.int64))
            for own, query in zip(left["vec_id"], left["v"]):
                ids, scores = block.best(np.asarray(query, np.int64), own, k)
                found.append(pd.DataFrame({"query_id": own, "query": [query] * len(ids),
                                           "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(
            columns=["query_id", "query", "vec_id", "score"], dtype=object)

    key = ["n", "part", "block"]
    near = dealt.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        search, "query_id long, query array<int>, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
