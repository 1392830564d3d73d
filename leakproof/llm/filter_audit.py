"""How document filters overlap, and what each one costs in every order.

Five filters fail a text: A has too few words, B repeats its words, C has many
capitals, D holds symbols, E is a copy of an earlier document's text.

One pass over the bytes drives a transducer with two states, inside and outside
a word.  A table gives each byte's class; the classes are counted, and every span
between two changes of state goes into a hash table, which compares the bytes of
words with equal hashes.  A document then is one row with the letters of the
filters it fails.  Only 32 sets of letters exist, so all 120 orders are worked
out from a few counts per part and no order reads the documents again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.workspace import materialize

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
IN_WORD, POINT, CAPITAL, SYMBOL = 1, 2, 4, 8


def byte_classes() -> np.ndarray:
    """Per byte: is it inside a word, does it begin a code point, is it marked."""
    table = np.full(256, IN_WORD | POINT, np.uint8)
    table[list(b" \t\n\v\f\r")] = POINT
    table[0x80:0xC0] = IN_WORD
    table[ord("A"):ord("Z") + 1] |= CAPITAL
    table[list(b"#$%&*|")] |= SYMBOL
    return table


CLASSES = byte_classes()


def count_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text."""
    kinds = CLASSES[np.frombuffer(text, np.uint8)]
    counts = np.bincount(kinds, minlength=16)
    having = lambda flag: int(counts[(np.arange(16) & flag) > 0].sum())
    changes = np.flatnonzero(np.diff((kinds & IN_WORD).view(np.int8), prepend=0, append=0)).tolist()
    words = {text[start:end] for start, end in zip(changes[::2], changes[1::2])}
    return len(changes) // 2, len(words), having(CAPITAL), having(POINT), having(SYMBOL)


def failed_filters(docs: DataFrame, min_words: int, distinct_share: int, capital_share: int) -> DataFrame:
    """``doc_id, part, copy_key, fails``: the letters A to D of the failed filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, fails = [], []
            for value in batch.column(2):
                text = value.as_py()
                words, distinct, capitals, points, symbols = count_text(text)
                failed = (words < min_words, 100 * distinct < distinct_share * words,
                          100 * capitals > capital_share * points, symbols > 0)
                fails.append("".join(letter for letter, hit in zip(FILTERS, failed) if hit))
                keys.append(xxhash.xxh3_128_digest(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(fails, pa.string())],
                names=["doc_id", "part", "copy_key", "fails"])

    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(run, "doc_id long, part string, copy_key binary, fails string")


def mark_copies(facts: DataFrame) -> DataFrame:
    """Add the letter E where a smaller doc_id has the same text.

    The smallest id of each text is joined back by text and id together, so a
    text with very many copies is spread like any other rows.
    """
    first = facts.groupBy("copy_key").agg(F.min("doc_id").alias("doc_id")).select(
        F.struct("copy_key", "doc_id").alias("first"))
    return facts.join(first, F.struct("copy_key", "doc_id") == F.col("first"), "left").withColumn(
        "fails", F.when(F.col("first").isNull(), F.concat("fails", F.lit("E"))).otherwise(F.col("fails")))


def audit_filters(docs: DataFrame, labels: DataFrame, min_words: int = 200, distinct_share: int = 50,
                  capital_share: int = 3) -> DataFrame:
    """Effect of each filter at each step of every order, per value of ``lang``.

    A text fails A under ``min_words`` words, B if fewer than ``distinct_share``
    per cent of its words are distinct, C if more than ``capital_share`` per cent
    of its code points are A to Z, D if it holds one of ``#$%&*|``, and E if a
    smaller doc_id has the same text.  Returns ``part, filter_order, step`` and
    the documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing it but gone before), ``unique_fails`` (failing no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here although labelled ``quality``
    1 or ``toxic`` 1), and ``shapley``: what the filter removes over all orders.

    A null text is empty and a null ``lang`` the empty string.  Rows that repeat
    a doc_id and its text are all counted and are no copies of each other; a null
    doc_id comes after all others.  Documents without a label count as neither
    good nor toxic.  Without documents there are no rows.
    """
    known = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"),
        F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    facts = mark_copies(materialize(failed_filters(docs, min_words, distinct_share, capital_share)))
    kinds = facts.join(known, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))

    steps = kinds.withColumn("filter_order", F.explode(F.split(F.lit(" ".join(ORDERS)), " "))).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).select(
        "*", F.expr("substring(filter_order, step, 1)").alias("filter"),
        F.expr("substring(filter_order, 1, step - 1)").alias("earlier"))
    fails = F.contains("fails", "filter")
    gone = F.expr("translate(earlier, fails, '') <> earlier")
    total = lambda which, what="n": F.sum(F.when(which, F.coalesce(what, F.lit(0))).otherwise(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        # Of k filters that a document fails, each comes first in 1/k of the orders.
        F.sum(F.when(fails, F.col("n") * F.expr(f"{len(ORDERS)} div length(fails)")).otherwise(0)).alias("shapley"))
