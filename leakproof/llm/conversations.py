"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Each turn is kept, given another role or deleted, and empty
turns are inserted, so that the roles fit and the total cost is smallest.  Of the
cheapest ways, the one whose edit letters come first in ASCII order is taken.

The least cost from each of four states to the end of a conversation follows
from the turns behind it, so it is found from back to front, and the edits from
front to back.  Turns are sorted across all executors and cut into blocks about
as long as the square root of the longest conversation:

1. Each block gives the cost between any two states at its ends.
2. From these, one pass over the blocks of a conversation, last to first, finds
   the costs at every block's end.  Only these checkpoints are stored.
3. Each block works out its inner costs again and walks forward from all four
   states; a pass over the blocks, first to last, picks the walk that fits.

So no task holds a whole conversation, however many turns it has.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakproof.workspace import materialize

SPACES = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after an inserted turn, or one with a new role, in each state.
NEXT = (USER, USER, ASSISTANT, USER)
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER,
           ("a", USER): ASSISTANT}
# Cheapest inserts that complete a conversation, and what they cost.
CLOSING = ("", "ua", "a", "")
CLOSING_COSTS = (0, 4, 2, 0)
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
SHORTEST_BLOCK = 1_024

# A turn's code is the initial of its role and that of its fault: Blank, Duplicate,
# Truncated or a point for none.  Edits are K (kept), D (deleted), U or A (made a user
# or assistant turn) and, before the turn, u or a (such a turn inserted).


@cache
def costs_before(role: str, fault: str, after: tuple) -> tuple:
    """Least cost to the end from each state before a turn, given those after it.

    Costs are relative to the least one, so only few different ones exist.
    """
    extra = TRUNCATED if fault == "t" else 0
    costs = []
    for state in range(4):
        options = [DELETE + after[state]]
        if fault not in "bd":
            options.append(REROLE + extra + after[NEXT[state]])
            if (role, state) in FOLLOWS:
                options.append(extra + after[FOLLOWS[role, state]])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def first_edits(role: str, fault: str, after: tuple, state: int) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and including a turn, and the state then."""
    before = costs_before(role, fault, after)
    extra = TRUNCATED if fault == "t" else 0
    inserted = ""
    while True:
        if DELETE + after[state] == before[state]:
            return inserted + "D", state
        if INSERT + before[NEXT[state]] == before[state]:
            state = NEXT[state]
            inserted += "ua"[state - USER]
            continue
        kept = FOLLOWS.get((role, state))
        if kept is not None and extra + after[kept] == before[state]:
            return inserted + "K", kept
        return inserted + "UA"[NEXT[state] - USER], NEXT[state]


def relative(costs: tuple) -> tuple[tuple, int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


def inner_costs(codes: str, end: tuple) -> tuple[list[tuple], tuple]:
    """Relative costs after each turn of a block, and whole costs at its start."""
    after, total = relative(end)
    found = []
    for k in range(len(codes) - 2, -1, -2):
        found.append(after)
        after, least = relative(costs_before(codes[k], codes[k + 1], after))
        total += least
    return found[::-1], tuple(c + total for c in after)


def crossing_costs(codes: str) -> list[float]:
    """Least cost from each state at a block's start to each at its end, 16 in all."""
    ends = [tuple(0 if s == end else math.inf for s in range(4)) for end in range(4)]
    return [cost for end in ends for cost in inner_costs(codes, end)[1]]


def walk(codes: str, end: tuple, state: int) -> tuple[str, int]:
    """The edits of a block entered in ``state``, and the state in which it is left."""
    edits = []
    for k, after in enumerate(inner_costs(codes, end)[0]):
        own, state = first_edits(codes[2 * k], codes[2 * k + 1], after, state)
        edits.append(own)
    return "".join(edits), state


def mark_ends(blocks: DataFrame) -> DataFrame:
    """Add ``ends``, the costs at each block's end, and whether it is the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = costs = None
        for batch in batches:
            ends, last = [], []
            for conversation, crossing in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
                last.append(costs is None or conversation != at)
                if last[-1]:
                    at, costs = conversation, CLOSING_COSTS
                ends.append([float(c) for c in costs])
                costs = tuple(min(crossing[4 * end + start] + costs[end] for end in range(4)) for start in range(4))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(ends, pa.list_(pa.float64())), pa.array(last, pa.bool_())],
                names=["conv_id", "block", "codes", "ends", "last"])

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")).mapInArrow(
        run, f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block long, codes string, "
             "ends array<double>, last boolean")


def pick_walks(blocks: DataFrame) -> DataFrame:
    """``conv_id, block, edits`` from each block's walks out of every state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            picked = []
            for conversation, walks, exits in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if state is None or conversation != at:
                    at, state = conversation, START
                picked.append(walks[state])
                state = exits[state]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(picked, pa.string())],
                                             names=["conv_id", "block", "edits"])

    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(
        run, f"conv_id {blocks.schema['conv_id'].dataType.simpleString()}, block long, edits string")


def with_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [[float(c) for c in crossing_costs(codes)] for codes in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(costs, pa.list_(pa.float64()))],
                                         names=["conv_id", "block", "codes", "crossing"])


def with_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        walks, exits = [], []
        for codes, ends, last in zip(*(batch.column(k).to_pylist() for k in (2, 3, 4))):
            found = [walk(codes, tuple(ends), state) for state in range(4)]
            walks.append([edits + (CLOSING[state] if last else "") for edits, state in found])
            exits.append([state for _, state in found])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(walks, pa.list_(pa.string())), pa.array(exits, pa.list_(pa.int32()))],
            names=["conv_id", "block", "walks", "exits"])


def sort_turns(turns: DataFrame) -> DataFrame:
    """All turns in order, ``place`` growing across the whole table."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return materialize(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()))


def turn_codes(turns: DataFrame) -> DataFrame:
    """``conv_id, place, code`` of every sorted turn.

    The first of equal turns is found by a grouped minimum and joined back by its
    place, so a text that fills a conversation is spread like any other rows.
    """
    first = turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("first"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    facts = turns.select("conv_id", "place", F.substring("role", 1, 1).alias("initial"), end.alias("end"))
    fault = (F.when(F.col("end") == "", "b").when(F.col("first").isNull(), "d")
             .when(~F.col("end").isin(".", "!", "?"), "t").otherwise("."))
    return facts.join(first.select("first"), F.col("place") == F.col("first"), "left").select(
        "conv_id", "place", F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
                                     fault).alias("code"))


def repair_conversations(turns: DataFrame, shortest_block: int = SHORTEST_BLOCK) -> DataFrame:
    """Every turn of ``turns(conv_id, turn, role, text)`` with its edit, and inserted turns.

    Returns ``conv_id, place, step, turn, fault, edit, old_role, role, text`` in the
    order of ``place, step``; without the rows with edit ``D`` it is the repaired
    conversation.  Edits are ``K`` (kept, no cost), ``R`` (made a user or assistant
    turn, 2), ``D`` (deleted, 3) and ``I`` (an empty turn inserted, 2).  A turn's
    ``fault`` is the first of ``blank`` (no character but white space), ``duplicate``
    (role and text seen earlier in the conversation) and ``truncated`` (not ended by
    ``.``, ``!`` or ``?``); the first two are always deleted, and the third costs 1
    where it stays.

    Turns are ordered by ``turn``, nulls first, then by role and text.  A null role
    or text reads as one space, and a null ``conv_id`` is a conversation of its own.
    Roles are told apart by their first letter; one with another letter or none
    can't be kept.
    """
    ordered = sort_turns(turns)
    longest = ordered.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    width = max(shortest_block, 1 << math.isqrt(longest).bit_length())
    turn_code = F.struct("place", "code")
    blocks = materialize(turn_codes(ordered).groupBy("conv_id", F.expr(f"place div {width}").alias("block")).agg(
        F.array_sort(F.collect_list(turn_code)).alias("turns")))
    coded = blocks.select("conv_id", "block", F.array_join(F.col("turns.code"), "").alias("codes"))
    kind = blocks.schema["conv_id"].dataType.simpleString()
    crossed = coded.mapInArrow(
        with_crossings, f"conv_id {kind}, block long, codes string, crossing array<double>")
    walked = mark_ends(crossed).repartition("conv_id", "block").mapInArrow(
        with_walks, f"conv_id {kind}, block long, walks array<string>, exits array<int>")
    # A block's turns lie in one sorted partition, but two conversations can share its number.
    picked = pick_walks(walked).select(F.col("conv_id").alias("_id"), F.col("block").alias("_block"), "edits")
    edits = (blocks.join(picked, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block")))
             .select(F.explode(F.arrays_zip(
                 "turns", F.regexp_extract_all("edits", F.lit("[ua]*[KDUA](?:[ua]+$)?"), F.lit(0)).alias("edits")))
                 .alias("own"))
             .select(F.col("own.turns.place").alias("_place"), F.substring("own.turns.code", 2, 1).alias("code"),
                     F.col("own.edits").alias("edits")))
    steps = ordered.join(edits, F.col("place") == F.col("_place")).select(
        "*", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("step")).withColumn(
        "own", F.expr("substring(edits, step, 1)"))
    inserted = F.col("own").isin("u", "a")
    given = F.when(F.lower("own") == "u", "user").when(F.lower("own") == "a", "assistant")
    own_turn = lambda value: F.when(~inserted, value)
    return steps.select(
        "conv_id", "place", "step", own_turn(F.col("turn")).alias("turn"),
        own_turn(F.when(F.col("code") == "b", "blank").when(F.col("code") == "d", "duplicate")
                 .when(F.col("code") == "t", "truncated")).alias("fault"),
        F.translate("own", "uaUA", "IIRR").alias("edit"), own_turn(F.col("role")).alias("old_role"),
        F.coalesce(given, "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


class Summary:
    """Counts, edit letters and checksum of one conversation, fed turn by turn."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.turns, self.lowest, self.highest = 0, None, None
        self.illegal = self.cost = 0
        self.initial: str | None = None
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn, fault, edit, old_role, role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "I": INSERT, "R": REROLE, "D": DELETE}[edit]
        if edit != "I":
            if fault:
                self.faults[fault] += 1
                self.cost += TRUNCATED if fault == "truncated" and edit != "D" else 0
            if turn is not None and turn != self.highest:
                self.turns += 1
                self.highest = turn
                self.lowest = turn if self.lowest is None else self.lowest
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


SUMMARY = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def summarize_repairs(repairs: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``' result.

    ``gaps`` counts the numbers missing between its first and last turn, ``illegal``
    the neighbouring turns whose old roles don't follow each other, ``audit`` holds
    the edit letters, and ``repaired_sha256`` is the checksum of the repaired
    ``role:text`` lines.  A checksum needs the turns one after another: they stream
    through one task per conversation, which keeps none of their texts.
    """
    kind = repairs.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(part.split()[0] for part in SUMMARY.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, summary = None, None
        for batch in batches:
            done = []
            for conversation, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != at:
                    if summary:
                        done.append((at, *summary.row()))
                    at, summary = conversation, Summary()
                summary.add(*turn)
            yield as_batch(done, batch.schema.field(0).type)
            last_type = batch.schema.field(0).type
        if summary:
            yield as_batch([(at, *summary.row())], last_type)

    def as_batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type] + [pa.int64()] * 6 + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    ordered = repairs.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", "turn", "fault", "edit", "old_role", "role", "text").mapInArrow(
        run, f"conv_id {kind}, {SUMMARY}")
