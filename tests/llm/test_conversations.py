"""Conversation repair against a search over all edits.

All turns here are made up for the test.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from leakproof.llm.conversations import repair_conversations, summarize_repairs

SOUND = re.compile("(s?(ua)+)?")


def faults(turns):
    out = []
    for k, (_, role, text) in enumerate(turns):
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not solid:
            out.append("blank")
        elif any((r, t) == (role, text) for _, r, t in turns[:k]):
            out.append("duplicate")
        else:
            out.append(None if solid[-1] in ".!?" else "truncated")
    return out


def cheapest(turns, wrong):
    """The first of all edit sequences by cost, then letters, tried in that order."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, k, roles, lines = heapq.heappop(queue)
        if k == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(lines)
        for role in ("user", "assistant"):
            if re.fullmatch("(s?(ua)*u?)?", roles + role[0]):
                heapq.heappush(queue, (cost + 2, audit + "I", k, roles + role[0], lines + (role + ":",)))
        if k < len(turns):
            _, own, text = turns[k]
            heapq.heappush(queue, (cost + 3, audit + "D", k + 1, roles, lines))
            if wrong[k] in ("blank", "duplicate"):
                continue
            for letter, price, role in (("K", 0, own), ("R", 2, "user"), ("R", 2, "assistant")):
                if role and re.fullmatch("(s?(ua)*u?)?", roles + role[0]):
                    heapq.heappush(queue, (cost + price + (wrong[k] == "truncated"), audit + letter, k + 1,
                                           roles + role[0], lines + (f"{role}:{text}",)))


def expected(turns):
    wrong = faults(turns)
    cost, audit, text = cheapest(turns, wrong)
    numbers = {t for t, _, _ in turns if t is not None}
    initials = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(wrong.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("block", [2, 1024])
def test_equals_a_search_over_all_edits(spark, block):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "cut off", " \n", "", "Ünfinished", "Fine. \x0b", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(rng.randrange(1, 8)):
            rows.append((conversation, rng.choice([turn, turn, 2 * turn, None]), rng.choice(roles),
                         rng.choice(texts) if rng.random() < 0.6 else f"Turn {turn}."))
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "conv_id long, turn long, role string, text string, place int, codes string")
    got = {r[0]: tuple(r[1:]) for r in summarize_repairs(repair_conversations(frame, block)).collect()}
    want = {}
    for conversation in {r[0] for r in rows}:
        turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conversation]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))
        want[conversation] = expected(turns)
    assert got == want


def test_long_conversation_is_cut_into_blocks(spark):
    turns = [(k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(5000)]
    turns[2500] = (2500, "assistant", "Turn 2500.")
    frame = spark.createDataFrame([(7, *t) for t in turns], "conv_id int, turn int, role string, text string")
    row = summarize_repairs(repair_conversations(frame, 16)).first()
    assert row.cost == 2 and row.audit == "K" * 2500 + "R" + "K" * 2499 and row.illegal == 2
    turns[2500] = (2500, "user", "Turn 2500.")
    assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in turns).encode()).hexdigest()


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert summarize_repairs(repair_conversations(frame)).count() == 0
