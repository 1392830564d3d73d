"""An adaptive context-mixing range coder for token ids.

Ids are coded in blocks of fixed length.  Every block starts from the same
state and has a checksum, so any block can be decoded alone.  For each id three
predictions are mixed into one distribution: the id that last followed the same
two ids (order 2), the id that last followed the same one (order 1), and the
frequencies of all ids in the frame (order 0).  The shares of the first two
adapt, every ``ROUND`` ids, to how often predictions of their confidence have
been right in the block.

All blocks of a frame are coded in step, one numpy operation for all of them.
The encoder knows all ids, so it does what it can for a whole round at once.
A frame is a run of ids with its order-0 table; only integers are used, so that
decoding repeats the encoder's arithmetic exactly.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2_048
SLOTS = 1 << 9
SHARE_BITS = 12
TABLE_BITS = 16
TOTAL_BITS = SHARE_BITS + TABLE_BITS
ROUND = 32
TRUST_BIT = 24
TRUST = 1 << TRUST_BIT
ID_MASK = TRUST - 1
MOST_TRUST = 3 * TRUST
WORD = np.uint64(32)
UNIT = np.uint64(TOTAL_BITS)
LOW_WORD = np.uint64(0xFFFFFFFF)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares, at least 1 each, of ``2**TABLE_BITS``."""
    counts = np.bincount(ids)
    values = np.flatnonzero(counts)
    counts = counts[values]
    room = (1 << TABLE_BITS) - len(values)
    if room < 0:
        raise ValueError("a frame may hold at most 65,536 distinct ids")
    shares = 1 + counts * room // counts.sum()
    shares[np.argmax(counts)] += (1 << TABLE_BITS) - shares.sum()
    return values, shares


class Mixer:
    """Predictions and their shares for all blocks of a frame, advanced in step.

    Row 0 of a pair of arrays belongs to order 2, row 1 to order 1.  A table entry
    holds the id last seen in its context, and from bit ``TRUST_BIT`` on how often it
    has been right since, 3 at most.
    """

    def __init__(self, blocks: int):
        self.first_slot = np.arange(2 * blocks).reshape(2, blocks) * SLOTS
        self.first_state = np.arange(blocks) * 16
        self.seen = np.zeros(2 * blocks * SLOTS, np.int32)
        # Per block and pair of trusts: how often neither, order 2 or only order 1 was right.
        self.outcomes = np.zeros((blocks * 16, 3), np.int32)
        self.set_shares()

    def set_shares(self) -> None:
        """Each share lies above 0, and so does what they leave to order 0."""
        neither, two, one = self.outcomes.T
        most = (1 << SHARE_BITS) - 64
        self.two = (two + 1) * most // (neither + two + one + 4) + 32
        own = (one + 1) * most // (neither + one + 4) + 32
        self.one = 1 + (((1 << SHARE_BITS) - 2 - self.two) * own >> SHARE_BITS)

    def slots(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """The table places of the contexts that end in ``one``, after ``two``."""
        mixed = one * 40_503
        at = np.stack([mixed + two * 30_011 >> 4, mixed], axis=-2)
        at &= SLOTS - 1
        at += self.first_slot
        return at

    def states(self, entries: np.ndarray) -> np.ndarray:
        trust = entries >> TRUST_BIT
        return trust[..., 0, :] * 4 + trust[..., 1, :] + self.first_state

    def learn(self, at: np.ndarray, entries: np.ndarray, right: np.ndarray, ids: np.ndarray) -> None:
        """Trust right entries more and others less; what had no trust gives way."""
        new = np.minimum(entries + np.where(right, STEP_UP, STEP_DOWN), entries | MOST_TRUST)
        np.copyto(new, ids, where=new < 0)
        self.seen[at] = new

    def adapt(self, states: np.ndarray, right: np.ndarray) -> None:
        """Set the shares anew after a round."""
        outcome = np.where(right[:, 0], 1, right[:, 1] * 2)
        self.outcomes += np.bincount((states * 3 + outcome).ravel(), minlength=self.outcomes.size).reshape(-1, 3)
        self.set_shares()


STEP_UP, STEP_DOWN = np.int32(TRUST), np.int32(-TRUST)


def interval(two: np.ndarray, one: np.ndarray, share_two: np.ndarray, share_one: np.ndarray,
             start: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an id lies in the mixed distribution, and how wide.

    ``two`` and ``one`` tell which orders were right; ``start`` and ``share`` are
    the id's place in order 0.
    """
    both = share_two + share_one
    rest = (1 << SHARE_BITS) - both
    base = np.where(two, 0, np.where(one, share_two << TABLE_BITS, (both << TABLE_BITS) + start * rest))
    width = np.where(two, share_two << TABLE_BITS, np.where(one, share_one << TABLE_BITS, share * rest))
    return base.astype(np.uint64), width.astype(np.uint64)


def carry(words: np.ndarray, used: np.ndarray, blocks: np.ndarray) -> None:
    """Add 1 to the words written so far, for the given blocks."""
    at = used[blocks] - 1
    while len(blocks):
        words[at, blocks] += np.uint32(1)
        more = words[at, blocks] == 0
        blocks, at = blocks[more], at[more] - 1


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """Code a non-empty run of ids as one frame."""
    ids = ids.astype(np.int32)
    values, shares = frequencies(ids)
    share = np.zeros(values[-1] + 1, np.int32)
    start = np.zeros(values[-1] + 1, np.int32)
    share[values], start[values] = shares, np.cumsum(shares) - shares
    steps, blocks = min(BLOCK, len(ids)), -(-len(ids) // BLOCK)
    # The last block is filled up with its last id; two zeros come before each block.
    grid = np.zeros((steps + 2, blocks), np.int32)
    whole = len(ids) // steps
    grid[2:, :whole] = ids[:whole * steps].reshape(whole, steps).T
    if whole < blocks:
        grid[2:, whole] = ids[-1]
        grid[2:2 + len(ids) - whole * steps, whole] = ids[whole * steps:]

    mixer = Mixer(blocks)
    low = np.zeros(blocks, np.uint64)
    span = np.full(blocks, 2**64 - 1, np.uint64)
    words = np.empty((steps + 4, blocks), np.uint32)
    used = np.zeros(blocks, np.int64)
    for begin in range(0, steps, ROUND):
        now = grid[begin + 2:begin + 2 + ROUND]
        at = mixer.slots(grid[begin + 1:begin + 1 + len(now)].astype(np.int64), grid[begin:begin + len(now)])
        entries = np.empty(at.shape, np.int32)
        right = np.empty(at.shape, bool)
        for k, own in enumerate(now):
            entries[k] = entry = mixer.seen.take(at[k])
            right[k] = hit = (entry & ID_MASK) == own
            mixer.learn(at[k], entry, hit, own)
        states = mixer.states(entries)
        base, width = interval(right[:, 0], right[:, 1], mixer.two.take(states), mixer.one.take(states),
                               start.take(now), share.take(now))
        mixer.adapt(states, right)
        for own_base, own_width in zip(base, width):
            unit = span >> UNIT
            moved = unit * own_base
            low += moved
            span = unit * own_width
            over = np.flatnonzero(low < moved)
            if len(over):
                carry(words, used, over)
            full = np.flatnonzero(span <= LOW_WORD)
            if len(full):
                settled = low[full]
                words[used[full], full] = settled >> WORD
                used[full] += 1
                low[full] = settled << WORD
                span[full] <<= WORD
    for _ in range(2):
        words[used, np.arange(blocks)] = low >> WORD
        used += 1
        low <<= WORD
    coded = b"".join(words[:n, k].astype("<u4").tobytes() for k, n in enumerate(used.tolist()))
    sums = [zlib.crc32(ids[k:k + BLOCK].astype("<u4").tobytes()) for k in range(0, len(ids), BLOCK)]
    table = np.concatenate([np.diff(values, prepend=0), shares - 1]).astype("<u2")
    return {"table": zlib.compress(table.tobytes()), "sizes": used.astype("<u2").tobytes(),
            "sums": np.array(sums, "<u4").tobytes(), "coded": coded}


def decode(frame: dict[str, bytes], n_ids: int) -> np.ndarray:
    """The ids of a frame; raises if a block's checksum differs."""
    table = np.frombuffer(zlib.decompress(frame["table"]), "<u2").astype(np.int64)
    values, shares = np.cumsum(table[:len(table) // 2]), table[len(table) // 2:] + 1
    start = np.cumsum(shares) - shares
    symbol = np.repeat(np.arange(len(values)), shares)
    values = values.astype(np.int32)
    steps, blocks = min(BLOCK, n_ids), -(-n_ids // BLOCK)
    used = np.frombuffer(frame["sizes"], "<u2").astype(np.int64)
    words = np.concatenate([np.frombuffer(frame["coded"], "<u4"), np.zeros(2, np.uint32)]).astype(np.uint64)
    next_word = np.cumsum(used) - used

    mixer = Mixer(blocks)
    # How far the coded number lies above the low end of its interval.
    code = (words[next_word] << WORD) | words[next_word + 1]
    next_word += 2
    span = np.full(blocks, 2**64 - 1, np.uint64)
    grid = np.zeros((steps + 2, blocks), np.int32)
    for begin in range(0, steps, ROUND):
        length = min(ROUND, steps - begin)
        states = np.empty((length, blocks), np.int64)
        right = np.empty((length, 2, blocks), bool)
        for k in range(length):
            step = begin + k
            at = mixer.slots(grid[step + 1].astype(np.int64), grid[step])
            entry = mixer.seen.take(at)
            guess = entry & ID_MASK
            states[k] = state = mixer.states(entry)
            share_two, share_one = mixer.two.take(state), mixer.one.take(state)
            unit = span >> UNIT
            place = (code // unit).astype(np.int64)
            upper, both = place >> TABLE_BITS, share_two + share_one
            two, one = upper < share_two, upper < both
            own = symbol.take((place - (both << TABLE_BITS)) // ((1 << SHARE_BITS) - both), mode="clip")
            now = np.where(two, guess[0], np.where(one, guess[1], values.take(own)))
            base, width = interval(two, one, share_two, share_one, start.take(own), shares.take(own))
            code -= unit * base
            span = unit * width
            full = np.flatnonzero(span <= LOW_WORD)
            if len(full):
                code[full] = (code[full] << WORD) | words.take(next_word[full], mode="clip")
                next_word[full] += 1
                span[full] <<= WORD
            grid[step + 2] = now
            right[k] = hit = guess == now
            mixer.learn(at, entry, hit, now)
        mixer.adapt(states, right)
    ids = np.ascontiguousarray(grid[2:].T).reshape(-1)[:n_ids].astype("<u4")
    sums = np.frombuffer(frame["sums"], "<u4")
    for k in range(blocks):
        if zlib.crc32(ids[k * BLOCK:(k + 1) * BLOCK].tobytes()) != sums[k]:
            raise ValueError(f"block {k} of a token frame is damaged")
    return ids
