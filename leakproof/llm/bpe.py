"""BPE encoding by speculation, and decoding.

Each new word is first cut greedily into the longest vocabulary entries.  A cut
is what merging would give exactly if every pair of neighbouring tokens is
compatible: no merge across the border would have come before the merges that
built the two tokens.  All pairs of a batch are tested at once with numpy, from
tables of the pieces that ever touch a token's left and right edge.  Only words
with an incompatible pair are merged step by step.

Words between white space are encoded once per task and looked up afterwards.
The tokenizer is a file in the JSON format of the ``tokenizers`` library; the
result equals that library's, without special tokens added.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE_WORDS = 1_000_000
ROWS_AT_ONCE = 500
NEVER = np.iinfo(np.int32).max
# Unicode's white space, and the rule for cutting a text at it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[^{WHITE}]+")
# Stands for the end of a word in the automaton; no vocabulary letter is this one.
END = "\n"
# Python's own split also cuts at these.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def chunks_of(text: str) -> list[str]:
    """The runs of a text between white space."""
    return CHUNK.findall(text) if any(c in text for c in SEPARATORS) else text.split()


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


class Bpe:
    """A vocabulary with its merges, and words already encoded."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        split = next((p for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
                      if p["type"] == "Split"), None)
        if [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"] or split is None:
            raise ValueError("only word tokenizers that drop white space are supported")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.letters = byte_letters() | {10: "\n"}
        self.vocab: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_cut = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k
                      for k, m in enumerate(model["merges"])}
        self._edges()
        self.special_ids = {t: array("I", [i]).tobytes() for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special_ids)

    def _edges(self) -> None:
        """For each token, the pieces that touch its edges while it is built.

        ``right[t]`` lists the token, its right part, that part's right part and
        so on; ``right_until[t]`` the merge that ends each piece.
        """
        size = max(self.vocab.values()) + 1
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in self.ranks]
        a, b, made = np.array(merges, np.int64).T
        rank = np.arange(len(made))
        keys = a * size + b
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks, self.size = keys[order], rank[order], size
        sides = []
        for part in (b, a):
            inner = np.full(size, -1)
            built = np.full(size, NEVER)
            inner[made], built[made] = part, rank
            pieces, until = [np.arange(size)], [np.full(size, NEVER)]
            while (pieces[-1] >= 0).any():
                last = pieces[-1]
                pieces.append(np.where(last >= 0, inner[last], -1))
                until.append(np.where(last >= 0, built[last], 0))
            sides += [np.array(pieces[:-1]), np.array(until[:-1])]
        self.right, self.right_until, self.left, self.left_until = sides
        # A token that merging its own text would not give is never proposed.
        whole = self.compatible(a, b, rank)
        sound = np.ones(size, bool)
        for m, x, y, fine in zip(made.tolist(), a.tolist(), b.tolist(), whole.tolist()):
            sound[m] = fine and sound[x] and sound[y]
        self.longest = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            if sound[i]:
                text = token.removesuffix(self.end) + END if token.endswith(self.end) else token
                self.longest.add_word(text, (i, len(text)))
        self.longest.make_automaton()

    def compatible(self, first: np.ndarray, second: np.ndarray,
                   until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether each pair of tokens stays apart before merge number ``until``."""
        fine = np.ones(len(first), bool)
        until = np.broadcast_to(until, len(first))
        for x_row, x_until in zip(self.right, self.right_until):
            use = np.flatnonzero(fine & (x_row[first] >= 0))
            if not len(use):
                break
            for y_row, y_until in zip(self.left, self.left_until):
                use = use[y_row[second[use]] >= 0]
                if not len(use):
                    break
                x, y = first[use], second[use]
                key = x_row[x] * self.size + y_row[y]
                at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
                rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER)
                clash = ((rank < np.minimum(x_until[x], until[use]))
                         & (rank <= y_until[y]) & (rank < until[use]))
                fine[use[clash]] = False
        return fine

    def merge(self, word: str) -> list[int]:
        """Merge step by step, always the earliest merge and leftmost place."""
        parts = [*word[:-1], word[-1] + self.end]
        rank = self.ranks.get
        ranks = [rank(p, NEVER) for p in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
        return [self.vocab[p] for p in parts]

    def propose(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Greedy cut of all words into the longest tokens: their ids and words.

        A word that the greedy cut leaves without an ending token has none.
        """
        found = np.array([(end, *token) for end, token in
                          self.longest.iter_long(END.join([*words, ""]))], np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + len(END)
        owner = np.searchsorted(np.cumsum(sizes), found[:, 0], side="right")
        covered = np.bincount(owner, found[:, 2], len(words)) == sizes
        return found[covered[owner], 1], owner[covered[owner]]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, given in the letters of the vocabulary."""
        if not words:
            return []
        ids, owner = self.propose(words)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, place = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)
        sizes = np.bincount(owner, minlength=len(words))
        failed = sizes == 0
        failed[owner[inner[~fine[place]]]] = True
        ends = (4 * np.cumsum(sizes)).tolist()
        flat = ids.astype("<u4").tobytes()
        out = [flat[a:b] for a, b in zip([0, *ends], ends)]
        for k in np.flatnonzero(failed).tolist():
            out[k] = array("I", self.merge(words[k])).tobytes()
        return out

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks between white space and remember them."""
        text = "\n".join(chunks)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        text = "".join(c.lower() for c in text) if "Σ" in text else text.lower()
        words: dict[str, int] = {}
        cut = [[words.setdefault(w, len(words)) for w in
                ([line] if line.isalpha() else self.pattern.findall(line))]
               for line in text.split("\n")]
        letters = "\n".join(words).encode().decode("latin-1").translate(self.letters)
        ids = self.encode_words(letters.split("\n") if words else [])
        for chunk, found in zip(chunks, cut):
            self.known[chunk] = ids[found[0]] if len(found) == 1 else b"".join(
                [ids[k] for k in found])

    def cut(self, text: str) -> list[str]:
        """The chunks of a text; special tokens are chunks of their own."""
        if "<" in text and self.special_cut and self.special_cut.search(text):
            return [c for k, part in enumerate(self.special_cut.split(text))
                    for c in ([part] if k % 2 else chunks_of(part))]
        return chunks_of(text)

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, special tokens in a text included."""
        if len(self.known) > CACHE_WORDS:
            self.known = dict(self.special_ids)
        get = self.known.get
        cut = [self.cut(text) for text in texts]
        found = [list(map(get, chunks)) for chunks in cut]
        missing = [k for k, ids in enumerate(found) if None in ids]
        if missing:
            self.learn(list({c for k in missing for c, i in zip(cut[k], found[k]) if i is None}))
        for k in missing:
            found[k] = map(get, cut[k])
        return [np.frombuffer(b"".join(ids), "<u4") for ids in found]

    def decode(self, ids: np.ndarray) -> str:
        """Token texts joined by spaces, as the library does without a decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def worker_bpe(definition: str) -> Bpe:
    """This worker process's tokenizer; the words it knows outlive a task."""
    return Bpe(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and the text ``decoded`` from them.

    Every row of ``docs`` is encoded as a whole; a null text counts as empty
    and has no ids.  The file is read where the job is planned and sent to the
    tasks, so executors need no copy of it.  Other columns are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(definition.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                ids = bpe.encode_batch([t or "" for t in batch.column(1).to_pylist()])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = pa.array(np.concatenate(ids).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), flat),
                     pa.array(map(bpe.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")
