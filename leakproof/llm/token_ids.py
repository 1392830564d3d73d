"""Token ids from the ``tokenizers`` library, with each distinct chunk encoded once.

The library's splitting rules never join text across certain places: a word
tokenizer that drops white space can be fed one run of non-white text at a time,
a byte-level one each run with the space before it.  Most runs repeat, so each
task encodes only runs it has not met.  Of these, runs of plain Western text go to a leaner
encoder, which returns ids without the offsets and texts that the library builds.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

from leakproof.llm.bpe import WHITE, byte_letters, chunks_of
from leakproof.llm.words import worker_cache

CACHE_CHUNKS = 500_000
SPACED = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# White space that makes a text need the full rule: any but single spaces and line ends.
UNEVEN = re.compile(f"[{WHITE}](?<![ \\n])|[ \\n] | \\n")


# The longest run, and the characters, that the leaner encoder takes.
PLAIN = re.compile(r"[\n -~\xc0-\xd6\xd8-\xf6\xf8-\xff]{1,200}")
# How byte-level tokenizers split text, with a byte 1 as the end of a run, and how
# the word tokenizer splits a plain run.
BYTE_LEVEL = (r"\x01|'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x01]+"
              r"|\s+(?![^\s\x01])|\s+")
WORD_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xff]+|[0-9]|[^a-z0-9\xdf-\xff]+")


def merges_whole(units: list[str], ranks: dict[tuple[str, str], int]) -> bool:
    """Whether merging in rank order joins ``units`` into one token."""
    while len(units) > 1:
        rank, at = min((ranks.get(pair, len(ranks)), k)
                       for k, pair in enumerate(zip(units, units[1:])))
        if rank == len(ranks):
            return False
        units = [*units[:at], units[at] + units[at + 1], *units[at + 2:]]
    return True


class PlainEncoder:
    """Ids of plain Western runs by ``tiktoken``, which ranks tokens and not pairs.

    It joins any two neighbours that form a token, a pair merger only the listed
    pairs.  Both give the same ids if every token is listed once and its own text
    merges into that token: two neighbours that form a token by another pair
    would then never stand side by side.  ``usable`` says whether this holds.
    A word's end is a zero byte, which joins the last letter before all else; a
    byte 1 ends each run, so that one call encodes many.
    """

    def __init__(self, spec: dict):
        model, self.ends = spec["model"], spec["model"]["end_of_word_suffix"] or ""
        letters = byte_letters()
        code = {letter: bytes([byte]) for byte, letter in letters.items()}
        tokens = {letters[b]: bytes([b]) for b in range(256)}
        if self.ends:
            tokens |= {letters[b] + self.ends: bytes([b, 0]) for b in range(256)}
        units = set(tokens)
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]

        def split(token: str) -> list[str]:
            if self.ends and token.endswith(self.ends):
                cut = len(token) - len(self.ends)
                return [*token[:cut - 1], token[cut - 1:]]
            return list(token)

        for pair in pairs:
            own = split("".join(pair))
            tokens["".join(pair)] = b"".join(tokens[u] if u in units else code[u] for u in own)
        ranks = {pair: k for k, pair in enumerate(pairs)}
        self.usable = (len(set(tokens.values())) == len(units) + len(pairs)
                       and all(merges_whole(split("".join(pair)), ranks) for pair in pairs))
        self.ids = np.array([model["vocab"].get(t, 0) for t in tokens], "<u4")
        self.encode_run = Encoding(
            "plain", pat_str=r"\x01|[^\x00\x01]+\x00" if self.ends else BYTE_LEVEL, special_tokens={},
            mergeable_ranks={t: k for k, t in enumerate(tokens.values())}).encode_ordinary

    def encode(self, chunks: list[str]) -> list[bytes]:
        """The 32-bit ids of each run, as bytes."""
        if self.ends:
            chunks = [PLAIN_WORD.sub("\\g<0>\0", c.lower()) for c in chunks]
        ranks = np.array(self.encode_run("".join(c + "\1" for c in chunks)), np.int64)
        ends = 4 * np.flatnonzero(ranks == 1)
        raw = self.ids[ranks].tobytes()
        return [raw[a:b] for a, b in zip([0, *(ends + 4).tolist()], ends.tolist())]


def plain_encoder(spec: dict) -> PlainEncoder | None:
    """The leaner encoder, where the tokenizer's rules are those that it knows."""
    before, model = spec["pre_tokenizer"], spec["model"]
    if model["type"] != "BPE" or model["dropout"] or model["ignore_merges"]:
        return None
    if before["type"] == "ByteLevel":
        known = spec["normalizer"] is None and not before["add_prefix_space"]
    else:
        changes = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        known = (changes == ["NFC", "Replace", "Lowercase"] and model["end_of_word_suffix"]
                 and before["pretokenizers"][0]["pattern"] == {"Regex": WORD_SPLIT})
    encoder = PlainEncoder(spec) if known else None
    return encoder if encoder and encoder.usable else None


class ChunkEncoder:
    """Ids of whole texts by a tokenizer definition, without special tokens added."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        before = spec["pre_tokenizer"]
        self.spaced = before["type"] == "ByteLevel" and before["use_regex"]
        split = [p["behavior"] for p in before.get("pretokenizers", []) if p["type"] == "Split"]
        if not self.spaced and split != ["Removed"]:
            raise ValueError("this tokenizer's splitting rule is not supported")
        self.plain = plain_encoder(spec)
        self.known: dict[str, bytes] = {}

    def chunks(self, text: str) -> list[str]:
        if not self.spaced:
            return chunks_of(text)
        if text[-1:] == " " or "\0" in text or UNEVEN.search(text):
            return SPACED.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as 32-bit numbers."""
        if len(self.known) > CACHE_CHUNKS:
            self.known.clear()
        get = self.known.get
        whole = {k for k, t in enumerate(texts) if "<" in t and any(s in t for s in self.special)}
        cut = [[] if k in whole else self.chunks(text) for k, text in enumerate(texts)]
        found = [list(map(get, chunks)) for chunks in cut]
        missing = [k for k, ids in enumerate(found) if None in ids]
        new = list({c for k in missing for c, ids in zip(cut[k], found[k]) if ids is None})
        if self.plain:
            plain = [c for c in new if PLAIN.fullmatch(c)]
            self.known.update(zip(plain, self.plain.encode(plain)))
            new = [c for c in new if c not in self.known]
        for chunk, ids in zip(new, self.library.encode_batch_fast(new, add_special_tokens=False)):
            self.known[chunk] = np.array(ids.ids, "<u4").tobytes()
        for k in missing:
            found[k] = map(get, cut[k])
        out = [np.frombuffer(b"".join(ids), "<u4") for ids in found]
        for k in whole:
            ids = self.library.encode(texts[k], add_special_tokens=False).ids
            out[k] = np.array(ids, "<u4")
        return out


def worker_encoder(definition: str) -> ChunkEncoder:
    """This worker process's encoder; the chunks it knows outlive a task."""
    return worker_cache(ChunkEncoder, definition)
