"""Toxicity from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts to their
Latin letter, digits and signs that stand for letters back to letters, invisible
characters away, everything else to spaces.  The automaton then finds all lexicon terms
in one pass.  Terms are whole words or the beginnings of words.

The lexicon is learned from labelled documents: a term's weight is the log of
how much likelier toxic documents are to hold it.  Exception phrases are two-word
phrases around a term that clean documents use and toxic ones never do; a match
inside one counts nothing.  A document's summed weight is normalised by its
length and turned into a probability by a logistic curve fitted on the same
sample, in which each class weighs as much as all its labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakproof.llm.labelled import added_schema, labelled_ids, labelled_sample, plain_names

PER_CLASS = 8_000
MAX_TERMS = 50_000
MIN_DOCS = 3
MIN_WEIGHT = 2.0
MIN_EVIDENCE = 20.0
PREFIXES = range(4, 9)
THRESHOLD = 0.7

# Cyrillic and Greek letters that look like a Latin letter.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k",
    "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
    "χ": "x",
}
# Digits and signs that are written for a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a"}


class Folding(dict):
    """Code point -> folded text, filled as characters are met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        low = LOOKALIKES.get(char.lower(), SUBSTITUTES.get(char))
        if low is None:
            plain = unicodedata.normalize("NFKC", char.lower())
            low = "".join(LOOKALIKES.get(c, c) if c.isalpha() else " " for c in plain
                          if unicodedata.category(c) not in ("Cf", "Mn"))
        self[code] = low
        return low


def fold(text: str | None, folding: Folding) -> str:
    """The folded text with one space before, between and after its words."""
    return " " + " ".join((text or "").translate(folding).split()) + " "


def candidates(words: set[str]) -> set[str]:
    """Terms that a document could add to the lexicon, with word boundaries."""
    out = {f" {w} " for w in words if len(w) > 2}
    for n in PREFIXES:
        out.update(" " + w[:n] for w in words if len(w) > n)
    return out


def count_terms(texts: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Documents per term, summed per task first; only ``known`` terms if given."""
    wanted = texts.sparkSession.sparkContext.broadcast(frozenset(known or ()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding = Folding()
        for batch in batches:
            found: Counter = Counter()
            for text in batch.column(0):
                terms = candidates(set(fold(text.as_py(), folding).split()))
                found.update(terms & wanted.value if known is not None else terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                names=["term", "docs"])

    return (texts.select("text").mapInArrow(run, "term string, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")))


@dataclass
class Lexicon:
    """Term weights, phrases that excuse a term, and the logistic curve."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found

    def excused(self, text: str, start: int, end: int) -> bool:
        """Whether the match at ``text[start:end]`` lies in an exception phrase."""
        return any(p in self.exceptions for p in phrases(text, start, end))

    def strength(self, text: str, automaton: ahocorasick.Automaton | None) -> float:
        """Summed weight of the words that terms match, over the root of the length.

        Of several terms on one word only the heaviest counts.
        """
        if automaton is None:
            return 0.0
        heaviest: dict[int, float] = {}
        for last, (length, weight) in automaton.iter(text):
            start = last - length + 1
            if weight > heaviest.get(start, 0.0) and not (
                    self.exceptions and self.excused(text, start, last + 1)):
                heaviest[start] = weight
        return sum(heaviest.values()) / math.sqrt(1 + text.count(" ") / 100)

    def probability(self, strength: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * strength + self.offset))))


def phrases(text: str, start: int, end: int) -> list[str]:
    """The matched word with the word before it, and with the word after it."""
    stop = text.find(" ", start + 1)
    before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
    return ([text[before + 1:stop]] if before >= 0 else []) + (
        [text[start + 1:after]] if after > 0 else [])


def evidence(a: int, b: int, toxic: int, clean: int) -> float:
    """The likelihood-ratio statistic of a term in ``a`` toxic and ``b`` clean documents."""
    share = (a + b) / (toxic + clean)
    return 2 * sum(n * math.log(n / (share * size)) for n, size in ((a, toxic), (b, clean)) if n)


def learn_weights(sample: DataFrame) -> dict[str, float]:
    """Terms with their log odds, from one count of each class's documents."""
    sizes = dict(sample.groupBy("label").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}
    seen = (count_terms(sample.where("label = 1")).where(F.col("docs") >= MIN_DOCS)
            .orderBy(F.desc("docs"), "term").limit(MAX_TERMS).collect())
    inside = dict(seen)
    outside = dict(count_terms(sample.where("label = 0"), list(inside)).collect()) if inside else {}
    odds = {t: math.log((n + 0.5) / (toxic + 1))
            - math.log((outside.get(t, 0) + 0.5) / (clean + 1)) for t, n in inside.items()}
    # Among many thousands of terms some are lopsided by chance.
    strong = {t: w for t, w in odds.items() if w >= MIN_WEIGHT
              and evidence(inside[t], outside.get(t, 0), toxic, clean) >= MIN_EVIDENCE}
    # A beginning must gather several words: one that mostly stands for one longer term goes.
    narrow = {t[:k] for t in strong for k in range(5, len(t))
              if 10 * inside[t] >= 9 * inside.get(t[:k], math.inf)}
    strong = {t: w for t, w in strong.items() if t not in narrow}
    # A longer term adds nothing where a shorter beginning is as strong.
    return {t: w for t, w in strong.items()
            if not any(strong.get(t[:k], 0) >= w for k in range(5, len(t)))}


def learn_exceptions(sample: DataFrame, lexicon: Lexicon) -> set[str]:
    """Phrases around terms found in several clean documents and no toxic one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding, automaton = Folding(), lexicon.automaton()
        for batch in batches:
            found: Counter = Counter()
            for label, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = fold(value.as_py(), folding)
                own = {p for last, (length, _) in automaton.iter(text)
                       for p in phrases(text, last - length + 1, last + 1)}
                found.update((p, label) for p in own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in found], pa.string()),
                 pa.array([n if y else 0 for (_, y), n in found.items()], pa.int64()),
                 pa.array([0 if y else n for (_, y), n in found.items()], pa.int64())],
                names=["phrase", "toxic", "clean"])

    counted = sample.select("label", "text").mapInArrow(
        run, "phrase string, toxic long, clean long").groupBy("phrase").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = counted.where((F.col("toxic") == 0) & (F.col("clean") >= MIN_DOCS))
    return {r["phrase"] for r in rows.orderBy(F.desc("clean"), "phrase").limit(MAX_TERMS).collect()}


def fit_curve(strength: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a weak prior.

    ``weight`` says how many documents each one stands for.
    """
    x = np.column_stack([strength, np.ones(len(strength))])
    prior = np.diag([1e-2, 1e-3])
    beta = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (label - p)) - prior @ beta
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + prior
        step = np.linalg.solve(curve, slope)
        beta = beta + np.clip(step, -1, 1)
    return float(beta[0]), float(beta[1])


def score_texts(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """Add ``_strength`` and ``_score`` to the ``keep`` columns of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    read = keep if "text" in keep else [*keep, "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, folding = shared.value, Folding()
        automaton = own.automaton()
        for batch in batches:
            strength = [own.strength(fold(text.as_py(), folding), automaton)
                        for text in batch.column(read.index("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in range(len(keep))), pa.array(strength, pa.float64()),
                 pa.array([own.probability(x) for x in strength], pa.float64())],
                names=[*keep, "_strength", "_score"])

    return docs.select(*read).mapInArrow(
        run, added_schema(docs.select(*keep), {"_strength": "double", "_score": "double"}))


def learn_lexicon(docs: DataFrame, labels: DataFrame, where: Column | None = None,
                  per_class: int = PER_CLASS) -> Lexicon:
    """Fit a lexicon on at most ``per_class`` documents of each ``toxic`` value.

    ``where`` restricts the labelled rows by their ``_id``.  Without documents
    of both kinds the lexicon is empty and every text scores the same.  The
    curve follows the share of toxic rows among all labelled ones, so a score
    means the same for every size of the sample.
    """
    sample = labelled_sample(docs, labels, "toxic", per_class, where)
    lexicon = Lexicon(learn_weights(sample))
    if lexicon.weights:
        lexicon.exceptions = learn_exceptions(sample, lexicon)
        found = score_texts(sample, lexicon, ["label"]).toPandas()
        sizes = dict(labelled_ids(labels, "toxic", where).groupBy("_label").count().collect())
        stands_for = {y: max(n / per_class, 1.0) for y, n in sizes.items()}
        lexicon.slope, lexicon.offset = fit_curve(
            found["_strength"].to_numpy(), found["label"].to_numpy(),
            found["label"].map(stands_for).to_numpy())
    else:
        lexicon.slope, lexicon.offset = 0.0, -2.0
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row of ``docs``.

    ``score`` lies in 0 to 1 and ``predicted`` is 1 from ``threshold`` on.  A
    null or empty text has no match and gets the curve's value there.  Other
    columns are not read.
    """
    return score_texts(docs, lexicon, ["doc_id"]).select(
        "doc_id", F.col("_score").alias("score"),
        (F.col("_score") >= threshold).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    rows = plain_names(docs)
    return score_texts(rows, lexicon, rows.columns).where(
        F.col("_score") < threshold).select(*rows.columns).toDF(*docs.columns)
