"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts and digits that
stand for letters become plain letters.  An Aho-Corasick automaton finds the
lexicon's words and word beginnings; exception phrases take precedence over
what they contain.  The weights found, normalised by length, give the score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from heapq import nsmallest
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.bpe import LETTER, character_classes
from callgrid.llm.text import byte_chunks

#: Letters of other scripts and signs that look like a Latin letter.
LOOK_ALIKES = {
    "a": "аɑα", "c": "сϲ", "d": "ԁ", "e": "еε", "h": "һ", "i": "іιı", "j": "ј", "k": "кκ", "l": "ӏ", "m": "м", "n": "ո",
    "o": "оοօ", "p": "рρ", "s": "ѕ", "t": "тτ", "u": "υս", "v": "ѵν", "w": "ԝ", "x": "хχ", "y": "уγ",
}
#: Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}
#: Ordinary phrases whose words are harmless together.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "pond scum", "soap scum")
PREFIXES = range(3, 9)
#: Chance alone gives about one entry in a million this likelihood ratio.
LEAST_EVIDENCE = 24


@cache
def folding() -> np.ndarray:
    """The folded code point of every code point; what is no letter becomes a space."""
    table = np.full(0x110000, 32, np.uint32)
    letters = np.flatnonzero(character_classes() == LETTER)
    table[letters] = letters
    for code in letters[letters < 0x2000]:
        lower = chr(code).lower()
        table[code] = ord(lower) if len(lower) == 1 else code
    for code in range(0xFF21, 0xFF5B):  # full-width letters
        if table[code] != 32:
            table[code] = ord(chr(code - 0xFEE0).lower())
    for plain, others in LOOK_ALIKES.items():
        for other in others + others.upper():
            table[ord(other)] = ord(plain)
    return table


def fold(text: str) -> str:
    """Lower-case letters and single spaces only; a digit or sign beside a letter is read as a letter."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    folded = folding()[codes]
    letter = np.concatenate([[False], folded != 32, [False]])
    for sign, plain in SUBSTITUTES.items():
        at = np.flatnonzero(codes == ord(sign))
        # A closing mark is punctuation: only what a letter follows is a substitute.
        near = letter[at + 2] if sign in "!$@" else letter[at] | letter[at + 2]
        folded[at[near]] = ord(plain)
    gap = folded == 32
    keep = ~gap
    keep[1:] |= ~gap[:-1]
    return " " + folded[keep].tobytes().decode("utf-32-le").strip() + " "


@dataclass
class Lexicon:
    """Weighted words (``" word "``) and word beginnings (``" wor"``), and how their sum becomes a score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    power: float = 0.5
    slope: float = 4.0
    bias: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
        for word, weight in self.weights.items():
            found.add_word(word, (len(word), weight))
        if len(found):
            found.make_automaton()
        return found

    def weigh(self, automaton: ahocorasick.Automaton, folded: str) -> float:
        """Sum of the weights found; within one exception or word only the widest match counts."""
        if not len(automaton):
            return 0.0
        best: dict[int, tuple[int, float]] = {}
        covered: list[tuple[int, int]] = []
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight == 0.0:
                covered.append((start, end))
            elif length > best.get(start, (0, 0.0))[0]:
                best[start] = length, weight
        # An entry counts once, however often a text repeats it.
        return sum({folded[s : s + n]: w for s, (n, w) in best.items() if not any(a <= s < b for a, b in covered)}.values())

    def value(self, total: float, folded: str) -> float:
        """The weight normalised by length: long texts need more for the same score."""
        return np.log1p(total / (1 + len(folded) / 1000) ** self.power)

    def score(self, automaton: ahocorasick.Automaton, text: str | None) -> float:
        folded = fold(text or "")
        return float(1 / (1 + np.exp(-self.slope * self.value(self.weigh(automaton, folded), folded) - self.bias)))


def without_copies(texts: list[str]) -> list[int]:
    """Places of texts whose two lowest word-triple checksums are not those of an earlier one.

    Copies of one text would make its rare words look like a common habit.
    """
    seen, kept = set(), []
    for place, text in enumerate(texts):
        words = text.split()
        lowest = tuple(nsmallest(2, {crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))}))
        if lowest not in seen:
            kept.append(place)
        seen.add(lowest)
    return kept


def learn(texts: list[str], toxic: list[int], least: int = 3, labelled: dict[int, int] | None = None) -> Lexicon:
    """A lexicon of the words and word beginnings that mark toxic texts.

    An entry must be in ``least`` toxic texts and more common there than chance
    explains.  Of a word and its beginnings the one with the most evidence is
    taken, so that unseen forms of a marked stem count too.
    The score's shape is fitted by logistic regression on the same texts.  If they
    are a sample, ``labelled`` gives the number of all texts with each label: each
    text then counts for as many as it stands for, whatever the sample's own mix.
    """
    folded = [fold(t) for t in texts]
    marks = np.array(toxic, bool)
    if not marks.any() or marks.all():
        return Lexicon({})
    apart = without_copies(folded)
    totals = marks[apart].sum(), (~marks[apart]).sum()

    def entries(text: str) -> set[str]:
        words = set(text.split())
        return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in PREFIXES if len(w) >= n}

    bad = Counter(e for i in apart if marks[i] for e in entries(folded[i]))
    bad = {e: n for e, n in bad.items() if n >= least}
    good = Counter(e for i in apart if not marks[i] for e in entries(folded[i]) if e in bad)
    proof = {e: evidence(n, good[e], totals) for e, n in bad.items()}
    chosen: dict[str, float] = {}
    for entry in sorted((e for e in bad if proof[e] > LEAST_EVIDENCE), key=lambda e: (-proof[e], -len(e), e)):
        if not any(entry.startswith(c) or c.startswith(entry) for c in chosen):
            odds = np.log((bad[entry] + 0.1) / totals[0]) - np.log((good[entry] + 0.1) / totals[1])
            chosen[entry] = float(odds)
    lexicon = Lexicon(chosen)
    automaton = lexicon.automaton()
    sums = [lexicon.weigh(automaton, t) for t in folded]
    stands_for = np.ones(len(marks))
    if labelled:
        stands_for = np.where(marks, labelled[1] / marks.sum(), labelled[0] / (~marks).sum())
        stands_for /= stands_for.mean()
    best = np.inf
    for power in (0.0, 0.25, 0.5, 1.0):
        lexicon.power = power
        x = np.array([lexicon.value(s, t) for s, t in zip(sums, folded, strict=True)])
        slope, bias = 1.0, -1.0
        for _ in range(50):
            chance = 1 / (1 + np.exp(-(slope * x + bias)))
            weight, missed = stands_for * (chance * (1 - chance) + 1e-6), stands_for * (marks - chance)
            step = np.linalg.solve([[(weight * x * x).sum() + 0.1, (weight * x).sum()], [(weight * x).sum(), weight.sum() + 0.1]], [(missed * x).sum() - 0.1 * slope, missed.sum() - 0.1 * bias])
            slope, bias = slope + np.clip(step[0], -2, 2), bias + np.clip(step[1], -2, 2)
        chance = np.clip(1 / (1 + np.exp(-(slope * x + bias))), 1e-9, 1 - 1e-9)
        loss = -(stands_for * np.where(marks, np.log(chance), np.log(1 - chance))).mean()
        if loss < best - 1e-4:
            best, fitted = loss, (power, float(slope), float(bias))
    lexicon.power, lexicon.slope, lexicon.bias = fitted
    return lexicon


def evidence(bad: int, good: int, totals: tuple[int, int]) -> float:
    """Likelihood ratio of an entry's surplus in toxic texts; 0 if it has none."""
    share, both = totals[0] / sum(totals), bad + good
    if bad <= both * share:
        return 0.0
    return 2 * float(bad * np.log(bad / (both * share)) + (good * np.log(good / (both * (1 - share))) if good else 0.0))


def fit(df: DataFrame, labels: DataFrame, per_class: int = 2000, key: str = "doc_id", text: str = "text") -> Lexicon:
    """Learn from a sample of about ``per_class`` whole texts with each label.

    ``labels`` has ``key`` and ``toxic`` (0 or 1).  The sample is drawn from it
    by a hash of the key, never above eight times ``per_class`` rows, so only
    those few keys are sent to the texts.  Null texts, keys and labels are left out.
    """
    labelled = labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic")).where("key is not null and toxic in (0, 1)")
    counts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    every = F.when(F.col("toxic") == 1, max(1, counts.get(1, 0) // per_class)).otherwise(max(1, counts.get(0, 0) // per_class))
    drawn = labelled.where(F.pmod(F.xxhash64("key"), every) == 0).limit(8 * per_class)
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    rows = sorted(texts.join(F.broadcast(drawn), "key").select("text", "toxic").collect())
    return learn([r.text for r in rows], [r.toxic for r in rows], labelled=counts)


def score_toxicity(df: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The toxicity of each whole text: ``score`` from 0 to 1, and ``predicted``, 1 from a half on.

    Null and empty texts get the score of a text without any entry.  Every row
    of ``df`` gives one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column("text")):
                raw = data.tobytes()
                scores = np.array([lexicon.score(automaton, raw[a:b].decode("utf-8")) for a, b in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)])
                yield pa.RecordBatch.from_arrays([batch.column("key").slice(row, end - row), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["key", "score", "predicted"])

    kind = df.schema[key].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
