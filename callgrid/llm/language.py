"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed
character n-grams, trained with follow-the-regularised-leader and elastic-net
penalties.  A temperature fitted on texts set aside makes its scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.bpe import LETTER, character_classes
from callgrid.llm.text import LOWER, byte_chunks

SIZES = (1, 2, 3)
BITS = 18
UNKNOWN = "und"


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashed n-grams that start at each character, row bounds in characters, and the characters.

    There is one array for each size; an n-gram that would leave its row gets
    the extra bucket ``1 << BITS``.
    """
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(LOWER[data].tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    bounds = np.searchsorted(lead, offsets)
    found, value = [], np.zeros(len(codes), np.uint32)
    for n in range(1, max(SIZES) + 1):
        value = value * np.uint32(0x9E3779B1)
        value[: max(0, len(codes) - n + 1)] += codes[n - 1 :]
        if n in SIZES:
            bucket = ((value + np.uint32(n)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)).astype(np.int32)
            for back in range(1, n):
                ends = bounds[1:] - back
                bucket[ends[ends >= bounds[:-1]]] = 1 << BITS
            found.append(bucket)
    return found, bounds, codes


@dataclass
class LanguageModel:
    """Weights per bucket and language; the last bucket is the empty one."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of the languages for each text, and whether it has a letter."""
        found, bounds, codes = ngrams(data, offsets)
        lengths = np.diff(bounds)
        count = sum(np.maximum(lengths - n + 1, 0) for n in SIZES)
        sums = np.zeros((len(lengths), len(self.languages)))
        some = np.flatnonzero(lengths)
        if len(some):
            per_character = sum(self.weights[b] for b in found)
            sums[some] = np.add.reduceat(per_character, bounds[:-1][some], axis=0, dtype=np.float64)
        letters = np.append(0, np.cumsum(character_classes()[codes] == LETTER))
        logits = sums / np.maximum(count, 1)[:, None] + self.bias
        return softmax(logits / self.temperature), letters[bounds[1:]] > letters[bounds[:-1]]


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], alpha: float = 0.5, beta: float = 0.1, l1: float = 1e-4, l2: float = 1e-4, epochs: int = 3, scale: float = 30.0) -> LanguageModel:
    """Fit the regression text by text, then the temperature on every tenth text."""
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels], np.int64)
    rows = []
    for _, _, data, offsets in byte_chunks(pa.array(texts, pa.string())):
        found, bounds, _ = ngrams(data, offsets)
        for start, end in zip(bounds, bounds[1:], strict=False):
            buckets, counts = np.unique(np.concatenate([b[start:end] for b in found]), return_counts=True)
            real = buckets < 1 << BITS
            rows.append((buckets[real], counts[real] / max(1, counts[real].sum())))
    held = np.arange(len(rows)) % 10 == 9 if len(rows) >= 100 else np.zeros(len(rows), bool)
    seen = np.zeros((1 << BITS) + 1)
    for buckets, _ in rows:
        seen[buckets] += 1
    idf = scale * (np.log((1 + len(rows)) / (1 + seen)) + 1)
    shape = (1 << BITS) + 1, len(languages)
    z, n, weights = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    bias = np.zeros(len(languages))
    order = np.flatnonzero(~held)
    random = np.random.default_rng(5)
    for _ in range(epochs):
        random.shuffle(order)
        for i in order:
            buckets, share = rows[i]
            x = (share * idf[buckets])[:, None]
            zi, ni = z[buckets], n[buckets]
            w = np.where(np.abs(zi) > l1, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(ni)) / alpha + l2), 0.0)
            error = softmax((x * w).sum(axis=0) + bias)
            error[target[i]] -= 1
            gradient = x * error
            grown = ni + gradient**2
            z[buckets] = zi + gradient - (np.sqrt(grown) - np.sqrt(ni)) / alpha * w
            n[buckets] = grown
            bias -= 0.01 * error
    weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0) * idf[:, None]
    weights[-1] = 0
    model = LanguageModel(languages, weights.astype(np.float32), bias)
    if held.any():
        logits = np.array([(weights[b] * s[:, None]).sum(axis=0) + bias for b, s in (rows[i] for i in np.flatnonzero(held))])
        losses = {t: -np.log(np.maximum(softmax(logits / t)[np.arange(len(logits)), target[held]], 1e-12)).mean() for t in np.geomspace(0.25, 8, 41)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def fit(df: DataFrame, per_language: int = 500, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Train on a sample of about ``per_language`` whole texts of each language in ``df``.

    The sample is drawn by a hash of the text and brought to the driver; that
    bounds it by the number of languages.  Rows without text or language are
    left out.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([UNKNOWN], np.zeros(((1 << BITS) + 1, 1), np.float32), np.zeros(1))
    buckets = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, max(1, n // per_language))])
    drawn = labelled.where(F.pmod(F.xxhash64("text"), buckets[F.col("lang")]) == 0)
    rows = sorted(drawn.limit(4 * per_language * len(counts)).collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(df: DataFrame, model: LanguageModel, text: str = "text", columns: list[str] | None = None, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the language of each whole text and its probability, as columns called ``names``.

    A text that is null or has no letter gets ``und`` with a score of 0.  Every
    row of ``df`` gives one row, with its ``columns`` (all unless given); those
    that already have one of the ``names`` are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # its size is fixed by BITS and the number of languages
    kept = [c for c in columns or df.columns if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column(text), 1 << 19):
                chances, letters = shared.value.scores(data, offsets)
                best = np.where(letters, chances.argmax(axis=1), len(languages) - 1)
                score = np.where(letters, chances.max(axis=1), 0.0)
                rows = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in kept), pa.array(languages[best], pa.string()), pa.array(score)], [*kept, *names])

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    return df.mapInArrow(run, ", ".join([*fields, f"`{names[0]}` string", f"`{names[1]}` double"]))
