"""Byte-level byte-pair encoding and decoding in batched numpy merge rounds.

A vocabulary file of the byte-level kind is read once; its merges become sorted
pair keys.  In a task, texts are split into words, the distinct words are laid
out as symbols in one flat array, and each round merges the lowest-ranked pair
of every word at once, found by binary search over the pair keys.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.text import PieceTable, byte_chunks, offsets_of, piece_hashes, string_column, take_ragged

LETTER, NUMBER, SPACE, OTHER = 0, 1, 2, 3
NO_RANK = np.iinfo(np.int64).max


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x32000):
        first = unicodedata.category(chr(code))[0]
        if first in "LN":
            kinds[code] = LETTER if first == "L" else NUMBER
    kinds[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return kinds


@cache
def byte_letters() -> dict[str, int]:
    """The printable letter by which vocabulary files write each byte, and its byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def split_words(codes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Starts of the words in code points; no word crosses a position in ``cuts``.

    A word is a run of letters, of numbers or of other marks with one space
    before it, an English contraction after an apostrophe, or white space: all
    of a run but its last character when a word follows.
    """
    size = len(codes)
    kind = character_classes()[codes]
    edge = np.zeros(size + 1, bool)
    edge[cuts] = True
    edge[size] = True
    space = kind == SPACE
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    ends_run = space & (edge[1:] | np.append(~space[1:], True))
    last = ends_run & ~edge[1:]
    start |= last
    joined = np.flatnonzero(last & (codes == 32)) + 1
    start[joined] = False
    quote = np.flatnonzero((codes == 39) & start & ~edge[1:])
    if len(quote):
        padded = np.append(codes, [0, 0])
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
        long &= ~edge[np.minimum(quote + 2, size)]
        for at, width in ((quote[short], 2), (quote[long], 3)):
            start[at + 1] = False
            after = at + width
            start[after[after < size]] = True
    return np.flatnonzero(start)


class BytePairCodec:
    """Encodes and decodes with a byte-level vocabulary file's text."""

    def __init__(self, model: str):
        spec = json.loads(model)
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError("only byte-level vocabularies without a normaliser can be used")
        vocabulary = spec["model"]["vocab"]
        letters = byte_letters()
        self.special = {t["content"].encode(): t["id"] for t in spec.get("added_tokens", [])}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)[order]
        tokens = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t.encode() not in self.special}
        tokens |= {i: t for t, i in self.special.items()}
        pieces = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.widths = np.array([len(p) for p in pieces], np.int64)
        self.starts = offsets_of(self.widths)[:-1]
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.table = PieceTable()

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair, ``NO_RANK`` where it does not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ranks[at], NO_RANK), self.merged[at]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of many words, none of them empty, to token ids."""
        done = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        words = np.arange(len(lengths))
        while len(words):
            first = offsets_of(lengths)[:-1]
            rank, merged = self._pairs(symbols, np.append(symbols[1:], 0))
            rank[first + lengths - 1] = NO_RANK
            best = np.minimum.reduceat(rank, first)
            going = best < NO_RANK
            if not going.all():
                keep = np.repeat(going, lengths)
                for part, value in zip(done, (words[~going], lengths[~going], symbols[~keep]), strict=True):
                    part.append(value)
                words, lengths, best = words[going], lengths[going], best[going]
                symbols, rank, merged = symbols[keep], rank[keep], merged[keep]
                if not len(words):
                    break
            owner = np.repeat(np.arange(len(words)), lengths)
            hit = np.flatnonzero(rank == best[owner])
            apart = np.append(True, np.diff(hit) > 1)
            if not apart.all():  # a pair of equal symbols can overlap itself: every other one merges
                run = np.maximum.accumulate(np.where(apart, np.arange(len(hit)), 0))
                hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = merged[hit]
            lengths = lengths - np.bincount(owner[hit], minlength=len(words))
            symbols = np.delete(symbols, hit + 1)
        words, lengths, symbols = (np.concatenate(part) for part in done)
        order = np.argsort(words, kind="stable")
        return take_ragged(symbols, offsets_of(lengths)[:-1][order], lengths[order]), lengths[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts in UTF-8 bytes, and the offset of each text's ids."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        found = []
        if self.special:
            found = [m.span() for m in re.finditer(b"|".join(map(re.escape, self.special)), raw)]
            edges = np.searchsorted(offsets, [s for s, _ in found], "right")
            found = [span for span, k in zip(found, edges, strict=True) if span[1] <= offsets[k]]
        cuts = np.unique(np.concatenate([offsets, np.array(found, np.int64).ravel()]))
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        begins = lead[split_words(codes, np.searchsorted(lead, cuts[cuts < len(data)]))]
        if found:
            inside = np.zeros(len(data), bool)
            for start, end in found:
                inside[start + 1 : end] = True
            begins = begins[~inside[begins]]
        ends = np.append(begins[1:], len(data))

        def new_words(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = ends[which] - begins[which]
            return self.merge(self.byte_ids[take_ragged(data, begins[which], lengths)], lengths)

        rows = self.table.rows(piece_hashes(data, begins, ends), new_words)
        counts = self.table.lengths[rows]
        if found:
            starts = np.array([s for s, _ in found])
            at = np.searchsorted(begins, starts)
            ids = take_ragged(self.table.ids, self.table.starts[rows], counts)
            keep = np.ones(len(rows), bool)
            keep[at] = False
            first = offsets_of(counts)[:-1]
            whole = np.repeat(keep, counts)
            whole[first[at]] = True
            ids[first[at]] = [self.special[raw[s:e]] for s, e in found]
            ids, counts = ids[whole], np.where(keep, counts, 1)
        else:
            ids = take_ragged(self.table.ids, self.table.starts[rows], counts)
        return ids, offsets_of(counts)[np.searchsorted(begins, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the texts that token ids stand for, and their offsets."""
        widths = self.widths[ids]
        return take_ragged(self.bytes, self.starts[ids], widths), offsets_of(widths)[offsets]


def _with_column(df: DataFrame, column: str, kind: str) -> str:
    """The schema of ``df`` with one more column, or with that column replaced."""
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != column]
    return ", ".join([*fields, f"`{column}` {kind}"])


def encode(df: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text.

    ``model`` is the content of a vocabulary file.  Null and empty texts have no
    ids.  A special token's own string in a text becomes that token.  Every row
    stays, repeated ones too; a column that is already named ``ids`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(model)
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column(text)):
                found, bounds = codec.encode(data, offsets)
                column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))
                yield _replaced(batch.slice(row, end - row), ids, column)

    return df.mapInArrow(run, _with_column(df, ids, "array<int>"))


def decode(df: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for; null and empty ids give an empty text.

    Ids that end within a character give the replacement character there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(model)
        for batch in batches:
            for row in range(0, len(batch), 512):
                part = batch.slice(row, 512)
                column = part.column(ids)
                counts = np.array(column.value_lengths().fill_null(0), np.int64)
                data, offsets = codec.decode(column.flatten().to_numpy(), offsets_of(counts))
                try:
                    data.tobytes().decode("utf-8")
                    decoded = string_column(data, offsets)
                except UnicodeDecodeError:
                    raw = data.tobytes()
                    decoded = pa.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:], strict=False)], pa.string())
                yield _replaced(part, text, decoded)

    return df.mapInArrow(run, _with_column(df, text, "string"))


def _replaced(batch: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    kept = [(f.name, batch.column(i)) for i, f in enumerate(batch.schema) if f.name != name]
    return pa.RecordBatch.from_arrays([*(c for _, c in kept), column], [*(n for n, _ in kept), name])


def token_digests(df: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each text; return its token count and digests of both results."""
    coded = decode(encode(df.select(key, text), model, text).drop(text), model)
    return coded.select(
        key,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
