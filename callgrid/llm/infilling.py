"""Fill-in-the-middle rearrangement of texts with a piece table.

A text never moves while it is rearranged.  It becomes a list of pieces, each a
stretch of an immutable buffer: the text itself, or the marks that are put between
its parts.  Cutting splits pieces and an arrangement permutes them; bytes are
copied once, when the result is written.  The inverse permutation restores a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from callgrid.llm.text import byte_chunks, offsets_of, string_column, word_bounds

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of prefix, middle and suffix (0, 1, 2) in each form, and the mark before each.
FORMS = {"psm": ((0, 2, 1), (PREFIX, SUFFIX, MIDDLE)), "spm": ((2, 0, 1), (SUFFIX, PREFIX, MIDDLE))}


class Piece(NamedTuple):
    """A stretch of an immutable buffer."""

    buffer: memoryview
    start: int
    end: int

    @property
    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.end]

    def split(self, at: int) -> tuple[Piece, Piece]:
        """The piece before and from position ``at`` of its buffer."""
        return Piece(self.buffer, self.start, at), Piece(self.buffer, at, self.end)


def arrange(text: Piece, first: int, second: int, form: str) -> list[Piece]:
    """Cut a text at two positions and put the parts in the order of ``form``, marks between them."""
    prefix, rest = text.split(first)
    parts = prefix, *rest.split(second)
    order, marks = FORMS[form]
    return [piece for part, mark in zip(order, marks, strict=True) for piece in (Piece(memoryview(mark), 0, len(mark)), parts[part])]


def disarrange(text: Piece, form: str) -> list[Piece]:
    """The pieces of an arranged text in their first order, without marks."""
    order, marks = FORMS[form]
    whole = bytes(text.bytes)
    begins = [0]
    for mark in marks[1:]:
        begins.append(whole.index(mark, begins[-1] + len(mark)))
    ends = [*begins[1:], len(whole)]
    found = [Piece(text.buffer, text.start + b + len(m), text.start + e) for b, e, m in zip(begins, ends, marks, strict=True)]
    return [found[order.index(part)] for part in range(3)]


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that the pieces make, without putting it together."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.bytes)
    return found.hexdigest()


def draws(key: int | None, seed: int) -> list[int]:
    """Four numbers below 2^32 that depend on the seed and the document's key alone."""
    found = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(found[i : i + 4]) for i in (0, 4, 8, 12)]


def joined(texts: list[list[Piece]]) -> pa.Array:
    """A column of the texts that lists of pieces make."""
    lengths = np.array([sum(p.end - p.start for p in pieces) for pieces in texts], np.int64)
    data = np.frombuffer(b"".join(p.bytes for pieces in texts for p in pieces), np.uint8)
    return string_column(data, offsets_of(lengths))


ARRANGED = "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"


def fill_in_middle(df: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rearrange about ``percent`` of the texts so that their middle comes last.

    A text is cut between words at two drawn places.  Gives ``key``; ``n``, the
    text's number of words with the white space before them, white space at the end
    counting as one more; ``form``: ``plain`` for the text as it was, ``psm`` for
    prefix, suffix, middle or ``spm`` for suffix, prefix, middle, the latter
    ``spm_percent`` of those rearranged; the code points of prefix and middle (null
    if plain); ``output`` and its digest.

    Null and empty texts stay plain and empty, as do texts that hold one of the
    marks.  Every row stays, repeated ones too, and alike.  A null key draws as an
    empty one.  Long texts are handled whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            for row, end, data, offsets in byte_chunks(batch.column(text)):
                starts, ends, first = word_bounds(data, offsets)
                buffer = memoryview(data.tobytes())
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                rows, texts = [], []
                for i, name in enumerate(keys.slice(row, end - row).to_pylist()):
                    begin, stop = int(offsets[i]), int(offsets[i + 1])
                    bounds = [begin, *ends[first[i] : first[i + 1]].tolist()]
                    if bounds[-1] < stop:  # white space at the end
                        bounds.append(stop)
                    n, whole = len(bounds) - 1, Piece(buffer, begin, stop)
                    one, two, chance, kind = draws(name, seed)
                    raw = bytes(whole.bytes)
                    if not raw or chance % 100 >= percent or any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)):
                        form, lengths, pieces = "plain", (None, None), [whole]
                    else:
                        low, high = (bounds[k] for k in sorted((one % (n + 1), two % (n + 1))))
                        form = "spm" if kind % 100 < spm_percent else "psm"
                        lengths = int(characters[low] - characters[begin]), int(characters[high] - characters[low])
                        pieces = arrange(whole, low, high, form)
                    texts.append(pieces)
                    rows.append((n, form, *lengths, digest(pieces)))
                n, form, prefix, middle, sha = zip(*rows, strict=True)
                numbers = [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64())]
                columns = [keys.slice(row, end - row), *numbers, joined(texts), pa.array(sha, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [key, *(f.split()[0] for f in ARRANGED.split(", "))])

    return df.select(key, text).mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, {ARRANGED}")


def restore(df: DataFrame, text: str = "output", form: str = "form", name: str = "restored") -> DataFrame:
    """Replace rearranged texts by the column ``name``, the texts as they were, and add its digest ``name_sha256``."""
    kept = [c for c in df.columns if c not in (text, name, f"{name}_sha256")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column(text)):
                part, buffer = batch.slice(row, end - row), memoryview(data.tobytes())
                texts = []
                for kind, start, stop in zip(part.column(form).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    whole = Piece(buffer, start, stop)
                    texts.append(disarrange(whole, kind) if kind in FORMS else [whole])
                columns = [*(part.column(c) for c in kept), joined(texts), pa.array([digest(t) for t in texts], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*kept, name, f"{name}_sha256"])

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    return df.mapInArrow(run, ", ".join([*fields, f"`{name}` string", f"`{name}_sha256` string"]))
