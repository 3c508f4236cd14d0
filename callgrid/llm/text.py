"""Numpy helpers over Arrow text columns: bytes, words and their fingerprints.

Texts are handled as UTF-8 bytes in chunks of bounded size, so memory in a task
does not depend on how many rows an Arrow batch holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each row; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold at most ``most`` bytes each, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def byte_chunks(column: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row offsets) of each chunk of a string column."""
    data, offsets = byte_column(column)
    for row, end in chunks(offsets, most):
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]


def string_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string column over UTF-8 bytes and row offsets."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(max(size, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tables[0], tables[1]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``slice_hashes`` takes the hash of any slice."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def slice_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of byte slices, alike wherever the slice stands."""
    return mix((sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts])


#: Longer stretches can be built so that their running hashes collide.
LONGEST_HASHED = 256


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of pieces of text that stand for them in a table."""
    found = slice_hashes(running_hash(data), starts, ends)
    for i in np.flatnonzero(ends - starts > LONGEST_HASHED):
        found[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest())
    return found


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_bounds(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray = np.empty(0, np.int64)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words between ASCII white space, and each row's first word.

    A word never runs from one row into the next, nor across a position in ``cuts``.
    """
    space = np.ones(len(data) + 1, bool)
    space[:-1] = SPACE[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space[:-1]
    before[offsets] = True
    before[cuts] = True
    starts = np.flatnonzero(before[:-1] & ~space[:-1])
    last = space[1:].copy()
    inner = offsets[(offsets > 0)]
    last[inner - 1] = True
    last[cuts - 1] = True
    ends = np.flatnonzero(last & ~space[:-1]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def take_ragged(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[start : start + length]`` of every pair."""
    ends = np.cumsum(lengths)
    if len(ends) == 0:
        return flat[:0]
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Row offsets from row lengths."""
    out = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


class PieceTable:
    """Token ids of the distinct pieces of text a task has met, looked up by fingerprint.

    Starts over once it holds ``most`` pieces, which bounds its memory.
    """

    def __init__(self, most: int = 1_000_000):
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def rows(self, keys: np.ndarray, encode) -> np.ndarray:
        """Table row of each key; ``encode(positions)`` gives ids and lengths of new ones."""
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            ids, lengths = encode(first[new])
            starts = offsets_of(lengths)[:-1] + len(self.ids)
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.starts = np.insert(self.starts, at[new], starts)
            self.lengths = np.insert(self.lengths, at[new], lengths)
            at = np.searchsorted(self.keys, distinct)
        return at[inverse]
