"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from callgrid.llm.text import LOWER, byte_chunks, mix, running_hash, slice_hashes, word_bounds

ROW_BITS = 10


def shingle_sets(column: pa.Array, words: int, levels: tuple[np.ndarray, np.ndarray] | None = None):
    """Distinct shingles of every text, as (first row, row count, owners, values) of each chunk.

    Words are lower-cased (A to Z) and lie between ASCII white space.  A text
    with fewer words than a shingle has its whole sequence as its only one; a
    text without words has none.  ``owners`` counts rows from the chunk's first;
    values are sorted within a row.  ``levels`` gives sorted values and how
    common each is, from 1 to 15: a row's common shingles then come last.
    """
    for start in range(0, len(column), 1 << ROW_BITS):
        part = column.slice(start, 1 << ROW_BITS)
        for row, end, data, offsets in byte_chunks(part):
            data = LOWER[data]
            starts, ends, first = word_bounds(data, offsets)
            value = slice_hashes(running_hash(data), starts, ends)
            owner = np.repeat(np.arange(end - row), np.diff(first))
            size = np.minimum(np.diff(first), words)
            rolled = np.zeros(len(value), np.uint64)
            for n in range(words):
                shifted = np.zeros(len(value), np.uint64)
                shifted[: max(0, len(value) - n)] = value[n:]
                inside = n < size[owner]
                rolled = np.where(inside, mix(rolled + shifted), rolled)
            whole = np.arange(len(value)) + size[owner] <= first[1:][owner]
            owner, found = owner[whole], rolled[whole] >> np.uint64(ROW_BITS + 4)
            level = np.zeros(len(found), np.uint64)
            if levels is not None and len(levels[0]):
                at = np.minimum(np.searchsorted(levels[0], found), len(levels[0]) - 1)
                level = np.where(levels[0][at] == found, levels[1][at], 0).astype(np.uint64)
            packed = np.unique(owner.astype(np.uint64) << np.uint64(64 - ROW_BITS) | level << np.uint64(60 - ROW_BITS) | found)
            yield start + row, end - row, (packed >> np.uint64(64 - ROW_BITS)).astype(np.int64), packed & np.uint64((1 << (64 - ROW_BITS)) - 1)
