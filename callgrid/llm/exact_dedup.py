"""Exact deduplication by grace hashing, comparing complete texts.

Every task first groups the equal texts of its own rows, so however often a text
repeats, one record per task goes on.  The records are dealt out by digest and
grouped again.  Both steps use the same table: open addressing over digests with
a comparison of the whole text.  When a task's distinct texts outgrow its memory
they are split into spill files by further digest bits, again and again until
each file's texts fit.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.storage import stored

FANOUT_BITS = 4
MEMORY_BYTES = 64 << 20

Record = tuple[bytes, bytes, list]


class TextTable:
    """Open-addressing table of distinct texts with the members of each."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.records: list[Record] = []
        self.bytes = 0

    def _slot(self, digest: bytes, text: bytes | None) -> int:
        at = int.from_bytes(digest[-8:], "little") & (len(self.slots) - 1)
        while (row := self.slots[at]) >= 0:
            if text is not None and self.records[row][0] == digest and self.records[row][1] == text:
                break
            at = (at + 1) & (len(self.slots) - 1)
        return at

    def add(self, digest: bytes, text: bytes, members: list) -> None:
        at = self._slot(digest, text)
        if self.slots[at] >= 0:
            self.records[self.slots[at]][2].extend(members)
            return
        self.slots[at] = len(self.records)
        self.records.append((digest, text, members))
        self.bytes += len(text) + 200
        if 2 * len(self.records) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for row, (known, _, _) in enumerate(self.records):
                self.slots[self._slot(known, None)] = row


def _read(spill) -> Iterator[Record]:
    spill.seek(0)
    while True:
        try:
            yield pickle.load(spill)
        except EOFError:
            return


def group_equal(records: Iterable[Record], memory: int = MEMORY_BYTES, depth: int = 0) -> Iterator[Record]:
    """One record for each distinct text, with the members of all its records.

    Spill files are the task's own scratch, gone when it ends; a task that is
    lost runs again from its input.
    """
    records, table = iter(records), TextTable()
    for record in records:
        table.add(*record)
        if table.bytes > memory and len(table.records) > 1:
            break
    else:
        yield from table.records
        return
    with ExitStack() as stack:
        spills = [stack.enter_context(tempfile.TemporaryFile()) for _ in range(1 << FANOUT_BITS)]
        held, table = table.records, None
        for record in chain(held, records):
            bits = int.from_bytes(record[0][:16], "big") >> (128 - FANOUT_BITS * (depth + 1))
            pickle.dump(record, spills[bits & (len(spills) - 1)], pickle.HIGHEST_PROTOCOL)
        held.clear()
        for spill in spills:
            yield from group_equal(_read(spill), memory, depth + 1)


def exact_groups(df: DataFrame, key: str = "doc_id", text: str = "text", memory: int = MEMORY_BYTES) -> DataFrame:
    """Group the rows of ``df`` whose texts are identical.

    Returns one row per input row: ``key``, ``keep_id`` (the largest key of the
    group), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts as
    empty.  Among rows that repeat the largest key one is kept; a null key is
    the smallest.
    """

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[Record]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    part = batch.slice(start, 256)
                    for value, member in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("key").to_pylist(), strict=True):
                        yield hashlib.sha256(value).digest(), value, [member]

        task = TaskContext.get().partitionId()
        for slot, (digest, value, members) in enumerate(group_equal(rows(), memory)):
            members.sort(key=lambda m: (m is not None, m), reverse=True)
            columns = [[task], [slot], [digest], [value], [members]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())), strict=True)], ["task", "slot", "digest", "value", "members"])

    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    partial = stored(rows.mapInArrow(local, "task int, slot long, digest binary, value binary, members array<long>"), "exact-groups")

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[Record]:
            for batch in batches:
                for start in range(0, len(batch), 256):
                    for r in batch.slice(start, 256).to_pylist():
                        yield r["digest"], r["value"], [(r["largest"], r["task"], r["slot"], r["size"])]

        for _, _, parts in group_equal(rows(), memory):
            keep = max(parts, key=lambda p: (p[0] is not None, p))
            size = sum(p[3] for p in parts)
            columns = [[p[1] for p in parts], [p[2] for p in parts], [keep[0]] * len(parts), [size] * len(parts), [p is keep for p in parts]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()), strict=True)], ["task", "slot", "keep_id", "group_size", "holds_kept"])

    summary = partial.select("digest", "value", "task", "slot", F.element_at("members", 1).alias("largest"), F.size("members").cast("long").alias("size"))
    merged = summary.repartition("digest").mapInArrow(final, "task int, slot long, keep_id long, group_size long, holds_kept boolean")
    members = partial.select("task", "slot", "digest", F.posexplode("members").alias("place", key))
    return members.join(merged, ["task", "slot"]).select(
        key, "keep_id", "group_size", (F.col("holds_kept") & (F.col("place") == 0)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
