"""Removal of long passages that occur more than once, by a family of suffix arrays.

Texts are cut into stretches so that any two equal passages of ``length`` bytes
start in stretches with the same key, wherever they stand.  Equal stretches are
counted before any text moves.  The stretches of a key meet in one task, which
indexes them in batches: each batch gets a suffix array, is merge-scanned
against the arrays of earlier batches for long matches, and arrays of equal size
merge into the next larger one.  Suffixes are ordered by a fingerprint of their
first ``length`` bytes, which puts equal passages side by side as spelling would.

A header or licence text shared by many documents gives one key a stretch per
document, more than a task can index.  The passages of such a key are dealt out
and counted one by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrid.llm.storage import stored
from callgrid.llm.text import byte_chunks, byte_column, offsets_of, running_hash, slice_hashes

BATCH_BYTES = 1 << 21
# Most uses of a key whose stretches one task indexes together.
INDEXED_USES = 1000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:size], ahead[width - 1 : width - 1 + size])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first passage start, passage count, key, digest and key uses of each stretch.

    A passage's key is the least fingerprint of the short strings in it; a
    stretch is a run of passage starts with one key.  Its key is used twice if
    that short string occurs in it more than once.
    """
    empty = np.empty(0, np.int64)
    if len(data) < length:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64), empty
    short = max(1, length // 4)
    sums = running_hash(data)
    places = np.arange(len(data) - short + 1)
    prints, width = slice_hashes(sums, places, places + short), length - short + 1
    keys = sliding_least(prints, width)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(keys)]
    valid = np.arange(len(keys)) + length <= offsets[1:][row]
    first = np.ones(len(keys), bool)
    first[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    begin = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    first |= (np.arange(len(keys)) - begin) % length == 0  # repetitive text would give endless runs
    start = np.flatnonzero(first & valid)
    ends = np.append(np.flatnonzero(first), len(keys))
    end = ends[np.searchsorted(ends, start, "right")]
    end = np.minimum(end, offsets[1:][row[start]] - length + 1)
    # A short string is a key somewhere if it is the least of some passage around it.
    nothing = np.zeros(width - 1, np.uint64)
    used = np.flatnonzero(prints == ~sliding_least(~np.concatenate([nothing, keys, nothing]), width))
    names, name = np.unique(prints[used], return_inverse=True)
    at = np.sort(name << 40 | used)
    own = np.searchsorted(names, keys[start]) << 40
    uses = np.searchsorted(at, own | (end + length - short)) - np.searchsorted(at, own | start)
    return row[start], start - offsets[row[start]], end - start, keys[start], slice_hashes(sums, start, end + length - 1), np.minimum(uses, 2)


def passage_starts(offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every passage of the stretches between ``offsets``, and the passages of each stretch."""
    counts = np.diff(offsets) - length + 1
    return np.repeat(offsets[:-1] - offsets_of(counts)[:-1], counts) + np.arange(counts.sum()), counts


class SuffixArrays:
    """Suffix arrays of geometrically growing sizes, and which suffixes have a match."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.matched = np.empty(0, bool)

    def add(self, prints: np.ndarray, repeated: np.ndarray) -> None:
        """Index a batch of suffixes; ``repeated`` marks those known to occur elsewhere."""
        places = np.arange(len(prints)) + len(self.matched)
        self.matched = np.append(self.matched, repeated)
        order = np.argsort(prints, kind="stable")
        new = self._distinct(prints[order], places[order])
        for known, where in self.levels:
            at = np.minimum(np.searchsorted(known, new[0]), len(known) - 1)
            same = known[at] == new[0]
            self.matched[where[at[same]]] = True
            self.matched[new[1][same]] = True
            new = new[0][~same], new[1][~same]
        while self.levels and len(self.levels[-1][0]) <= 2 * len(new[0]):
            known, where = self.levels.pop()
            prints, places = np.concatenate([known, new[0]]), np.concatenate([where, new[1]])
            order = np.argsort(prints, kind="stable")
            new = prints[order], places[order]
        if len(new[0]):
            self.levels.append(new)

    def _distinct(self, prints: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mark equal neighbours as matched and keep one of them."""
        same = prints[1:] == prints[:-1]
        self.matched[places[1:][same]] = True
        self.matched[places[:-1][same]] = True
        keep = np.append(True, ~same)[: len(prints)]
        return prints[keep], places[keep]


def repeated_passages(rows: DataFrame, length: int) -> DataFrame:
    """Per text (``id``, ``digest``): the byte ranges of all passages that occur elsewhere too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = batch.column("id"), batch.column("digest")
            for first, _, data, offsets in byte_chunks(batch.column("text")):
                row, start, count, key, content, uses = stretches(data, offsets, length)
                at = pa.array(row + first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), digests.take(at), pa.array(start, pa.int64()), pa.array(count, pa.int64()), pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(uses, pa.int64())],
                    ["id", "digest", "start", "passages", "key", "content", "uses"],
                )

    runs = stored(rows.mapInArrow(cut, "id long, digest long, start long, passages long, key long, content long, uses long"), "text-stretches")
    distinct = runs.groupBy("key", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "digest", "start", "passages")).alias("one"))
    shared = runs.groupBy("key").agg(F.sum("uses").alias("uses")).where("uses > 1").select("key", (F.col("uses") > INDEXED_USES).alias("common"))
    wanted = distinct.join(shared, "key").select("one.id", "one.digest", F.struct("one.start", "one.passages", "key", "content", "copies", "common").alias("stretch"))
    by_text = wanted.groupBy("id", "digest").agg(F.collect_list("stretch").alias("stretches"))  # no more than the text has

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                data, _ = byte_column(batch.column("text").slice(row, 1))
                found = batch.column("stretches")[row].values
                starts, counts = found.field("start").to_numpy(), found.field("passages").to_numpy()
                parts = [data[s : s + n + length - 1].tobytes() for s, n in zip(starts, counts, strict=True)]
                yield pa.RecordBatch.from_arrays([*(found.field(name) for name in ("key", "content", "copies", "common")), pa.array(parts, pa.binary())], ["key", "content", "copies", "common", "bytes"])

    fetched = rows.join(by_text, ["id", "digest"]).select("text", "stretches").mapInArrow(fetch, "key long, content long, copies long, common boolean, bytes binary")
    # Both ways of matching read this one shuffle, so each picks its rows itself: a filter would move below it.
    sent = fetched.repartition("key", F.when(F.col("common"), F.col("content")))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, seen = SuffixArrays(), []
        for batch in batches:
            batch = batch.filter(pc.invert(batch.column("common")))
            for row, end, data, offsets in byte_chunks(batch.column("bytes"), BATCH_BYTES):
                starts, counts = passage_starts(offsets, length)
                repeated = np.repeat(batch.column("copies").slice(row, end - row).to_numpy() > 1, counts)
                index.add(slice_hashes(running_hash(data), starts, starts + length), repeated)
                seen.append((batch.column("key").slice(row, end - row), batch.column("content").slice(row, end - row), counts))
        place = 0
        for key, content, counts in seen:
            bounds = offsets_of(counts) + place
            flags = np.zeros(bounds[-1] - place + 2, np.int8)
            flags[1:-1] = index.matched[place : bounds[-1]]
            # A run of matched passages ends with its stretch.
            edge = np.diff(flags)
            begin, stop = edge[:-1] == 1, edge[1:] == -1
            inner = bounds[1:-1] - place
            begin[inner] |= (flags[1:-1][inner] == 1)
            stop[inner - 1] |= (flags[1:-1][inner - 1] == 1)
            begin, stop = np.flatnonzero(begin), np.flatnonzero(stop) + 1
            owner = np.searchsorted(bounds - place, begin, "right") - 1
            at = pa.array(owner)
            shift = (bounds - place)[owner]
            yield pa.RecordBatch.from_arrays([key.take(at), content.take(at), pa.array(begin - shift), pa.array(stop - shift)], ["key", "content", "first", "last"])
            place = bounds[-1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("common"))
            for row, end, data, offsets in byte_chunks(batch.column("bytes"), BATCH_BYTES >> 4):
                starts, counts = passage_starts(offsets, length)
                of = pa.array(np.repeat(np.arange(row, end), counts))
                place = starts - np.repeat(offsets[:-1], counts)
                prints = slice_hashes(running_hash(data), starts, starts + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([*(batch.column(name).take(of) for name in ("key", "content", "copies")), pa.array(place), pa.array(prints)], ["key", "content", "copies", "place", "passage"])

    single = sent.mapInArrow(deal, "key long, content long, copies long, place long, passage long")
    again = single.groupBy("key", "passage").agg(F.sum("copies").alias("copies")).where("copies > 1").select("key", "passage")
    # Neighbouring places differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy("key", "content").orderBy("place"))
    dealt = single.join(again, ["key", "passage"], "left_semi").select("key", "content", "place", (F.col("place") - rank).alias("run"))
    common = dealt.groupBy("key", "content", "run").agg(F.min("place").alias("first"), (F.max("place") + 1).alias("last")).drop("run")
    matches = sent.mapInArrow(match, "key long, content long, first long, last long").unionByName(common)
    ranges = runs.join(matches, ["key", "content"]).select("id", "digest", F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") - 1 + length).alias("end")).alias("range"))
    return ranges.groupBy("id", "digest").agg(F.collect_set("range").alias("ranges"))


def remove_repeats(df: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that belongs to a passage of ``length`` bytes found anywhere else too.

    Passages are compared as UTF-8 bytes within one text and across texts,
    overlapping ones included; all are judged on the input.  Returns one row per
    input row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (the remaining bytes).  Null and empty texts have no bytes.
    Repeated rows are repeats of each other.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("digest"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("id", F.coalesce("id", F.lit(-(1 << 63))))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in range(len(batch)):
                data, _ = byte_column(batch.column("text").slice(row, 1))
                ranges = batch.column("ranges")[row].values
                depth = np.zeros(len(data) + 1, np.int64)
                if ranges is not None and len(ranges):
                    np.add.at(depth, ranges.field("start").to_numpy(), 1)
                    np.add.at(depth, ranges.field("end").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) > 0 and gone[0])
                found.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(repeated_passages(rows, length), ["id", "digest"], "left").select("id", "text", "ranges")
    kept = joined.mapInArrow(drop, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return kept.withColumn("id", F.nullif("id", F.lit(-(1 << 63)))).withColumnRenamed("id", key)
