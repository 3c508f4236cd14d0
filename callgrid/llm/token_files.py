"""Token files: ids ranked by frequency in a byte-aligned variable-length code.

A token file is a Parquet dataset in ascending document order.  Each row is a
block of documents: their ids and token counts, the control bytes (four 2-bit
byte widths each) and the data bytes (one to four per token).  Frequent tokens
get small ranks, so most take one byte.  ``ranks`` beside the blocks lists the
token id of each rank.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.storage import new_folder, stored
from callgrid.llm.text import LOWER, PieceTable, byte_chunks, offsets_of, piece_hashes, take_ragged, word_bounds

BLOCK = "part int, block int, start_in_part long, doc_ids array<long>, lengths array<int>, control binary, data binary"
BLOCK_TYPES = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(), pa.binary()
BLOCK_NAMES = [field.split()[0] for field in BLOCK.split(", ")]
#: A control character between words that are encoded in one call.
SEPARATOR = b" \x02 "
#: A word can be encoded in parts where one of these letters meets one of these marks.
LETTERS, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123)]] = True
MARKS[list(b'.,;:!?"()')] = True
WIDTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.int64)


class WordTokens:
    """Token ids of texts from a vocabulary that never joins words across white space."""

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.separator,) = self.tokenizer.encode(SEPARATOR.decode(), add_special_tokens=False).ids
        self.table = PieceTable()

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text with ``end_id`` behind them, and their counts."""
        raw = data.tobytes()
        if b"<|" not in raw:  # the vocabulary ignores case, but for special tokens
            data = LOWER[data]
        letter, mark = LETTERS[data], MARKS[data]
        cuts = np.flatnonzero((letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])) + 1
        starts, ends, first = word_bounds(data, offsets, cuts)
        joinable = SEPARATOR[1] not in raw

        def new_words(which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lengths = ends[which] - starts[which]
            if joinable:
                words = take_ragged(data, starts[which], lengths)
                joined = np.insert(words, np.repeat(np.cumsum(lengths), len(SEPARATOR)), np.tile(np.frombuffer(SEPARATOR, np.uint8), len(lengths)))
                ids = np.array(self.tokenizer.encode_batch_fast([joined.tobytes().decode("utf-8")], add_special_tokens=False)[0].ids, np.int32)
                at = np.flatnonzero(ids == self.separator)
                return np.delete(ids, at), np.diff(at, prepend=-1) - 1
            words = [data[a:b].tobytes().decode("utf-8") for a, b in zip(starts[which], ends[which], strict=True)]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found], np.int64)

        rows = self.table.rows(piece_hashes(data, starts, ends), new_words)
        counts = self.table.lengths[rows]
        ids = take_ragged(self.table.ids, self.table.starts[rows], counts)
        bounds = offsets_of(counts)[first]
        return np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1


@lru_cache(maxsize=1)
def word_tokens(model: str, run: str) -> WordTokens:
    """A vocabulary's encoder, kept with the words it has met for later tasks of the same worker in one run."""
    return WordTokens(model)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    ranks = ranks.astype("<u4")
    width = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = width - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < width[:, None]]
    return control.astype(np.uint8).tobytes(), data.tobytes()


def unpack(control: bytes | pa.Buffer, data: bytes | pa.Buffer, count: int) -> np.ndarray:
    """The values that ``pack`` coded, by table lookup of each control byte's widths."""
    width = WIDTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < width[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def packed_values(blocks: pa.RecordBatch, row: int) -> np.ndarray:
    """The values of one block."""
    count = int(blocks.column("lengths")[row].values.to_numpy().sum())
    return unpack(blocks.column("control")[row].as_buffer(), blocks.column("data")[row].as_buffer(), count)


def write_token_files(df: DataFrame, model: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write the token files to ``folder``.

    Documents are ordered by ``key``, nulls first, then by text; null and empty
    texts consist of the end id.  Repeated rows are all written.  The rank table
    has one row for each vocabulary entry in use, which bounds its size.
    """
    spark = df.sparkSession
    ordered = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key", "text")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block, start = word_tokens(model, folder), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column("text")):
                ids, lengths = encoder.encode(data, offsets, end_id)
                row_values = part, block, start, batch.column("key").slice(row, end - row).to_pylist(), lengths, *pack(ids)
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row_values, BLOCK_TYPES, strict=True)], BLOCK_NAMES)
                block, start = block + 1, start + len(ids)

    blocks = stored(ordered.mapInArrow(tokenise, BLOCK), "token-blocks")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for ids in (packed_values(batch, row) for batch in batches for row in range(len(batch))):
            found = np.bincount(ids)
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["id", "uses"])

    uses = blocks.select("lengths", "control", "data").mapInArrow(count, "id int, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    by_rank = np.array([r.id for r in uses.orderBy(F.desc("uses"), "id").collect()], np.int64)
    rank_of = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                control, data = pack(rank_of[packed_values(batch, row)])
                yield pa.RecordBatch.from_arrays([*batch.slice(row, 1).columns[:5], pa.array([control]), pa.array([data])], BLOCK_NAMES)

    blocks.mapInArrow(code, BLOCK).write.option("compression", "zstd").partitionBy("part").parquet(f"{folder}/blocks")
    spark.createDataFrame([(by_rank.tolist(),)], "ids array<int>").write.parquet(f"{folder}/ranks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's ``doc_id``, ``start`` (ids of all documents before it) and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    by_rank = np.array(spark.read.parquet(f"{folder}/ranks").first().ids, "<u4")
    blocks = spark.read.schema(BLOCK).parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids"))
    # One row for each file folder, so a single ordered window is small.
    before = totals.select("part", F.sum("ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                bounds = offsets_of(batch.column("lengths")[row].values.to_numpy())
                ids = by_rank[packed_values(batch, row)]
                tokens = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
                parts = pa.array(np.full(len(bounds) - 1, batch.column("part")[row].as_py(), np.int32))
                starts = pa.array(bounds[:-1] + batch.column("start_in_part")[row].as_py())
                yield pa.RecordBatch.from_arrays([parts, batch.column("doc_ids")[row].values, starts, tokens], ["part", "doc_id", "start_in_part", "tokens"])

    documents = blocks.mapInArrow(decode, "part int, doc_id long, start_in_part long, tokens binary")
    start = F.col("start_in_part") + F.coalesce("before", F.lit(0))
    return documents.join(F.broadcast(before), "part").select("doc_id", start.alias("start"), "tokens")


def token_file_digests(df: DataFrame, model: str, end_id: int = 1) -> DataFrame:
    """Write token files, read them back and return each document's place and checksum."""
    folder = new_folder(df.sparkSession, "token-files")
    write_token_files(df, model, folder, end_id)
    return read_token_files(df.sparkSession, folder).select("doc_id", "start", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
