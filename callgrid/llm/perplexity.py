"""How probable texts are under a language model of the corpus.

Words are counted over all training texts.  The subword counts that follow from
them set the output classes of a causal self-attention model, which learns from
every training text and then scores every whole text.
"""

from __future__ import annotations

import copy
import pickle
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgrid.llm.attention import WEIGHTS, Adam, AttentionModel, learn_once, train
from callgrid.llm.storage import stored
from callgrid.llm.text import LOWER, byte_chunks, byte_column, offsets_of, piece_hashes, string_column, take_ragged, word_bounds
from callgrid.llm.token_files import WordTokens, word_tokens

UPPER, SPACES = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\t\n\x0b\x0c\r"
#: Words that make up at least this share of all are sent to every executor: a million at most.
COMMON_SHARE = 1e-6
#: Longer ones never are, which bounds their size.
COMMON_LENGTH = 64
#: Subword ids of training texts that give the attention model its start, about.
START_IDS = 1_500_000
#: Pieces in which tasks hand over what they have learned.
PIECES = 64


@dataclass(frozen=True)
class Subwords:
    """A public vocabulary file's text, and the id that ends a text.

    Tasks of one ``run`` share the words that they have met.
    """

    model: str
    end_id: int
    run: str = field(default_factory=lambda: uuid.uuid4().hex)

    def encoder(self) -> WordTokens:
        return word_tokens(self.model, self.run)


def each_word(df: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """A row with ``columns`` for each lower-cased ``word`` of each text.

    White space and the letters that are lowered are those of ASCII.
    """
    plain = F.translate(text, UPPER + SPACES, UPPER.lower() + " " * len(SPACES))
    return df.select(*columns, F.explode(F.split(plain, " ")).alias("word")).where("word != ''")


@dataclass
class WordCounts:
    """How often each word occurs in the training texts, and in all of them.

    ``table`` has the columns word, known and total; ``tokens`` and ``distinct``
    count the training words and the end of each text.
    """

    table: DataFrame
    texts: int
    tokens: int
    distinct: int
    total: int


def count_words(df: DataFrame, training: str, text: str = "text") -> WordCounts:
    """Count the words of all texts; ``training`` names a boolean column."""
    known = F.count_if(training).alias("known")
    table = stored(each_word(df, training, text=text).groupBy("word").agg(known, F.count(F.lit(1)).alias("total")), "word-counts")
    texts = df.agg(known).first().known
    sums = table.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count_if(F.col("known") > 0), F.coalesce(F.sum("total"), F.lit(0))).first()
    return WordCounts(table, texts, sums[0] + texts, sums[1] + (texts > 0), sums[2])


def word_scores(df: DataFrame, counts: WordCounts, row: str, text: str = "text") -> DataFrame:
    """Log10 probability of each text under the word counts alone, smoothed by a half.

    Gives ``row``, ``n_tokens``, ``n_known`` and ``base_score``; the end of a text
    is a token too.
    """
    is_common = (F.col("total") >= COMMON_SHARE * counts.total) & (F.octet_length("word") <= COMMON_LENGTH)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_column(batch.column("word"))
            found = piece_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found), batch.column("known")], ["print", "known"])

    common = counts.table.where(is_common).select("word", "known").mapInArrow(prints, "print long, known long").toArrow().sort_by("print")
    # The last entry is no word; it ends every search.
    table = np.append(common["print"].to_numpy(), np.iinfo(np.int64).max), np.append(common["known"].to_numpy(), -1)
    shared = df.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, uses = shared.value
        for batch in batches:
            for start, end, data, offsets in byte_chunks(batch.column("text")):
                data, texts = LOWER[data], end - start
                begin, stop, first = word_bounds(data, offsets)
                words = np.diff(first)
                of = np.repeat(np.arange(texts), words)
                name = piece_hashes(data, begin, stop).view(np.int64)
                at = np.searchsorted(names, name)
                known = np.where(names[at] == name, uses[at], -1)
                rare = known < 0
                log = np.bincount(of, np.where(rare, 0, np.log10(np.maximum(known, 0) + 0.5)), texts)
                lengths = (stop - begin)[rare]
                others = string_column(take_ragged(data, begin[rare], lengths), offsets_of(lengths))
                others = pa.ListArray.from_arrays(pa.array(offsets_of(np.bincount(of[rare], minlength=texts)), pa.int32()), others)
                columns = pa.array(words), pa.array(np.bincount(of[known > 0], minlength=texts)), pa.array(log, pa.float64()), others
                yield pa.RecordBatch.from_arrays([batch.column("row").slice(start, texts), *columns], ["row", "words", "known", "log", "rare"])

    kind = df.schema[row].dataType.simpleString()
    # Both the sums and the rare words are read from here, so no text is split twice.
    found = stored(df.select(F.col(row).alias("row"), F.col(text).alias("text")).mapInArrow(run, f"row {kind}, words long, known long, log double, rare array<string>"), "word-sums")
    # A rare word occurs too seldom to gather many rows in one task.
    rare = found.select("row", F.explode("rare").alias("word")).join(counts.table.where(~is_common).select("word", "known").hint("shuffle_hash"), "word")
    sums = rare.groupBy("row").agg(F.count_if(F.col("known") > 0).alias("_known"), F.sum(F.log10(F.col("known") + 0.5)).alias("_log"))
    rest = float(np.log10(counts.tokens + 0.5 * (counts.distinct + 1)))
    n_tokens = F.col("words") + F.lit(1)
    return found.drop("rare").join(sums, "row", "left").select(
        F.col("row").alias(row),
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("_known", F.lit(0)) + F.lit(int(counts.texts > 0))).alias("n_known"),
        (F.col("log") + F.coalesce("_log", F.lit(0.0)) + F.lit(float(np.log10(counts.texts + 0.5))) - n_tokens * rest).alias("base_score"),
    )


def count_ids(counts: WordCounts, subwords: Subwords, size: int) -> np.ndarray:
    """How often each subword id occurs in the training texts, from their distinct words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.encoder()
        found = np.zeros(size, np.int64)
        for batch in batches:
            data, offsets = byte_column(batch.column("word"))
            ids, lengths = encoder.encode(data, offsets, subwords.end_id)
            weights = np.repeat(batch.column("known").to_numpy(), lengths)
            weights[np.cumsum(lengths) - 1] = 0
            found += np.bincount(ids, weights, size).astype(np.int64)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["id", "n"])

    out = np.zeros(size, np.int64)
    used = counts.table.where("known > 0").select("word", "known").mapInArrow(run, "id long, n long")
    for id_, n in used.groupBy("id").agg(F.sum("n")).collect():  # no more rows than the vocabulary has
        out[id_] = n
    out[subwords.end_id] += counts.texts
    return out


def start(df: DataFrame, training: str, counts: WordCounts, subwords: Subwords, text: str = "text", start_ids: int = START_IDS, steps: int = 600) -> AttentionModel:
    """An attention model from which all tasks can go on learning.

    Weights learned apart have a useful mean only if they began alike.  The
    subword counts cover all texts marked ``training``; the first weights are
    fitted in one task, on texts drawn by their hash with ``start_ids`` ids or so.
    """
    from tokenizers import Tokenizer

    size = Tokenizer.from_str(subwords.model).get_vocab_size()
    known = count_ids(counts, subwords, size)
    share = min(1.0, start_ids / max(1, int(known.sum())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.encoder()
        for batch in batches:
            for _, _, data, offsets in byte_chunks(batch.column(text)):
                ids, lengths = encoder.encode(data, offsets, subwords.end_id)
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets_of(lengths), pa.int32()), pa.array(ids, pa.int32()))], ["ids"])

    drawn = df.where(F.col(training) & (F.pmod(F.xxhash64(text), F.lit(1 << 30)) < int(share * (1 << 30))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = sorted((np.array(ids.values, np.int32) for batch in batches for ids in batch.column("ids")), key=np.ndarray.tobytes)
        fitted = AttentionModel(known, subwords.end_id)
        if texts:
            train(fitted, np.concatenate(texts), offsets_of(np.array([len(t) for t in texts])), steps)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fitted)])], ["fitted"])

    sample = drawn.select(text).mapInArrow(run, "ids array<int>")
    found = sample.repartition(1).mapInArrow(learn, "fitted binary").first()
    return pickle.loads(found.fitted) if found else AttentionModel(known, subwords.end_id)


def fit(df: DataFrame, training: str, begun: AttentionModel, subwords: Subwords, text: str = "text") -> AttentionModel:
    """Let a model learn from every text marked ``training``.

    Each task learns from its own texts; the new weights are the mean over the
    tasks, in proportion to the ids that each has learned from.
    """
    shared = df.sparkSession.sparkContext.broadcast(begun)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, adam, learned = subwords.encoder(), Adam(copy.deepcopy(shared.value)), 0
        for batch in batches:
            for _, _, data, offsets in byte_chunks(batch.column(text)):
                ids, lengths = encoder.encode(data, offsets, subwords.end_id)
                learn_once(adam, ids, offsets_of(lengths))
                learned += len(ids)
        if learned:
            weights = np.concatenate([getattr(adam.model, name).ravel() for name in WEIGHTS])
            for piece, values in enumerate(np.array_split(weights, PIECES)):
                yield pa.RecordBatch.from_arrays([pa.array([piece]), pa.array([learned]), pa.array([values.tobytes()])], ["piece", "learned", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, learned = {}, {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            piece = row["piece"]
            sums[piece] = sums.get(piece, 0) + row["learned"] * np.frombuffer(row["weights"], np.float32).astype(np.float64)
            learned[piece] = learned.get(piece, 0) + row["learned"]
        means = [(sums[piece] / learned[piece]).astype(np.float32).tobytes() for piece in sums]
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array(means, pa.binary())], ["piece", "weights"])

    apart = df.where(training).select(text).mapInArrow(run, "piece long, learned long, weights binary")
    pieces = apart.repartition(PIECES, "piece").mapInArrow(average, "piece long, weights binary").collect()  # as large as the model
    fitted = copy.deepcopy(begun)
    if pieces:
        weights, at = np.frombuffer(b"".join(bytes(p.weights) for p in sorted(pieces)), np.float32), 0
        for name in WEIGHTS:
            own = getattr(fitted, name)
            own[...] = weights[at : at + own.size].reshape(own.shape)
            at += own.size
    return fitted


def score(df: DataFrame, fitted: AttentionModel, subwords: Subwords, text: str = "text", name: str = "score") -> DataFrame:
    """Add the log10 probability of each whole text, its end included.

    A null or empty text has the probability of ending at once.  Every row stays,
    repeated ones too; the column ``text`` is dropped.
    """
    shared = df.sparkSession.sparkContext.broadcast(fitted)  # its size is bounded by the vocabulary's
    kept = [c for c in df.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = subwords.encoder()
        for batch in batches:
            for row, end, data, offsets in byte_chunks(batch.column(text)):
                ids, lengths = encoder.encode(data, offsets, subwords.end_id)
                bounds = offsets_of(lengths)
                logs = np.add.reduceat(shared.value.log_probabilities(ids, bounds), bounds[:-1], dtype=np.float64)
                part = batch.slice(row, end - row)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(logs / np.log(10))], [*kept, name])

    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in kept]
    return df.mapInArrow(run, ", ".join([*fields, f"`{name}` double"]))


def text_probabilities(df: DataFrame, training: Column, subwords: Subwords, key: str = "doc_id", text: str = "text", steps: int = 600) -> DataFrame:
    """Score every text by the attention model and by its words alone.

    ``training`` says which texts to learn from.  Gives one row per row of ``df``,
    repeated ones too: ``key``, ``n_tokens`` (words and the end), ``n_known`` (those
    that occur in training texts), ``train_tokens``, ``base_score`` and ``score``,
    both log10 probabilities.  A null text counts as empty.  Long texts are scored
    whole.  Without training texts all subwords are equally likely.
    """
    docs = stored(df.select(key, text, F.coalesce(training, F.lit(False)).alias("_training"), F.monotonically_increasing_id().alias("_row")), "numbered-texts")
    counts = count_words(docs, "_training", text)
    fitted = fit(docs, "_training", start(docs, "_training", counts, subwords, text, steps=steps), subwords, text)
    scored = score(docs.select(key, text, "_row"), fitted, subwords, text)
    found = scored.join(word_scores(docs, counts, "_row", text), "_row")
    return found.select(key, "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"), "base_score", "score")
