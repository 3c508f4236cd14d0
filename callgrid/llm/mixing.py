"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Complete epochs take every document; the
rest of the budget is filled in the order of Efraimidis and Spirakis's
exponential keys, so better documents tend to come first.  All of it is joins
and windows; a large source is spread over ranges of its keys, so no window
holds more than a few thousand documents of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
ROWS_PER_RANGE = 5_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(size: Column, characters: Column) -> Column:
    """A document's chance of coming early: ordinary prose 1, odd word lengths or very short texts less."""
    mean = characters / F.greatest(size, F.lit(1))
    return F.when((mean < 4) | (mean > 11), 0.25).when(size < 50, 0.5).otherwise(1.0)


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Each source's budget of words, from one row per source with its ``source_size``.

    Sources in the order of their names, null last, weigh ``weights`` in turn and
    divide ``share`` times all words.  A budget stops at ``most`` times its
    source's words; what is left over goes to the others by weight.
    """
    # One row per source: these windows order a list of names, not documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    capped = sizes.withColumn("weight", turn.cast("double")).withColumn("cap", most * F.col("source_size"))
    # Sources fill up in the order of cap / weight: one is full if its share of what
    # the earlier ones leave would reach its cap.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = capped.withColumn("level", left / weight_left)
    full = F.col("cap") <= F.col("weight") * F.col("level")
    rest = F.min(F.when(~full, F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"]
    return level.select("source", "source_size", F.when(full, F.col("cap")).otherwise(F.col("weight") * rest).alias("target"), "documents")


def mix_sources(df: DataFrame, seed: int = 17, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per input row: ``key``, ``size``, ``source_size``, ``target``
    and ``taken``.  The document at which a source's budget ends is taken up to
    the budget.  Null and empty texts have no words and are never taken; rows
    that repeat a key are documents of their own.  The same input and ``seed``
    give the same mix.
    """
    documents = df.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"), F.length(text).alias("characters"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 0.5) / float(1 << 53)
    # The key -ln(u) / weight, mapped to 0..1 without changing the order.
    order = 1 - F.pow(uniform, 1 / quality_weight(F.col("size"), F.col("characters")))
    drawn = documents.select("key", "source", "size", order.alias("order"))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")))
    ranges = F.ceil(F.col("documents") / ROWS_PER_RANGE)
    placed = drawn.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("range", F.floor(F.col("order") * ranges))
    in_range = Window.partitionBy("source", "range").orderBy("order", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("source", "range").agg(F.sum("size").alias("words")).select(
        F.col("source").alias("of_source"), F.col("range").alias("of_range"), F.coalesce(F.sum("words").over(earlier_ranges), F.lit(0)).alias("start")
    )
    before = F.col("start") + F.coalesce(F.col("in_range"), F.lit(0))
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before))
    return (
        placed.withColumn("in_range", F.sum("size").over(in_range))
        .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range")))
        .select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"))
    )
