"""Similarity join on word shingles with a size-aware split of small and large sets.

Small sets enumerate subsets of two shingles, large ones post single shingles to
inverted lists; the size at which one gives way to the other is the cheapest by
the data's own counts.  Only the rarest shingles of a set are used: two similar
sets must share some of them.  The sets that meet in lists with the same first
member form one group, in which overlaps are counted over the members' complete
sets.  Before those move, a bitmap of each set's parities rules out most sets that
share little more than a list: bitmaps differ in no more bits than the sets do in
members.  Groups above a fixed size are compared block by block.  Tasks return a
spanning set of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgrid.llm.shingles import shingle_sets
from callgrid.llm.storage import stored
from callgrid.llm.text import mix, offsets_of, take_ragged
from callgrid.llm.vectors import spanning
from callgrid.operators.graph import connected_components

COMMON_SHINGLES = 1 << 17
COUNTED_AT_ONCE = 1 << 22
LARGEST_SMALL_SET = 64
BLOCK_ROWS = 1_024
#: From this level on, that is from about a thousand uses, a shingle's list is summed up before it moves.
COMMON_LEVEL = 8
#: Words of 64 bits in the map that tells most unique sets from copies.
COPY_WORDS = 1 << 18
#: Bytes of a shingle's fingerprint that tell it from those of another set.
VALUE_BYTES = 5


def common_shingles(rows: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles and how common they are, from 1 to 15.

    They only decide which shingles of a set are looked at first, so a bounded
    list serves any amount of text and never changes a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
            values, uses = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values[uses > 1].view(np.int64)), pa.array(uses[uses > 1])], ["value", "uses"])

        held, size = [np.empty(0, np.uint64)], 0
        for batch in batches:
            for _, _, _, values in shingle_sets(batch.column("text"), words):
                held.append(values)
                size += len(values)
                if size > COUNTED_AT_ONCE:
                    yield repeated(held)
                    held, size = [np.empty(0, np.uint64)], 0
        yield repeated(held)

    uses = rows.select("text").mapInArrow(count, "value long, uses long").groupBy("value").agg(F.sum("uses").alias("uses"))
    top = uses.where("uses >= 8").orderBy(F.desc("uses"), "value").limit(COMMON_SHINGLES).toPandas().sort_values("value")
    return top["value"].to_numpy(np.int64).view(np.uint64), np.clip(np.log2(top["uses"].to_numpy(np.float64)) - 2, 1, 15).astype(np.uint64)


def least_overlap(size, percent: int):
    """The fewest shingles that a set of this size shares with a similar one."""
    return -(-percent * size // 100)


def parity_bitmaps(size: np.ndarray, owner: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each set, which slots hold an odd number of its members, in 64-bit words, and the bitmaps' offsets.

    A bitmap has a power of two of slots, no fewer than the set has members.  Its
    halves, combined by exclusive or, are the set's bitmap of half as many slots.
    """
    length = np.int64(1) << np.ceil(np.log2(np.maximum(size, 64) / 64)).astype(np.int64)
    offsets = offsets_of(length)
    slot = (offsets[owner] << 6) + (spread & (length[owner] * 64 - 1).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(slot, minlength=offsets[-1] << 6).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.uint64), offsets


def set_summaries(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: set size, a digest and the parities of the set, its rarest shingles and the cost of scanning their lists."""
    levels = common_shingles(rows, words)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, owner, values in shingle_sets(batch.column("text"), words, levels):
                size = np.bincount(owner, minlength=count)
                bounds = offsets_of(size)
                spread = mix(values)
                sums = [offsets_of(v.view(np.int64)).view(np.uint64) for v in (spread, mix(spread + np.uint64(1)))]
                digest = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
                parities, places = parity_bitmaps(size, owner, spread)
                rarest = np.where(size > 0, np.minimum(size, size - least_overlap(size, percent) + 2), 0)
                found = take_ragged(values, bounds[:-1], rarest).view(np.int64)
                posted = offsets_of(rarest)
                scans = offsets_of(np.int64(1) << (found >> 50 & 15))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, count),
                        pa.array(size, pa.int64()),
                        pa.array([d.tobytes() for d in digest], pa.binary()),
                        pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer((places * 8).astype(np.int32)), pa.py_buffer(parities)]),
                        pa.ListArray.from_arrays(pa.array(posted, pa.int32()), pa.array(found)),
                        pa.array(scans[posted[1:]] - scans[posted[:-1]]),
                    ],
                    ["id", "size", "digest", "parities", "rarest", "scan_cost"],
                )

    return rows.mapInArrow(summarise, "id long, size long, digest binary, parities binary, rarest array<long>, scan_cost long")


def cheapest_boundary(sets: DataFrame) -> int:
    """The size up to which enumerating subsets costs less than scanning lists."""
    pairs = F.size("rarest") * (F.size("rarest") - 1) / 2
    costs = sets.where(F.col("size") <= LARGEST_SMALL_SET).groupBy("size").agg(F.sum(pairs).alias("subsets"), F.sum("scan_cost").alias("scans")).collect()
    saved, best, boundary = 0.0, 0.0, 0
    for row in sorted(costs):
        saved += row.scans - row.subsets
        if saved > best:
            best, boundary = saved, row["size"]
    return boundary


def postings(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The keys under which sets meet: subsets of two among small sets, single shingles otherwise.

    ``reach`` is the most shingles that a set can share with another if the key
    holds the first ones that they share.  ``common`` says that the key may hold
    very many sets, since all of its shingles are common.
    """
    # The first shingle of a subset is the less common one.
    common = f"(shiftright(a, 50) & 15) >= {COMMON_LEVEL} as common"
    subsets = f"""flatten(transform(rarest, (a, i) -> transform(slice(rarest, i + 2, size(rarest)),
        (b, j) -> struct(xxhash64(least(a, b), greatest(a, b)) as shared, int(size - i - j) as reach, {common}))))"""
    singles = f"transform(slice(rarest, 1, greatest(size(rarest) - 1, 1)), (a, i) -> struct(a as shared, int(size - i) as reach, {common}))"
    # A small set can be similar to a large one only if it is nearly as large as the boundary.
    keys = F.expr(f"""case when size > {boundary} then {singles}
        when size * 100 >= {boundary * percent} then concat({singles}, {subsets}) else {subsets} end""")
    return sets.select("id", F.col("size").cast("int").alias("size"), F.inline(keys))


def meetings(met: DataFrame, percent: int) -> DataFrame:
    """The sets of each list that may be similar to another of its sets, with the list's smallest member.

    Most lists hold one set.  Entries therefore move once, to their list, and only
    those that meet another go on.  Lists of common shingles can hold any share of
    all sets: they are summed up first, and then each entry looks up its list.
    """
    # Two sets are similar only if the reach of both, times 1 + threshold, covers the
    # threshold's part of their sizes.  So their margins add up to no less than 0.
    margin = F.col("reach") * (100 + percent) - F.col("size") * (2 * percent)
    summary = {
        "sets": F.count(F.lit(1)),
        "pivot": F.min("id"),
        "sizes": F.sum("size"),
        "least_reach": F.min("reach"),
        "best": F.max(margin),
    }
    useful = F.expr(f"sets > 2 or sets = 2 and least_reach * {100 + percent} >= sizes * {percent}")
    together = Window.partitionBy("shared")
    rare = met.where("not common").select("id", "size", "shared", "reach").withColumns({name: total.over(together) for name, total in summary.items()})
    often = met.where("common").select("id", "size", "shared", "reach")
    lists = stored(often.groupBy("shared").agg(*(total.alias(name) for name, total in summary.items())).where(useful), "common-lists")
    return rare.where(useful).unionByName(often.join(lists, "shared")).where(margin + F.col("best") >= 0).select("pivot", "id").distinct()


def similar_sizes(met: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The groups of sets that meet in lists with one pivot, split into bands of similar size.

    A set belongs to its own band and to the next, so sets similar enough share
    a band that is one's own.  Groups of one are left out.
    """
    own = F.floor(F.log("size") / float(1.001 * np.log(100 / percent)) if percent < 100 else F.col("size")).cast("int")
    banded = met.join(sizes, "id").withColumn("own", own).select("pivot", "id", "own", F.explode(F.array("own", F.col("own") + 1)).alias("band"))
    useful = banded.groupBy("pivot", "band").agg(F.count(F.lit(1)).alias("sets"), F.max(F.col("own") == F.col("band")).alias("at_home")).where("sets > 1 and at_home")
    return banded.join(useful, ["pivot", "band"], "left_semi").select("pivot", "band", "id").distinct()


def overlaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many values any two sets share, counted over their inverted lists."""
    size = np.diff(offsets)
    if len(size) == 2:
        both = len(np.intersect1d(values[: size[0]], values[size[0] :]))
        return np.array([[size[0], both], [both, size[1]]])
    _, place, uses = np.unique(values, return_inverse=True, return_counts=True)
    shared = uses > 1
    owner, column = np.repeat(np.arange(len(size)), size)[shared[place]], (np.cumsum(shared) - 1)[place[shared[place]]]
    both = np.zeros((len(size), len(size)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        lists = np.zeros((len(size), min(4096, int(shared.sum()) - start)), np.float32)
        lists[owner[a:b], column[a:b] - start] = 1
        both += lists @ lists.T
    return both.astype(np.int64)


def links_in_group(ids: np.ndarray, values: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning set of the links among sets given in full."""
    both, size = overlaps(values, offsets), np.diff(offsets)
    left, right = np.nonzero(np.triu(100 * both >= percent * (size[:, None] + size - both), 1))
    return spanning(ids[left], ids[right]) if len(left) else (ids[:0], ids[:0])


def possible_in_group(ids: np.ndarray, sizes: np.ndarray, parities: list[bytes], percent: int) -> np.ndarray:
    """The sets that may be similar to another, judging by their parity bitmaps."""
    length = min(len(p) for p in parities) // 8
    bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint64).reshape(-1, length)) for p in parities])
    possible = np.zeros(len(ids), bool)
    for row in range(len(ids) - 1):
        both = sizes[row] + sizes[row + 1 :]
        apart = np.bitwise_count(bits[row] ^ bits[row + 1 :]).sum(axis=1, dtype=np.int64)
        # Similar sets differ in at most (1 - threshold) / (1 + threshold) of their sizes' sum.
        found = apart * (100 + percent) <= both * (100 - percent)
        possible[row] |= found.any()
        possible[row + 1 :] |= found
    return ids[possible]


def dealt_groups(members: DataFrame) -> DataFrame:
    """Add ``part`` to the members of each group (``pivot``, ``band``).

    A group of several blocks has a part for each pair of blocks, so any two
    members meet in one of bounded size.
    """
    blocks = members.groupBy("pivot", "band").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    parts = F.expr("explode(transform(sequence(0, blocks - 1), other -> least(own, other) * blocks + greatest(own, other)))")
    return members.join(blocks, ["pivot", "band"]).withColumn("own", own).select("id", "pivot", "band", parts.alias("part"))


def find_links(rows: DataFrame, sets: DataFrame, boundary: int, words: int, percent: int) -> DataFrame:
    """Links between different sets, enough to connect all that are similar."""
    met = postings(sets, boundary, percent)
    sizes = sets.select("id", "size").distinct()
    members = stored(similar_sizes(meetings(met, percent), sizes, percent), "set-groups")

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (pivot, band, _), (ids, sizes, parities) in whole_groups(batches, "id", "size", "parities"):
            found = possible_in_group(np.array(ids, np.int64), np.array(sizes, np.int64), parities, percent)
            if len(found):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), pivot)), pa.array(np.full(len(found), band), pa.int32()), pa.array(found)], ["pivot", "band", "id"])

    likely = stored(by_group(dealt_groups(members).join(sets.select("id", "size", "parities"), "id")).mapInArrow(narrow, "pivot long, band int, id long"), "likely-groups").distinct()
    groups = dealt_groups(likely).groupBy("id").agg(F.collect_list(F.struct("pivot", "band", "part")).alias("groups"))

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, count, owner, values in shingle_sets(batch.column("text"), words):
                bounds = offsets_of(np.bincount(owner, minlength=count))
                short = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :VALUE_BYTES])
                column = pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer((bounds * VALUE_BYTES).astype(np.int32)), pa.py_buffer(short)])
                part = batch.slice(row, count)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("groups"), column], ["id", "groups", "values"])

    kind = groups.schema["groups"].dataType.simpleString()
    full = rows.join(groups, "id").select("id", "groups", "text").mapInArrow(complete, f"id long, groups {kind}, values binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (ids, values) in whole_groups(batches, "id", "values"):
            offsets = offsets_of(np.array([len(v) // VALUE_BYTES for v in values], np.int64))
            whole = np.zeros((offsets[-1], 8), np.uint8)
            whole[:, :VALUE_BYTES] = np.frombuffer(b"".join(values), np.uint8).reshape(-1, VALUE_BYTES)
            left, right = links_in_group(np.array(ids, np.int64), whole.view(np.uint64).ravel(), offsets, percent)
            if len(left):
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["src", "dst"])

    return by_group(full.select("id", "values", F.inline("groups"))).mapInArrow(compare, "src long, dst long")


def by_group(rows: DataFrame) -> DataFrame:
    """Bring the rows of each group's part together, one after the other."""
    return rows.repartition("pivot", "band", "part").sortWithinPartitions("pivot", "band", "part", "id")


def whole_groups(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, list[list]]]:
    """Each group of at least two in sorted rows: its key, and its values in the named columns."""
    key, held = None, []
    for batch in batches:
        for start in range(0, len(batch), 512):
            rows = batch.slice(start, 512)
            columns = [rows.column(n) for n in names]
            values = [c.to_pylist() for c in columns]
            groups = zip(*(rows.column(c).to_pylist() for c in ("pivot", "band", "part")), strict=True)
            for group, *row in zip(groups, *values, strict=True):
                if key != group:
                    if len(held) > 1:
                        yield key, [list(c) for c in zip(*held, strict=True)]
                    key, held = group, []
                held.append(row)
    if len(held) > 1:
        yield key, [list(c) for c in zip(*held, strict=True)]


def possible_copies(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """Add ``possible``: whether a set may be among ``copies``, judging by a map of their ids' hashes.

    The map has a fixed size, so every task gets it and no set has to move.
    """
    place = F.xxhash64("id")
    word, bit = F.pmod(place, F.lit(COPY_WORDS)), F.expr("shiftleft(1L, int(shiftright(xxhash64(id), 32) & 63))")
    marks = copies.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("marks"))
    found = sets.withColumn("word", word).join(F.broadcast(marks), "word", "left")
    return found.withColumn("possible", F.coalesce(F.col("marks").bitwiseAND(bit) != 0, F.lit(False))).drop("word", "marks")


def without_copies(sets: DataFrame, copies: DataFrame) -> DataFrame:
    """The sets that are not among ``copies``; only those that may be are moved to look them up."""
    found = possible_copies(sets, copies)
    looked_up = found.where("possible").join(copies, ["id", "size", "digest"], "left_anti")
    return found.where("not possible").unionByName(looked_up).drop("possible")


def similar_texts(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``key``, ``n_shingles`` (the size of its set)
    and ``component_id`` (the smallest key reachable by links, itself included).
    Null and empty texts have no shingles and link with nothing; a text shorter
    than a shingle has its whole word sequence as its only one.  Rows that
    repeat a key count as one text for the links.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = stored(set_summaries(rows, words, percent), "shingle-sets")
    some = sets.where("size > 0 and id is not null")
    equal = some.groupBy("size", "digest").agg(F.min("id").alias("same"))
    copies = some.select("id", "size", "digest").join(equal, ["size", "digest"]).where("id != same").select("id", "size", "digest")
    # Different sets this small cannot reach the threshold.
    smallest = next(n for n in range(1, 102) if 100 * n >= percent * (n + 1)) if percent < 100 else 1 << 62
    distinct = without_copies(some.where(F.col("size") >= smallest), stored(copies, "equal-sets"))
    distinct = stored(distinct.select("id", "size", "parities", "rarest"), "distinct-sets")  # read three times
    links = stored(find_links(rows, distinct, cheapest_boundary(some), words, percent), "set-links")
    components = connected_components(equal.select(F.col("same").alias("id")), links).select(F.col("user_id").alias("same"), "component")
    classes = equal.join(components, "same").select("size", "digest", "component")
    return sets.join(classes, ["size", "digest"], "left").select(F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
