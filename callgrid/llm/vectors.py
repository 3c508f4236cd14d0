"""Near-duplicate embeddings by product quantisation.

Vectors that are identical count as one.  The rest are filed in coarse inverted
lists and coded by their residuals in subspaces.  Each vector probes its nearest
lists, where table lookups estimate its distance to every entry; estimates near
enough are checked by the exact cosine.  Only counts and a spanning set of links
leave a task, so a group of near copies does not turn into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgrid.llm.storage import stored
from callgrid.operators.graph import connected_components

#: Vectors that the lists and codes are fitted on: at least ``SAMPLE``, and enough for each list.
#: There are half as many lists as the square root of the rows, so a billion rows need 630,000.
SAMPLE = 20_000
SAMPLED_PER_LIST = 40
BLOCK_ROWS = 4_096


def nearest(points: np.ndarray, centres: np.ndarray, count: int = 1) -> np.ndarray:
    """The ``count`` nearest centres of each point, nearest first."""
    if len(points) > BLOCK_ROWS:
        return np.concatenate([nearest(points[i : i + BLOCK_ROWS], centres, count) for i in range(0, len(points), BLOCK_ROWS)])
    distance = (centres**2).sum(axis=1) - 2 * points @ centres.T
    if count == 1:
        return distance.argmin(axis=1)[:, None]
    found = np.argpartition(distance, min(count, len(centres)) - 1, axis=1)[:, :count]
    return np.take_along_axis(found, np.take_along_axis(distance, found, 1).argsort(axis=1), 1)


def k_means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """At most ``count`` centres of ``points``."""
    random = np.random.default_rng(3)
    centres = points[random.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(points, centres)[:, 0]
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


@dataclass
class Quantiser:
    """Coarse centres, and code books for each subspace of the residuals."""

    coarse: np.ndarray
    books: list[np.ndarray]
    slack: float = 0.0

    def codes(self, units: np.ndarray, cells: np.ndarray) -> np.ndarray:
        parts = np.array_split(units - self.coarse[cells], len(self.books), axis=1)
        return np.stack([nearest(p, b)[:, 0] for p, b in zip(parts, self.books, strict=True)], axis=1).astype(np.uint8)

    def cosines(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Estimated cosine of every query with every coded vector of a cell."""
        total = np.repeat((queries @ self.coarse[cell])[:, None], len(codes), axis=1)
        for place, (part, book) in enumerate(zip(np.array_split(queries, len(self.books), axis=1), self.books, strict=True)):
            total += (part @ book.T)[:, codes[:, place]]
        return total


def train(units: np.ndarray, lists: int, subspaces: int = 8, codes: int = 64) -> Quantiser:
    """Fit a quantiser; its slack covers the errors of nearly all sampled vectors."""
    coarse = k_means(units, lists)
    cells = nearest(units, coarse)[:, 0]
    residuals = units - coarse[cells]
    books = [k_means(np.ascontiguousarray(p), codes) for p in np.array_split(residuals, min(subspaces, units.shape[1]), axis=1)]
    quantiser = Quantiser(coarse, books)
    coded = quantiser.codes(units, cells)
    rebuilt = coarse[cells] + np.concatenate([b[coded[:, i]] for i, b in enumerate(books)], axis=1)
    # For a neighbour q of x, the estimate is off by q . (x - rebuilt), which is close to x . (x - rebuilt).
    errors = np.abs((units * (units - rebuilt)).sum(axis=1)) + 0.37 * np.linalg.norm(units - rebuilt, axis=1) * 0.5
    quantiser.slack = float(np.quantile(errors, 0.999))
    return quantiser


def spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every id to the smallest that the given links connect it with."""
    ids, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = places[: len(left)], places[len(left) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = np.minimum(new, new[label])
        if (new == label).all():
            return ids, ids[label]
        label = new


def valid_vectors(df: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows with a label and a finite vector other than zero."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    longest = F.array_max(F.transform(values, F.abs))
    return df.select(F.col(key).alias("id"), F.col(label).alias("label"), values.alias("vector")).where(F.col("label").isNotNull() & finite & (longest > 0))


def near_vectors(df: DataFrame, least: float = 0.93, probes: int = 16, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least``.

    Returns one row per input row: ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest key reachable by links) and
    ``kept`` (that is the row's own).  Vectors that are null, zero or hold null
    or non-finite components, or have no label, link with nothing.  Vectors of
    different lengths are not compared.  Rows that repeat a key are vectors of
    their own.
    """
    spark = df.sparkSession
    rows = valid_vectors(df, key, vector, label)
    groups = stored(rows.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    links = [spark.createDataFrame([], "id long, copies long, other long")]
    for size, count in sorted((r.size, r["count"]) for r in groups.groupBy(F.size("vector").alias("size")).count().collect()):
        links.append(_links(groups.where(F.size("vector") == size), count, least, probes))
    found = stored(reduce(DataFrame.unionByName, links), "vector-links")
    edges = found.where("id != other").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    components = connected_components(groups.select("id"), edges).withColumnRenamed("user_id", "id")
    linked = found.groupBy("id").agg(F.sum("copies").alias("linked"))
    summary = groups.join(linked, "id", "left").join(components, "id").select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component")
    every = df.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    component = F.coalesce("component", F.col("id").cast("long"))
    return every.join(summary, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def _links(groups: DataFrame, count: int, least: float, probes: int) -> DataFrame:
    """For each vector, linked copies found in each probed list, and a spanning set of links."""
    lists = int(np.sqrt(count) / 2)
    wanted = max(SAMPLE, SAMPLED_PER_LIST * lists)
    sample = groups.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // wanted))) == 0).select("vector").limit(2 * wanted).toPandas()["vector"]
    points = np.stack(sample) if len(sample) else np.ones((1, 1))
    quantiser = train(_units(points), int(np.clip(lists, 1, len(points) // 20 + 1)))
    shared = groups.sparkSession.sparkContext.broadcast(quantiser)  # a vector for each list: 8 MB for a billion rows of 64 components

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = _units(_matrix(batch.column("vector")))
                cells = nearest(units, shared.value.coarse, probes)
                codes = shared.value.codes(units, cells[:, 0])
                probed = pa.ListArray.from_arrays(pa.array(np.arange(len(units) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, probed, pa.array([c.tobytes() for c in codes], pa.binary())], [*batch.schema.names, "cells", "codes"])

    kind = groups.schema["label"].dataType.simpleString()
    filed = stored(groups.select("label", "id", "copies", "vector").mapInArrow(file, f"label {kind}, id long, copies long, vector array<double>, cells array<int>, codes binary"), "coded-vectors")
    entries = filed.withColumn("cell", F.col("cells")[0])
    # Long lists are compared block by block, so no task holds a whole one.
    sizes = entries.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = filed.select(*(F.col(c).alias(c) for c in filed.columns), F.explode("cells").alias("cell"))
    asks = asked.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("ask_blocks"))
    blocks = sizes.join(asks, ["label", "cell"])
    place = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    ask_place = F.pmod(F.xxhash64("id"), F.col("ask_blocks")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    every_ask = F.explode(F.sequence(F.lit(0), F.col("ask_blocks") - 1))
    keys = ["label", "cell", "block", "ask_block"]
    left = entries.join(blocks, ["label", "cell"]).withColumn("block", place).withColumn("ask_block", every_ask).select(*keys, "id", "copies", "vector", "codes")
    right = asked.join(blocks, ["label", "cell"]).withColumn("ask_block", ask_place).withColumn("block", every_block).select(*keys, "id", "vector")

    def compare(entries: pa.Table, queries: pa.Table) -> pa.Table:
        ids, others, copies = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(entries) and len(queries):
            cell = entries.column("cell")[0].as_py()
            codes = np.frombuffer(b"".join(entries.column("codes").to_pylist()), np.uint8).reshape(len(entries), -1)
            mine, asking = _units(_matrix(entries.column("vector"))), _units(_matrix(queries.column("vector")))
            entry_ids, query_ids = entries.column("id").to_numpy(), queries.column("id").to_numpy()
            weight = entries.column("copies").to_numpy()
            for start in range(0, len(asking), 512):
                part = asking[start : start + 512]
                q, e = np.nonzero(shared.value.cosines(part, cell, codes) >= least - shared.value.slack)
                exact = np.concatenate([np.empty(0), *((part[q[i : i + 65536]] * mine[e[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536))])
                good = (exact >= least) & (query_ids[start + q] != entry_ids[e])
                q, e = start + q[good], e[good]
                if len(q):
                    total = np.bincount(q, weight[e], minlength=len(asking)).astype(np.int64)
                    some = np.flatnonzero(total)
                    node, lowest = spanning(query_ids[q], entry_ids[e])
                    ids += [query_ids[some], node]
                    others += [query_ids[some], lowest]
                    copies += [total[some], np.zeros(len(node), np.int64)]
        return pa.table({"id": np.concatenate(ids), "copies": np.concatenate(copies), "other": np.concatenate(others)})

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "id long, copies long, other long")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _units(points: np.ndarray) -> np.ndarray:
    """Vectors of length one; scaling first keeps very large and small ones exact."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)
