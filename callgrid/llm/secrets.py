"""Secret scanning with an incremental ledger of blobs.

Every version of every text is addressed by the digest of its content.  The
ledger is a dataset of (blob, rule, rule version) with the spans found; a scan
reads only the texts of blobs that some current rule version has not seen, adds
them to the ledger, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER = "blob binary, rule string, version int, starts array<int>, ends array<int>"


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


RULES = (
    Rule("assign", r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # A run shorter than 24 never counts, so the pattern can pass over it.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)


def _blobs(df: DataFrame, text: str) -> DataFrame:
    return df.withColumn(text, F.coalesce(F.col(text), F.lit(""))).withColumn("blob", F.unhex(F.sha2(F.col(text).cast("binary"), 256)))


def read_ledger(df: DataFrame, ledger: str) -> DataFrame:
    """The ledger's rows; none where it has not been started."""
    spark = df.sparkSession
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def update_ledger(df: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> None:
    """Scan the blobs of ``df`` that the ledger lacks for any current rule version.

    A blob is recorded for a rule even if nothing is found, so it is scanned once.
    """
    by_name = {f"{r.name}:{r.version}": r for r in rules}
    seen = read_ledger(df, ledger).groupBy("blob").agg(F.collect_set(F.concat_ws(":", "rule", "version")).alias("seen"))
    blobs = _blobs(df.select(F.col(text).alias("text")), "text").dropDuplicates(["blob"])
    current = F.array(*map(F.lit, by_name))
    due = F.when(F.col("seen").isNull(), current).otherwise(F.array_except(current, "seen"))
    unseen = blobs.join(seen, "blob", "left").select("blob", "text", due.alias("due")).where(F.size("due") > 0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(start, 256).to_pylist():
                    for name in row["due"]:
                        spans = by_name[name].spans(row["text"])
                        rows.append((row["blob"], by_name[name].name, by_name[name].version, [s for s, _ in spans], [e for _, e in spans]))
                kinds = pa.binary(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["blob", "rule", "version", "starts", "ends"])

    unseen.mapInArrow(scan, LEDGER).write.mode("append").parquet(ledger)


def find_secrets(df: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Bring the ledger up to date and return each row's ``findings``.

    A finding is a struct of ``start``, ``place`` (of the rule in ``rules``),
    ``rule`` and ``end``, in that order; offsets count code points and ends are
    exclusive.  Null and empty texts have none; repeated rows share theirs.
    """
    update_ledger(df, ledger, rules, text)
    current = df.sparkSession.createDataFrame([(r.name, r.version, i) for i, r in enumerate(rules)], "rule string, version int, place int")
    hits = read_ledger(df, ledger).where(F.size("starts") > 0).join(F.broadcast(current), ["rule", "version"])
    spans = F.transform(F.arrays_zip("starts", "ends"), lambda s: F.struct(s["starts"].alias("start"), F.col("place"), F.col("rule"), s["ends"].alias("end")))
    # A blob has one row for each rule, so the list is no longer than its findings.
    found = hits.dropDuplicates(["blob", "rule"]).groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("findings"))
    paths = _blobs(df.select(F.col(key).alias(key), F.col(text).alias("text")), "text").select(key, "blob")
    joined = paths.join(found, "blob", "left")
    return joined.select(key, F.when(F.col("findings").isNull(), F.array().cast(found.schema["findings"].dataType)).otherwise(F.col("findings")).alias("findings"))


def secret_report(df: DataFrame, ledger: str, key: str = "doc_id") -> DataFrame:
    """Counts by kind, all spans as ``kind:start:end`` and the digest of that list."""
    found = find_secrets(df, ledger, key=key)
    listed = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    counts = [F.size(F.expr(f"filter(findings, f -> f.rule = '{r.name}')")).cast("long").alias(f"n_{r.name}") for r in RULES]
    return found.select(key, *counts, F.sha2(listed.cast("binary"), 256).alias("base_sha256"), listed.alias("spans"))
