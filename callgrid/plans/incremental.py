"""Curated calls tables maintained incrementally.

``load_new_calls`` appends the calls that the curated table lacks, whatever
their id.  Every batch (a range of ids) is written to its own folder,
overwriting it, and only then recorded in a commit log; readers load only
committed batches.  A run stopped anywhere resumes from the last commit and
rewrites at most the one uncommitted batch, so nothing is lost or doubled and
committed rows are never rewritten.

``upsert_calls`` merges calls into a table keyed by call id, where a
corrected version replaces the earlier one.  The table is partitioned by
blocks of ids; a merge rewrites only the blocks it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callgrid import schemas
from callgrid.session import durable_folder, work_root
from callgrid.sources import files, tables

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("low_id", T.LongType(), True),
        T.StructField("high_id", T.LongType(), True),
    ]
)
_CALL_COLUMNS = [f.name for f in schemas.CALLS.fields]


def _commits(spark: SparkSession, target: str) -> list[int]:
    log = files.read_if_present(lambda: spark.read.schema(_COMMIT_SCHEMA).option("mode", "FAILFAST").json(f"{target}/commits"))
    return sorted(r["seq"] for r in log.collect()) if log is not None else []


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    """The curated calls: the rows of every committed batch."""
    committed = _commits(spark, target)
    if not committed:
        return spark.createDataFrame([], schemas.CALLS)
    return spark.read.schema(schemas.CALLS).parquet(*[f"{target}/data/seq={seq}" for seq in committed])


def _missing(source: DataFrame, curated: DataFrame) -> DataFrame:
    """Source rows without an equal row in ``curated``; nulls equal nulls."""
    same = [F.col(f"source.{c}").eqNullSafe(F.col(f"curated.{c}")) for c in _CALL_COLUMNS]
    return source.select(*_CALL_COLUMNS).alias("source").join(curated.alias("curated"), same, "left_anti")


def load_new_calls(
    source: DataFrame, target: str, batch_span: int | None = None, max_batches: int | None = None
) -> int:
    """Append the source calls that the curated table lacks, one id range per batch.

    Late calls count too: those with an id below loaded ones, or with the id of
    a loaded call and other values.

    Each batch keeps one copy of exact repeats (rows sharing an id but
    differing elsewhere all stay) and is committed after its data is written.
    ``batch_span`` bounds the ids per batch (all by default); calls without an
    id then form a batch of their own.
    ``max_batches`` stops the run early, as an interrupted run would.
    Returns the number of batches committed by this run.
    """
    spark = source.sparkSession
    committed = _commits(spark, target)
    curated = read_curated(spark, target)
    next_seq = committed[-1] + 1 if committed else 0
    span = F.floor(F.col("id") / F.lit(batch_span)) if batch_span else F.lit(0)
    ranges = _missing(source, curated).groupBy(span.alias("span")).agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    done = 0
    for _, low, high in ranges.orderBy("span").collect()[:max_batches]:
        within = F.col("id").between(low, high) if low is not None else F.lit(False)
        if low is None or not batch_span:
            within |= F.col("id").isNull()
        batch = _missing(source.where(within), curated.where(within)).dropDuplicates()
        # Sorted by id inside its files, so id-range reads of the table skip row groups.
        batch.sortWithinPartitions("id").write.mode("overwrite").parquet(f"{target}/data/seq={next_seq}")
        commit = spark.createDataFrame([(next_seq, low, high)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").json(f"{target}/commits/seq={next_seq}")
        next_seq, done = next_seq + 1, done + 1
    return done


INCREMENTAL_CALL_LOAD_SQL = "SELECT DISTINCT * FROM calls"


def incremental_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly arrived calls to the curated calls table; return the curated table."""
    target = durable_folder(spark, "incremental_call_load", data_dir)
    load_new_calls(tables.calls(spark, data_dir), target)
    return read_curated(spark, target)


# ---------------------------------------------------------------- keyed upsert

DEFAULT_ID_BLOCK = 1_000_000
# Schema of the id-keyed table as stored: the calls columns and the id block.
KEYED_TABLE = T.StructType(list(schemas.CALLS.fields) + [T.StructField("id_block", T.LongType(), True)])


def read_keyed_calls(spark: SparkSession, target: str) -> DataFrame:
    """The id-keyed calls table as stored (empty when nothing was merged yet)."""
    return spark.read.schema(KEYED_TABLE).parquet(target).select(*_CALL_COLUMNS)


def pick_latest_versions(calls: DataFrame) -> DataFrame:
    """One row per id: the version with the latest end, then the greatest remaining columns.

    Ordering, nulls lowest: end time, caller user, callee user, caller tower,
    callee tower, call type (by code point), start time.  It is a maximum, so
    merging the same rows again, or in any order, picks the same winner.
    """
    order = [
        "call_end_date_time",
        "caller_user_id",
        "callee_user_id",
        "caller_tower_id",
        "callee_tower_id",
        "call_type",
        "call_start_date_time",
    ]
    best = calls.groupBy("id").agg(F.max(F.struct(*order)).alias("__w"))
    return best.select("id", *[F.col(f"__w.{c}").alias(c) for c in order]).select(*_CALL_COLUMNS)


def upsert_calls(incoming: DataFrame, target: str, id_block: int = DEFAULT_ID_BLOCK) -> None:
    """Merge ``incoming`` into the id-keyed table at ``target``; only touched id blocks are rewritten."""
    spark = incoming.sparkSession
    block = F.floor(F.col("id") / F.lit(id_block)).cast("bigint").alias("id_block")
    fresh = pick_latest_versions(incoming.where(F.col("id").isNotNull())).select("*", block)
    existing = files.read_if_present(lambda: spark.read.schema(KEYED_TABLE).parquet(target))
    if existing is None:
        merged = fresh
    else:
        touched = fresh.select("id_block").distinct()
        old = existing.join(touched, "id_block", "left_semi").select(*_CALL_COLUMNS)
        merged = pick_latest_versions(old.unionByName(fresh.select(*_CALL_COLUMNS))).select("*", block)
    work_root(spark)
    # The merge reads the partitions it replaces: materialise it first.
    merged = merged.checkpoint(eager=True)
    (
        merged.sortWithinPartitions("id_block", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("id_block")
        .parquet(target)
    )


UPSERT_CALL_CORRECTIONS_SQL = """
SELECT id, caller_user_id, callee_user_id, caller_tower_id, callee_tower_id, call_start_date_time, call_end_date_time, call_type
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY call_end_date_time DESC NULLS LAST,
        caller_user_id DESC NULLS LAST, callee_user_id DESC NULLS LAST, caller_tower_id DESC NULLS LAST,
        callee_tower_id DESC NULLS LAST, call_type DESC NULLS LAST, call_start_date_time DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM calls) d) r
WHERE rn = 1
"""


def upsert_call_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the calls into the id-keyed curated table; corrected versions replace earlier ones."""
    target = f"{durable_folder(spark, 'upsert_call_corrections', data_dir)}/calls_by_id"
    upsert_calls(tables.calls(spark, data_dir), target)
    return read_keyed_calls(spark, target)
