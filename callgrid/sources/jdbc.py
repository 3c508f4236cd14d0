"""Operational database access over JDBC.

``read_ranges`` reads a table or a subquery (such as the call-details view)
in parallel ranges of a numeric column: ``numPartitions`` tasks, each
issuing its own range query.  Spark puts rows below the lower bound and rows
with a null in the column into the first range and rows above the upper bound
into the last, so every row is read exactly once whatever the number of
ranges.  Timestamps arrive as ``timestamp_ntz`` (wall clock, no zone shift).

``append_star_tables`` appends users, then towers, then calls, so parents
always precede their children; each table is written with 1,000-row batches.
With ``isolationLevel`` ``NONE`` Spark writes in auto-commit mode, so each
executed batch is committed on its own instead of once per task.

The caller supplies the URL and the driver and credential options; nothing
here starts or manages a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.operators import enrich

BATCH_ROWS = 1000


def _bounds(spark: SparkSession, url: str, source: str, column: str, options: dict) -> tuple[int, int]:
    probe = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT min({column}) AS lo, max({column}) AS hi FROM {source} src")
        .options(**options)
        .load()
        .first()
    )
    lo, hi = probe[0], probe[1]
    return (0, 0) if lo is None else (int(lo), int(hi))


def read_ranges(
    spark: SparkSession,
    url: str,
    source: str,
    column: str,
    num_partitions: int,
    options: dict | None = None,
    lower: int | None = None,
    upper: int | None = None,
) -> DataFrame:
    """Read ``source`` (a table name or ``(SELECT ...)``) in ``num_partitions`` ranges of ``column``."""
    options = dict(options or {})
    if lower is None or upper is None:
        lower, upper = _bounds(spark, url, source, column, options)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"{source} src" if source.lstrip().startswith("(") else source)
        .option("partitionColumn", column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .option("preferTimestampNTZ", "true")
        .options(**options)
        .load()
    )


def read_call_details(
    spark: SparkSession, url: str, view: str = "call_details_view", num_partitions: int = 8, options: dict | None = None
) -> DataFrame:
    """The database's call-details view in parallel ranges of call id, with lower-case column names."""
    df = read_ranges(spark, url, view, "call_id", num_partitions, options)
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def append_table(df: DataFrame, url: str, table: str, options: dict | None = None, batch_rows: int = BATCH_ROWS) -> None:
    """Append ``df`` to ``table`` in auto-committed batches of ``batch_rows``."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_rows))
        .option("isolationLevel", "NONE")
        .options(**(options or {}))
        .mode("append")
        .save()
    )


def append_star_tables(
    users: DataFrame,
    towers: DataFrame,
    calls: DataFrame,
    url: str,
    options: dict | None = None,
    source_spelling: bool = True,
    batch_rows: int = BATCH_ROWS,
) -> None:
    """Append users, then cell towers, then calls (parents before children).

    With ``source_spelling`` the calls columns take the database's names
    (``CALEE_*`` and upper case).
    """
    append_table(users, url, "users", options, batch_rows)
    append_table(towers, url, "cell_towers", options, batch_rows)
    out = enrich.to_source_spelling(calls) if source_spelling else calls
    append_table(out, url, "calls", options, batch_rows)


def truncate_tables(
    spark: SparkSession, url: str, tables: tuple[str, ...] = ("calls", "cell_towers", "users"), options: dict | None = None
) -> None:
    """Empty database tables and keep their definitions (children before parents).

    Each table is overwritten with no rows and ``truncate`` set, so Spark issues
    a TRUNCATE instead of dropping and re-creating the table.  A target whose
    foreign keys forbid truncating a parent needs its key checks relaxed on
    the connection, through ``options``.
    """
    for table in tables:
        empty = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {})).load()
        (
            empty.limit(0)
            .write.format("jdbc")
            .option("url", url)
            .option("dbtable", table)
            .option("truncate", "true")
            .options(**(options or {}))
            .mode("overwrite")
            .save()
        )
