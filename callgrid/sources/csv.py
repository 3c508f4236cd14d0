"""CSV files with a header line that round-trip text exactly.

Fields holding the delimiter, quotes or line breaks are quoted with inner
quotes doubled; a null is written as an empty field and an empty string as a
quoted empty field, so the two stay apart on read.  Leading and trailing
spaces are kept (Spark's writer trims them unless told not to), and reads use
a fixed schema: no pass over the data to guess types.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Write ``df`` as CSV files with a header, replacing earlier output; one file per task.

    Returns whether a field holds a line break, which ``read_csv`` should be told.
    """
    broken = [F.coalesce(F.col(f.name).rlike("[\\r\\n]"), F.lit(False)) for f in df.schema if isinstance(f.dataType, T.StringType)]
    seen = Observation()
    df = df.observe(seen, F.max(reduce(or_, broken, F.lit(False))).alias("line_breaks"))
    df.write.mode("overwrite").options(**_COMMON).csv(path)
    return bool(seen.get["line_breaks"])


# Spark's reader turns a quoted empty field into null when its empty and null
# markers are both the empty string, so quoted empties are read as this marker
# first and mapped back to '' afterwards.
_EMPTY_MARKER = "\u0000\u2400quoted-empty\u2400\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read CSV files with a header under ``schema``.

    Where a quoted field can hold a line break, only one task can read a file.
    Files without ``line_breaks`` in fields are split, so a single large file is
    read by many.
    """
    options = dict(_COMMON, emptyValue=_EMPTY_MARKER, multiLine=str(line_breaks).lower(), mode="FAILFAST")
    df = spark.read.schema(schema).options(**options).csv(path)
    restored = [
        F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*restored)


def text_schema(columns: list[str]) -> T.StructType:
    """An all-text schema with the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
