"""Row counts per file, strict text forms and streams over tables stored as many files."""

import pytest
from pyspark.sql import functions as F

from callgrid.functions.intervals import span_text_to_seconds
from callgrid.functions.time import strict_timestamp
from callgrid.sources import files
from callgrid.streaming import calls as streams


def test_files_with_one_name_in_several_folders_are_counted_apart(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "k=1"))
    spark.range(5).coalesce(1).write.parquet(str(tmp_path / "k=2"))
    for folder in ("k=1", "k=2"):
        (part,) = (tmp_path / folder).glob("part-*.parquet")
        part.rename(tmp_path / folder / "part-0.parquet")
        for other in (tmp_path / folder).glob(".*.crc"):
            other.unlink()
    assert sorted(r["rows"] for r in files.rows_per_file(spark, str(tmp_path)).collect()) == [3, 5]


def test_text_with_a_line_break_at_its_end_is_refused(spark):
    df = spark.createDataFrame([("2026-01-01 10:00:00", "0 days 00:01:00"), ("2026-01-01 10:00:00\n", "0 days 00:01:00\n")], "t string, s string")
    first, second = df.select(strict_timestamp("t").isNotNull(), span_text_to_seconds("s")).collect()
    assert tuple(first) == (True, 60)
    assert tuple(second) == (False, None)


@pytest.mark.parametrize("job", [streams.streaming_hourly_load, streams.streaming_user_totals])
def test_streams_count_every_row_of_a_table_in_many_files(spark, sf001, tmp_path, job):
    calls = spark.read.parquet(f"{sf001}/calls.parquet")
    calls.repartition(40, F.xxhash64("id")).write.parquet(str(tmp_path / "calls.parquet"))
    whole = job(spark, sf001).agg(F.sum("calls")).first()[0]
    assert job(spark, str(tmp_path)).agg(F.sum("calls")).first()[0] == whole
