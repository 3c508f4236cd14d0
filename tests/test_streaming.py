"""Streaming jobs: batches over several files, a restart, late and repeated rows.

The calls are made up for the test."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from callgrid import schemas
from callgrid.functions import time as T
from callgrid.streaming import calls as sc
from callgrid.streaming.keyed_log import KeyedVersionLog


def _row(i, start, minutes, caller=1, tower=1):
    end = None if minutes is None else start + dt.timedelta(minutes=minutes, seconds=0.5)
    return (i, caller, 2, tower, 3, start, end, "incoming")


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.CALLS).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(spark, folder, state, build, keys, schema):
    table = KeyedVersionLog(f"{state}/table", keys, schema)
    stream = sc.distinct_calls(sc.read_calls_stream(spark, folder, file_glob="*.parquet"))
    sc.run_to_table(build(stream), table, f"{state}/checkpoint")
    return table.current(spark)


def test_restart_counts_late_and_repeated_rows_once(spark):
    base = dt.datetime(2026, 3, 1, 8, 0)
    first = [_row(1, base, 5), _row(2, base + dt.timedelta(minutes=20), 3, tower=2), _row(3, base, None)]
    later = [
        _row(4, base + dt.timedelta(days=25), 2),          # moves the watermark forward
        _row(5, base + dt.timedelta(days=6, minutes=1), 1),  # 19 days late: still counts
        _row(1, base, 5),                                    # exact re-delivery
        _row(1, base, 6, caller=7),                          # same id, different values
    ]
    root = tempfile.mkdtemp(prefix="stream-")
    source, state = os.path.join(root, "in"), os.path.join(root, "state")
    os.makedirs(source)
    _write(spark, source, "part1", first)
    inner = os.path.join(source, "part1")
    for name in os.listdir(inner):
        if name.endswith(".parquet"):
            os.replace(os.path.join(inner, name), os.path.join(source, "a.parquet"))
    _run(spark, source, state, sc.hourly_load, ["window_start"], sc.HOURLY_SCHEMA)
    _write(spark, source, "part2", later)
    inner = os.path.join(source, "part2")
    for name in os.listdir(inner):
        if name.endswith(".parquet"):
            os.replace(os.path.join(inner, name), os.path.join(source, "b.parquet"))
    got = _run(spark, source, state, sc.hourly_load, ["window_start"], sc.HOURLY_SCHEMA)

    every = spark.createDataFrame(first + later, schemas.CALLS).dropDuplicates()
    secs = T.duration_seconds("call_start_date_time", "call_end_date_time")
    expected = every.groupBy(F.date_trunc("hour", "call_start_date_time").cast("timestamp_ntz").alias("window_start")).agg(
        F.count(F.lit(1)).alias("calls"), F.coalesce(F.sum(secs), F.lit(0)).cast("bigint").alias("seconds")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    again = _run(spark, source, state, sc.hourly_load, ["window_start"], sc.HOURLY_SCHEMA)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())


def test_keyed_log_keeps_latest_version(spark):
    path = tempfile.mkdtemp(prefix="log-")
    log = KeyedVersionLog(path, ["caller_user_id"], sc.USER_SCHEMA)
    log.write_batch(spark.createDataFrame([(1, 1, 10), (2, 1, 5)], sc.USER_SCHEMA), 0)
    log.write_batch(spark.createDataFrame([(1, 2, 30)], sc.USER_SCHEMA), 1)
    log.write_batch(spark.createDataFrame([(1, 2, 30)], sc.USER_SCHEMA), 1)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == [(1, 2, 30), (2, 1, 5)]


def test_stream_source_for_a_folder_and_for_a_single_file(spark):
    root = tempfile.mkdtemp(prefix="source-")
    base = dt.datetime(2026, 5, 1, 9, 0)
    rows = [_row(i, base + dt.timedelta(minutes=i), 2) for i in range(1, 7)]
    spark.createDataFrame(rows, schemas.CALLS).repartition(3).write.parquet(os.path.join(root, "calls.parquet"))
    folder, pattern = sc.stream_source(spark, os.path.join(root, "calls.parquet"))
    assert (folder, pattern) == (os.path.join(root, "calls.parquet"), "*.parquet")
    single = tempfile.mkdtemp(prefix="source-")
    _write(spark, single, "tmp", rows)
    inner = os.path.join(single, "tmp")
    part = next(name for name in os.listdir(inner) if name.endswith(".parquet"))
    os.replace(os.path.join(inner, part), os.path.join(single, "calls.parquet"))
    folder, pattern = sc.stream_source(spark, os.path.join(single, "calls.parquet"))
    assert (folder, pattern) == (single, "calls.parquet")


def _two_arrivals(spark, root):
    base = dt.datetime(2026, 7, 1, 18, 0)
    first = [_row(1, base, 5, caller=3, tower=9), _row(2, base + dt.timedelta(minutes=7), 1, caller=4, tower=9),
             _row(3, base, None, caller=3, tower=9), _row(4, base, -1, caller=3, tower=2)]
    later = [_row(5, base + dt.timedelta(days=22), 2, caller=5, tower=2),
             _row(6, base + dt.timedelta(days=3, minutes=20), 4, caller=4, tower=9),
             _row(1, base, 5, caller=3, tower=9)]
    source = os.path.join(root, "in")
    os.makedirs(source)
    for name, rows in (("a", first), ("b", later)):
        _write(spark, source, f"part_{name}", rows)
        inner = os.path.join(source, f"part_{name}")
        part = next(f for f in os.listdir(inner) if f.endswith(".parquet"))
        os.replace(os.path.join(inner, part), os.path.join(source, f"{name}.parquet"))
        yield source, spark.createDataFrame(first if name == "a" else first + later, schemas.CALLS).dropDuplicates()


def test_tower_windows_and_caller_totals_after_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    secs = T.duration_seconds("call_start_date_time", "call_end_date_time")
    for source, every in _two_arrivals(spark, root):
        towers = _run(spark, source, f"{root}/towers", sc.tower_windows, ["caller_tower_id", "window_start"], sc.TOWER_SCHEMA)
        callers = _run(spark, source, f"{root}/callers", sc.user_totals, ["caller_user_id"], sc.USER_SCHEMA)
    expected_towers = every.groupBy(
        "caller_tower_id",
        F.window(T.wall_clock_instant("call_start_date_time"), "15 minutes").start.alias("w"),
    ).agg(F.count(F.lit(1)).alias("calls"), F.countDistinct("caller_user_id").alias("callers")).select(
        "caller_tower_id", T.instant_wall_clock("w").alias("window_start"), "calls", "callers"
    )
    valid = F.col("call_end_date_time").isNotNull() & (F.col("call_end_date_time") >= F.col("call_start_date_time"))
    expected_callers = every.where(valid).groupBy("caller_user_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum(secs).cast("bigint").alias("seconds")
    )
    assert sorted(map(tuple, towers.collect())) == sorted(map(tuple, expected_towers.collect()))
    assert sorted(map(tuple, callers.collect())) == sorted(map(tuple, expected_callers.collect()))


def test_a_replaced_file_is_counted_anew_and_an_unchanged_one_once(spark):
    root = tempfile.mkdtemp(prefix="replaced-")
    base = dt.datetime(2026, 8, 1, 7, 0)
    jobs = (sc.streaming_user_totals, 1), (sc.streaming_hourly_load, 1), (sc.streaming_tower_windows, 2)
    for name, size in (("a", 2), ("b", 5), ("b", 5)):
        if not os.path.isdir(os.path.join(root, name)):
            _write(spark, root, name, [_row(i, base, 2) for i in range(size)])
            part = next(f for f in os.listdir(os.path.join(root, name)) if f.endswith(".parquet"))
            shutil.copyfile(os.path.join(root, name, part), os.path.join(root, "calls.parquet"))
        for job, at in jobs:
            assert [r[at] for r in job(spark, root).collect()] == [size]


def test_calls_later_than_any_window_still_count(spark):
    root = tempfile.mkdtemp(prefix="late-")
    source = os.path.join(root, "calls.parquet")
    os.makedirs(source)
    base = dt.datetime(2026, 9, 1, 7, 0)
    arrivals = [_row(1, base + dt.timedelta(days=40), 2)], [_row(2, base + dt.timedelta(days=41), 2)], [_row(3, base + dt.timedelta(days=11), 3), _row(1, base + dt.timedelta(days=40), 2)]
    for n, rows in enumerate(arrivals, 1):
        _write(spark, root, f"part{n}", rows)
        part = next(f for f in os.listdir(os.path.join(root, f"part{n}")) if f.endswith(".parquet"))
        os.replace(os.path.join(root, f"part{n}", part), os.path.join(source, f"{n}.parquet"))
        for _ in range(2):
            assert [r.calls for r in sc.streaming_user_totals(spark, root).collect()] == [n]
            for job in (sc.streaming_hourly_load, sc.streaming_tower_windows):
                assert [r.calls for r in job(spark, root).collect()] == [1] * n
