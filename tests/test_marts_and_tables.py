"""Published marts, their inspection, and the typed star tables."""

import shutil
import tempfile
from pathlib import Path

import pytest

from callgrid.plans import marts, star_tables


def test_publish_twice_replaces_and_inspection_agrees(spark, sf0001):
    first = {r["mart"]: r["row_count"] for r in marts.publish_marts_from_records(spark, sf0001).collect()}
    again = {r["mart"]: r["row_count"] for r in marts.publish_marts_from_records(spark, sf0001).collect()}
    assert first == again
    assert first["high_value_users"] + first["low_usage_users"] == first["call_duration_per_user"]
    inspected = {r["mart"]: (r["row_count"], r["file_count"]) for r in marts.inspect_record_marts(spark, sf0001).collect()}
    assert {k: v[0] for k, v in inspected.items()} == first
    assert all(files >= 1 for rows, files in inspected.values() if rows)
    root = marts.record_marts_root(spark, sf0001)
    for per_unit in (marts.mart_file_rows(spark, root), marts.mart_partition_rows(spark, root)):
        sums = {r["mart"]: r["total"] for r in per_unit.groupBy("mart").agg({"rows": "sum"}).withColumnRenamed("sum(rows)", "total").collect()}
        assert sums == first


def test_unknown_mart_is_an_error(spark, sf0001):
    with pytest.raises(ValueError):
        marts.load_mart(spark, marts.record_marts_root(spark, sf0001), "no_such_mart")


def test_marts_are_published_anew_only_after_the_feed_changed(spark, odd, sf0001):
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = Path(folder, "call_records.parquet")
    shutil.copyfile(Path(odd, "call_records.parquet"), feed)
    first = sorted(map(tuple, marts.mart_report(spark, folder).collect()))
    root = marts.record_marts_root(spark, folder)
    assert sorted(map(tuple, marts.mart_report(spark, folder).collect())) == first
    assert marts.record_marts_root(spark, folder) == root
    shutil.copyfile(Path(sf0001, "call_records.parquet"), feed)
    assert sorted(map(tuple, marts.mart_report(spark, folder).collect())) != first
    assert sorted(map(tuple, marts.load_mart(spark, root, "busiest_hour").collect())) == first  # old readers are undisturbed


def test_a_failed_publication_leaves_the_last_one_in_place(spark):
    base = tempfile.mkdtemp(prefix="marts-")
    root, _ = marts.release(spark, base, 1, lambda root: {})
    with pytest.raises(ZeroDivisionError):
        marts.release(spark, base, 2, lambda root: {"half": 1 // 0})
    assert (marts.latest_release(spark, base).root, marts.latest_release(spark, base).source) == (root, 1)


def test_load_twice_leaves_tables_unchanged(spark, sf0001):
    first = sorted(tuple(r) for r in star_tables.load_star_tables(spark, sf0001).collect())
    again = sorted(tuple(r) for r in star_tables.load_star_tables(spark, sf0001).collect())
    assert first == again


def test_create_never_replaces(spark, sf0001):
    star_tables.create_star_tables(spark, sf0001)
    database, _ = star_tables.database_for(spark, "create_star_tables", sf0001)
    before = spark.table(f"{database}.calls").count()
    star_tables.create_star_tables(spark, sf0001)
    assert spark.table(f"{database}.calls").count() == before


def test_a_table_left_empty_by_a_stopped_run_is_filled_by_the_next(spark, odd):
    database, location = star_tables.database_for(spark, "create_star_tables", odd)
    star_tables.ensure_star_tables(spark, database, location)
    star_tables.create_star_tables(spark, odd)
    for name in star_tables.STAR_TABLES:
        assert spark.table(f"{database}.{name}").count() == spark.read.parquet(f"{odd}/{name}.parquet").count()


def test_table_size_is_the_data_file_bytes(spark, sf001):
    import os

    from callgrid.plans import star_reports

    size = os.path.getsize(os.path.join(sf001, "calls.parquet"))
    expected = (size * 100 + 524288) // 1048576 / 100
    row = star_reports.table_size_mb(spark, sf001).first()
    assert (row["table_name"], row["size_mb"]) == ("calls", expected)


def test_rows_per_file_add_up(spark, odd):
    from callgrid.plans import star_reports
    from callgrid.sources import tables

    rows = star_reports.partition_row_counts(spark, odd).collect()
    assert sum(r["rows"] for r in rows) == tables.calls(spark, odd).count()
