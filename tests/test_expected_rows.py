"""Reports on tiny made-up tables whose expected rows were worked out by hand."""

import csv as plain_csv
import datetime as dt
import tempfile
from pathlib import Path

import pytest

from callgrid import schemas
from callgrid.operators import towers
from callgrid.operators.enrich import rename_reorder
from callgrid.plans import feed_text, star_reports, star_tables
from callgrid.sources import csv

AT = dt.datetime(2026, 5, 1, 9, 0)


def folder_with(spark, **tables) -> str:
    root = tempfile.mkdtemp(prefix="tables-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_tower_usage_geo_takes_totals_and_the_place_of_the_lowest_call(spark):
    rows = [("b", 20, 7, "x", 6.5, 80.0), ("b", 5, 3, "y", 6.4, 80.1), ("B", 1, 9, "x", 7.0, 81.0), ("b", 5, 3, "y", 6.4, 80.0)]
    df = spark.createDataFrame(rows, "caller_tower_name string, call_duration bigint, call_id bigint, caller_user_name string, caller_latitude double, caller_longitude double")
    assert sorted(map(tuple, towers.tower_usage_geo(df).collect())) == [(1, "B", 1, 1, 7.0, 81.0), (2, "b", 30, 3, 6.4, 80.0)]


def test_tower_map_points_keep_the_busiest_towers_inside_the_frame(spark):
    rows = [("corner", 5.0, 79.0, 4000, 1), ("inland", 7.0, 80.0, 2500, 1), ("abroad", 11.0, 80.0, 9000, 1), ("quiet", 7.0, 80.0, 10, 1)]
    df = spark.createDataFrame(rows, "caller_tower_name string, caller_latitude double, caller_longitude double, total_call_duration bigint, total_users bigint")
    found = {r[0]: tuple(r)[3:] for r in towers.tower_map_points(df, 3).collect()}
    assert found.keys() == {"corner", "inland"}
    assert found["corner"] == pytest.approx((0, 0, 4.0), abs=1e-6)
    assert found["inland"] == pytest.approx((104489.003, 210140.020, 2.5), abs=1e-3)  # one degree east, two north


def test_append_with_ids_numbers_new_names_after_the_highest_id(spark):
    record = [None] * len(schemas.CALL_RECORDS)
    names = [[i, name, *record[2:]] for i, name in enumerate(["zoe", None, "Ann", "zoe", "bob"])]
    root = folder_with(spark, users=[(4, 55, "bob", "b@x"), (9, None, "eve", None)], call_records=names)
    found = sorted(map(tuple, star_tables.append_with_ids(spark, root).collect()))
    assert found == [(4, 55, "bob", "b@x"), (9, None, "eve", None), (10, None, "Ann", None), (11, None, "bob", None), (12, None, "zoe", None)]


def test_preview_is_ordered_by_every_column_with_nulls_first(spark):
    rows = [(i, 1, 2, 3, 4, AT, AT, "incoming") for i in range(12, 3, -1)] + [(2, 1, 2, 3, 4, AT, None, "incoming"), (2, 1, 2, 3, None, AT, AT, "incoming"), (2, 1, 2, 3, 4, AT, AT, None)]
    found = sorted(map(tuple, star_reports.preview_rows(spark, folder_with(spark, calls=rows)).collect()))
    assert [r[0] for r in found] == list(range(1, 11))
    assert [r[1] for r in found] == [2, 2, 2, 4, 5, 6, 7, 8, 9, 10]
    assert [(r[5], r[7], r[8]) for r in found[:3]] == [(None, AT, "incoming"), (4, None, "incoming"), (4, AT, None)]


def test_rename_reorder_puts_misspelled_columns_in_place(spark):
    df = spark.createDataFrame([("out", 7, 1, 2, 3, 4, AT, AT)], "CALL_TYPE string, id bigint, CALEE_USER_ID bigint, CALLER_USER_ID bigint, CALEE_TOWER_ID bigint, CALLER_TOWER_ID bigint, CALL_END_DATE_TIME timestamp_ntz, CALL_START_DATE_TIME timestamp_ntz")
    found = rename_reorder(df)
    assert found.columns == [f.name for f in schemas.CALLS]
    assert tuple(found.first()) == (7, 2, 1, 4, 3, AT, AT, "out")


def test_truncated_tables_keep_their_columns(spark):
    root = folder_with(spark, users=[(1, 2, "a", "b")], cell_towers=[(1, "t", "c")], calls=[(1, 1, 1, 1, 1, AT, AT, "incoming")])
    assert sorted(map(tuple, star_tables.truncate_tables(spark, root).collect())) == [("calls", 0, 8), ("cell_towers", 0, 3), ("users", 0, 4)]


def details(spark, ids, name):
    rows = [(i, name, "b", "t", "u", AT, "2026-05-01", "09:00:00", AT, "2026-05-01", "09:00:00", "incoming") for i in ids]
    kinds = [f"{c} {'bigint' if c == 'call_id' else 'timestamp_ntz' if c.endswith('date_time') else 'string'}" for c in feed_text.EXPORT_COLUMNS]
    return spark.createDataFrame(rows, ", ".join(kinds)).repartition(4)


@pytest.mark.parametrize("name,breaks", [('one "quoted", name', False), ("two\nlines", True)])
def test_exported_lines_follow_the_call_ids_across_files(spark, name, breaks):
    ids = [*range(1, 400, 3), 100_000_000_000, 10, 2]
    path = tempfile.mkdtemp(prefix="export-") + "/csv"
    assert feed_text.write_call_details_csv(details(spark, ids, name), path) is breaks
    lines = []
    for part in sorted(Path(path).glob("part-*.csv")):
        with part.open(newline="") as file:
            lines += list(plain_csv.reader(file))[1:]
    assert [int(line[0]) for line in lines] == sorted(ids)
    assert {line[1] for line in lines} == {name}
    back = csv.read_csv(spark, path, csv.text_schema(feed_text.EXPORT_COLUMNS), breaks)
    assert {r.caller_user_name for r in back.collect()} == {name}


def test_one_large_file_is_read_by_several_tasks(spark):
    path = tempfile.mkdtemp(prefix="large-") + "/csv"
    df = spark.range(20_000).selectExpr("cast(id as string) a", "if(id % 2 = 0, '', null) b")
    assert csv.write_csv(df.coalesce(1), path) is False
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        back = csv.read_csv(spark, path, df.schema, line_breaks=False)
        assert back.rdd.getNumPartitions() > 2
        assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
