"""Global positions and ranks match a brute-force ordering, whatever the number of key ranges.

Names and totals are made up for the test."""

import random

import pytest

from callgrid.operators.ordering import dense_ids, rank_descending, row_positions, top_n


def _rows(n: int = 400, seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one total, the hot value; names are unique.
        total = 500 if i % 3 == 0 else rng.randint(-20, 300)
        rows.append((f"u{rng.randint(0, 10**6):07d}_{i}", total))
    return rows


@pytest.mark.parametrize("ranges", [60, 8, 1, None])
def test_row_positions_match_sorted_order(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "name string, total bigint")
    out = row_positions(df, [("total", False), ("name", True)], ranges=ranges).collect()
    got = {r["name"]: r["position"] for r in out}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {name: i + 1 for i, (name, _) in enumerate(expected)}


@pytest.mark.parametrize("ranges", [40, 1, None])
def test_rank_counts_strictly_greater(spark, ranges):
    rows = _rows()
    df = spark.createDataFrame(rows, "name string, total bigint")
    out = rank_descending(df, "total", ranges=ranges).collect()
    got = {r["name"]: r["rank"] for r in out}
    expected = {name: 1 + sum(1 for _, t in rows if t > total) for name, total in rows}
    assert got == expected


def test_dense_ids_follow_code_point_order(spark):
    names = ["b", "a", "B", " a", "ä", "ä", "zz", "Ω"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    out = {r["name"]: r["id"] for r in dense_ids(df, ["name"], ranges=4).collect()}
    assert out == {n: i + 1 for i, n in enumerate(sorted(names))}


def test_top_n_positions(spark):
    rows = _rows(60)
    df = spark.createDataFrame(rows, "name string, total bigint")
    out = [(r["position"], r["name"]) for r in top_n(df, [("total", False), ("name", True)], 5).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:5]
    assert sorted(out) == [(i + 1, name) for i, (name, _) in enumerate(expected)]


def test_rank_keeps_null_values(spark):
    df = spark.createDataFrame([("a", 5), ("b", None), ("c", 7), ("d", 5)], "name string, total bigint")
    got = {r["name"]: r["rank"] for r in rank_descending(df, "total").collect()}
    assert got == {"a": 2, "b": None, "c": 1, "d": 2}


def test_positions_over_wall_clock_times_in_any_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = [dt.datetime(2024, 3, 10, 2, m) for m in range(0, 60, 3)] + [dt.datetime(2024, 3, 10, 1, 59)]
        df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
        got = {r["t"]: r["position"] for r in row_positions(df, [("t", True)], ranges=5).collect()}
        assert got == {t: i + 1 for i, t in enumerate(sorted(times))}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_positions_of_no_rows(spark):
    none = spark.createDataFrame([], "name string, total bigint")
    assert row_positions(none, [("name", True)]).collect() == []
    assert rank_descending(none, "total").collect() == []
