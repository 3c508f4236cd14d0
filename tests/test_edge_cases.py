"""Hand-written star tables covering midnight, month end, leap day, namesakes,
zero and negative durations, a self-call, a daylight-saving-gap time and an
orphan reference.  Names, times and ids are made up for the test."""

import datetime as dt

import pytest
from callgrid.operators import cleaning, enrich, integrity, towers, traffic, users
from callgrid.operators.ordering import rank_descending, row_positions
from pyspark.sql import functions as F


def ts(text):
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def star(spark):
    u = spark.createDataFrame(
        [(1, None, "ann", None), (2, None, "bob", None), (3, None, "cy", None), (4, None, "ann", None), (5, None, "dee", None)],
        "id bigint, phone_number bigint, user_name string, user_email string",
    )
    t = spark.createDataFrame([(1, "North", None), (2, "Oak, Elm", None)], "id bigint, tower_name string, tower_location string")
    c = spark.createDataFrame(
        [
            (1, 1, 2, 1, 2, ts("2024-01-31 23:50:00"), ts("2024-02-01 00:10:00"), "outgoing"),
            (2, 2, 1, 2, 1, ts("2024-02-29 02:00:00"), ts("2024-02-29 02:30:00"), "outgoing"),
            (3, 4, 3, 1, 1, ts("2024-02-29 10:55:00"), ts("2024-02-29 11:05:00"), "outgoing"),
            (4, 3, 3, 2, 2, ts("2024-03-10 02:30:00"), ts("2024-03-10 02:30:00"), "outgoing"),
            (5, 3, 5, 1, 2, ts("2024-03-10 10:00:00"), ts("2024-03-10 09:59:00"), "outgoing"),
            (6, 99, 1, 1, 1, ts("2024-03-11 08:00:00"), ts("2024-03-11 08:01:00"), "outgoing"),
        ],
        "id bigint, caller_user_id bigint, callee_user_id bigint, caller_tower_id bigint, callee_tower_id bigint, "
        "call_start_date_time timestamp_ntz, call_end_date_time timestamp_ntz, call_type string",
    )
    return u, t, c


def _details(star):
    u, t, c = star
    return enrich.clean_call_details(c, u, t)


def test_clean_view_equals_cleaning_every_view_column(star):
    u, t, c = star
    slow = enrich.clean_details(enrich.call_details_with_duration(c, u, t))
    assert sorted(map(tuple, enrich.clean_call_details(c, u, t).collect())) == sorted(map(tuple, slow.collect()))


@pytest.mark.parametrize("most_sent", [1_000_000, 0])
def test_only_calls_with_repeated_ids_are_searched_for_repeats(star, monkeypatch, most_sent):
    monkeypatch.setattr(enrich, "MOST_SENT_IDS", most_sent)
    u, t, c = star
    namesake = c.where("id = 1").withColumn("caller_user_id", F.lit(77).cast("bigint"))
    corrected = c.where("id = 3").withColumn("call_type", F.lit("missed"))
    calls = c.union(c.where("id = 2")).union(namesake).union(corrected).union(c.where("id = 4").withColumn("id", F.lit(None).cast("bigint")))
    people = u.union(u.where("id = 2")).union(u.where("id = 1").withColumn("id", F.lit(77).cast("bigint")))
    places = t.union(t.where("id = 1"))
    once, several = enrich._by_repeated_id(calls)
    assert sorted(r.id for r in once.collect()) == [4, 5, 6]
    assert sorted(r.id for r in several.collect()) == [1, 1, 2, 2, 3, 3]
    slow = enrich.clean_details(enrich.call_details_with_duration(calls, people, places))
    found = sorted(map(tuple, enrich.clean_call_details(calls, people, places).collect()))
    assert found == sorted(map(tuple, slow.collect()))
    assert [row[0] for row in found] == [1, 2, 3, 3, 4, 5]


def test_view_drops_the_orphan(star):
    assert sorted(r["call_id"] for r in _details(star).collect()) == [1, 2, 3, 4, 5]


def test_orphan_is_reported(star):
    u, t, c = star
    rows = [tuple(r) for r in integrity.fk_orphans(c, u, t).collect()]
    assert rows == [(6, "caller_user", 99)]


def test_cascade_delete_removes_both_roles(star, spark):
    u, t, c = star
    gone = spark.createDataFrame([(3,)], "id bigint")
    none = spark.createDataFrame([], "id bigint")
    _, _, kept = integrity.cascade_delete(c, u, t, gone, none)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 6]


def test_usable_rows_and_user_totals(star):
    usable = cleaning.nonnegative_duration(_details(star))
    assert sorted(r["call_id"] for r in usable.collect()) == [1, 2, 3, 4]
    totals = {r["caller_user_name"]: r["total_call_duration"] for r in users.per_user_totals(usable).collect()}
    assert totals == {"ann": 1800, "bob": 1800, "cy": 0}


def test_row_number_and_rank_on_ties(star):
    totals = users.per_user_totals(cleaning.nonnegative_duration(_details(star)))
    numbered = {r["caller_user_name"]: r["rank"] for r in users.user_row_number(totals).collect()}
    ranked = {r["caller_user_name"]: r["rank"] for r in users.user_rank(totals).collect()}
    assert numbered == {"ann": 1, "bob": 2, "cy": 3}
    assert ranked == {"ann": 1, "bob": 1, "cy": 3}


def test_hour_spans_sort_as_text(star):
    rows = [(r["call_hour"], r["count"]) for r in traffic.hour_span_counts(_details(star)).orderBy("position").collect()]
    assert rows == [("10-11", 1), ("10-9", 1), ("2-2", 2), ("23-0", 1)]


def test_hourly_load_keeps_negative_durations(star):
    rows = [
        (r["call_start_hour"], r["total_call_count"], r["total_call_duration"])
        for r in traffic.hourly_load(_details(star)).orderBy("call_start_hour").collect()
    ]
    assert rows == [(2, 2, 1800), (10, 2, 540), (23, 1, 1200)]


def test_tower_usage_counts_calls(star):
    usable = cleaning.nonnegative_duration(_details(star))
    rows = sorted(tuple(r) for r in towers.tower_usage(usable).collect())
    assert rows == [("North", 1800, 2), ("Oak, Elm", 1800, 2)]


def test_monthly_trend_counts_calls_on_their_start_month(star):
    rows = sorted(tuple(r) for r in traffic.monthly_trend(_details(star)).collect())
    assert rows == [("2024-01", 1, 1200), ("2024-02", 2, 2400), ("2024-03", 2, -60)]


def test_constraint_audit_counts_planted_violations(spark):
    u = spark.createDataFrame(
        [(1, None, "a", None), (1, None, "b", None), (2, None, None, "x" * 256)],
        "id bigint, phone_number bigint, user_name string, user_email string",
    )
    t = spark.createDataFrame([(1, "t" * 300, None)], "id bigint, tower_name string, tower_location string")
    c = spark.createDataFrame(
        [(7, 1, 1, 1, None, ts("2024-01-01 00:00:00"), None, "ä" * 255)] * 2,
        "id bigint, caller_user_id bigint, callee_user_id bigint, caller_tower_id bigint, callee_tower_id bigint, "
        "call_start_date_time timestamp_ntz, call_end_date_time timestamp_ntz, call_type string",
    )
    got = {r["rule"]: r["violations"] for r in integrity.constraint_audit(u, t, c).collect()}
    assert got["users.id.duplicate"] == 2
    assert got["users.user_name.null"] == 1
    assert got["users.user_email.too_long"] == 1
    assert got["cell_towers.tower_name.too_long"] == 1
    assert got["calls.id.duplicate"] == 2
    assert got["calls.callee_tower_id.null"] == 2
    assert got["calls.call_end_date_time.null"] == 2
    assert got["calls.call_type.too_long"] == 0
    assert len(got) == 4 + 4 + 10


def test_positions_follow_code_points(spark):
    df = spark.createDataFrame([("b",), ("B",), (" a",), ("é",)], "k string")
    got = [r["k"] for r in row_positions(df, [("k", True)]).orderBy("position").collect()]
    assert got == sorted(["b", "B", " a", "é"])


def test_rank_on_empty_input(spark):
    df = spark.createDataFrame([], "name string, total bigint")
    assert rank_descending(df, "total").count() == 0


def test_cleaning_is_idempotent_and_nan_equals_nan(spark):
    rows = [(1, float("nan"), ""), (1, float("nan"), ""), (2, None, "x"), (3, 0.0, " ")]
    df = spark.createDataFrame(rows, "k bigint, v double, s string")
    once = cleaning.drop_duplicate_rows(df)
    assert once.count() == 3
    assert cleaning.drop_duplicate_rows(once).count() == 3
    kept = cleaning.drop_null_rows(df)
    assert [tuple(r) for r in kept.collect()] == [(3, 0.0, " ")]
    assert cleaning.drop_null_rows(kept).count() == 1
