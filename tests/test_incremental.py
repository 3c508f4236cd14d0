"""Incremental loads survive stops; upserts are order-independent and idempotent.

The calls are made up for the test."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from callgrid import schemas
from callgrid.plans import incremental


def _calls(spark, rows):
    return spark.createDataFrame(rows, schemas.CALLS)


def _row(i, end_minute=5, caller=1, call_type="incoming"):
    start = dt.datetime(2026, 1, 1, 10, 0)
    end = None if end_minute is None else start + dt.timedelta(minutes=end_minute)
    return (i, caller, 2, 3, 4, start, end, call_type)


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stopped_runs_resume_without_loss_or_copies(spark):
    rows = [_row(i) for i in range(1, 40)] + [_row(5), _row(7), _row(7, caller=9), _row(30, None)]
    source = _calls(spark, rows)
    target = tempfile.mkdtemp(prefix="incremental-")
    while incremental.load_new_calls(source, target, batch_span=6, max_batches=2):
        pass
    expected = _as_set(source.dropDuplicates())
    assert _as_set(incremental.read_curated(spark, target)) == expected
    assert incremental.load_new_calls(source, target, batch_span=6) == 0
    assert _as_set(incremental.read_curated(spark, target)) == expected


def test_new_arrivals_append_after_committed_rows(spark):
    target = tempfile.mkdtemp(prefix="incremental-")
    incremental.load_new_calls(_calls(spark, [_row(i) for i in range(1, 5)]), target)
    grown = _calls(spark, [_row(i) for i in range(1, 9)])
    assert incremental.load_new_calls(grown, target) == 1
    assert _as_set(incremental.read_curated(spark, target)) == _as_set(grown)


def test_late_calls_and_calls_sharing_a_loaded_id_are_appended(spark):
    for span in (None, 3):
        target = tempfile.mkdtemp(prefix="incremental-")
        first = [_row(5), _row(8, None), _row(9)]
        incremental.load_new_calls(_calls(spark, first), target, batch_span=span)
        grown = _calls(spark, [*first, _row(9, caller=7), _row(2), _row(8, 1), _row(None), _row(None), _row(5)])
        assert incremental.load_new_calls(grown, target, batch_span=span) > 0
        assert _as_set(incremental.read_curated(spark, target)) == _as_set(grown.dropDuplicates())
        assert incremental.load_new_calls(grown, target, batch_span=span) == 0


def test_upsert_is_order_independent_and_idempotent(spark):
    first = [_row(1, 5), _row(2, 5), _row(3, None), _row(1_000_001, 5)]
    second = [_row(1, 9), _row(2, 5, caller=7), _row(3, 1), _row(4, 2)]
    a = tempfile.mkdtemp(prefix="upsert-") + "/t"
    b = tempfile.mkdtemp(prefix="upsert-") + "/t"
    incremental.upsert_calls(_calls(spark, first), a, id_block=10)
    incremental.upsert_calls(_calls(spark, second), a, id_block=10)
    incremental.upsert_calls(_calls(spark, second), b, id_block=10)
    incremental.upsert_calls(_calls(spark, first), b, id_block=10)
    cols = [f.name for f in schemas.CALLS.fields]
    table_a = _as_set(spark.read.parquet(a).select(*cols))
    assert table_a == _as_set(spark.read.parquet(b).select(*cols))
    incremental.upsert_calls(_calls(spark, first + second), a, id_block=10)
    assert _as_set(spark.read.parquet(a).select(*cols)) == table_a
    winners = {r[0]: r for r in table_a}
    assert winners[1][6].minute == 9
    assert winners[2][1] == 7
    assert winners[3][6] is not None
    assert set(winners) == {1, 2, 3, 4, 1_000_001}


def test_upsert_of_nothing_gives_an_empty_table(spark):
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    incremental.upsert_calls(_calls(spark, []), target)
    assert incremental.read_keyed_calls(spark, target).count() == 0
    incremental.upsert_calls(_calls(spark, [_row(3)]), target)
    assert _as_set(incremental.read_keyed_calls(spark, target)) == [_row(3)]


def test_a_damaged_commit_log_stops_the_load(spark):
    target = tempfile.mkdtemp(prefix="incremental-")
    incremental.load_new_calls(_calls(spark, [_row(1)]), target)
    part = next(Path(target, "commits").glob("*/part*"))
    part.with_name("." + part.name + ".crc").unlink(missing_ok=True)
    part.write_text("{ damaged for the test")
    with pytest.raises(Exception, match="FAILFAST|MALFORMED"):
        incremental.load_new_calls(_calls(spark, [_row(1), _row(2)]), target)
    assert len(list(Path(target, "data").iterdir())) == 1
