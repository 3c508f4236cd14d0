"""CSV round trips keep text exactly; ingestion splits every row into typed or quarantined.

Names and values are made up for the test."""

import tempfile

from callgrid import schemas
from callgrid.plans import feed_text
from callgrid.sources import csv


def test_csv_round_trip_keeps_awkward_text(spark):
    rows = [
        ("1", "a,b", 'say "hi"', " lead", "trail ", "2026-01-01 00:00:00", "", None, "Outgoing"),
        ("2", "line\nbreak", "é", "Ω, Ω", "\"\"", "x", None, "0 days 00:00:01", ""),
        (" 3", None, "", "back\\slash", "#hash", "y", "z", "q", "Incoming"),
        ("4", "carriage\rreturn", "tab\tbed", "crlf\r\nend", "'single'", "\u00a0nbsp", "z", None, "x"),
    ]
    df = spark.createDataFrame(rows, schemas.FLAT_CALL_RECORDS)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, schemas.FLAT_CALL_RECORDS)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_ingestion_returns_or_quarantines_every_row(spark, odd):
    raw = feed_text._flat(spark, odd)
    out = tempfile.mkdtemp(prefix="ingest-")
    path = feed_text.write_ingested_flat_records(raw, out)
    typed = feed_text.read_typed(spark, path, raw.columns)
    quarantined = feed_text.read_quarantine(spark, path, raw.columns)
    assert typed.count() + quarantined.count() == raw.count()
    reasons = {r["reason"] for r in quarantined.select("reason").distinct().collect()}
    assert reasons and None not in reasons
    assert typed.where("call_id IS NULL OR call_start_date_time IS NULL OR call_end_date_time IS NULL").count() == 0


def test_ingestion_keeps_a_null_duration_and_rejects_bad_text(spark):
    rows = [
        (" 12", "a", "b", "t", "u", "2026-01-01 10:00:00", "2026-01-01 10:01:00", None, "Incoming"),
        ("13", "a", "b", "t", "u", "2026-01-01 10:00:00", "not recorded", "0 days 00:01:00", "Incoming"),
        ("N/A", "a", "b", "t", "u", "2026-01-01 10:00:00", "2026-01-01 10:01:00", "0 days 00:01:00", "Incoming"),
        ("14", "a", "b", "t", "u", "2026-01-01 10:00:00", "2026-01-01 10:01:00", "about a minute", "Incoming"),
    ]
    raw = spark.createDataFrame(rows, schemas.FLAT_CALL_RECORDS)
    path = feed_text.write_ingested_flat_records(raw, tempfile.mkdtemp(prefix="ingest-"))
    typed = feed_text.read_typed(spark, path, raw.columns).collect()
    assert [(r["call_id"], r["call_duration"]) for r in typed] == [(12, None)]
    assert feed_text.read_quarantine(spark, path, raw.columns).count() == 3
