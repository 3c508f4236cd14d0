"""Wall-clock time helpers for call start and end columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a strict 'yyyy-MM-dd HH:mm:ss' timestamp must match before it is parsed.
STRICT_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of a wall-clock timestamp; null stays null."""
    return F.substring(_col(ts).cast("string"), 1, 10)


def time_text(ts: Column | str) -> Column:
    """``HH:mm:ss`` text (24-hour, fraction dropped) of a wall-clock timestamp."""
    return F.substring(_col(ts).cast("string"), 12, 8)


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a wall-clock timestamp."""
    return F.hour(_col(ts))


def hour_span_label(start: Column | str, end: Column | str) -> Column:
    """Unpadded ``start hour-end hour`` label such as ``9-10`` or ``23-0``."""
    return F.concat(hour_of_day(start).cast("string"), F.lit("-"), hour_of_day(end).cast("string"))


def call_date(ts: Column | str) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


def call_month(ts: Column | str) -> Column:
    """``yyyy-MM`` month key of a wall-clock timestamp."""
    return F.substring(_col(ts).cast("string"), 1, 7)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, truncated toward zero; null if either is null.

    The difference of two ``timestamp_ntz`` values is a zone-free day-time
    interval; its second count as a decimal truncates toward zero on the cast.
    """
    span = (_col(end) - _col(start)).cast("interval second")
    return span.cast("decimal(38,6)").cast("bigint")


def end_from_duration(start: Column | str, seconds: Column | str) -> Column:
    """Start plus a (possibly negative) number of seconds; null when either is null."""
    return _col(start) + F.make_dt_interval(secs=_col(seconds).cast("decimal(18,6)"))


def strict_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text strictly; anything else becomes null.

    The pattern check rejects lenient forms that a cast would accept (single
    digits, ``T`` separators, surrounding spaces); ``try_cast`` then rejects
    impossible values such as month 13 or 30 February.
    """
    t = _col(text)
    return F.when(t.rlike(STRICT_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def compose_timestamp(date_part: Column | str, time_part: Column | str) -> Column:
    """Join date text and time text with a space and parse the result strictly."""
    return strict_timestamp(F.concat(_col(date_part), F.lit(" "), _col(time_part)))


def split_at_first_space(text: Column | str) -> tuple[Column, Column]:
    """Split text at its first space into (before, after); no space gives (text, null)."""
    t = _col(text)
    pos = F.instr(t, " ")
    before = F.when(pos > 0, F.substring_index(t, " ", 1)).otherwise(t)
    after = F.when(pos > 0, t.substr(pos + 1, F.length(t)))
    return before, after


_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to a wall-clock ``timestamp_ntz``, whatever the time zone."""
    seconds = (_col(ts) - F.expr(_EPOCH_NTZ)).cast("interval second").cast("decimal(38,6)")
    return (seconds * 1_000_000).cast("bigint")


def wall_clock_instant(ts: Column | str) -> Column:
    """The ``timestamp`` instant whose UTC reading equals a wall-clock ``timestamp_ntz``.

    Streaming watermarks need a ``timestamp`` column; reading the wall clock as
    UTC makes the conversion independent of the session time zone, and event
    windows computed on it align to wall-clock hours and quarter hours.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC reading of an instant as ``timestamp_ntz``."""
    micros = F.unix_micros(_col(ts))
    return F.expr(_EPOCH_NTZ) + F.make_dt_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
