"""Running totals along the time line of each key, however many rows a key has.

A window over one key sorts all of its rows in one task, which a switchboard or a
central tower makes far longer than the rest.  Here rows are windowed by key and
clock hour.  What a row needs from earlier hours comes from one total for each hour,
so the only window over a whole key has a row for each hour in which it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callgrid.functions import time as T

_HOUR, _BEFORE = "__hour", "__before"
_HOUR_MICROS = 3_600_000_000


def add_running(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    value: str,
    out: str,
    combine: Callable[[Column], Column],
    order: Sequence[str] = (),
    until: str = "now",
) -> DataFrame:
    """Add ``out``: the ``combine`` (``F.sum`` or ``F.max``) of ``value`` so far, for each of the ``keys``.

    ``until`` says what "so far" covers: all rows up to and at this row's ``time``
    (``now``), only those at earlier times (``earlier``), or the rows before this one
    in order of ``time`` and then ``order`` (``previous``).  Without such rows ``out``
    is null.  Keys and time must not be null.  ``df`` is read twice, so it should be
    stored or checkpointed.
    """
    micros = T.wall_clock_micros(time)
    placed = df.withColumn(_HOUR, F.floor(micros / _HOUR_MICROS))
    hours = placed.groupBy(*keys, _HOUR).agg(combine(F.col(value)).alias(_BEFORE))
    earlier_hours = Window.partitionBy(*keys).orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    before = hours.withColumn(_BEFORE, combine(F.col(_BEFORE)).over(earlier_hours))
    within = Window.partitionBy(*keys, _HOUR)
    if until == "previous":
        within = within.orderBy(time, *order).rowsBetween(Window.unboundedPreceding, -1)
    else:
        within = within.orderBy(micros).rangeBetween(Window.unboundedPreceding, {"now": 0, "earlier": -1}[until])
    joined = placed.join(before, [*keys, _HOUR]).withColumn(out, combine(F.col(value)).over(within))
    if combine is F.sum:
        total = F.coalesce(F.col(_BEFORE) + F.col(out), _BEFORE, out)
    else:
        total = F.greatest(_BEFORE, out)
    return joined.withColumn(out, total).select(*df.columns, out)


def add_running_totals(df: DataFrame, keys: Sequence[str], place: str, slice_width: int, totals: dict[str, str]) -> DataFrame:
    """Add the sums so far of several columns, for each of the ``keys``, along a whole-number time line.

    ``totals`` maps each column to the name of its sum.  A sum covers all rows whose
    ``place`` is no later than the row's own.  Rows are windowed by key and slice of
    ``slice_width`` places.  ``df`` is read twice, as in :func:`add_running`.
    """
    placed = df.withColumn(_HOUR, F.floor(F.col(place) / slice_width))
    slices = placed.groupBy(*keys, _HOUR).agg(*[F.sum(value).alias(_BEFORE + value) for value in totals])
    earlier = Window.partitionBy(*keys).orderBy(_HOUR).rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*keys, _HOUR, *[F.coalesce(F.sum(_BEFORE + value).over(earlier), F.lit(0)).alias(_BEFORE + value) for value in totals])
    within = Window.partitionBy(*keys, _HOUR).orderBy(place).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [(F.col(_BEFORE + value) + F.sum(value).over(within)).alias(out) for value, out in totals.items()]
    return placed.join(before, [*keys, _HOUR]).select(*df.columns, *sums)
