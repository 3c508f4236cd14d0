"""Duration spans written as text by the flat call feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'D days HH:MM:SS' with D a possibly negative integer, HH 00-23, MM and SS 00-59.
DAY_SPAN_PATTERN = r"^(-?[0-9]+) days ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def span_text_to_seconds(text: Column | str) -> Column:
    """Seconds of a ``D days HH:MM:SS`` span (``-1 days 23:59:48`` is -12).

    Null for null text, for any other form, and for day counts too large for a
    64-bit second count.
    """
    t = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_SPAN_PATTERN, i)

    days = part(1).try_cast("bigint")
    clock = part(2).cast("bigint") * 3600 + part(3).cast("bigint") * 60 + part(4).cast("bigint")
    return F.when(t.rlike(DAY_SPAN_PATTERN), F.try_add(F.try_multiply(days, F.lit(86400)), clock))
