"""Text parsers agree with plain-Python parsers on generated text (made up for the test)."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from callgrid.functions import intervals
from callgrid.functions import time as T

SPAN = re.compile(r"(-?[0-9]+) days ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")


def python_span(text):
    if text is None:
        return None
    m = SPAN.fullmatch(text)
    if not m:
        return None
    d, h, mi, s = (int(g) for g in m.groups())
    return d * 86400 + h * 3600 + mi * 60 + s


def python_timestamp(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
spans = st.one_of(
    st.builds(lambda d, h, m, s: f"{d} days {h}:{m}:{s}", st.integers(-400, 400), digits, digits, digits),
    st.builds(lambda h, m, s: f"{h}:{m}:{s}", digits, digits, digits),
    st.text(alphabet="0123456789 days:-", max_size=18),
    st.none(),
)
stamps = st.one_of(
    st.builds(
        lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(1, 9999), st.integers(0, 14), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
    st.text(alphabet="0123456789-: /T", max_size=21),
    st.none(),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(spans, min_size=1, max_size=60))
def test_span_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(intervals.span_text_to_seconds("t")).collect()]
    assert got == [python_span(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=60))
def test_strict_timestamp_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(T.strict_timestamp("t")).collect()]
    assert got == [python_timestamp(t) for t in texts]
