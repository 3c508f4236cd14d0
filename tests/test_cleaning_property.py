"""Cleaning agrees with plain Python on generated feeds (made up for the test)."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from callgrid.operators import cleaning

SCHEMA = "k bigint, name string, v double, d bigint"

rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.sampled_from(["a", "A", " a", "", None]),
        st.sampled_from([0.0, 1.5, float("nan"), None]),
        st.sampled_from([-5, 0, 7, None]),
    ),
    max_size=40,
).flatmap(lambda base: st.just(base + base[: len(base) // 3]))


def _key(row):
    # NaN never equals itself in Python; compare it by a marker instead.
    return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in row)


def _complete(row):
    return all(x is not None and not (isinstance(x, float) and math.isnan(x)) for x in row)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_cleaning_matches_python(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    distinct = {_key(r): r for r in data}
    got = sorted((_key(tuple(r)) for r in cleaning.drop_duplicate_rows(df).collect()), key=repr)
    assert got == sorted(distinct, key=repr)
    kept = sorted((_key(tuple(r)) for r in cleaning.drop_null_rows(df).collect()), key=repr)
    assert kept == sorted((_key(r) for r in data if _complete(r)), key=repr)
    summary = {r["step"]: (r["row_count"], r["removed"]) for r in cleaning.cleaning_summary(
        df.withColumnRenamed("d", "call_duration")).collect()}
    n_clean = sum(1 for r in distinct.values() if _complete(r))
    n_usable = sum(1 for r in distinct.values() if _complete(r) and r[3] >= 0)
    assert summary["input"] == (len(data), 0)
    assert summary["deduplicated"] == (len(distinct), len(data) - len(distinct))
    assert summary["non_null"] == (n_clean, len(distinct) - n_clean)
    assert summary["nonnegative"] == (n_usable, n_clean - n_usable)
