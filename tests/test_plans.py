"""Plan properties: no Python evaluation, and global orderings spread over tasks."""

import contextlib
import io

import pytest

from callgrid.operators import users
from callgrid.operators.ordering import rank_descending, row_positions
from callgrid.plans import feed_text, marts, record_reports, star_reports


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [
    record_reports.hourly_load,
    record_reports.cleaning_summary,
    record_reports.duration_per_user,
    record_reports.user_rank,
    record_reports.user_row_number,
    record_reports.tower_usage_geo,
    record_reports.duration_kde,
    record_reports.approx_duration_quantiles,
    star_reports.call_details,
    star_reports.tower_usage,
    star_reports.fk_orphans,
    star_reports.constraint_audit,
    star_reports.daily_tower_load,
    feed_text.interval_to_seconds,
    feed_text.compose_timestamp,
    marts.processed_call_records,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_ordering_has_no_single_partition_window(spark, sf001):
    totals = users.per_user_totals(record_reports.usable(spark, sf001))
    numbered = row_positions(totals, [("total_call_duration", False), ("caller_user_name", True)], ranges=6)
    ranked = rank_descending(totals, "total_call_duration", ranges=6)
    for df in (numbered, ranked):
        assert "SinglePartition" not in plan_text(df)


def test_cleaning_filters_reach_the_scan(spark, sf001):
    text = plan_text(record_reports.clean(spark, sf001))
    assert "PushedFilters: [IsNotNull(call_id)" in text
