"""Each job that has a reference SQL constant returns the same rows as DuckDB.

A job ``name`` in a ``callgrid.plans`` module is paired with the module's
``NAME_SQL`` constant.  The comparison runs on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from tests.compare import check_against_sql

MODULES = [
    "callgrid.plans.record_reports",
    "callgrid.plans.star_reports",
    "callgrid.plans.feed_text",
    "callgrid.plans.marts",
    "callgrid.plans.star_tables",
    "callgrid.plans.models",
    "callgrid.streaming.calls",
    "callgrid.plans.incremental",
    "callgrid.plans.graph_jobs",
    "callgrid.plans.subscriber_reports",
]


def _pairs():
    for module_name in MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=f"{module_name.rsplit('.', 1)[-1]}.{job.__name__}")


PAIRS = list(_pairs())


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", PAIRS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    check_against_sql(job(spark, odd), sql, odd)
