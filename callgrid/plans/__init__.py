"""End-to-end jobs.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Jobs that publish or load data write under the session's shared
work folder (see :mod:`callgrid.session`) and return what they wrote, read
back.  Where plain SQL can state a job's result, the module keeps that SQL
beside the job as a constant named ``<JOB>_SQL`` (DuckDB dialect, over views
named like the input tables); the tests compare the two.
"""
