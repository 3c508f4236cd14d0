"""Column expressions built only from Spark's built-in functions.

All time helpers work on ``timestamp_ntz`` wall-clock values and are written
so the session time zone cannot shift them (``date_format`` and
``timestampdiff`` on ``timestamp_ntz`` are avoided for that reason).
"""
