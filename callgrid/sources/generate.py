"""Synthetic star tables and call feeds, generated as Spark jobs.

Every column of row ``id`` is a function of (seed, id, column) only, through
a seeded md5 hash, so the output is the same under any partitioning or
executor count and can be regenerated at any size.  Integer ranges are
inclusive.  Names come from short word lists of our own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid import schemas
from callgrid.functions.hashing import unit_hash

# Word lists for generated names, towns and companies.
FIRST_NAMES = ["ada", "ben", "cora", "dev", "eli", "fay", "gus", "hana", "ivo", "jun", "kai", "lea", "milo", "nia", "omar", "pia"]
LAST_NAMES = ["adler", "brook", "cruz", "dale", "ennis", "ford", "gale", "hart", "ives", "joy", "keane", "lind", "moss", "nash"]
TOWNS = ["Alderton", "Brightwater", "Cedar Vale", "Dunmore", "Eastwick", "Fairhaven", "Glenrock", "Highbridge", "Ironford", "Juniper Bay"]
COMPANY_WORDS = ["Apex", "Beacon", "Crest", "Delta", "Ember", "Falcon", "Granite", "Harbor", "Summit", "Vertex"]
COMPANY_SUFFIXES = ["Telecom", "Networks", "Relay", "Signal Co", "Link", "Mobile", "and Sons", "Group"]
CALL_TYPES = ["incoming", "outgoing"]


def _u(seed: int, column: str) -> Column:
    return unit_hash(seed, "id", column)


def _pick(words: list[str], seed: int, column: str) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.floor(_u(seed, column) * len(words)) + 1).cast("int"))


def _between(lo: int, hi: int, seed: int, column: str) -> Column:
    return (F.lit(lo) + F.floor(_u(seed, column) * F.lit(hi - lo + 1))).cast("bigint")


def _start_time(seed: int, start: dt.date, end: dt.date) -> Column:
    seconds = int((dt.datetime.combine(end, dt.time()) - dt.datetime.combine(start, dt.time())).total_seconds())
    base = F.lit(f"{start.isoformat()} 00:00:00").cast("timestamp_ntz")
    return base + F.make_dt_interval(secs=_between(0, seconds - 1, seed, "start").cast("decimal(18,6)"))


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions)


def generate_users(spark: SparkSession, n: int, seed: int = 1, partitions: int | None = None) -> DataFrame:
    """Users with a ten-digit phone number, a name and an email."""
    first, last = _pick(FIRST_NAMES, seed, "first"), _pick(LAST_NAMES, seed, "last")
    return _ids(spark, n, partitions).select(
        F.col("id"),
        _between(1_000_000_000, 9_999_999_999, seed, "phone").alias("phone_number"),
        F.concat(first, F.lit(" "), last).alias("user_name"),
        F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.org")).alias("user_email"),
    ).to(schemas.USERS)


def generate_towers(spark: SparkSession, n: int, seed: int = 2, partitions: int | None = None) -> DataFrame:
    """Towers with a company-style name and a town."""
    name = F.concat(_pick(COMPANY_WORDS, seed, "word"), F.lit(" "), _pick(COMPANY_SUFFIXES, seed, "suffix"))
    return _ids(spark, n, partitions).select(
        "id", name.alias("tower_name"), _pick(TOWNS, seed, "town").alias("tower_location")
    ).to(schemas.CELL_TOWERS)


def generate_calls(
    spark: SparkSession,
    n: int,
    n_users: int,
    n_towers: int,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2027, 1, 1),
    seed: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Calls with uniform user and tower ids (self-calls allowed) lasting 10 to 3,600 s."""
    started = _start_time(seed, start, end)
    secs = _between(10, 3600, seed, "duration")
    return _ids(spark, n, partitions).select(
        "id",
        _between(1, n_users, seed, "caller").alias("caller_user_id"),
        _between(1, n_users, seed, "callee").alias("callee_user_id"),
        _between(1, n_towers, seed, "caller_tower").alias("caller_tower_id"),
        _between(1, n_towers, seed, "callee_tower").alias("callee_tower_id"),
        started.alias("call_start_date_time"),
        (started + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))).alias("call_end_date_time"),
        _pick(CALL_TYPES, seed, "type").alias("call_type"),
    ).to(schemas.CALLS)


def _record_core(n: int, seed: int, start: dt.date, end: dt.date, spark: SparkSession, partitions: int | None):
    started = _start_time(seed, start, end)
    secs = _between(10, 3600, seed, "duration")

    def person(role: str) -> Column:
        return F.concat(_pick(FIRST_NAMES, seed, f"{role}_first"), F.lit(" "), _pick(LAST_NAMES, seed, f"{role}_last"))

    def tower(role: str) -> Column:
        return F.concat(
            _pick(COMPANY_WORDS, seed, f"{role}_word"), F.lit(" "), _pick(COMPANY_SUFFIXES, seed, f"{role}_suffix")
        )

    return _ids(spark, n, partitions).select(
        "id",
        _between(1_000_000, 9_999_999, seed, "record_id").alias("call_id"),
        person("caller").alias("caller_user_name"),
        person("callee").alias("callee_user_name"),
        tower("caller").alias("caller_tower_name"),
        tower("callee").alias("callee_tower_name"),
        started.alias("call_start_date_time"),
        (started + F.make_dt_interval(secs=secs.cast("decimal(18,6)"))).alias("call_end_date_time"),
        secs.alias("call_duration"),
        _pick(CALL_TYPES, seed, "type").alias("call_type"),
    )


def generate_flat_records(
    spark: SparkSession,
    n: int,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2027, 1, 1),
    seed: int = 4,
    partitions: int | None = None,
) -> DataFrame:
    """Nine-column flat records, all text; the duration is the span end minus start
    written as ``D days HH:MM:SS``."""
    core = _record_core(n, seed, start, end, spark, partitions)
    d = F.col("call_duration")
    span = F.format_string("%d days %02d:%02d:%02d", F.floor(d / 86400), F.floor(d % 86400 / 3600), F.floor(d % 3600 / 60), d % 60)

    def ts(c: str) -> Column:
        return F.substring(F.col(c).cast("string"), 1, 19)

    return core.select(
        F.col("call_id").cast("string").alias("call_id"),
        "caller_user_name",
        "callee_user_name",
        "caller_tower_name",
        "callee_tower_name",
        ts("call_start_date_time").alias("call_start_date_time"),
        ts("call_end_date_time").alias("call_end_date_time"),
        span.alias("call_duration"),
        "call_type",
    ).to(schemas.FLAT_CALL_RECORDS)


def generate_geo_records(
    spark: SparkSession,
    n: int,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2027, 1, 1),
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Thirteen-column geo records: integer duration, latitude 5.9-9.9, longitude 79.4-81.9."""
    core = _record_core(n, seed, start, end, spark, partitions)

    def scaled(lo: float, hi: float, column: str) -> Column:
        return F.lit(lo) + _u(seed, column) * F.lit(hi - lo)

    return core.select(
        "call_id",
        "caller_user_name",
        "callee_user_name",
        "caller_tower_name",
        "callee_tower_name",
        "call_start_date_time",
        "call_end_date_time",
        "call_duration",
        "call_type",
        scaled(5.9, 9.9, "caller_lat").alias("caller_latitude"),
        scaled(79.4, 81.9, "caller_lon").alias("caller_longitude"),
        scaled(5.9, 9.9, "callee_lat").alias("callee_latitude"),
        scaled(79.4, 81.9, "callee_lon").alias("callee_longitude"),
    ).to(schemas.CALL_RECORDS)
