"""Reports over the geo call feed (``call_records``).

The feed is cleaned the way the published marts clean it: exact repeats kept
once, rows with any null or NaN dropped; user and tower reports also drop
negative durations ("usable" rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import time as T
from callgrid.operators import cleaning, stats, towers, traffic, users
from callgrid.operators.ordering import dense_ids
from callgrid.sources import tables

_RECORD_COLUMNS = (
    "call_id, caller_user_name, callee_user_name, caller_tower_name, callee_tower_name, "
    "call_start_date_time, call_end_date_time, call_duration, call_type, "
    "caller_latitude, caller_longitude, callee_latitude, callee_longitude"
)
_ALL_PRESENT = " AND ".join(f"{c.strip()} IS NOT NULL" for c in _RECORD_COLUMNS.split(","))
# NaN test by text form: this DuckDB build's isnan() misses some NaN values read from Parquet.
_NO_NAN = " AND ".join(
    f"CAST({c} AS VARCHAR) NOT ILIKE '%nan%'"
    for c in ("caller_latitude", "caller_longitude", "callee_latitude", "callee_longitude")
)

# Clean records: distinct rows without nulls or NaN.
CLEAN_RECORDS_SQL = f"SELECT DISTINCT * FROM call_records WHERE {_ALL_PRESENT} AND {_NO_NAN}"
# Clean records with a non-negative duration.
USABLE_RECORDS_SQL = f"SELECT * FROM ({CLEAN_RECORDS_SQL}) c WHERE call_duration >= 0"
# Per-caller totals over usable records.
USER_TOTALS_SQL = (
    "SELECT caller_user_name, CAST(sum(call_duration) AS BIGINT) AS total_call_duration "
    f"FROM ({USABLE_RECORDS_SQL}) u GROUP BY caller_user_name"
)
# The hourly mart over clean records.
HOURLY_MART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY call_start_hour) AS BIGINT) AS call_hour_id,
       call_start_hour, total_call_count, total_call_duration
FROM (SELECT CAST(hour(call_start_date_time) AS INTEGER) AS call_start_hour,
             CAST(count(*) AS BIGINT) AS total_call_count,
             CAST(sum(call_duration) AS BIGINT) AS total_call_duration
      FROM ({CLEAN_RECORDS_SQL}) c GROUP BY 1) h
"""
# The tower mart over usable records.
TOWER_MART_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY caller_tower_name) AS BIGINT) AS location_id,
       caller_tower_name, total_call_duration, total_users,
       first_loc.call_id_lat AS caller_latitude, first_loc.call_id_lon AS caller_longitude
FROM (SELECT caller_tower_name,
             CAST(sum(call_duration) AS BIGINT) AS total_call_duration,
             CAST(count(*) AS BIGINT) AS total_users,
             min({{'k1': call_id, 'k2': caller_latitude, 'k3': caller_longitude,
                  'call_id_lat': caller_latitude, 'call_id_lon': caller_longitude}}) AS first_loc
      FROM ({USABLE_RECORDS_SQL}) u GROUP BY caller_tower_name) t
"""


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo call feed as stored."""
    return tables.call_records(spark, data_dir)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo feed cleaned: exact repeats once, rows with a null or NaN dropped."""
    return cleaning.clean_records(records(spark, data_dir))


def usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean records with a duration of zero or more."""
    return cleaning.nonnegative_duration(clean(spark, data_dir))


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart over clean records."""
    return traffic.hourly_load(clean(spark, data_dir))


def tower_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tower mart over usable records."""
    return towers.tower_usage_geo(usable(spark, data_dir))


# ---------------------------------------------------------------- cleaning

DROP_NULL_ROWS_SQL = f"SELECT * FROM call_records WHERE {_ALL_PRESENT} AND {_NO_NAN}"
DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM call_records"
NONNEGATIVE_DURATION_SQL = "SELECT * FROM call_records WHERE call_duration >= 0"


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records without any null, or NaN coordinate; repeats kept."""
    return cleaning.drop_null_rows(records(spark, data_dir))


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each call record that repeats exactly in every column."""
    return cleaning.drop_duplicate_rows(records(spark, data_dir))


def nonnegative_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records with a duration of zero or more."""
    return cleaning.nonnegative_duration(records(spark, data_dir))


CLEANING_SUMMARY_SQL = f"""
WITH s AS (
  SELECT 'input' AS step, 1 AS position, (SELECT count(*) FROM call_records) AS row_count
  UNION ALL SELECT 'deduplicated', 2, (SELECT count(*) FROM (SELECT DISTINCT * FROM call_records) d)
  UNION ALL SELECT 'non_null', 3, (SELECT count(*) FROM ({CLEAN_RECORDS_SQL}) c)
  UNION ALL SELECT 'nonnegative', 4, (SELECT count(*) FROM ({USABLE_RECORDS_SQL}) u))
SELECT step, CAST(position AS INTEGER) AS position, CAST(row_count AS BIGINT) AS row_count,
       CAST(coalesce(lag(row_count) OVER (ORDER BY position) - row_count, 0) AS BIGINT) AS removed
FROM s
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step of the geo feed, as a data-quality summary."""
    return cleaning.cleaning_summary(records(spark, data_dir))


# ---------------------------------------------------------------- per-row functions

CALL_HOURS_SQL = """
SELECT call_id, CAST(hour(call_start_date_time) AS INTEGER) AS call_start_hour,
       CAST(hour(call_end_date_time) AS INTEGER) AS call_end_hour
FROM call_records
"""
CALL_END_FROM_DURATION_SQL = """
SELECT call_id, call_start_date_time + to_seconds(call_duration) AS call_end_date_time FROM call_records
"""


def call_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end hour of day of every call record."""
    r = records(spark, data_dir)
    return r.select(
        "call_id",
        T.hour_of_day("call_start_date_time").alias("call_start_hour"),
        T.hour_of_day("call_end_date_time").alias("call_end_hour"),
    )


def call_end_from_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's end recomputed as its start plus its duration in seconds."""
    r = records(spark, data_dir)
    return r.select("call_id", T.end_from_duration("call_start_date_time", "call_duration").alias("call_end_date_time"))


# ---------------------------------------------------------------- hourly and trends

HOURLY_LOAD_SQL = HOURLY_MART_SQL
HOURLY_STATS_SQL = """
SELECT CAST(hour(call_start_date_time) AS INTEGER) AS call_hour,
       CAST(count(call_duration) AS BIGINT) AS total_calls,
       CAST(sum(call_duration) AS BIGINT) AS total_call_duration
FROM call_records GROUP BY 1
"""
HOURLY_REAGGREGATE_SQL = f"""
SELECT call_start_hour, CAST(sum(total_call_count) AS BIGINT) AS total_calls,
       CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration
FROM ({HOURLY_MART_SQL}) m GROUP BY call_start_hour
"""
DAILY_TREND_SQL = f"""
SELECT CAST(call_start_date_time AS DATE) AS call_date, CAST(count(*) AS BIGINT) AS total_calls,
       CAST(sum(call_duration) AS BIGINT) AS total_call_duration
FROM ({CLEAN_RECORDS_SQL}) c GROUP BY 1
"""
MONTHLY_TREND_SQL = f"""
SELECT strftime(call_start_date_time, '%Y-%m') AS call_month, CAST(count(*) AS BIGINT) AS total_calls,
       CAST(sum(call_duration) AS BIGINT) AS total_call_duration
FROM ({CLEAN_RECORDS_SQL}) c GROUP BY 1
"""
ORDERED_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY call_date) AS INTEGER) AS position, call_date, total_calls, total_call_duration
FROM ({DAILY_TREND_SQL}) d
"""
PEAK_THRESHOLD_SQL = f"SELECT CAST(quantile_disc(total_call_count, 0.9) AS BIGINT) AS threshold FROM ({HOURLY_MART_SQL}) m"
PEAK_HOUR_LABEL_SQL = f"""
SELECT m.*, CAST(CASE WHEN m.total_call_count > t.threshold THEN 1 ELSE 0 END AS INTEGER) AS peak_hour
FROM ({HOURLY_MART_SQL}) m, ({PEAK_THRESHOLD_SQL}) t
"""
BUSIEST_HOUR_SQL = f"""
SELECT call_start_hour, total_call_count, total_call_duration FROM ({HOURLY_MART_SQL}) m
WHERE total_call_count = (SELECT max(total_call_count) FROM ({HOURLY_MART_SQL}) x)
"""


def hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per start hour of the clean feed: the busiest-hour mart."""
    return hourly_mart(spark, data_dir)


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start hour of the raw feed: calls with a recorded duration and their total."""
    return traffic.hourly_stats(records(spark, data_dir))


def hourly_reaggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart's counts and durations summed per hour, for the hourly report."""
    return traffic.hourly_reaggregate(hourly_mart(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per calendar day of call start."""
    return traffic.daily_trend(clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and talk time per calendar month of call start."""
    return traffic.monthly_trend(clean(spark, data_dir))


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily trend in date order with positions: the data behind its line chart."""
    return traffic.ordered_series(traffic.daily_trend(clean(spark, data_dir)), "call_date")


def peak_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 90th percentile of hourly call counts, the cut-off for peak hours."""
    return traffic.peak_threshold(hourly_mart(spark, data_dir))


def peak_hour_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly mart with ``peak_hour`` set for hours strictly above the threshold."""
    return traffic.peak_hour_label(hourly_mart(spark, data_dir))


def busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour (or tied hours) carrying the most calls."""
    return traffic.busiest_hours(hourly_mart(spark, data_dir))


# ---------------------------------------------------------------- users

DURATION_PER_USER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY caller_user_name) AS BIGINT) AS id, caller_user_name, total_call_duration
FROM ({USER_TOTALS_SQL}) t
"""
USER_STATS_SQL = f"""
SELECT caller_user_name, CAST(sum(call_duration) AS BIGINT) AS total_call_duration,
       avg(call_duration) AS avg_call_duration, CAST(count(*) AS BIGINT) AS total_calls
FROM ({USABLE_RECORDS_SQL}) u GROUP BY caller_user_name
"""
USER_RANK_SQL = f"""
SELECT caller_user_name, total_call_duration,
       CAST(rank() OVER (ORDER BY total_call_duration DESC) AS BIGINT) AS rank
FROM ({USER_TOTALS_SQL}) t
"""
USER_ROW_NUMBER_SQL = f"""
SELECT caller_user_name, total_call_duration,
       CAST(row_number() OVER (ORDER BY total_call_duration DESC, caller_user_name) AS BIGINT) AS rank
FROM ({USER_TOTALS_SQL}) t
"""
_RANKED_USERS_SQL = f"""
SELECT id, caller_user_name, total_call_duration,
       CAST(rank() OVER (ORDER BY total_call_duration DESC) AS BIGINT) AS rank
FROM ({DURATION_PER_USER_SQL}) d
"""
HIGH_VALUE_USERS_SQL = f"SELECT * FROM ({_RANKED_USERS_SQL}) r WHERE rank <= 100"
LOW_USAGE_USERS_SQL = f"SELECT * FROM ({_RANKED_USERS_SQL}) r WHERE rank > 100"
TOP_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_call_duration DESC, caller_user_name) AS INTEGER) AS position,
       caller_user_name, total_call_duration, avg_call_duration, total_calls
FROM ({USER_STATS_SQL}) s
ORDER BY total_call_duration DESC, caller_user_name LIMIT 20
"""
USER_SEGMENTS_REPORT_SQL = f"""
SELECT CASE WHEN rank <= 100 THEN 'high_value' ELSE 'low_usage' END AS segment,
       CAST(count(*) AS BIGINT) AS users, CAST(sum(total_calls) AS BIGINT) AS calls,
       CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration,
       min(total_call_duration) AS min_total, max(total_call_duration) AS max_total
FROM (SELECT *, rank() OVER (ORDER BY total_call_duration DESC) AS rank FROM ({USER_STATS_SQL}) s) r
GROUP BY 1
"""
DURATION_STATS_SQL = f"""
SELECT CAST(count(total_call_duration) AS BIGINT) AS users, avg(total_call_duration) AS mean,
       stddev_samp(total_call_duration) AS stddev, var_samp(total_call_duration) AS variance
FROM ({USER_TOTALS_SQL}) t
"""
DURATION_HISTOGRAM_SQL = f"""
WITH t AS ({USER_TOTALS_SQL}),
s AS (SELECT min(total_call_duration) AS lo, max(total_call_duration) AS hi, count(*) AS n FROM t),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 0
                  ELSE least(29, ((t.total_call_duration - s.lo) * 30) // (s.hi - s.lo)) END AS bin
      FROM t, s),
c AS (SELECT bin, count(*) AS users FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
       s.lo + g.bin * (s.hi - s.lo) / 30.0 AS lower_edge,
       s.lo + (g.bin + 1) * (s.hi - s.lo) / 30.0 AS upper_edge,
       CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM range(30) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin
WHERE s.n > 0
"""
DURATION_KDE_SQL = f"""
WITH t AS ({USER_TOTALS_SQL}),
s AS (SELECT count(*) AS n, stddev_samp(total_call_duration) AS sd, min(total_call_duration) AS lo,
             max(total_call_duration) AS hi, count(DISTINCT total_call_duration) AS d FROM t),
g AS (SELECT i AS point, s.lo + i * (s.hi - s.lo) / 199.0 AS x, s.sd * pow(s.n, -0.2) AS h, s.n AS n
      FROM range(200) r(i), s WHERE s.d >= 2)
SELECT CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - t.total_call_duration) / g.h) * ((g.x - t.total_call_duration) / g.h)))
         / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, t GROUP BY g.point, g.x, g.h, g.n
"""


def duration_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total talk time per caller name, with ids in name order."""
    return users.duration_per_user(usable(spark, data_dir))


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per caller: total and average duration and number of calls."""
    return users.user_stats(usable(spark, data_dir))


def user_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All callers ranked by descending total talk time; ties share a rank."""
    return users.user_rank(users.per_user_totals(usable(spark, data_dir)))


def user_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """All callers numbered 1..n by descending total talk time, ties by name."""
    return users.user_row_number(users.per_user_totals(usable(spark, data_dir)))


def high_value_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers ranked in the top 100 by total talk time."""
    return users.high_value_users(users.ranked_users(usable(spark, data_dir)))


def low_usage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callers ranked below the top 100 by total talk time."""
    return users.low_usage_users(users.ranked_users(usable(spark, data_dir)))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 callers with the most talk time, for the report chart."""
    return users.top_users(users.user_stats(usable(spark, data_dir)))


def user_segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, calls and talk time in the high-value and low-usage segments."""
    return users.user_segments_report(usable(spark, data_dir))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and sample variance of per-user totals."""
    return stats.duration_stats(users.per_user_totals(usable(spark, data_dir)))


def duration_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of per-user totals (rank error at most 1%)."""
    return stats.median_total(users.per_user_totals(usable(spark, data_dir)))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of per-user totals, empty bins included."""
    return stats.duration_histogram(users.per_user_totals(usable(spark, data_dir)))


def duration_kde(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of per-user totals on 200 points."""
    return stats.duration_kde(users.per_user_totals(usable(spark, data_dir)))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of single-call duration."""
    return stats.approx_quantiles(usable(spark, data_dir))


# ---------------------------------------------------------------- towers

TOWER_USAGE_GEO_SQL = TOWER_MART_SQL
TOWER_STATS_SQL = f"""
SELECT caller_tower_name, CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration,
       CAST(sum(total_users) AS BIGINT) AS total_users
FROM ({TOWER_MART_SQL}) m GROUP BY caller_tower_name
"""
TOWER_GEO_STATS_SQL = f"""
SELECT caller_tower_name, caller_latitude, caller_longitude,
       CAST(sum(total_call_duration) AS BIGINT) AS total_call_duration, CAST(sum(total_users) AS BIGINT) AS total_users
FROM ({TOWER_MART_SQL}) m GROUP BY 1, 2, 3
"""
TOP_TOWERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_call_duration DESC, caller_tower_name) AS INTEGER) AS position,
       caller_tower_name, total_call_duration, total_users
FROM ({TOWER_STATS_SQL}) s ORDER BY total_call_duration DESC, caller_tower_name LIMIT 20
"""
TOWER_MAP_POINTS_SQL = f"""
SELECT caller_tower_name, caller_latitude, caller_longitude,
       6370997 * cos(radians(20)) * radians(caller_longitude - 79) AS x,
       6370997 * cos(radians(20)) * (ln(tan(pi() / 4 + radians(caller_latitude) / 2))
                                      - ln(tan(pi() / 4 + radians(5) / 2))) AS y,
       total_call_duration / 1000.0 AS size
FROM (SELECT * FROM ({TOWER_GEO_STATS_SQL}) g
      ORDER BY total_call_duration DESC, caller_tower_name, caller_latitude, caller_longitude LIMIT 100) h
WHERE caller_latitude BETWEEN 5 AND 10 AND caller_longitude BETWEEN 79 AND 82.5
"""
SURROGATE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY caller_tower_name) AS BIGINT) AS id, caller_tower_name
FROM (SELECT DISTINCT caller_tower_name FROM call_records WHERE caller_tower_name IS NOT NULL) t
"""


def tower_usage_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published tower mart: totals, representative location and dense id per tower name."""
    return tower_mart(spark, data_dir)


def tower_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tower mart re-aggregated per tower name, for the tower report."""
    return towers.tower_stats(tower_mart(spark, data_dir))


def tower_geo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tower totals keyed by name and location: the data behind the map."""
    return towers.tower_geo_stats(tower_mart(spark, data_dir))


def top_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 towers with the most talk time, for the tower bar chart."""
    return towers.top_towers(towers.tower_stats(tower_mart(spark, data_dir)))


def tower_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map coordinates and bubble sizes of the 100 busiest towers inside the map frame."""
    return towers.tower_map_points(towers.tower_geo_stats(tower_mart(spark, data_dir)))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 1-based ids for the distinct caller tower names of the feed."""
    names = records(spark, data_dir).where(F.col("caller_tower_name").isNotNull()).select("caller_tower_name").distinct()
    return dense_ids(names, ["caller_tower_name"]).select(F.col("id").cast("bigint"), "caller_tower_name")
