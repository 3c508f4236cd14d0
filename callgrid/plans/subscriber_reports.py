"""Reports on how subscribers call, move and know one another, from the star tables.

Where a call was corrected, its latest version counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrid.operators import calling, clashes, movement, network
from callgrid.plans.incremental import UPSERT_CALL_CORRECTIONS_SQL, pick_latest_versions
from callgrid.session import work_root
from callgrid.sources import tables

_CALLS = f"current_calls AS ({UPSERT_CALL_CORRECTIONS_SQL})"
_SEEN = f"""{_CALLS}, seen AS (
  SELECT caller_user_id AS user_id, caller_tower_id AS tower_id, call_start_date_time AS seen_at FROM current_calls
  UNION SELECT callee_user_id, callee_tower_id, call_start_date_time FROM current_calls WHERE callee_tower_id IS NOT NULL)"""
_SECONDS = """CASE WHEN call_end_date_time >= call_start_date_time
  THEN CAST(trunc((epoch_us(call_end_date_time) - epoch_us(call_start_date_time)) / 1000000.0) AS BIGINT) ELSE 0 END"""

TOWER_PEAK_CONCURRENCY_SQL = f"""
WITH {_CALLS}, changes AS (
  SELECT caller_tower_id, call_start_date_time AS moment, 1 AS change FROM current_calls WHERE call_end_date_time > call_start_date_time
  UNION ALL SELECT caller_tower_id, call_end_date_time, -1 FROM current_calls WHERE call_end_date_time > call_start_date_time),
load AS (SELECT caller_tower_id, moment, CAST(sum(change) OVER (PARTITION BY caller_tower_id ORDER BY moment) AS BIGINT) AS calls FROM changes)
SELECT caller_tower_id, calls AS peak_calls, moment AS peak_start FROM load
QUALIFY row_number() OVER (PARTITION BY caller_tower_id ORDER BY calls DESC, moment) = 1
"""
TOWER_MOVEMENT_FLOWS_SQL = f"""
WITH {_SEEN}, steps AS (
  SELECT user_id, tower_id, lag(tower_id) OVER (PARTITION BY user_id ORDER BY seen_at, tower_id) AS last FROM seen)
SELECT last AS from_tower_id, tower_id AS to_tower_id, count(*) AS moves, count(DISTINCT user_id) AS users
FROM steps WHERE last <> tower_id GROUP BY 1, 2
"""
SUBSCRIBER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT caller_user_id AS u, date_trunc('month', call_start_date_time) AS m FROM calls),
known AS (
  SELECT m, EXISTS (SELECT 1 FROM active b WHERE b.u = a.u AND b.m < a.m) AS before,
         EXISTS (SELECT 1 FROM active b WHERE b.u = a.u AND b.m = a.m - INTERVAL 1 MONTH) AS directly FROM active a)
SELECT strftime(m, '%Y-%m') AS call_month, count(*) AS active_callers, count(*) FILTER (NOT before) AS new_callers,
       count(*) FILTER (directly) AS retained_callers, count(*) FILTER (before AND NOT directly) AS returning_callers,
       (SELECT count(*) FROM active b WHERE b.m = k.m - INTERVAL 1 MONTH
          AND NOT EXISTS (SELECT 1 FROM active c WHERE c.u = b.u AND c.m = k.m)) AS lapsed_callers
FROM known k GROUP BY m
"""
SUBSCRIBER_PROFILES_SQL = f"""
WITH {_CALLS}, sides AS (
  SELECT caller_user_id AS u, callee_user_id AS other, caller_tower_id AS tower, 1 AS placed, {_SECONDS} AS seconds, call_start_date_time AS moment FROM current_calls
  UNION ALL SELECT callee_user_id, caller_user_id, callee_tower_id, 0, {_SECONDS}, call_start_date_time FROM current_calls),
homes AS (
  SELECT u, tower FROM sides WHERE tower IS NOT NULL GROUP BY u, tower
  QUALIFY row_number() OVER (PARTITION BY u ORDER BY count(*) DESC, tower) = 1)
SELECT users.id AS user_id, any_value(user_name) AS user_name, count(*) FILTER (placed = 1) AS calls_placed, count(*) FILTER (placed = 0) AS calls_received,
       CAST(coalesce(sum(seconds) FILTER (placed = 1), 0) AS BIGINT) AS seconds_placed, CAST(coalesce(sum(seconds) FILTER (placed = 0), 0) AS BIGINT) AS seconds_received,
       count(DISTINCT other) FILTER (other <> users.id) AS contacts, any_value(homes.tower) AS home_tower_id, min(moment) AS first_call, max(moment) AS last_call
FROM users LEFT JOIN sides ON sides.u = users.id LEFT JOIN homes ON homes.u = users.id GROUP BY users.id
"""
CALLING_SESSIONS_SQL = f"""
WITH {_CALLS}, own AS (
  SELECT caller_user_id, callee_user_id, call_start_date_time AS s, {_SECONDS} AS seconds,
         CASE WHEN call_end_date_time >= call_start_date_time THEN call_end_date_time ELSE call_start_date_time END AS e FROM current_calls),
after AS (SELECT *, max(e) OVER (PARTITION BY caller_user_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy FROM own),
numbered AS (
  SELECT *, sum(CASE WHEN busy IS NULL OR s > busy + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
         OVER (PARTITION BY caller_user_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS session FROM after)
SELECT caller_user_id, min(s) AS session_start, max(e) AS session_end, count(*) AS calls, count(DISTINCT callee_user_id) AS callees,
       CAST(sum(seconds) AS BIGINT) AS talk_seconds
FROM numbered GROUP BY caller_user_id, session
"""
CALLEE_LAST_TOWER_SQL = f"""
WITH {_SEEN}, places AS (SELECT user_id, seen_at, max(tower_id) AS tower_id FROM seen GROUP BY 1, 2)
SELECT c.id AS call_id, c.callee_user_id, c.callee_tower_id, p.tower_id AS last_tower_id, p.seen_at AS last_seen
FROM current_calls c ASOF LEFT JOIN places p ON c.callee_user_id = p.user_id AND c.call_start_date_time > p.seen_at
"""
CLONED_SIM_ALERTS_SQL = f"""
WITH {_CALLS}, lasting AS (SELECT *, call_start_date_time AS s, call_end_date_time AS e FROM current_calls WHERE call_end_date_time > call_start_date_time),
placed AS (
  SELECT id, caller_user_id AS user_id, caller_tower_id AS tower_id, s, e FROM lasting
  UNION SELECT id, callee_user_id, callee_tower_id, s, e FROM lasting)
SELECT a.user_id, count(DISTINCT a.id) AS clashing_calls, min(greatest(a.s, b.s)) AS first_clash
FROM placed a JOIN placed b ON a.user_id = b.user_id AND a.id <> b.id AND a.tower_id <> b.tower_id AND a.s < b.e AND b.s < a.e
GROUP BY a.user_id
"""
CONTACT_TRIANGLES_SQL = """
WITH links AS (
  SELECT caller_user_id AS a, callee_user_id AS b FROM calls WHERE caller_user_id <> callee_user_id
  UNION SELECT callee_user_id, caller_user_id FROM calls WHERE caller_user_id <> callee_user_id),
triangles AS (
  SELECT x.a, count(*) // 2 AS n FROM links x JOIN links y ON x.b = y.a JOIN links z ON y.b = z.a AND z.b = x.a GROUP BY x.a),
degrees AS (SELECT a, count(*) AS n FROM links GROUP BY a)
SELECT d.a AS user_id, d.n AS contacts, coalesce(t.n, 0) AS triangles,
       CASE WHEN d.n > 1 THEN 2.0 * coalesce(t.n, 0) / (d.n * (d.n - 1)) END AS cohesion
FROM degrees d LEFT JOIN triangles t ON t.a = d.a
"""


def _current_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every call, stored since the reports read it more than once."""
    work_root(spark)
    return pick_latest_versions(tables.calls(spark, data_dir)).checkpoint()


def _sightings(calls: DataFrame) -> DataFrame:
    return movement.sightings(calls).checkpoint()


def tower_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most calls that each caller tower carried at one moment, and when, to size its capacity."""
    return calling.peak_concurrency(_current_calls(spark, data_dir))


def tower_movement_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers' moves from tower to tower, for planning the network."""
    return movement.movement_flows(_sightings(_current_calls(spark, data_dir)))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, retained, returning and lapsed callers of each month, to watch churn."""
    return calling.monthly_retention(tables.calls(spark, data_dir))


def subscriber_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each subscriber calls, with whom and from where."""
    return calling.subscriber_profiles(tables.users(spark, data_dir), _current_calls(spark, data_dir))


def calling_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each caller's bursts of calls, which tell automatic diallers from people."""
    return calling.calling_sessions(_current_calls(spark, data_dir))


def callee_last_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each call's callee was last seen before, to choose where to page first."""
    calls = _current_calls(spark, data_dir)
    return movement.last_seen_before_call(calls, _sightings(calls))


def cloned_sim_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers on calls at two towers at one moment, whose SIM card may have been cloned."""
    return clashes.tower_clashes(_current_calls(spark, data_dir))


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each subscriber's contacts know one another, which tells circles from hubs."""
    work_root(spark)
    return network.contact_triangles(tables.calls(spark, data_dir))


def subscriber_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each subscriber is in the call network, to choose whom to win or keep."""
    work_root(spark)
    return network.influence(tables.calls(spark, data_dir))


def frequent_tower_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of towers that several subscribers pass in one order within a day."""
    work_root(spark)
    return movement.frequent_paths(movement.sightings(pick_latest_versions(tables.calls(spark, data_dir))))
