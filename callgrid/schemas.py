"""Fixed schemas of the inputs.

Reading with a declared schema keeps types stable (no inference pass, no
surprise `timestamp` versus `timestamp_ntz`) and lets Spark prune columns at
the scan.
"""

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _struct(("id", _L), ("phone_number", _L), ("user_name", _S), ("user_email", _S))

CELL_TOWERS = _struct(("id", _L), ("tower_name", _S), ("tower_location", _S))

CALLS = _struct(
    ("id", _L),
    ("caller_user_id", _L),
    ("callee_user_id", _L),
    ("caller_tower_id", _L),
    ("callee_tower_id", _L),
    ("call_start_date_time", _TS),
    ("call_end_date_time", _TS),
    ("call_type", _S),
)

# Geo call feed: one row per exported call, with coordinates and an integer duration.
CALL_RECORDS = _struct(
    ("call_id", _L),
    ("caller_user_name", _S),
    ("callee_user_name", _S),
    ("caller_tower_name", _S),
    ("callee_tower_name", _S),
    ("call_start_date_time", _TS),
    ("call_end_date_time", _TS),
    ("call_duration", _L),
    ("call_type", _S),
    ("caller_latitude", _D),
    ("caller_longitude", _D),
    ("callee_latitude", _D),
    ("callee_longitude", _D),
)

# Flat call feed as it lands from CSV: every column is text.
FLAT_CALL_RECORDS = _struct(
    ("call_id", _S),
    ("caller_user_name", _S),
    ("callee_user_name", _S),
    ("caller_tower_name", _S),
    ("callee_tower_name", _S),
    ("call_start_date_time", _S),
    ("call_end_date_time", _S),
    ("call_duration", _S),
    ("call_type", _S),
)

# Typed flat records after ingestion.
FLAT_TYPED = _struct(
    ("call_id", _L),
    ("caller_user_name", _S),
    ("callee_user_name", _S),
    ("caller_tower_name", _S),
    ("callee_tower_name", _S),
    ("call_start_date_time", _TS),
    ("call_end_date_time", _TS),
    ("call_duration", _L),
    ("call_type", _S),
)

TABLES = {
    "users": USERS,
    "cell_towers": CELL_TOWERS,
    "calls": CALLS,
    "call_records": CALL_RECORDS,
    "flat_call_records": FLAT_CALL_RECORDS,
}
