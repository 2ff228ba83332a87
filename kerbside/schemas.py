"""Schemas and shared constants for all inputs and stores.

An *operator* is a bus company, a *service* is a route and a *plate* identifies a bus. A *snapshot*
is one poll of the feed and a *capture* is one response to it; ``capture_id`` increases with arrival
order. All timestamps are timezone-naive wall-clock values.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MOVING = "moving"
AT_STOP = "at_stop"
STOPPED = "stopped"

OPERATOR_LEVEL = "operator"
SERVICE_LEVEL = "service"

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


# A raw feed response. The HTTP status is null if the request timed out.
RESPONSES = _build_schema(
    capture_id=_LONG, landed_ts=_TIME, http_status=_INT, body=_TEXT
)

# A parsed response. The last two columns use the feed's own keys: snapshot time and bus records.
CAPTURES = _build_schema(
    capture_id=_LONG, landed_ts=_TIME, fecha_consulta=_TEXT, posiciones=ArrayType(_TEXT)
)

POSITIONS = _build_schema(
    capture_id=_LONG,
    record_pos=_INT,
    snapshot_ts=_TIME,
    plate=_TEXT,
    operator_id=_LONG,
    service_id=_TEXT,
    direction=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    speed_now=_DOUBLE,
    speed_max=_DOUBLE,
    speed_min=_DOUBLE,
    speed_avg=_DOUBLE,
    state=_TEXT,
    age_min=_DOUBLE,
)

# Identifies a feed record and defines arrival order. Positions with the same key are duplicates.
RECORD_KEY = ["capture_id", "record_pos"]

METRICS = _build_schema(
    snapshot_ts=_TIME,
    operator_id=_LONG,
    level=_TEXT,
    service_id=_TEXT,
    total_buses=_LONG,
    moving_buses=_LONG,
    idle_buses=_LONG,
    moving_pct=_DOUBLE,
)

METRIC_KEY = ["snapshot_ts", "operator_id", "level", "service_id"]

# The history store also records each row's source capture, which is null for imported rows.
STORED_METRICS = _build_schema(*METRICS, capture_id=_LONG)

OPERATOR_NAMES = _build_schema(operator_id=_LONG, operator_name=_TEXT)

SERVICE_CATALOG = _build_schema(row_no=_LONG, service_id=_TEXT, operator_name=_TEXT)

DASHBOARD_VIEWS = _build_schema(
    view_id=_LONG, as_of=_TIME, lookback_hours=_INT, operator_ids=ArrayType(_LONG)
)
