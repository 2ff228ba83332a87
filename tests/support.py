"""Test data builders and result comparison helpers. All values are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbside import schemas
from kerbside.sources.dataset import TABLES, get_table_path

NOON = datetime(2026, 5, 8, 12)

_record_numbers = count()


def at(minutes=0, **more) -> datetime:
    """Return a timestamp offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **more)


def record(
    speeds=(30,),
    plate="BUS1",
    operator="2",
    service="101",
    gps=None,
    lat="-33.45",
    lon="-70.65",
) -> str:
    """Build a feed record with one transmission per speed."""
    gps = at(-1) if gps is None else gps
    time = gps if isinstance(gps, str) else f"{gps:%d-%m-%Y %H:%M:%S}"
    return ";".join(
        f"{time};{plate};{lat};{lon};{speed};x;{operator};{service};I;x;x;x"
        for speed in speeds
    )


def capture(capture_id, records, time=NOON) -> dict:
    """Build a parsed feed response."""
    timestamp_str = f"{time:%Y%m%d%H%M%S}" if isinstance(time, datetime) else time
    return dict(zip(schemas.CAPTURES.names, (capture_id, NOON, timestamp_str, records)))


def make_poll(capture_id, time, *buses: dict) -> dict:
    """Build a capture with one record per bus, all timestamped ``time``."""
    return capture(capture_id, [record(gps=time, **bus) for bus in buses], time)


def position(time=NOON, plate="BUS1", state="moving", **values) -> dict:
    """Build a stored position row. Its record key is unique unless overridden."""
    return {
        "capture_id": 1,
        "record_pos": next(_record_numbers),
        "snapshot_ts": time,
        "plate": plate,
        "operator_id": 2,
        "service_id": "101",
        "direction": "I",
        "lat": -33.45,
        "lon": -70.65,
        "speed_now": 20.0,
        "speed_max": 20.0,
        "speed_min": 20.0,
        "speed_avg": 20.0,
        "state": state,
        "age_min": 1.0,
    } | values


def make_metric(time, operator, total, moving, service=None, **values) -> dict:
    """Build a metrics history row: service-level if ``service`` is given, else operator-level."""
    return {
        "snapshot_ts": time,
        "operator_id": operator,
        "level": "operator" if service is None else "service",
        "service_id": service,
        "total_buses": total,
        "moving_buses": moving,
        "idle_buses": total - moving,
        "moving_pct": round(moving / total * 100 * 10) / 10 if total else 0.0,
    } | values


def frame(spark, rows, schema):
    """Create a DataFrame from dictionaries or tuples."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def positions(spark, rows):
    return frame(spark, rows, schemas.POSITIONS)


def write_parquet(path, rows, schema) -> str:
    """Write ``rows`` as one Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def _to_arrow_table(rows, schema) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_table_path(data_dir, table)}'"
        )
    return connection


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(row) for row in selected_df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last since they may have rounding errors."""

    def sort_key(row):
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, tolerating float error from summation order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
