"""DuckDB SQL for the expected output of each query in ``streams`` after its final micro-batch."""

from kerbside.queries.dashboard_sql import operator_board_sql
from kerbside.queries.feed_sql import (
    DECODE_POSITIONS,
    SCAN_FEED_FILES,
    USABLE_TRANSMISSIONS,
)
from kerbside.queries.stores_sql import (
    CAPTURE_RUN,
    COMPACT_POSITIONS,
    KEEP_LAST_METRICS,
    retain_recent_sql,
)
from kerbside.queries.vehicles_sql import BUS_COUNTS, runs, build_tracks_sql

STREAM_CAPTURE_RUN = CAPTURE_RUN

STREAM_POSITIONS = retain_recent_sql(f"({DECODE_POSITIONS})", 168)

STREAM_METRICS = f"SELECT * EXCLUDE (capture_id), capture_id FROM ({KEEP_LAST_METRICS})"

STREAM_WINDOW_ACTIVITY = f"""
SELECT operator_id, {BUS_COUNTS} FROM ({retain_recent_sql(f"({DECODE_POSITIONS})", 1)}) GROUP BY ALL
"""

STREAM_FILE_INTAKE = f"""
SELECT date_trunc('hour', landed_ts) AS hour_ts, status,
       count(*) AS files,
       coalesce(sum(records), 0)::BIGINT AS records
FROM ({SCAN_FEED_FILES}) AS scanned JOIN feed_files USING (capture_id)
GROUP BY ALL
"""

STREAM_SLIDING_ACTIVITY = f"""
SELECT window_end, operator_id, {BUS_COUNTS}
FROM (
    SELECT *,
           unnest(generate_series(
               time_bucket(INTERVAL 10 MINUTES, snapshot_ts),
               snapshot_ts + INTERVAL 1 HOUR,
               INTERVAL 10 MINUTES)) AS window_end
    FROM stored_positions)
WHERE window_end >= snapshot_ts
GROUP BY ALL
"""

STREAM_VEHICLE_STATE = """
SELECT plate, snapshot_ts, operator_id, service_id, lat, lon, state,
       min(snapshot_ts) OVER (PARTITION BY plate) AS first_seen_ts,
       max(snapshot_ts) FILTER (state = 'moving') OVER (PARTITION BY plate) AS last_moving_ts
FROM stored_positions
WHERE plate <> ''
QUALIFY row_number() OVER (
    PARTITION BY plate ORDER BY snapshot_ts DESC, capture_id DESC, record_pos DESC) = 1
"""

_IS_STALLED = "state <> 'moving' AND service_id <> '' AND direction <> ''"

STREAM_STALL_ALERTS = f"""
SELECT plate, start_ts, snapshot_ts AS alert_ts, operator_id, service_id
FROM (
    SELECT *, min(snapshot_ts) OVER (PARTITION BY plate, run) AS start_ts
    FROM ({runs(build_tracks_sql(), _IS_STALLED)})
    WHERE {_IS_STALLED})
WHERE snapshot_ts >= start_ts + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (PARTITION BY plate, run ORDER BY snapshot_ts) = 1
"""

STREAM_OPERATOR_BOARD = operator_board_sql("metrics_history")

STREAM_GPS_DEDUP = f"""
SELECT capture_id, operator_id,
       count(*) AS transmissions,
       count(*) FILTER (NOT is_late AND copy_no = 1) AS passed,
       count(*) FILTER (NOT is_late AND copy_no > 1) AS duplicates,
       count(*) FILTER (is_late) AS late,
       max(gps_ts) FILTER (NOT is_late AND copy_no = 1) AS newest_passed_ts
FROM (
    SELECT sent.*, gps_ts < landed_ts - INTERVAL 60 MINUTES AS is_late,
           row_number() OVER (
               PARTITION BY plate, gps_ts, is_late
               ORDER BY landed_ts, capture_id, record_pos, k) AS copy_no
    FROM ({USABLE_TRANSMISSIONS}) AS sent JOIN feed_snapshots USING (capture_id))
GROUP BY ALL
"""

STREAM_SILENCE_ALERTS = f"""
SELECT plate, snapshot_ts AS last_seen_ts, operator_id, service_id, lat, lon,
       lead(snapshot_ts) OVER (PARTITION BY plate ORDER BY snapshot_ts) AS resumed_ts
FROM ({build_tracks_sql()})
QUALIFY service_id <> '' AND direction <> ''
    AND coalesce(resumed_ts, (SELECT max(snapshot_ts) FROM stored_positions))
        > snapshot_ts + INTERVAL 30 MINUTES
"""

_FAILURES = f"""
SELECT status, landed_ts AS snapshot_ts, count(*) AS files
FROM ({SCAN_FEED_FILES}) AS scanned JOIN feed_files USING (capture_id)
WHERE status <> 'ok'
GROUP BY status, landed_ts
"""

STREAM_FEED_OUTAGES = f"""
SELECT status, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts,
       sum(files)::BIGINT AS files,
       end_ts >= (SELECT max(landed_ts) FROM feed_files) - INTERVAL 15 MINUTES AS ongoing
FROM ({runs(_FAILURES, "true", "15 MINUTES", key="status")})
GROUP BY status, run
"""

STREAM_STORE_RECONCILIATION = f"""
WITH counted AS (
    SELECT snapshot_ts, operator_id,
           count(*) AS position_total, count(*) FILTER (state = 'moving') AS position_moving
    FROM ({COMPACT_POSITIONS}) GROUP BY ALL),
recorded AS (FROM metrics_history WHERE level = 'operator')
SELECT snapshot_ts, operator_id,
       CASE WHEN total_buses IS NULL THEN 'no_metrics'
            WHEN position_total IS NULL THEN 'no_positions'
            ELSE 'count_mismatch' END AS problem,
       position_total, position_moving, total_buses AS history_total, moving_buses AS history_moving
FROM counted FULL JOIN recorded USING (snapshot_ts, operator_id)
WHERE (position_total IS DISTINCT FROM total_buses OR position_moving IS DISTINCT FROM moving_buses)
  AND snapshot_ts >= (SELECT min(snapshot_ts) FROM stored_positions)
"""
