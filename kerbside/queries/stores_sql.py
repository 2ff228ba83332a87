"""DuckDB SQL equivalents of the queries in ``stores``."""

from kerbside.queries.feed_sql import (
    DECODE_POSITIONS,
    FLEET_METRICS,
    SCAN_SNAPSHOTS,
    fleet_metrics_sql,
    decode_positions_sql,
)


def retain_recent_sql(relation: str, hours: int) -> str:
    """Build SQL that filters ``relation`` to rows within ``hours`` of its latest snapshot."""
    return f"""
    SELECT * FROM {relation} QUALIFY snapshot_ts >= max(snapshot_ts) OVER () - INTERVAL {hours} HOURS
    """


def _latest_per_key_sql(metrics_sql: str) -> str:
    return f"""
    SELECT * FROM ({metrics_sql})
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_ts, operator_id, level, service_id
        ORDER BY capture_id DESC NULLS LAST) = 1
    """


def _upsert_history_sql(metrics_sql: str) -> str:
    union_sql = (
        f"SELECT * FROM metrics_history UNION ALL BY NAME SELECT * FROM ({metrics_sql})"
    )
    return f"SELECT * EXCLUDE (capture_id) FROM ({_latest_per_key_sql(union_sql)})"


_STORED_AND_NEW_POSITIONS = f"""(
    SELECT * FROM stored_positions
    UNION ALL
    SELECT * FROM ({DECODE_POSITIONS}) AS decoded
    ANTI JOIN stored_positions USING (capture_id, record_pos)
)"""

INGEST_POSITIONS = f"""
SELECT *, snapshot_ts::DATE AS snapshot_date FROM ({retain_recent_sql(_STORED_AND_NEW_POSITIONS, 168)})
"""

INGEST_METRICS = _upsert_history_sql(FLEET_METRICS)

CAPTURE_RUN = f"""
WITH positions AS MATERIALIZED (
    {retain_recent_sql(_STORED_AND_NEW_POSITIONS, 168)} OR NOT EXISTS ({DECODE_POSITIONS})),
history AS MATERIALIZED ({INGEST_METRICS}),
last_hour AS MATERIALIZED ({retain_recent_sql("positions", 1)}),
newest AS (SELECT * FROM ({retain_recent_sql("history", 0)}) WHERE level = 'operator'),
operators AS (SELECT operator_id AS id FROM positions UNION SELECT operator_id FROM history)
SELECT id AS operator_id,
       (SELECT count(*) FROM positions WHERE operator_id = id) AS position_rows,
       (SELECT count(*) FROM history WHERE operator_id = id) AS history_rows,
       (SELECT count(DISTINCT plate) FROM last_hour WHERE operator_id = id) AS unique_buses,
       (SELECT count(DISTINCT plate) FROM last_hour
        WHERE operator_id = id AND state = 'moving') AS active_buses,
       total_buses, moving_buses, moving_pct
FROM operators LEFT JOIN newest ON newest.operator_id = id
"""

BACKFILL_HISTORY_FROM_FILES = _upsert_history_sql(
    fleet_metrics_sql(f"({decode_positions_sql(f'({SCAN_SNAPSHOTS})')})")
)

EXPIRE_POSITIONS = """
SELECT snapshot_ts::DATE AS snapshot_date,
       count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS expired_rows,
       min(snapshot_ts) FILTER (kept) AS oldest_kept_ts
FROM (
    SELECT snapshot_ts, snapshot_ts >= max(snapshot_ts) OVER () - INTERVAL 168 HOURS AS kept
    FROM stored_positions)
GROUP BY ALL
"""

RECLAIM_STORE_SPACE = f"""
WITH runs(run_no, cut) AS (
    VALUES (1, TIMESTAMP '2026-06-16 18:00:00'), (2, TIMESTAMP '2026-06-17 00:00:00'),
           (3, TIMESTAMP '2026-06-17 06:00:00'), (4, TIMESTAMP 'infinity')),
arrivals AS (
    SELECT snapshot_ts, TIMESTAMP '-infinity' AS landed_ts FROM stored_positions
    UNION ALL
    SELECT snapshot_ts, landed_ts FROM ({DECODE_POSITIONS}) AS decoded
    ANTI JOIN stored_positions USING (capture_id, record_pos)
    JOIN feed_snapshots USING (capture_id)),
live AS (
    SELECT run_no, snapshot_ts FROM runs JOIN arrivals ON landed_ts < cut
    QUALIFY snapshot_ts >= max(snapshot_ts) OVER (PARTITION BY run_no) - INTERVAL 168 HOURS)
SELECT run_no, count(snapshot_ts) AS live_rows, min(snapshot_ts) AS oldest_ts,
       max(snapshot_ts) AS newest_ts, live_rows AS disk_rows
FROM runs LEFT JOIN live USING (run_no) GROUP BY run_no
"""

COMPACT_POSITIONS = """
SELECT DISTINCT * FROM stored_positions
QUALIFY capture_id = max(capture_id) OVER (PARTITION BY snapshot_ts, operator_id)
"""

REBUILD_HISTORY = _upsert_history_sql(
    fleet_metrics_sql("(SELECT DISTINCT * FROM stored_positions)")
)

REPAIR_HISTORY_GAPS = f"""
SELECT * EXCLUDE (capture_id)
FROM ({fleet_metrics_sql(f"({COMPACT_POSITIONS})")}) AS recounted
ANTI JOIN metrics_history USING (snapshot_ts, operator_id)
"""

STORE_COVERAGE = """
SELECT count(*) AS position_rows,
       (SELECT count(*) FROM metrics_history) AS history_rows,
       min(snapshot_ts) AS oldest_ts,
       max(snapshot_ts) AS newest_ts,
       epoch(newest_ts - oldest_ts) / 3600 AS span_hours,
       span_hours / 24 AS span_days,
       span_hours / 168 AS retention_share
FROM stored_positions
"""

SCAN_POSITIONS = "SELECT * FROM stored_positions"

SCAN_METRICS = "SELECT * FROM metrics_history"

RETAIN_RECENT = retain_recent_sql("stored_positions", 168)

APPEND_ROWS = f"SELECT * FROM stored_positions UNION ALL {DECODE_POSITIONS}"

KEEP_LAST_METRICS = _latest_per_key_sql(FLEET_METRICS)


def history_as_of_sql(cutoff: str) -> str:
    """Build SQL for the history after upserting captures that landed before ``cutoff``."""
    landed_ids_sql = (
        f"SELECT capture_id FROM feed_snapshots WHERE landed_ts < TIMESTAMP '{cutoff}'"
    )
    return _upsert_history_sql(
        f"FROM ({FLEET_METRICS}) WHERE capture_id IN ({landed_ids_sql})"
    )
