"""DuckDB reference SQL for the queries in ``dashboard``, using their default ``as_of``."""

from kerbside.queries.feed_sql import DECODE_POSITIONS
from kerbside.queries.naming_sql import infer_operator_names_sql
from kerbside.queries.stores_sql import (
    INGEST_METRICS,
    INGEST_POSITIONS,
    KEEP_LAST_METRICS,
    retain_recent_sql,
)

_AS_OF = "TIMESTAMP '2026-06-16 12:05:00'"
_OPERATOR_LABEL = (
    "operator_id || ' - ' || coalesce(operator_name, 'Unknown') AS operator_label"
)
_MEASUREMENT_COLUMNS = "total_buses, moving_buses, idle_buses, moving_pct, snapshot_ts"

MOVING_PCT = """
    CASE WHEN sum(total_buses) > 0 THEN 100 * sum(moving_buses) / sum(total_buses)
         ELSE 0 END AS moving_pct
"""

_KPI_AGGREGATES = f"""
    sum(total_buses)::BIGINT AS total_buses,
    sum(moving_buses)::BIGINT AS moving_buses,
    sum(idle_buses)::BIGINT AS idle_buses,
    count(*) AS operators,
    {MOVING_PCT}
"""


def _latest_operators_sql(metrics: str) -> str:
    return f"""
    SELECT operator_id, {_MEASUREMENT_COLUMNS} FROM {metrics}
    WHERE level = 'operator'
    QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY snapshot_ts DESC) = 1
    """


def _latest_services_sql(metrics: str) -> str:
    return f"""
    SELECT service_id, operator_id, {_MEASUREMENT_COLUMNS} FROM {metrics}
    WHERE level = 'service' AND service_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY service_id ORDER BY snapshot_ts DESC, operator_id DESC) = 1
    """


def operator_board_sql(metrics: str, names: str = "operator_names") -> str:
    """Build SQL that selects and labels each operator's latest row in the ``metrics`` relation."""
    return f"""
    SELECT operator_id, {_OPERATOR_LABEL}, {_MEASUREMENT_COLUMNS}
    FROM ({_latest_operators_sql(metrics)}) AS latest LEFT JOIN {names} AS names USING (operator_id)
    """


def _top_services_sql(metrics: str, order_by: str) -> str:
    return f"""
    SELECT service_id, operator_id, snapshot_ts, total_buses, moving_pct,
           row_number() OVER (
               ORDER BY {order_by} DESC, snapshot_ts, operator_id, service_id)::INTEGER AS rank_no
    FROM ({_latest_services_sql(metrics)})
    QUALIFY rank_no <= 15
    """


FILTER_LOOKBACK = f"""
SELECT * FROM metrics_history WHERE snapshot_ts >= {_AS_OF} - INTERVAL 24 HOURS
"""

_LOOKBACK_METRICS = f"({FILTER_LOOKBACK})"

FILTER_LEVEL = "SELECT * FROM metrics_history WHERE level = 'operator'"

LABEL_OPERATORS = f"""
SELECT operator_id, history.* EXCLUDE (operator_id), {_OPERATOR_LABEL}
FROM metrics_history AS history LEFT JOIN operator_names USING (operator_id)
"""

LATEST_BY_OPERATOR = _latest_operators_sql("metrics_history")

LATEST_BY_SERVICE = _latest_services_sql("metrics_history")

DATA_STALENESS = f"""
SELECT max(snapshot_ts) AS last_update, date_sub('minute', last_update, {_AS_OF}) AS stale_minutes
FROM metrics_history
"""

AVAILABLE_OPERATORS = f"""
SELECT operator_id, {_OPERATOR_LABEL}, row_number() OVER (ORDER BY operator_id)::INTEGER AS rank_no
FROM (SELECT DISTINCT operator_id FROM {_LOOKBACK_METRICS}) AS operators
LEFT JOIN operator_names USING (operator_id)
"""

FLEET_KPIS = f"""
SELECT {_KPI_AGGREGATES}, (SELECT stale_minutes FROM ({DATA_STALENESS})) AS stale_minutes
FROM ({_latest_operators_sql(_LOOKBACK_METRICS)})
HAVING count(*) > 0
"""

OPERATOR_SERIES = f"""
SELECT operator_id, snapshot_ts, {_OPERATOR_LABEL}, moving_buses, moving_pct
FROM {_LOOKBACK_METRICS} AS metrics LEFT JOIN operator_names USING (operator_id)
WHERE level = 'operator'
"""

_HOURLY_MEANS = ", ".join(
    f"avg(moving_pct) FILTER (hour(snapshot_ts) = {hour}) AS h{hour:02d}"
    for hour in range(24)
)

HOURLY_HEATMAP = f"""
SELECT operator_id, operator_label, {_HOURLY_MEANS} FROM ({OPERATOR_SERIES}) GROUP BY ALL
"""

OPERATOR_TABLE = f"""
SELECT *,
       row_number() OVER (ORDER BY total_buses DESC, operator_id)::INTEGER AS rank_no,
       row_number() OVER (ORDER BY total_buses, operator_id)::INTEGER AS chart_no
FROM ({operator_board_sql(_LOOKBACK_METRICS)})
"""

FLEET_COMPOSITION = f"""
SELECT operator_id, operator_label, moving_buses, idle_buses, chart_no FROM ({OPERATOR_TABLE})
"""

SERVICE_TABLE = f"""
SELECT service_id, operator_id,
       coalesce(operator_name, 'Op ' || operator_id) AS operator_name,
       {_MEASUREMENT_COLUMNS},
       row_number() OVER (ORDER BY total_buses DESC, service_id)::INTEGER AS rank_no
FROM ({_latest_services_sql(_LOOKBACK_METRICS)}) AS latest LEFT JOIN operator_names USING (operator_id)
"""

TOP_SERVICES_BY_FLEET = _top_services_sql(_LOOKBACK_METRICS, "total_buses")

TOP_SERVICES_BY_ACTIVITY = _top_services_sql(
    f"({FILTER_LOOKBACK} AND total_buses >= 5)", "moving_pct"
)

LIVE_POSITIONS = f"""
SELECT capture_id, record_pos, snapshot_ts, plate, service_id,
       coalesce(operator_name, 'Operator ' || operator_id) AS operator_name,
       lat, lon, speed_now, state,
       CASE state WHEN 'moving' THEN '#2ecc71'
                  WHEN 'at_stop' THEN '#f39c12'
                  WHEN 'stopped' THEN '#e74c3c' END AS color
FROM stored_positions LEFT JOIN operator_names USING (operator_id)
WHERE snapshot_ts >= {_AS_OF} - INTERVAL 15 MINUTES
"""

MEAN_MOVING = f"""
SELECT operator_id, avg(moving_buses) AS mean_moving
FROM metrics_history
WHERE level = 'operator' AND snapshot_ts > {_AS_OF} - INTERVAL 24 HOURS
GROUP BY ALL
"""

SNAPSHOT_LEADERBOARD = """
SELECT snapshot_ts, operator_id, total_buses, moving_buses, moving_pct,
       row_number() OVER (
           PARTITION BY snapshot_ts ORDER BY total_buses DESC, operator_id)::INTEGER AS rank_no
FROM metrics_history
WHERE level = 'operator'
"""

SAVED_VIEW_KPIS = f"""
SELECT view_id, {_KPI_AGGREGATES}, sum(points)::BIGINT AS series_points
FROM (
    SELECT view_id, history.*, count(*) OVER (PARTITION BY view_id, operator_id) AS points
    FROM dashboard_views
    JOIN metrics_history AS history
      ON snapshot_ts >= as_of - to_hours(coalesce(lookback_hours, 24))
    WHERE level = 'operator'
      AND (coalesce(len(operator_ids), 0) = 0 OR list_contains(operator_ids, operator_id))
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY view_id, operator_id))
GROUP BY view_id
"""

DASHBOARD_REFRESH = f"""
WITH staleness AS ({DATA_STALENESS})
SELECT panel, row_count,
       (SELECT last_update FROM staleness) AS last_update,
       (SELECT stale_minutes FROM staleness) AS stale_minutes
FROM (
    SELECT 'available_operators' AS panel, count(*) AS row_count FROM ({AVAILABLE_OPERATORS})
    UNION ALL SELECT 'fleet_kpis', count(*) FROM ({FLEET_KPIS})
    UNION ALL SELECT 'operator_series', count(*) FROM ({OPERATOR_SERIES})
    UNION ALL SELECT 'hourly_heatmap', count(*) FROM ({HOURLY_HEATMAP})
    UNION ALL SELECT 'operator_table', count(*) FROM ({OPERATOR_TABLE})
    UNION ALL SELECT 'service_table', count(*) FROM ({SERVICE_TABLE})
    UNION ALL SELECT 'top_services_by_fleet', count(*) FROM ({TOP_SERVICES_BY_FLEET})
    UNION ALL SELECT 'top_services_by_activity', count(*) FROM ({TOP_SERVICES_BY_ACTIVITY})
    UNION ALL SELECT 'live_map_sample', least(count(*), 1000) FROM ({LIVE_POSITIONS}))
WHERE EXISTS {_LOOKBACK_METRICS}
"""

FILTER_OPERATORS = f"""
WITH seen AS MATERIALIZED (
    SELECT view_id, history.*, operator_name
    FROM dashboard_views
    JOIN metrics_history AS history ON snapshot_ts >= as_of - to_hours(coalesce(lookback_hours, 24))
    LEFT JOIN operator_names USING (operator_id)
    WHERE coalesce(len(operator_ids), 0) = 0 OR list_contains(operator_ids, operator_id)),
latest AS (
    SELECT * FROM seen
    JOIN (VALUES ('operator_table', 'operator', false), ('service_table', 'service', false),
                 ('top_services_by_fleet', 'service', true),
                 ('top_services_by_activity', 'service', true)) AS panels(panel, level, is_top)
    USING (level)
    WHERE (level = 'operator' OR service_id IS NOT NULL)
      AND (panel <> 'top_services_by_activity' OR total_buses >= 5)
    QUALIFY row_number() OVER (
        PARTITION BY view_id, panel, coalesce(service_id, operator_id::VARCHAR)
        ORDER BY snapshot_ts DESC, operator_id DESC) = 1)
SELECT view_id, panel,
       row_number() OVER (
           PARTITION BY view_id, panel
           ORDER BY if(panel = 'top_services_by_activity', moving_pct, total_buses) DESC,
                    if(is_top, (snapshot_ts, operator_id), NULL), service_id, operator_id
       )::INTEGER AS rank_no,
       operator_id, service_id,
       CASE panel WHEN 'operator_table' THEN operator_label
                  WHEN 'service_table' THEN coalesce(operator_name, 'Op ' || operator_id)
       END AS label,
       snapshot_ts, total_buses, moving_pct
FROM (SELECT *, {_OPERATOR_LABEL} FROM latest)
QUALIFY NOT is_top OR rank_no <= 15
"""


def _dataset_sizes_sql(run_no: int, positions_sql: str, history_sql: str) -> str:
    """Build SQL that summarizes every published dataset, given a query for each store."""
    total_buses_expr = "sum(total_buses)::BIGINT"
    null_expr = "NULL::BIGINT"
    panels = {
        "available_operators": (AVAILABLE_OPERATORS, null_expr),
        "fleet_kpis": (FLEET_KPIS, total_buses_expr),
        "operator_series": (OPERATOR_SERIES, null_expr),
        "hourly_heatmap": (HOURLY_HEATMAP, null_expr),
        "operator_table": (OPERATOR_TABLE, total_buses_expr),
        "service_table": (SERVICE_TABLE, total_buses_expr),
        "top_services_by_fleet": (TOP_SERVICES_BY_FLEET, total_buses_expr),
        "top_services_by_activity": (TOP_SERVICES_BY_ACTIVITY, total_buses_expr),
        "live_map_sample": (
            f"{LIVE_POSITIONS} AND EXISTS {_LOOKBACK_METRICS} LIMIT 1000",
            null_expr,
        ),
    }
    panel_sizes_sql = " ".join(
        f"UNION ALL SELECT '{panel}', count(*), {bus_sum_expr}, NULL, NULL FROM ({panel_sql})"
        for panel, (panel_sql, bus_sum_expr) in panels.items()
    )
    as_of_expr = f"({_AS_OF} + INTERVAL {run_no - 1} DAYS)"
    panel_sizes_sql = panel_sizes_sql.replace("stored_positions", "points").replace(
        "metrics_history", "counts"
    )
    return f"""(
    WITH points AS MATERIALIZED ({positions_sql}), counts AS MATERIALIZED ({history_sql})
    SELECT {run_no} AS run_no, * FROM (
        SELECT 'positions' AS dataset, count(*) AS row_count, {null_expr} AS bus_sum,
               min(snapshot_ts) AS oldest_ts, max(snapshot_ts) AS newest_ts FROM points
        UNION ALL
        SELECT 'history', count(*), {total_buses_expr}, min(snapshot_ts), max(snapshot_ts) FROM counts
        {panel_sizes_sql.replace(_AS_OF, as_of_expr)}))
    """


PUBLISH_PLAIN_PARQUET = f"""
{_dataset_sizes_sql(1, "FROM stored_positions", "FROM metrics_history")}
UNION ALL {_dataset_sizes_sql(2, INGEST_POSITIONS, INGEST_METRICS)}
"""

_NEW_POSITIONS = f"({retain_recent_sql(f'({DECODE_POSITIONS})', 168)})"

FEED_TO_DASHBOARD = operator_board_sql(
    f"(SELECT * FROM ({KEEP_LAST_METRICS}) WHERE snapshot_ts >= {_AS_OF})",
    names=f"({infer_operator_names_sql(_NEW_POSITIONS)})",
)
