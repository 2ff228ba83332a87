"""DuckDB SQL equivalents of the queries in ``trends``."""

from kerbside.queries.dashboard_sql import FILTER_LEVEL, MOVING_PCT
from kerbside.queries.vehicles_sql import STOPPED_SPELLS

HISTORY_AUDIT = """
SELECT snapshot_ts, operator_id,
       CASE WHEN operator_total IS NULL THEN 'no_operator_row'
            WHEN service_total IS NULL THEN 'no_service_rows'
            ELSE 'sum_mismatch' END AS problem,
       operator_total, operator_moving, service_total, service_moving
FROM (
    SELECT snapshot_ts, operator_id,
           max(total_buses) FILTER (level = 'operator') AS operator_total,
           max(moving_buses) FILTER (level = 'operator') AS operator_moving,
           sum(total_buses) FILTER (level = 'service')::BIGINT AS service_total,
           sum(moving_buses) FILTER (level = 'service')::BIGINT AS service_moving
    FROM metrics_history
    GROUP BY ALL)
WHERE operator_total IS DISTINCT FROM service_total
   OR operator_moving IS DISTINCT FROM service_moving
"""

FLEET_TIMELINE = f"""
WITH measured AS (
    SELECT *,
           time_bucket(INTERVAL 10 MINUTES, snapshot_ts - INTERVAL 1 MICROSECOND)
               + INTERVAL 10 MINUTES AS first_tick
    FROM ({FILTER_LEVEL})
), in_reach AS (
    SELECT *,
           unnest(generate_series(
               first_tick, snapshot_ts + INTERVAL 24 HOURS, INTERVAL 10 MINUTES)) AS tick_ts
    FROM measured
), taken AS (
    SELECT tick_ts, operator_id,
           arg_max(total_buses, snapshot_ts) AS total_buses,
           arg_max(moving_buses, snapshot_ts) AS moving_buses
    FROM in_reach
    WHERE tick_ts <= (SELECT max(first_tick) FROM measured)
    GROUP BY ALL
)
SELECT tick_ts,
       count(*) AS operators,
       sum(total_buses)::BIGINT AS total_buses,
       sum(moving_buses)::BIGINT AS moving_buses,
       {MOVING_PCT}
FROM taken
GROUP BY tick_ts
"""

DAILY_FLEET_ROLLUP = f"""
SELECT snapshot_ts::DATE AS snapshot_date, scope, operator_id, service_id,
       count(*) AS snapshots,
       max(total_buses)::BIGINT AS peak_buses,
       first(snapshot_ts ORDER BY total_buses DESC, snapshot_ts) AS peak_ts,
       avg(moving_buses) AS mean_moving,
       {MOVING_PCT}
FROM (
    SELECT snapshot_ts, operator_id, service_id,
           CASE grouping(operator_id, service_id)
               WHEN 0 THEN 'service' WHEN 1 THEN 'operator' ELSE 'fleet' END AS scope,
           sum(total_buses) AS total_buses,
           sum(moving_buses) AS moving_buses
    FROM metrics_history
    WHERE level = 'service' AND service_id IS NOT NULL
    GROUP BY snapshot_ts, ROLLUP (operator_id, service_id))
GROUP BY ALL
"""

REPORTING_GAPS = """
SELECT operator_id, gap_start, gap_end, epoch(gap_end - gap_start) / 60 AS gap_minutes, ongoing
FROM (
    SELECT operator_id,
           snapshot_ts AS gap_start,
           lead(snapshot_ts) OVER (PARTITION BY operator_id ORDER BY snapshot_ts) AS resumed,
           coalesce(resumed, max(snapshot_ts) OVER ()) AS gap_end,
           resumed IS NULL AS ongoing
    FROM (SELECT DISTINCT operator_id, snapshot_ts FROM metrics_history))
WHERE gap_end > gap_start + INTERVAL 15 MINUTES
"""

LOW_ACTIVITY_EPISODES = f"""
WITH marked AS (
    SELECT *,
           lag(moving_pct) OVER series < 50
               AND snapshot_ts <= lag(snapshot_ts) OVER series + INTERVAL 30 MINUTES AS goes_on
    FROM ({FILTER_LEVEL})
    WINDOW series AS (PARTITION BY operator_id ORDER BY snapshot_ts)
), numbered AS (
    SELECT *,
           count(*) FILTER (goes_on IS NOT TRUE)
               OVER (PARTITION BY operator_id ORDER BY snapshot_ts) AS episode
    FROM marked
    WHERE moving_pct < 50
)
SELECT operator_id,
       min(snapshot_ts) AS start_ts,
       max(snapshot_ts) AS end_ts,
       count(*) AS snapshots,
       min(moving_pct) AS min_pct,
       max(idle_buses) AS max_idle
FROM numbered
GROUP BY operator_id, episode
"""

WEEK_OVER_WEEK = f"""
SELECT *,
       max(mean_moving) OVER (
           PARTITION BY operator_id ORDER BY hour_ts
           RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 168 HOURS PRECEDING
       ) AS previous_mean,
       mean_moving / nullif(previous_mean, 0) AS ratio
FROM (
    SELECT operator_id, date_trunc('hour', snapshot_ts) AS hour_ts, avg(moving_buses) AS mean_moving
    FROM ({FILTER_LEVEL})
    GROUP BY ALL)
"""

_BASELINE_WINDOW = (
    "(PARTITION BY operator_id, hour(snapshot_ts), isodow(snapshot_ts) > 5)"
)

ACTIVITY_ANOMALIES = f"""
SELECT operator_id, snapshot_ts, moving_buses, usual,
       greatest(median(abs(moving_buses - usual)) OVER {_BASELINE_WINDOW}, 1) AS spread,
       (moving_buses - usual) / spread AS score
FROM (SELECT *, median(moving_buses::DOUBLE) OVER {_BASELINE_WINDOW} AS usual FROM ({FILTER_LEVEL}))
QUALIFY abs(score) >= 5
"""

FLEET_LEVEL_SHIFTS = f"""
WITH residuals AS (
    SELECT operator_id, snapshot_ts::DATE AS day,
           total_buses - avg(total_buses) OVER {_BASELINE_WINDOW} AS r
    FROM ({FILTER_LEVEL})),
sides AS (
    SELECT operator_id, shift_date, day >= shift_date AS is_after,
           count(*) AS n, avg(r) AS mean, var_pop(r) * count(*) AS squares
    FROM (SELECT DISTINCT operator_id, day AS shift_date FROM residuals)
    JOIN residuals USING (operator_id)
    GROUP BY ALL HAVING count(DISTINCT day) >= 2),
splits AS (
    SELECT operator_id, shift_date, a.n AS rows_before, b.n AS rows_after,
           if(abs(b.mean - a.mean) < 1e-9, 0, b.mean - a.mean) AS shift,
           greatest(sqrt((a.squares + b.squares) / (a.n + b.n)), 1) AS spread,
           abs(shift) / spread * sqrt(a.n * b.n / (a.n + b.n)) AS score
    FROM sides AS a JOIN sides AS b USING (operator_id, shift_date)
    WHERE NOT a.is_after AND b.is_after)
FROM (FROM splits QUALIFY score >= max(score) OVER (PARTITION BY operator_id) - 1e-9)
QUALIFY shift_date = min(shift_date) OVER (PARTITION BY operator_id)
"""

EPISODE_STOPPED_BUSES = f"""
SELECT e.operator_id, e.start_ts AS episode_start, e.end_ts AS episode_end, min_pct,
       plate, s.start_ts AS spell_start, s.end_ts AS spell_end, lat, lon,
       CASE WHEN plate IS NOT NULL
            THEN epoch(least(e.end_ts, s.end_ts) - greatest(e.start_ts, s.start_ts)) / 60
       END AS overlap_min
FROM ({LOW_ACTIVITY_EPISODES}) AS e
LEFT JOIN ({STOPPED_SPELLS}) AS s
    ON e.operator_id = s.operator_id AND e.start_ts <= s.end_ts AND s.start_ts <= e.end_ts
"""
