"""DuckDB SQL equivalents of the queries in ``vehicles``."""

from kerbside.queries.stores_sql import COMPACT_POSITIONS, retain_recent_sql

VALID_COORDINATES = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"

BUS_COUNTS = """
    count(DISTINCT plate) AS unique_buses,
    count(DISTINCT plate) FILTER (state = 'moving') AS active_buses
"""

_PLATE_WINDOW = "(PARTITION BY plate ORDER BY snapshot_ts)"


def build_tracks_sql(condition: str = "true") -> str:
    """Build SQL that filters positions by ``condition`` and deduplicates by plate and snapshot."""
    return f"""
    SELECT * FROM stored_positions
    WHERE plate <> '' AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY plate, snapshot_ts ORDER BY capture_id DESC, record_pos DESC) = 1
    """


def build_consecutive_positions_sql(condition: str = "true") -> str:
    """Build SQL that pairs each track row ``a`` with the next row ``b`` and the elapsed seconds."""
    return f"""
    SELECT a, b, epoch(b.snapshot_ts - a.snapshot_ts) AS seconds
    FROM (SELECT a, lead(a) OVER {_PLATE_WINDOW} AS b FROM ({build_tracks_sql(condition)}) AS a)
    WHERE b.plate IS NOT NULL
    """


def runs(
    source_sql: str, group_expr: str, gap: str = "30 MINUTES", key: str = "plate"
) -> str:
    """Build gaps-and-islands SQL that assigns a ``run`` number to each row of ``source_sql``.

    Within each ``key``, a new run starts when ``group_expr`` changes or consecutive rows are more
    than ``gap`` apart.
    """
    return f"""
    SELECT *,
           count(*) FILTER (goes_on IS NOT TRUE)
               OVER (PARTITION BY {key} ORDER BY snapshot_ts) AS run
    FROM (
        SELECT *,
               lag({group_expr}) OVER series = ({group_expr})
                   AND snapshot_ts <= lag(snapshot_ts) OVER series + INTERVAL {gap} AS goes_on
        FROM ({source_sql})
        WINDOW series AS (PARTITION BY {key} ORDER BY snapshot_ts))
    """


# Great-circle distance between two rows aliased as a and b.
HAVERSINE_KM = """
    2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
"""

VEHICLE_ACTIVITY = f"""
SELECT operator_id, plate, bool_or(state = 'moving') AS active, count(*) AS observations
FROM ({retain_recent_sql("stored_positions", 1)})
GROUP BY ALL
"""

WINDOW_ACTIVITY = f"""
SELECT operator_id, {BUS_COUNTS} FROM ({retain_recent_sql("stored_positions", 1)}) GROUP BY ALL
"""

ROLLING_HOUR_ACTIVITY = f"""
SELECT window_end, operator_id, {BUS_COUNTS}
FROM (SELECT DISTINCT snapshot_ts AS window_end FROM stored_positions) AS polls
JOIN stored_positions ON snapshot_ts BETWEEN window_end - INTERVAL 1 HOUR AND window_end
GROUP BY ALL
"""

_MOVING_TIMES = """
SELECT DISTINCT operator_id, plate, snapshot_ts
FROM stored_positions
WHERE state = 'moving' AND plate <> ''
"""

VEHICLE_SHIFTS = f"""
SELECT operator_id, plate,
       min(snapshot_ts) AS start_ts,
       max(snapshot_ts) AS end_ts,
       count(*) AS snapshots,
       epoch(end_ts - start_ts) / 60 AS duration_min
FROM ({runs(_MOVING_TIMES, "true", key="operator_id, plate")})
GROUP BY operator_id, plate, run
"""

STOPPED_SPELLS = f"""
SELECT plate,
       min(snapshot_ts) AS start_ts,
       max(snapshot_ts) AS end_ts,
       count(*) AS snapshots,
       first(operator_id ORDER BY snapshot_ts) AS operator_id,
       first(lat ORDER BY snapshot_ts) AS lat,
       first(lon ORDER BY snapshot_ts) AS lon
FROM ({runs(build_tracks_sql(), "state")})
WHERE state = 'stopped'
GROUP BY plate, run
HAVING end_ts >= start_ts + INTERVAL 30 MINUTES
"""

_LEGS = f"""
SELECT a.plate AS plate, a.snapshot_ts AS from_ts, b.snapshot_ts AS to_ts,
       {HAVERSINE_KM} AS km,
       seconds / 3600 AS hours,
       km / hours AS implied_kmh,
       a.operator_id AS operator_id,
       a.service_id <> '' AND a.direction <> '' AS in_service
FROM ({build_consecutive_positions_sql(VALID_COORDINATES)})
"""

VEHICLE_DAILY_DISTANCE = f"""
SELECT plate, to_ts::DATE AS snapshot_date, count(*) AS legs, sum(km) AS km, sum(hours) AS hours
FROM ({_LEGS})
WHERE hours <= 0.5 AND implied_kmh <= 120
GROUP BY ALL
"""

GPS_JUMPS = f"SELECT plate, from_ts, to_ts, km, implied_kmh FROM ({_LEGS}) WHERE implied_kmh > 120"

STATE_TRANSITIONS = f"""
SELECT *, transitions / sum(transitions) OVER (PARTITION BY operator_id, from_state) AS share
FROM (
    SELECT a.operator_id AS operator_id, a.state AS from_state, b.state AS to_state,
           count(*) AS transitions
    FROM ({build_consecutive_positions_sql()})
    WHERE seconds <= 1800
    GROUP BY ALL)
"""

SERVICE_TRIPS = f"""
SELECT operator_id, service_id, direction, trip_date,
       count(*) AS trips,
       count(DISTINCT plate) AS vehicles,
       median(duration) AS median_min
FROM (
    SELECT plate, run, operator_id, service_id, direction,
           min(snapshot_ts)::DATE AS trip_date,
           epoch(max(snapshot_ts) - min(snapshot_ts)) / 60 AS duration
    FROM ({runs(build_tracks_sql(), "(operator_id, service_id, direction)")})
    WHERE service_id <> '' AND direction <> ''
    GROUP BY plate, run, operator_id, service_id, direction
    HAVING count(*) > 1)
GROUP BY ALL
"""

VEHICLE_ASSIGNMENTS = f"""
SELECT plate,
       min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY plate ORDER BY run) AS valid_to,
       operator_id, service_id,
       count(*) AS snapshots
FROM ({runs(build_tracks_sql(), "(operator_id, service_id)", gap="10000 YEARS")})
GROUP BY plate, run, operator_id, service_id
"""

PLATE_CONFLICTS = f"""
SELECT snapshot_ts, plate,
       count(*) AS records,
       list_sort(list(DISTINCT operator_id)) AS operator_ids
FROM ({COMPACT_POSITIONS})
WHERE plate <> ''
GROUP BY snapshot_ts, plate
HAVING count(*) > 1
"""

FLEET_UTILISATION = f"""
SELECT operator_id, to_ts::DATE AS snapshot_date,
       count(DISTINCT plate) AS buses,
       coalesce(sum(km) FILTER (in_service), 0) AS service_km,
       coalesce(sum(km) FILTER (NOT in_service), 0) AS dead_km,
       coalesce(sum(hours) FILTER (in_service), 0) AS service_hours,
       service_km / nullif(service_hours, 0) AS commercial_kmh
FROM ({_LEGS})
WHERE hours <= 0.5 AND implied_kmh <= 120
GROUP BY operator_id, snapshot_date
"""

FLEET_TURNOVER = f"""
WITH used AS (
    SELECT DISTINCT operator_id, plate, snapshot_ts::DATE AS snapshot_date, true AS seen
    FROM ({_MOVING_TIMES})
), yesterday AS (
    SELECT * REPLACE (snapshot_date + 1 AS snapshot_date) FROM used
)
SELECT operator_id, snapshot_date,
       count(used.seen) AS buses,
       count(*) - count(yesterday.seen) AS joined,
       count(*) - count(used.seen) AS withdrawn
FROM used FULL JOIN yesterday USING (operator_id, plate, snapshot_date)
WHERE snapshot_date > (SELECT min(snapshot_date) FROM used)
  AND snapshot_date <= (SELECT max(snapshot_date) FROM used)
GROUP BY ALL
"""

SERVICE_SPAN = """
SELECT service_id, direction, snapshot_ts::DATE AS snapshot_date,
       min(snapshot_ts) AS first_ts,
       max(snapshot_ts) AS last_ts,
       count(DISTINCT snapshot_ts) AS snapshots,
       nullif(max(epoch(snapshot_ts - before)), 0) / 60 AS longest_break_min
FROM (
    SELECT *,
           lag(snapshot_ts) OVER (
               PARTITION BY service_id, direction, snapshot_ts::DATE ORDER BY snapshot_ts) AS before
    FROM stored_positions
    WHERE state = 'moving' AND service_id <> '' AND direction <> '')
GROUP BY ALL
"""

POSITIONS_WITH_METRICS = """
SELECT capture_id, record_pos, p.snapshot_ts, plate, p.operator_id, p.service_id, state,
       m.snapshot_ts AS metric_ts, total_buses, moving_buses, moving_pct,
       epoch(p.snapshot_ts - m.snapshot_ts) / 60 AS metric_age_min
FROM (SELECT DISTINCT * FROM stored_positions) AS p
ASOF LEFT JOIN (FROM metrics_history WHERE level = 'service') AS m
    ON p.operator_id = m.operator_id AND p.service_id = m.service_id
    AND p.snapshot_ts >= m.snapshot_ts
"""

_LATEST_SNAPSHOT_TS = "(SELECT max(snapshot_ts) FROM stored_positions)"

SILENCE_CAUSES = f"""
WITH silences AS (
    SELECT plate, snapshot_ts AS last_seen_ts, operator_id, service_id,
           lead(snapshot_ts) OVER {_PLATE_WINDOW} AS resumed_ts,
           coalesce(resumed_ts, newest) AS end_ts
    FROM (SELECT *, {_LATEST_SNAPSHOT_TS} AS newest FROM ({build_tracks_sql()}))
    QUALIFY service_id <> '' AND direction <> '' AND end_ts > snapshot_ts + INTERVAL 30 MINUTES),
gaps AS (
    SELECT operator_id, snapshot_ts + INTERVAL 10 MINUTES AS due_ts,
           lead(snapshot_ts, 1, newest)
               OVER (PARTITION BY operator_id ORDER BY snapshot_ts) AS gap_end
    FROM (SELECT DISTINCT operator_id, snapshot_ts, {_LATEST_SNAPSHOT_TS} AS newest FROM stored_positions)
    QUALIFY gap_end > snapshot_ts + INTERVAL 15 MINUTES),
summed AS (
    SELECT s.*, epoch_us(end_ts) - epoch_us(last_seen_ts) AS silent, count(due_ts) AS feed_gaps,
           sum(if(due_ts IS NULL, 0,
               epoch_us(least(gap_end, end_ts)) - epoch_us(greatest(due_ts, last_seen_ts)))
           ) AS unpolled
    FROM silences AS s
    LEFT JOIN gaps AS g
        ON g.operator_id = s.operator_id AND due_ts < end_ts AND last_seen_ts < gap_end
    GROUP BY ALL)
SELECT plate, last_seen_ts, operator_id, service_id, resumed_ts,
       silent / 6e7 AS silent_min, feed_gaps, unpolled / 6e7 AS unpolled_min,
       if(silent - unpolled > 30 * 6e7, 'bus', 'feed') AS cause
FROM summed
"""

_STALLED = "(state <> 'moving' AND service_id <> '' AND direction <> '')"

STALL_OUTCOMES = f"""
WITH alerts AS (
    SELECT plate, start_ts, snapshot_ts AS alert_ts, operator_id, service_id
    FROM (
        SELECT *, min(snapshot_ts) OVER (PARTITION BY plate, run) AS start_ts
        FROM ({runs(build_tracks_sql(), _STALLED)}) WHERE {_STALLED})
    WHERE snapshot_ts >= start_ts + INTERVAL 30 MINUTES
    QUALIFY row_number() OVER (PARTITION BY plate, run ORDER BY snapshot_ts) = 1),
trips AS (
    SELECT plate, min(snapshot_ts) AS trip_ts, service_id AS trip_service
    FROM ({runs(build_tracks_sql(), "(operator_id, service_id, direction)")})
    WHERE service_id <> '' AND direction <> ''
    GROUP BY plate, run, service_id HAVING count(*) > 1)
SELECT a.*,
       if(trip_ts <= alert_ts + INTERVAL 1 DAY, trip_ts, NULL) AS next_trip_ts,
       if(next_trip_ts IS NULL, NULL, trip_service) AS next_service_id,
       epoch(next_trip_ts - alert_ts) / 60 AS wait_min,
       CASE WHEN next_service_id = service_id THEN 'same_service'
            WHEN next_trip_ts IS NOT NULL THEN 'reassigned'
            WHEN alert_ts + INTERVAL 1 DAY < {_LATEST_SNAPSHOT_TS} THEN 'withdrawn'
            ELSE 'pending' END AS outcome
FROM alerts AS a ASOF LEFT JOIN trips AS t ON a.plate = t.plate AND alert_ts <= trip_ts
"""
