"""DuckDB SQL equivalents of the queries in ``network``, favouring readability over performance."""

from kerbside.queries.vehicles_sql import (
    HAVERSINE_KM,
    VALID_COORDINATES,
    build_consecutive_positions_sql,
    build_tracks_sql,
)


def _grid_cell_sql(
    cells_per_degree: int, qualifier: str = "", prefix: str = "cell"
) -> str:
    return f"""
    floor({qualifier}lat * {cells_per_degree})::INTEGER AS {prefix}_y,
    floor({qualifier}lon * {cells_per_degree})::INTEGER AS {prefix}_x
    """


SERVICE_SPEED_PROFILE = """
SELECT service_id, direction, hour(snapshot_ts)::INTEGER AS hour_of_day,
       count(*) AS observations,
       avg(speed_avg) AS mean_kmh,
       median(speed_avg) AS median_kmh
FROM (SELECT DISTINCT * FROM stored_positions)
WHERE state = 'moving' AND service_id <> '' AND speed_avg BETWEEN 0 AND 120
GROUP BY ALL
"""

SPEED_GRID = f"""
SELECT {_grid_cell_sql(100)}, hour(snapshot_ts)::INTEGER AS hour_of_day,
       count(*) AS observations,
       count(DISTINCT plate) FILTER (plate <> '') AS vehicles,
       avg((state = 'moving')::INTEGER) AS moving_share,
       avg(speed_avg) FILTER (state <> 'stopped' AND speed_avg BETWEEN 0 AND 120) AS mean_kmh
FROM (SELECT DISTINCT * FROM stored_positions)
WHERE {VALID_COORDINATES}
GROUP BY ALL
"""

_IS_RUNNING = f"{VALID_COORDINATES} AND service_id <> '' AND direction <> '' AND state <> 'stopped'"

BUS_BUNCHING = f"""
WITH buses AS MATERIALIZED ({build_tracks_sql(_IS_RUNNING)}),
accompanied AS (
    SELECT DISTINCT a.plate, snapshot_ts, true AS has_company
    FROM buses AS a JOIN buses AS b USING (snapshot_ts, service_id, direction)
    WHERE a.plate <> b.plate AND {HAVERSINE_KM} <= 0.2
)
SELECT service_id, direction, snapshot_ts::DATE AS snapshot_date,
       count(*) AS observations,
       count(has_company) AS bunched,
       count(has_company) / count(*) AS bunched_share
FROM buses LEFT JOIN accompanied USING (plate, snapshot_ts)
GROUP BY ALL
"""

_MOVING_SERVICE_POSITIONS = f"""
SELECT *, {_grid_cell_sql(200)}
FROM stored_positions
WHERE state = 'moving' AND service_id <> '' AND {VALID_COORDINATES}
"""

SERVICE_OVERLAP = f"""
WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY service_id) AS cells
    FROM (SELECT DISTINCT service_id, cell_y, cell_x FROM ({_MOVING_SERVICE_POSITIONS}))
)
SELECT a.service_id AS service_a, b.service_id AS service_b,
       count(*) AS shared_cells,
       count(*) / (a.cells + b.cells - count(*)) AS jaccard
FROM footprints AS a JOIN footprints AS b USING (cell_y, cell_x)
WHERE a.service_id < b.service_id
GROUP BY a.service_id, b.service_id, a.cells, b.cells
HAVING jaccard >= 0.25
"""

OFF_ROUTE_POSITIONS = f"""
WITH fixes AS MATERIALIZED ({_MOVING_SERVICE_POSITIONS} AND plate <> ''),
visits AS (SELECT DISTINCT service_id, cell_y, cell_x, plate FROM fixes)
SELECT DISTINCT capture_id, record_pos, snapshot_ts, plate, service_id, lat, lon
FROM fixes AS a
WHERE service_id IN (SELECT service_id FROM visits GROUP BY ALL HAVING count(DISTINCT plate) >= 3)
  AND NOT EXISTS (
      SELECT 1 FROM visits AS b
      WHERE b.service_id = a.service_id AND b.plate <> a.plate
        AND abs(b.cell_y - a.cell_y) <= 1 AND abs(b.cell_x - a.cell_x) <= 1)
"""

PARKING_AREAS = f"""
WITH RECURSIVE stays AS (
    SELECT DISTINCT plate, operator_id, {_grid_cell_sql(1000)}, [cell_y, cell_x] AS cell
    FROM stored_positions
    WHERE state = 'stopped' AND plate <> '' AND {VALID_COORDINATES}
), dense AS (
    SELECT cell FROM stays GROUP BY cell HAVING count(DISTINCT plate) >= 3
), connected AS (
    SELECT cell, cell AS reached FROM dense
    UNION
    SELECT connected.cell, dense.cell
    FROM connected JOIN dense
      ON abs(dense.cell[1] - reached[1]) <= 1 AND abs(dense.cell[2] - reached[2]) <= 1
), areas AS (
    SELECT cell, min(reached) AS area FROM connected GROUP BY cell
)
SELECT area[1] AS cell_y, area[2] AS cell_x,
       count(DISTINCT cell) AS cells,
       count(DISTINCT plate) AS vehicles,
       count(DISTINCT operator_id) AS operators
FROM stays JOIN areas USING (cell)
GROUP BY area
"""

INTERLINING_GROUPS = """
WITH RECURSIVE duties AS (
    SELECT DISTINCT plate, {'operator_id': operator_id, 'service_id': service_id} AS line
    FROM stored_positions
    WHERE plate <> '' AND service_id <> ''
), links AS (
    SELECT DISTINCT a.line AS one, b.line AS other FROM duties AS a JOIN duties AS b USING (plate)
), connected AS (
    SELECT one AS line, other AS reached FROM links
    UNION
    SELECT line, other FROM connected JOIN links ON one = reached
), members AS (
    SELECT line, min(reached) AS head FROM connected GROUP BY line
), pools AS (
    SELECT head, count(DISTINCT line) AS group_lines, count(DISTINCT plate) AS group_vehicles
    FROM members JOIN duties USING (line)
    GROUP BY head
)
SELECT line.operator_id AS operator_id, line.service_id AS service_id,
       head.operator_id AS group_operator_id, head.service_id AS group_service_id,
       group_lines, group_vehicles
FROM members JOIN pools USING (head)
"""

CELL_MOVES = f"""
SELECT {_grid_cell_sql(100, "a.", "from")}, {_grid_cell_sql(100, "b.", "to")}, floor(seconds)::BIGINT AS cost
FROM ({build_consecutive_positions_sql(VALID_COORDINATES)})
WHERE seconds <= 1800 AND (from_y <> to_y OR from_x <> to_x)
"""

TRAVEL_TIME_REACH = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT from_y, from_x, to_y, to_x, min(cost) AS cost
    FROM ({CELL_MOVES})
    GROUP BY ALL
    HAVING count(*) >= 2
), origins AS (
    SELECT operator_id, cell_y, cell_x
    FROM (SELECT operator_id, state, {_grid_cell_sql(100)} FROM ({build_tracks_sql(VALID_COORDINATES)}))
    WHERE state = 'moving'
    GROUP BY operator_id, cell_y, cell_x
    QUALIFY row_number() OVER (PARTITION BY operator_id ORDER BY count(*) DESC, cell_y, cell_x) = 1
), walks AS (
    SELECT *, 0::BIGINT AS total FROM origins
    UNION
    SELECT operator_id, to_y, to_x, min(total + cost)
    FROM walks JOIN links ON from_y = cell_y AND from_x = cell_x
    WHERE total + cost <= 3600
    GROUP BY operator_id, to_y, to_x
)
SELECT operator_id, cell_y, cell_x, min(total) AS travel_s FROM walks GROUP BY ALL
"""
