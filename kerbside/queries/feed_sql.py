"""DuckDB reference SQL for the queries in ``feed``."""


def _parse_number_sql(expr: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({parsed_expr}), {parsed_expr}, NULL)"


def _id(expr: str) -> str:
    return f"try_cast(trunc({_parse_number_sql(expr)}) AS BIGINT)"


def _parse_timestamp_sql(expr: str, pattern: str, timestamp_format: str) -> str:
    parsed_expr = f"try_strptime({expr}, '{timestamp_format}')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND year({parsed_expr}) > 0 THEN {parsed_expr} END"


def _parse_snapshot_ts_sql(expr: str) -> str:
    return _parse_timestamp_sql(expr, r"\d{14}", "%Y%m%d%H%M%S")


def _parse_gps_ts_sql(expr: str) -> str:
    return _parse_timestamp_sql(
        expr, r"\d\d?-\d\d?-\d{4} \d\d?:\d\d?:\d\d?", "%d-%m-%Y %H:%M:%S"
    )


def _explode_records_sql(captures: str = "feed_snapshots") -> str:
    return f"""
    SELECT *, string_split(record, ';') AS f
    FROM (
        SELECT capture_id,
               (generate_subscripts(posiciones, 1) - 1)::INTEGER AS record_pos,
               {_parse_snapshot_ts_sql("fecha_consulta")} AS snapshot_ts,
               unnest(posiciones) AS record
        FROM {captures})
    """


def _parse_records_sql(captures: str = "feed_snapshots") -> str:
    speed_exprs = ", ".join(
        _parse_number_sql(f"f[{index}]") for index in (5, 17, 29, 41)
    )
    return f"""
    SELECT *,
           date_diff('second', gps_ts, snapshot_ts) / 60 AS age_min,
           speeds[1] AS speed_now,
           list_max(speeds) AS speed_max,
           list_min(speeds) AS speed_min,
           printf('%.1f', list_reduce([0::DOUBLE] || speeds, lambda a, b: a + b)
                          / nullif(len(speeds), 0))::DOUBLE AS speed_avg,
           CASE WHEN speed_max > 5 THEN 'moving'
                WHEN speed_max > 0 THEN 'at_stop'
                ELSE 'stopped' END AS state,
           len(f) >= 12 AND len(speeds) > 0 AND age_min IS NOT NULL AND operator_id IS NOT NULL
               AND lat IS NOT NULL AND lon IS NOT NULL AS well_formed
    FROM (
        SELECT *,
               list_filter([{speed_exprs}], lambda speed: speed IS NOT NULL) AS speeds,
               {_parse_gps_ts_sql("f[1]")} AS gps_ts,
               f[2] AS plate,
               {_parse_number_sql("f[3]")} AS lat,
               {_parse_number_sql("f[4]")} AS lon,
               {_id("f[7]")} AS operator_id,
               f[8] AS service_id,
               f[9] AS direction
        FROM ({_explode_records_sql(captures)}))
    """


def decode_positions_sql(captures: str) -> str:
    """Build SQL that decodes the ``captures`` relation into positions."""
    return f"""
    SELECT capture_id, record_pos, snapshot_ts, plate, operator_id, service_id, direction, lat, lon,
           speed_now, speed_max, speed_min, speed_avg, state, age_min
    FROM ({_parse_records_sql(captures)})
    WHERE well_formed AND age_min <= 10
    """


def _counts(positions: str, level: str) -> str:
    return f"""
    SELECT capture_id, snapshot_ts, operator_id, '{level}' AS level,
           {"service_id" if level == "service" else "NULL::VARCHAR"} AS service_id,
           count(*) AS total_buses,
           count(*) FILTER (state = 'moving') AS moving_buses
    FROM {positions}
    GROUP BY ALL
    """


def _union_levels_sql(positions: str) -> str:
    return f"{_counts(positions, 'operator')} UNION ALL {_counts(positions, 'service')}"


_RATE_COLUMNS = """
    total_buses - moving_buses AS idle_buses,
    round_even(moving_buses / nullif(total_buses, 0) * 100 * 10, 0) / 10 AS moving_pct
"""


def fleet_metrics_sql(positions: str) -> str:
    """Build SQL that aggregates ``positions`` per capture at operator and service level."""
    return f"SELECT *, {_RATE_COLUMNS} FROM ({_union_levels_sql(positions)})"


_CLASSIFIED_RESPONSES = f"""
SELECT *,
       CASE WHEN NOT fetched THEN 'fetch_failed'
            WHEN json_type(content) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN snapshot_ts IS NULL THEN 'bad_time'
            WHEN records IS NULL THEN 'no_list'
            WHEN records = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM (
    SELECT *,
           coalesce(http_status < 400 AND body IS NOT NULL, false) AS fetched,
           CASE WHEN fetched THEN try_cast(body AS JSON) END AS content,
           CASE WHEN json_type(content, '$.fecha_consulta') = 'VARCHAR'
                THEN content ->> '$.fecha_consulta' END AS fecha_consulta,
           {_parse_snapshot_ts_sql("fecha_consulta")} AS snapshot_ts,
           CASE WHEN snapshot_ts IS NOT NULL AND json_type(content, '$.posiciones') = 'ARRAY'
                THEN json_array_length(content, '$.posiciones')::BIGINT END AS records
    FROM feed_files)
"""

SCAN_FEED_FILES = (
    f"SELECT capture_id, status, snapshot_ts, records FROM ({_CLASSIFIED_RESPONSES})"
)

SCAN_SNAPSHOTS = f"""
SELECT capture_id, landed_ts, fecha_consulta, content ->> '$.posiciones[*]' AS posiciones
FROM ({_CLASSIFIED_RESPONSES})
WHERE status = 'ok'
"""

DECODE_POSITIONS = decode_positions_sql("feed_snapshots")

EXPLODE_RECORDS = f"""
SELECT capture_id, record_pos, snapshot_ts, record, len(f)::INTEGER AS field_count
FROM ({_explode_records_sql()})
"""

EXTRACT_SPEEDS = f"SELECT capture_id, record_pos, speeds FROM ({_parse_records_sql()})"

DROP_MALFORMED = f"""
SELECT capture_id, record_pos, gps_ts, plate, operator_id, service_id, direction, lat, lon
FROM ({_parse_records_sql()})
WHERE well_formed
"""

DROP_STALE = f"""
SELECT capture_id, record_pos, snapshot_ts, gps_ts, age_min FROM ({_parse_records_sql()}) WHERE age_min <= 10
"""

SPEED_STATS = f"""
SELECT capture_id, record_pos, speed_now, speed_max, speed_min, speed_avg
FROM ({_parse_records_sql()})
WHERE well_formed
"""

CLASSIFY_MOTION = f"""
SELECT capture_id, record_pos, plate, speed_max, state FROM ({_parse_records_sql()}) WHERE well_formed
"""

FLEET_METRICS = fleet_metrics_sql(f"({DECODE_POSITIONS})")

OPERATOR_METRICS = _counts(f"({DECODE_POSITIONS})", "operator")

SERVICE_METRICS = _counts(f"({DECODE_POSITIONS})", "service")

UNION_LEVELS = _union_levels_sql(f"({DECODE_POSITIONS})")

DERIVE_RATES = (
    f"SELECT * EXCLUDE (idle_buses, moving_pct), {_RATE_COLUMNS} FROM metrics_history"
)

QUARANTINE_RECORDS = f"""
SELECT capture_id, record_pos,
       CASE WHEN snapshot_ts IS NULL THEN 'bad_capture_time'
            WHEN record IS NULL OR len(f) < 12 THEN 'too_short'
            WHEN len(speeds) = 0 THEN 'no_speed'
            WHEN gps_ts IS NULL THEN 'bad_gps_time'
            WHEN age_min > 10 THEN 'stale'
            WHEN operator_id IS NULL THEN 'bad_operator'
            ELSE 'bad_coordinate' END AS reason,
       record
FROM ({_parse_records_sql()}) AS parsed
ANTI JOIN ({DECODE_POSITIONS}) AS accepted USING (capture_id, record_pos)
"""

CAPTURE_QUALITY = f"""
WITH good AS (
    SELECT capture_id, count(*) AS n, count(DISTINCT plate) AS plates
    FROM ({DECODE_POSITIONS})
    GROUP BY ALL
), too_old AS (
    SELECT capture_id, count(*) AS n FROM ({QUARANTINE_RECORDS}) WHERE reason = 'stale' GROUP BY ALL
)
SELECT capture_id,
       {_parse_snapshot_ts_sql("fecha_consulta")} AS snapshot_ts,
       date_sub('second', snapshot_ts, landed_ts) AS delay_s,
       coalesce(len(posiciones), 0) AS records,
       coalesce(good.n, 0) AS accepted,
       coalesce(too_old.n, 0) AS stale,
       records - accepted - stale AS malformed,
       accepted - coalesce(plates, 0) AS repeated_plates
FROM feed_snapshots LEFT JOIN good USING (capture_id) LEFT JOIN too_old USING (capture_id)
"""

GPS_UNIT_HEALTH = f"""
SELECT operator_id, plate,
       count(*) AS records,
       count(*) FILTER (age_min > 10) AS stale,
       count(*) FILTER (age_min < 0) AS ahead,
       count(DISTINCT gps_ts) AS distinct_fixes,
       max(age_min) AS max_age_min,
       max(gps_ts) AS last_gps_ts
FROM ({_parse_records_sql()})
WHERE well_formed AND plate <> ''
GROUP BY ALL
"""

USABLE_TRANSMISSIONS = f"""
WITH transmissions AS (
    SELECT capture_id, record_pos, k, f[12 * k + 1 : 12 * k + 12] AS t
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS k FROM ({_explode_records_sql()}))
), fixes AS (
    SELECT capture_id, record_pos, k,
           t[2] AS plate,
           {_parse_gps_ts_sql("t[1]")} AS gps_ts,
           {_id("t[7]")} AS operator_id,
           t[8] AS service_id,
           t[9] AS direction,
           {_parse_number_sql("t[3]")} AS lat,
           {_parse_number_sql("t[4]")} AS lon,
           {_parse_number_sql("t[5]")} AS speed
    FROM transmissions
    WHERE len(t) = 12
)
FROM fixes
WHERE plate <> '' AND gps_ts IS NOT NULL AND operator_id IS NOT NULL
  AND lat IS NOT NULL AND lon IS NOT NULL
"""

DECODE_GPS_TRACE = f"""
SELECT * EXCLUDE (capture_id, record_pos, k), count(*) OVER (PARTITION BY plate, gps_ts) AS copies
FROM ({USABLE_TRANSMISSIONS})
QUALIFY row_number() OVER (
    PARTITION BY plate, gps_ts ORDER BY capture_id DESC, record_pos DESC, k) = 1
"""
