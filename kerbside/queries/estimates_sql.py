"""DuckDB reference SQL for the ``estimates`` queries whose sketches are exact on small sets."""

_DAILY_FLEETS = """
SELECT DISTINCT service_id, snapshot_ts::DATE AS day, plate FROM stored_positions WHERE plate <> ''
"""

SERVICE_FLEET_CHURN = f"""
WITH fleets AS ({_DAILY_FLEETS})
SELECT service_id, day AS period_start,
       count(today) AS buses,
       count(today) FILTER (yesterday) AS kept,
       buses - kept AS gained,
       count(yesterday) - kept AS lost
FROM (SELECT *, true AS today FROM fleets)
FULL JOIN (SELECT service_id, day + 1 AS day, plate, true AS yesterday FROM fleets)
    USING (service_id, day, plate)
WHERE day > (SELECT min(day) FROM fleets) AND day <= (SELECT max(day) FROM fleets)
GROUP BY service_id, day
"""

SERVICE_CORE_FLEET = f"""
SELECT service_id, days, count(DISTINCT plate) AS buses,
       count(DISTINCT plate) FILTER (own_days = days) AS core_buses
FROM (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY service_id) AS days,
           count(*) OVER (PARTITION BY service_id, plate) AS own_days
    FROM ({_DAILY_FLEETS}))
GROUP BY ALL
"""
