-- uses: clock_readings
WITH devices AS (
    SELECT device_id, list(seconds // 3600) AS hours
    FROM (SELECT DISTINCT * FROM clock_readings WHERE error IS NULL)
    GROUP BY device_id
)
SELECT device_id, hour_of_day::INTEGER AS hour_of_day,
       len([h FOR h IN hours IF h = hour_of_day]) AS n_entries,
       len([h FOR h IN hours IF h <= hour_of_day]) / len(hours) AS cumulative_share
FROM (SELECT *, unnest(range(24)) AS hour_of_day FROM devices)
