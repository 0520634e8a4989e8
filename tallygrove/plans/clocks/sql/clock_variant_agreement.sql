-- uses: clock_readings
SELECT device_id,
       CASE WHEN seconds IS NOT NULL THEN 'all'
            WHEN seconds_partial IS NOT NULL AND seconds_full IS NOT NULL THEN 'both_lenient'
            WHEN seconds_partial IS NOT NULL THEN 'partial_only'
            WHEN seconds_full IS NOT NULL THEN 'full_only'
            ELSE 'none' END AS verdict,
       count(*) AS n_entries, min(entry_id) AS first_entry_id,
       first(clock ORDER BY entry_id) AS example
FROM (SELECT DISTINCT * FROM clock_readings)
GROUP BY ALL
