-- uses: clock_readings
SELECT device_id, sent_at::DATE AS sent_on, count(*) AS n_entries, count(error) AS n_bad,
       count(error) = 0 AS accepted,
       min(entry_id) FILTER (error IS NOT NULL) AS first_bad_entry,
       first(error ORDER BY entry_id) FILTER (error IS NOT NULL) AS first_error
FROM (SELECT DISTINCT * FROM clock_readings)
GROUP BY ALL
