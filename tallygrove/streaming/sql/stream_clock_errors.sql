-- uses: clock_readings
SELECT sent_at::DATE AS sent_on, coalesce(error, 'ok') AS outcome,
       count(DISTINCT entry_id) AS n_entries
FROM clock_readings
GROUP BY ALL
