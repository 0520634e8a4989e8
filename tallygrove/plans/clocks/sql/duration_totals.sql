-- uses: clock_readings
WITH durations AS (
    SELECT DISTINCT *,
           CASE WHEN seconds_partial BETWEEN 0 AND 1000000000 THEN seconds_partial END AS usable
    FROM clock_readings
), totals AS (
    SELECT device_id, date_trunc('month', sent_at)::DATE AS month_start, count(usable) AS n_used,
           count(*) - count(usable) AS n_skipped, coalesce(sum(usable), 0)::BIGINT AS total_seconds
    FROM durations
    GROUP BY ALL
)
SELECT *, printf('%d:%02d:%02d', total_seconds // 3600, total_seconds // 60 % 60,
                 total_seconds % 60) AS total_text
FROM totals
