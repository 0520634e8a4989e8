-- uses: tree_inventory_load
WITH daily AS (
    SELECT tree_no, surveyed_on, circumference AS cm
    FROM tree_inventory_load
    WHERE tree_no IS NOT NULL AND surveyed_on IS NOT NULL AND circumference > 0
    QUALIFY row_number() OVER (PARTITION BY tree_no, surveyed_on ORDER BY line_id DESC) = 1
)
SELECT tree_no, count(*) AS n_surveys, min(surveyed_on) AS first_on, max(surveyed_on) AS last_on,
       (last(cm ORDER BY surveyed_on) - first(cm ORDER BY surveyed_on)) * 365.25
           / (last_on - first_on) AS cm_per_year,
       count(*) FILTER (cm < previous) AS n_shrinks
FROM (SELECT *, lag(cm) OVER (PARTITION BY tree_no ORDER BY surveyed_on) AS previous FROM daily)
GROUP BY tree_no
HAVING last_on - first_on >= 365
