-- uses: rating_residuals
WITH compared AS (
    SELECT user_id, resid, count(*) OVER movie - count(*) OVER own AS n_others,
           (sum(resid) OVER movie - sum(resid) OVER own) / n_others AS consensus
    FROM rating_residuals
    WHERE resid IS NOT NULL AND movie_id IS NOT NULL
    WINDOW movie AS (PARTITION BY movie_id), own AS (PARTITION BY movie_id, user_id)
), gaps AS (
    SELECT user_id, count(*) AS n, avg(abs(resid - consensus)) AS mean_gap
    FROM compared
    WHERE n_others >= 10
    GROUP BY user_id
    HAVING count(*) >= 20
)
SELECT (row_number() OVER (ORDER BY round(mean_gap, 9) DESC, user_id))::INTEGER AS rk, *
FROM gaps
QUALIFY rk <= 100
