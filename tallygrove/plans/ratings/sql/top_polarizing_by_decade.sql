-- uses: ranked_scores
WITH dated AS (
    SELECT *, TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS release_year,
           release_year // 10 * 10 AS decade
    FROM ranked_scores LEFT JOIN movies USING (movie_id)
)
SELECT decade, (row_number() OVER (PARTITION BY decade ORDER BY place))::INTEGER AS rk,
       movie_id, title, release_year, n, controversy
FROM dated
QUALIFY rk <= 5
