-- uses: ratings_csv_load, movies_csv_load
WITH centered AS (
    SELECT movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS resid
    FROM ratings_csv_load
    WHERE user_id IS NOT NULL
), scores AS (
    SELECT movie_id, count(*) AS n, stddev_samp(resid) AS resid_std,
           1 - 2 * abs(count(*) FILTER (resid > 1e-9) / count(*) - 0.5) AS balance,
           resid_std * balance AS controversy
    FROM centered
    GROUP BY movie_id
    HAVING count(*) >= 30 AND min(resid) < -0.75 AND max(resid) > 0.75
), titles AS (
    SELECT * FROM movies_csv_load WHERE status = 'ok'
), entries AS (
    SELECT 'global' AS report, NULL AS genre, title, scores.*
    FROM scores LEFT JOIN titles USING (movie_id)
    UNION ALL
    SELECT 'genre', genre, title, scores.*
    FROM scores
    LEFT JOIN (SELECT *, unnest(string_split(genres, '|')) AS genre FROM titles) USING (movie_id)
)
SELECT report, genre, (row_number() OVER places)::INTEGER AS rk,
       movie_id, title, n, resid_std, balance, controversy
FROM entries
WINDOW places AS (
    PARTITION BY report, genre
    ORDER BY controversy DESC, resid_std DESC, n DESC, movie_id NULLS FIRST
)
QUALIFY rk <= CASE report WHEN 'global' THEN 25 ELSE 5 END
