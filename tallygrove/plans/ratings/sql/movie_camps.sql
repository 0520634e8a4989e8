-- uses: polarization_scores
SELECT movie_id, count(*) FILTER (resid > 0.75) AS n_for,
       count(*) FILTER (resid < -0.75) AS n_against,
       count(*) FILTER (abs(resid) <= 0.75) AS n_middle,
       avg(resid) FILTER (resid > 0.75) AS mean_for,
       avg(resid) FILTER (resid < -0.75) AS mean_against,
       mean_for - mean_against AS gap, (n_for + n_against) / count(resid) AS camp_share
FROM rating_residuals SEMI JOIN polarization_scores USING (movie_id)
GROUP BY movie_id
