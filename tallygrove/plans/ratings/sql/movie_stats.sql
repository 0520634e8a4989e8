-- uses: rating_residuals
SELECT movie_id, count(*) AS n, stddev_samp(resid) AS resid_std, min(resid) AS min_resid,
       max(resid) AS max_resid, {snap(avg(resid))} AS mean_resid,
       count(*) FILTER (resid > 0) / count(*) AS prop_pos,
       1 - 2 * abs(prop_pos - 0.5) AS balance, resid_std * balance AS controversy
FROM rating_residuals
GROUP BY movie_id
