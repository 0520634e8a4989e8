SELECT rated_at::DATE AS rated_on,
       count(*) FILTER (NOT late) AS n, count(*) FILTER (late) AS n_late,
       avg(rating) FILTER (NOT late) AS mean_rating,
       stddev_samp(rating) FILTER (NOT late) AS rating_std
FROM (SELECT *, arrived_on - rated_at::DATE > 7 AS late FROM ratings WHERE rated_at IS NOT NULL)
GROUP BY ALL
