WITH priors AS (
    SELECT user_id, movie_id, rating, arrived_on,
           count(*) OVER earlier AS prior_n, avg(rating) OVER earlier AS prior_mean
    FROM ratings
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY user_id ORDER BY arrived_on
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    )
)
SELECT *, {snap(rating - prior_mean)} AS resid FROM priors
