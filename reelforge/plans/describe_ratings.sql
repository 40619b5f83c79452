SELECT CAST(count(rating) AS BIGINT) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q25, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q75, max(rating) AS max
FROM user_ratings
