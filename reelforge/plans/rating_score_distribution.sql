SELECT rating, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM user_ratings
GROUP BY rating
