WITH s AS (SELECT movieId, count(*) AS n FROM user_ratings GROUP BY movieId),
     t AS (SELECT movieId, count(*) AS n FROM loaded_ratings GROUP BY movieId)
SELECT coalesce(s.movieId, t.movieId) AS movieId,
       CAST(coalesce(s.n, 0) AS BIGINT) AS source_rows,
       CAST(coalesce(t.n, 0) AS BIGINT) AS target_rows,
       CAST(coalesce(s.n, 0) - coalesce(t.n, 0) AS BIGINT) AS missing_rows
FROM s FULL OUTER JOIN t ON s.movieId = t.movieId
