WITH b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM user_ratings),
     bins AS (
       SELECT CAST(i AS INTEGER) AS bin, lo, hi,
              lo + (i - 1) * (hi - lo) / 10 AS lower, lo + i * (hi - lo) / 10 AS upper
       FROM b, range(1, 11) t(i))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM user_ratings r
             WHERE (r.rating >= lower AND r.rating < upper)
                OR (bin = 10 AND r.rating = hi)
                OR (lo = hi AND bin = 1)) AS BIGINT) AS rows
FROM bins
