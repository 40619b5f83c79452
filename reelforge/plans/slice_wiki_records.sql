WITH p AS (SELECT ordinal, record, row_number() OVER (ORDER BY ordinal) - 1 AS position, count(*) OVER () AS n
           FROM wiki_film_records)
SELECT 'head' AS slice_name, position, ordinal, record FROM p WHERE position < 5
UNION ALL SELECT 'tail', position, ordinal, record FROM p WHERE position >= n - 5
UNION ALL SELECT 'middle', position, ordinal, record FROM p WHERE position >= 3600 AND position < 3605
