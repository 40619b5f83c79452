SELECT video AS video_raw, coalesce(video = 'True', false) AS video, CAST(count(*) AS BIGINT) AS rows
FROM film_metadata
WHERE adult = 'False'
GROUP BY video
