SELECT adult, CAST(count(*) AS BIGINT) AS rows FROM film_metadata GROUP BY adult
