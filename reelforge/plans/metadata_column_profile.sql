SELECT 'adult' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(adult) AS BIGINT) AS null_count, CAST(count(adult) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'belongs_to_collection' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(belongs_to_collection) AS BIGINT) AS null_count, CAST(count(belongs_to_collection) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'budget' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(budget) AS BIGINT) AS null_count, CAST(count(budget) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'genres' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(genres) AS BIGINT) AS null_count, CAST(count(genres) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'homepage' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(homepage) AS BIGINT) AS null_count, CAST(count(homepage) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'id' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(id) AS BIGINT) AS null_count, CAST(count(id) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'imdb_id' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(imdb_id) AS BIGINT) AS null_count, CAST(count(imdb_id) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'original_language' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(original_language) AS BIGINT) AS null_count, CAST(count(original_language) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'original_title' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(original_title) AS BIGINT) AS null_count, CAST(count(original_title) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'overview' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(overview) AS BIGINT) AS null_count, CAST(count(overview) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'popularity' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(popularity) AS BIGINT) AS null_count, CAST(count(popularity) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'poster_path' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(poster_path) AS BIGINT) AS null_count, CAST(count(poster_path) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'production_companies' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(production_companies) AS BIGINT) AS null_count, CAST(count(production_companies) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'production_countries' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(production_countries) AS BIGINT) AS null_count, CAST(count(production_countries) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'release_date' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(release_date) AS BIGINT) AS null_count, CAST(count(release_date) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'revenue' AS column_name, 'DOUBLE' AS data_type, CAST(count(*) - count(revenue) AS BIGINT) AS null_count, CAST(count(revenue) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'runtime' AS column_name, 'DOUBLE' AS data_type, CAST(count(*) - count(runtime) AS BIGINT) AS null_count, CAST(count(runtime) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'spoken_languages' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(spoken_languages) AS BIGINT) AS null_count, CAST(count(spoken_languages) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'status' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(status) AS BIGINT) AS null_count, CAST(count(status) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'tagline' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(tagline) AS BIGINT) AS null_count, CAST(count(tagline) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'title' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(title) AS BIGINT) AS null_count, CAST(count(title) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'video' AS column_name, 'STRING' AS data_type, CAST(count(*) - count(video) AS BIGINT) AS null_count, CAST(count(video) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'vote_average' AS column_name, 'DOUBLE' AS data_type, CAST(count(*) - count(vote_average) AS BIGINT) AS null_count, CAST(count(vote_average) AS BIGINT) AS non_null_count FROM film_metadata
UNION ALL
SELECT 'vote_count' AS column_name, 'DOUBLE' AS data_type, CAST(count(*) - count(vote_count) AS BIGINT) AS null_count, CAST(count(vote_count) AS BIGINT) AS non_null_count FROM film_metadata
