-- Catalog movies user 4169 has not rated.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT CAST(4169 AS BIGINT) AS userid, movieid, title FROM movies
WHERE movieid NOT IN (SELECT movieid FROM usable WHERE userid = 4169)
