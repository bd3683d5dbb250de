-- Catalog titles containing 1993, one row per movie.
WITH movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT movieid, title FROM movies WHERE contains(title, '1993')
