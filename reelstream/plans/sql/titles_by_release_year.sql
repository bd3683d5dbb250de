-- Catalog movies whose trailing parenthesised years start with 1993.
WITH movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
y AS (SELECT movieid, title,
             regexp_extract(title, '\(([0-9]{4})(?:, [0-9]{4})*\)\s*$', 1) AS y FROM movies)
SELECT movieid, title, CAST(y AS INTEGER) AS release_year FROM y WHERE y = '1993'
