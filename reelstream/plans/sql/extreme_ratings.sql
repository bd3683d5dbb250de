-- Usable rows of catalog movies above 4 or below 1.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT u.userid, m.title, u.rating AS mostlikedanddisliked
FROM usable u JOIN movies m USING (movieid) WHERE u.rating > 4 OR u.rating < 1
