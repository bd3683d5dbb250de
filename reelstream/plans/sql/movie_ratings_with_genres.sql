-- Distinct movie and rating pairs with title and genres.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT p.movieid, m.title, p.rating, m.genres
FROM (SELECT DISTINCT movieid, rating FROM usable) p JOIN movies m USING (movieid)
ORDER BY p.rating DESC, p.movieid
