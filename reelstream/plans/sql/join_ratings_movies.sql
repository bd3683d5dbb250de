-- Usable ratings of catalog movies with title and genres.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT u.userid, u.movieid, u.rating, m.title, m.genres FROM usable u JOIN movies m USING (movieid)
