-- The ten highest rating rows collapsed to one row per movie.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid), joined AS (SELECT u.userid, u.movieid, u.rating, m.title, m.genres FROM usable u JOIN movies m USING (movieid)),
top AS (SELECT movieid, title, rating FROM joined ORDER BY rating DESC, movieid, title LIMIT 10)
SELECT movieid, title, CAST(max(rating) AS FLOAT) AS rating FROM top GROUP BY movieid, title
