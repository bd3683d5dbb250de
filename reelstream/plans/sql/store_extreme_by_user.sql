-- Per user, the highest extreme rating and the smallest title with it.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid), joined AS (SELECT u.userid, u.movieid, u.rating, m.title, m.genres FROM usable u JOIN movies m USING (movieid)),
ext AS (SELECT userid, title, rating FROM joined WHERE rating > 4 OR rating < 1),
best AS (SELECT userid, max(rating) AS rating FROM ext GROUP BY userid)
SELECT e.userid, min(e.title) AS title, CAST(b.rating AS FLOAT) AS mostlikedanddisliked
FROM ext e JOIN best b ON e.userid = b.userid AND e.rating = b.rating GROUP BY e.userid, b.rating
