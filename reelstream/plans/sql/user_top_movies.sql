-- Each user's ten best catalog movies by their highest rating of each.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
best AS (SELECT userid, movieid, max(rating) AS rating FROM usable
         WHERE movieid IN (SELECT movieid FROM movies) GROUP BY userid, movieid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY userid ORDER BY rating DESC, movieid) AS rank FROM best)
SELECT r.userid, CAST(r.rank AS INTEGER) AS rank, r.movieid, m.title, r.rating
FROM ranked r JOIN movies m USING (movieid) WHERE r.rank <= 10
