-- Per user with a zero rating of a catalog movie, the smallest such title.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history
                WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
movies AS (SELECT movieid, max(title) AS title FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT u.userid, min(m.title) AS title, CAST(0 AS FLOAT) AS rating
FROM usable u JOIN movies m USING (movieid) WHERE u.rating = 0 GROUP BY u.userid
