-- User 4169's history and live rows on current movies.
WITH
-- include: _feed
SELECT userid, count(*) AS numberofmovies FROM all_ratings
WHERE userid = 4169 AND movieid IN (SELECT movieid FROM current_movies) GROUP BY userid
