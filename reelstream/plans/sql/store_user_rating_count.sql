-- User 4169's count of usable rows on catalog movies, as INT.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT userid, CAST(count(*) AS INTEGER) AS numberofmovies FROM usable
WHERE userid = 4169 AND movieid IN (SELECT movieid FROM movie_catalog) GROUP BY userid
