-- The ten users with most usable rows.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT userid, count(*) AS moviescount FROM usable GROUP BY userid
ORDER BY moviescount DESC, userid LIMIT 10
