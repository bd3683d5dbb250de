-- The ten most active users over history and live ratings.
WITH
-- include: _feed
SELECT userid, count(*) AS moviescount FROM all_ratings GROUP BY userid ORDER BY moviescount DESC, userid LIMIT 10
