-- Current movies without a history or live rating of user 4169.
WITH
-- include: _feed
SELECT CAST(4169 AS BIGINT) AS userid, movieid, title FROM current_movies
WHERE movieid NOT IN (SELECT movieid FROM all_ratings WHERE userid = 4169)
