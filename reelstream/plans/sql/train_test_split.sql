-- History plus live ratings with the seeded hash split.
WITH
-- include: _feed
SELECT userid, movieid, rating, source,
       substr(md5(CAST(userid AS VARCHAR) || ':' || CAST(movieid AS VARCHAR) || ':0'), 1, 4) < 'cccd' AS is_train
FROM all_ratings
