-- Usable history rows plus live ratings, tagged with their source.
WITH
-- include: _feed
SELECT userid, movieid, rating, source FROM all_ratings
