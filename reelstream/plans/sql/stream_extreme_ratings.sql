-- History and live rows above 4 or below 1 on current movies.
WITH
-- include: _feed
SELECT r.userid, m.title, r.rating AS mostlikedanddisliked
FROM all_ratings r JOIN current_movies m USING (movieid) WHERE r.rating > 4 OR r.rating < 1
