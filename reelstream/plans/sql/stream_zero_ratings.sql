-- History and live rows rated exactly zero on current movies.
WITH
-- include: _feed
SELECT r.userid, m.title, r.rating FROM all_ratings r JOIN current_movies m USING (movieid) WHERE r.rating = 0
