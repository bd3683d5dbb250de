-- History and live rows above 4 on current movies.
WITH
-- include: _feed
SELECT r.movieid, m.title, r.rating FROM all_ratings r JOIN current_movies m USING (movieid) WHERE r.rating > 4
