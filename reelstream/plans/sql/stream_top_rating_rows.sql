-- The ten highest rating rows over history and live, with current titles.
WITH
-- include: _feed
SELECT r.movieid, m.title, r.rating FROM all_ratings r JOIN current_movies m USING (movieid)
ORDER BY r.rating DESC, r.movieid, m.title LIMIT 10
