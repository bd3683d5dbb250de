-- Distinct movie and rating pairs over history and live, with current title and genres.
WITH
-- include: _feed
SELECT p.movieid, m.title, p.rating, m.genres
FROM (SELECT DISTINCT movieid, rating FROM all_ratings) p JOIN current_movies m USING (movieid)
ORDER BY p.rating DESC, p.movieid
