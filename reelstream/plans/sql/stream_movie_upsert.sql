-- The catalog updated and extended by the latest valid movie message per movie.
WITH
-- include: _feed
SELECT movieid, title, genres FROM current_movies
