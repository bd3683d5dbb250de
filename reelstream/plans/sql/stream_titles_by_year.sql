-- Current movies whose title contains 1993.
WITH
-- include: _feed
SELECT movieid, title FROM current_movies WHERE contains(title, '1993')
