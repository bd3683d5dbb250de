-- Current movies whose title starts with M, in binary order.
WITH
-- include: _feed
SELECT movieid, title FROM current_movies WHERE starts_with(title, 'M') ORDER BY title, movieid
