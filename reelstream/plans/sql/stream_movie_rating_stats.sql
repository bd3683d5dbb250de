-- Rating statistics over history and live ratings, joined with current movies.
WITH
-- include: _feed
SELECT s.movieid, m.title, s.maxrate, s.minrate, s.usercount
FROM (SELECT movieid, max(rating) AS maxrate, min(rating) AS minrate, count(DISTINCT userid) AS usercount
      FROM all_ratings GROUP BY movieid) s
JOIN current_movies m USING (movieid)
ORDER BY s.usercount DESC, s.movieid
