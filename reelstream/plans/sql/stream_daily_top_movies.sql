-- Per UTC day, the ten current movies with most live raters.
WITH
-- include: _feed
, rated AS (
  SELECT CAST(CAST(msg_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS DATE) AS day, movieid, count(DISTINCT userid) AS users
  FROM live GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY users DESC, movieid) AS INTEGER) AS rank,
       movieid, title, users
FROM rated JOIN current_movies USING (movieid)
QUALIFY rank <= 10
