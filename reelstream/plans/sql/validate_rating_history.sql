-- Bad history rows with the first reason that applies.
WITH known AS (SELECT DISTINCT movieid FROM movie_catalog WHERE movieid IS NOT NULL),
checked AS (
  SELECT h.userid, h.movieid, h.rating, h.rated_at,
         CASE WHEN h.movieid IS NULL THEN 'null_movieid'
              WHEN h.rating IS NULL OR isnan(h.rating) THEN 'bad_rating'
              WHEN h.rating < 0 OR h.rating > 5 THEN 'out_of_range'
              WHEN k.movieid IS NULL THEN 'unknown_movie' END AS reason
  FROM rating_history h LEFT JOIN known k ON h.movieid = k.movieid)
SELECT * FROM checked WHERE reason IS NOT NULL
