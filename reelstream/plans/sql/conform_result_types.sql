-- Per-movie statistics narrowed to the stored column types.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT s.movieid, m.title, CAST(s.maxrate AS FLOAT) AS maxrate, CAST(s.minrate AS FLOAT) AS minrate,
       CAST(s.usercount AS INTEGER) AS usercount
FROM (SELECT movieid, max(rating) AS maxrate, min(rating) AS minrate, count(DISTINCT userid) AS usercount
      FROM usable GROUP BY movieid) s JOIN movies m USING (movieid)
