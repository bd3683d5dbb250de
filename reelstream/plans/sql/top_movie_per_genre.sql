-- Per genre, the movie with the highest mean rating.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
per_movie AS (SELECT movieid, avg(rating) AS mean_rating, count(*) AS rating_rows FROM usable GROUP BY movieid),
g AS (SELECT p.movieid, m.title, p.mean_rating, p.rating_rows, trim(unnest(string_split(m.genres, '|'))) AS genre
      FROM per_movie p JOIN movies m USING (movieid) WHERE m.genres IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY mean_rating DESC, rating_rows DESC, movieid) AS rn
           FROM g WHERE genre <> '' AND genre <> '(unspecified)')
SELECT genre, movieid, title, mean_rating, rating_rows FROM ranked WHERE rn = 1
