-- Per genre: rated catalog movies, rating rows and mean rating.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
per_movie AS (SELECT movieid, count(*) AS n, sum(rating) AS total FROM usable GROUP BY movieid),
g AS (SELECT p.movieid, p.n, p.total, trim(unnest(string_split(m.genres, '|'))) AS genre
      FROM per_movie p JOIN movies m USING (movieid) WHERE m.genres IS NOT NULL)
SELECT genre, count(*) AS movies, sum(n) AS rating_rows, sum(total) / sum(n) AS mean_rating
FROM g WHERE genre <> '' AND genre <> '(unspecified)' GROUP BY genre
