-- The ten movies with most ratings above 4 and the ten with most below 1.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
votes AS (SELECT movieid, count(*) FILTER (WHERE rating > 4) AS likes,
                 count(*) FILTER (WHERE rating < 1) AS dislikes
          FROM usable WHERE movieid IN (SELECT movieid FROM movies) GROUP BY movieid),
stacked AS (SELECT 'liked' AS kind, movieid, likes AS votes FROM votes WHERE likes > 0
            UNION ALL SELECT 'disliked', movieid, dislikes FROM votes WHERE dislikes > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY kind ORDER BY votes DESC, movieid) AS rank FROM stacked)
SELECT r.kind, CAST(r.rank AS INTEGER) AS rank, r.movieid, m.title, r.votes
FROM ranked r JOIN movies m USING (movieid) WHERE r.rank <= 10
