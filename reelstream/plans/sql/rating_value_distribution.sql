-- Rows per rating value with their share and whether the value is on the 0-5 half-step scale.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
c AS (SELECT rating, count(*) AS rating_rows FROM usable GROUP BY rating)
SELECT rating, rating_rows, rating_rows / sum(rating_rows) OVER () AS share,
       rating >= 0 AND rating <= 5 AND rating * 2 = floor(rating * 2) AS on_scale
FROM c
