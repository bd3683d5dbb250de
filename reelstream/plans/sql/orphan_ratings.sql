-- Rated movie ids missing from the catalog.
WITH usable AS (SELECT userid, movieid, rating FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT movieid, count(*) AS rating_rows, count(DISTINCT userid) AS users
FROM usable WHERE movieid NOT IN (SELECT movieid FROM movie_catalog WHERE movieid IS NOT NULL)
GROUP BY movieid
