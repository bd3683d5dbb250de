-- One title per movie id, the greatest in binary order.
SELECT movieid, max(title) AS title FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid
