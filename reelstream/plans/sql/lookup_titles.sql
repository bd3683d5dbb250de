-- Catalog titles of the movie ids named in score requests.
WITH movies AS (SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid)
SELECT r.request_id, r.movieid, m.title
FROM score_requests r LEFT JOIN movies m USING (movieid) WHERE r.movieid IS NOT NULL
