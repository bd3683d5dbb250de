-- Usable history rows: movieid and rating present and the rating not NaN.
SELECT userid, movieid, rating FROM rating_history
WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
