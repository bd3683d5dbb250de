-- The twelve result tables, all empty.
SELECT t AS "table", CAST(0 AS BIGINT) AS rows
FROM (VALUES ('max_min_ratings'), ('top_n_recommendations'), ('movietitles_above_4_ratings'),
             ('movietitles_based_on_year'), ('movietitles_with_sorted_order'), ('movies_rated_by_specific_user'),
             ('activeusers'), ('top10movies'), ('mostlikedanddisliked_movies'), ('ratedmovies_base_on_genres'),
             ('not_rated_movies'), ('predict_ratings')) AS v(t)
