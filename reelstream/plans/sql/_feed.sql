-- Shared CTEs: usable history, one row per catalog movie, the distinct
-- messages split by CSV rules and parsed, live ratings, feed movies, history
-- plus live ratings, and the current movies (latest valid message wins).
usable AS (
  SELECT userid, movieid, rating FROM rating_history
  WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
movies AS (
  SELECT movieid, max(title) AS title, arg_max(genres, title) AS genres
  FROM movie_catalog WHERE movieid IS NOT NULL GROUP BY movieid),
msgs AS (SELECT DISTINCT topic, kafka_partition, msg_offset, msg_time, value FROM feed_messages),
split AS (
  SELECT *,
    CASE WHEN regexp_full_match(value, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
    THEN list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^",]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"')
                          ELSE trim(x, ' ' || chr(9) || chr(13)) END)
    END AS f
  FROM msgs),
typed AS (
  SELECT *,
    CASE f[-1] WHEN 'm' THEN 'movie' WHEN 'r' THEN 'rating' END AS kind,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id1,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id2,
    CASE WHEN regexp_full_match(f[3], '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)')
              AND isfinite(TRY_CAST(f[3] AS DOUBLE)) THEN TRY_CAST(f[3] AS DOUBLE) END AS num3,
    len(f) AS n
  FROM split),
parsed AS (
  SELECT *,
    coalesce(kind = 'movie' AND n >= 4 AND id1 IS NOT NULL, false) AS movie_ok,
    coalesce(kind = 'rating' AND n >= 4 AND id1 IS NOT NULL AND id2 IS NOT NULL AND num3 IS NOT NULL, false) AS rating_ok
  FROM typed),
live AS (
  SELECT topic, kafka_partition, msg_offset, msg_time, id1 AS userid, id2 AS movieid, num3 AS rating
  FROM parsed WHERE rating_ok),
feed_movies AS (
  SELECT topic, kafka_partition, msg_offset, msg_time, id1 AS movieid, f[2] AS title, NULLIF(f[3], '') AS genres
  FROM parsed WHERE movie_ok),
all_ratings AS (
  SELECT userid, movieid, rating, 'history' AS source FROM usable
  UNION ALL SELECT userid, movieid, rating, 'live' AS source FROM live),
current_movies AS (
  SELECT movieid, title, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY movieid
                                 ORDER BY from_feed DESC, msg_time DESC, kafka_partition DESC, msg_offset DESC) AS rn
    FROM (SELECT movieid, title, genres, 0 AS from_feed, CAST(NULL AS TIMESTAMPTZ) AS msg_time,
                 0 AS kafka_partition, CAST(0 AS BIGINT) AS msg_offset FROM movies
          UNION ALL
          SELECT movieid, title, genres, 1, msg_time, kafka_partition, msg_offset FROM feed_movies))
  WHERE rn = 1)
