-- Each user's latest rating of each movie by when it was given.
WITH
-- include: _feed
, timed AS (
  SELECT userid, movieid, rating, 'history' AS source, CAST(rated_at AS TIMESTAMPTZ) AS given_at FROM rating_history
  WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  UNION ALL
  SELECT id1, id2, num3, 'live',
    CASE WHEN n = 5 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND 253402300799
         THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) ELSE CAST(msg_time AS TIMESTAMPTZ) END
  FROM parsed WHERE rating_ok)
SELECT userid, movieid, rating, source, given_at FROM timed
QUALIFY row_number() OVER (PARTITION BY userid, movieid
                           ORDER BY given_at DESC NULLS LAST, source DESC, rating DESC) = 1
