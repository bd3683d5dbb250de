-- Each user's live ratings in sittings, parted by pauses of over 30 minutes.
WITH
-- include: _feed
, timed AS (
  SELECT id1 AS userid, id2 AS movieid,
    CASE WHEN n = 5 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) BETWEEN 0 AND 253402300799
         THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) ELSE CAST(msg_time AS TIMESTAMPTZ) END AS given_at
  FROM parsed WHERE rating_ok),
marked AS (
  SELECT *, coalesce(given_at - lag(given_at) OVER (PARTITION BY userid ORDER BY given_at) > INTERVAL 30 MINUTE, true) AS first
  FROM timed),
numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY userid ORDER BY given_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT userid, min(given_at) AS session_start, max(given_at) AS session_end, count(*) AS ratings,
       count(DISTINCT movieid) AS movies
FROM numbered GROUP BY userid, session
