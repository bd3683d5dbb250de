-- Extreme-rating winners per user: live ratings replace history for the users they hold.
WITH
-- include: _feed
, hist AS (SELECT u.userid, m.title, u.rating FROM usable u JOIN movies m USING (movieid)
         WHERE u.rating > 4 OR u.rating < 1),
fresh AS (SELECT l.userid, m.title, l.rating FROM live l JOIN movies m USING (movieid)
          WHERE l.rating > 4 OR l.rating < 1),
hist_top AS (SELECT userid, max(rating) AS r FROM hist GROUP BY userid),
fresh_top AS (SELECT userid, max(rating) AS r FROM fresh GROUP BY userid),
hist_best AS (SELECT h.userid, min(h.title) AS t, b.r FROM hist h JOIN hist_top b ON h.userid = b.userid AND h.rating = b.r
              GROUP BY h.userid, b.r),
fresh_best AS (SELECT f.userid, min(f.title) AS t, b.r FROM fresh f JOIN fresh_top b ON f.userid = b.userid AND f.rating = b.r
               GROUP BY f.userid, b.r)
SELECT userid, t AS title, CAST(r AS FLOAT) AS mostlikedanddisliked FROM fresh_best
UNION ALL
SELECT userid, t, CAST(r AS FLOAT) FROM hist_best WHERE userid NOT IN (SELECT userid FROM fresh_best)
