-- Delivery and classification counts per topic.
WITH
-- include: _feed
, delivered AS (SELECT topic, count(*) AS delivered FROM feed_messages GROUP BY topic)
SELECT d.topic, d.delivered, count(*) AS messages, d.delivered - count(*) AS redelivered,
       count(*) FILTER (WHERE movie_ok) AS movies, count(*) FILTER (WHERE rating_ok) AS ratings,
       count(*) FILTER (WHERE kind IS NULL) AS untagged,
       count(*) FILTER (WHERE kind IS NOT NULL AND NOT (movie_ok OR rating_ok)) AS unparsable
FROM parsed p JOIN delivered d USING (topic) GROUP BY d.topic, d.delivered
