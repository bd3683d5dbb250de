-- Valid movie messages as movie rows.
WITH
-- include: _feed
SELECT topic, kafka_partition, msg_offset, movieid, title, genres FROM feed_movies
