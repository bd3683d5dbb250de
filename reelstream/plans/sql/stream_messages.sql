-- Every distinct message of the feed.
SELECT DISTINCT topic, kafka_partition, msg_offset, msg_time, value FROM feed_messages
