-- One row per message; redelivered copies are identical in all columns.
SELECT DISTINCT topic, kafka_partition, msg_offset, msg_time, value FROM feed_messages
