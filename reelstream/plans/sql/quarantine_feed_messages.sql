-- Messages that are neither a valid movie nor a valid rating, with reason.
WITH
-- include: _feed
SELECT topic, kafka_partition, msg_offset, value,
       CASE WHEN kind IS NULL THEN 'untagged' ELSE 'unparsable' END AS reason
FROM parsed WHERE NOT (movie_ok OR rating_ok)
