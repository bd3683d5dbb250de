-- The kind of every distinct message, from its last CSV field.
WITH
-- include: _feed
SELECT topic, kafka_partition, msg_offset, kind FROM parsed
