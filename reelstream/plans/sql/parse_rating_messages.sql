-- Valid rating messages as live rating rows.
WITH
-- include: _feed
SELECT topic, kafka_partition, msg_offset, userid, movieid, rating FROM live
