-- The parsed rating table after the whole feed has been consumed.
WITH
-- include: _feed
SELECT topic, kafka_partition, msg_offset, msg_time, userid, movieid, rating FROM live
