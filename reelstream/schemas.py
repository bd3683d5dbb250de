"""Fixed schemas of the inputs and of the parsed and reported rows.

Inputs are always read with these schemas; nothing is inferred.
"""

MOVIE_CATALOG = "movieid BIGINT, title STRING, genres STRING"
RATING_HISTORY = "userid BIGINT, movieid BIGINT, rating DOUBLE, rated_at TIMESTAMP"
FEED_MESSAGES = ("topic STRING, kafka_partition INT, msg_offset BIGINT, "
                 "msg_time TIMESTAMP, value STRING")
SCORE_REQUESTS = "request_id BIGINT, userid BIGINT, movieid BIGINT, requested_at TIMESTAMP"

TABLES = {
    "movie_catalog": MOVIE_CATALOG,
    "rating_history": RATING_HISTORY,
    "feed_messages": FEED_MESSAGES,
    "score_requests": SCORE_REQUESTS,
}

# Columns that identify one message of the feed.
MESSAGE_KEY = ["topic", "kafka_partition", "msg_offset"]

RATINGS = "userid BIGINT, movieid BIGINT, rating DOUBLE"
MOVIES = "movieid BIGINT, title STRING, genres STRING"
