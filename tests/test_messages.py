"""Routing and parsing of feed messages against a plain-Python statement of
the same rules, on the sample tables and on hand-written odd lines."""

import pytest
from pyspark.sql import functions as F

from feed_model import classify, split_csv
from reelstream.operators import messages as msg
from reelstream.plans import feed
from reelstream.schemas import FEED_MESSAGES, MESSAGE_KEY

# Message lines made up for this test, one per rule of the format.
ODD_LINES = [
    '6,r,Drama,m',                       # a movie titled r
    '10,1,4.0,x',                        # unknown tag
    'ten,1,4.0,r', '10,1,r', '10,1,NaN,r', '10,1,inf,r', '10,1,,5,r',
    '10,1,4,5,123,r',                    # decimal comma reads as 4
    ' 10 , 2 ,3.5 ,99,r\r',              # spaces and a carriage return
    '34,"Broken, River (1938)  ",Horror,m',
    '35,"Say ""Hi""",,m',                # doubled quotes, empty genres
    '36,Unquoted, The (1990),Drama,m',   # unquoted comma shifts fields
    '37,ab"c,Drama,m', '38,"abc"d,Drama,m', '39,"open,Drama,m',
    'movieId,title,genres,m', 'userId,movieId,rating,timestamp,r',
    '', None, 'r', 'm', '1,2,3,R', '1,2,3,M', '1,2,3', '+5,-7,+2.5,1,r',
    '9223372036854775808,1,1.0,1,r', '1,2,1e3,1,r', '1,2,.5,1,r', '1,2,5.,1,r',
]


def _rows(spark, values):
    data = [("feed", 0, i, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, FEED_MESSAGES)


def _check(classified_rows, values):
    by_offset = {r["msg_offset"]: r for r in classified_rows}
    for offset, value in values:
        kind, movie, rating, reason = classify(value)
        got = by_offset[offset]
        assert got["kind"] == kind, (value, got)
        assert got["reason"] == reason, (value, got)
        got_movie = (got["m_movieid"], got["m_title"], got["m_genres"]) if got["m_movieid"] is not None else None
        got_rating = (got["r_userid"], got["r_movieid"], got["r_rating"]) if got["r_userid"] is not None else None
        assert got_movie == movie, (value, got_movie, movie)
        assert got_rating == rating, (value, got_rating, rating)


def test_odd_lines(spark):
    classified = msg.classify_messages(_rows(spark, ODD_LINES)).collect()
    _check(classified, list(enumerate(ODD_LINES)))
    assert classify('6,r,Drama,m')[1] == (6, "r", "Drama")
    assert classify('10,1,4,5,123,r')[2] == (10, 1, 4.0)
    assert split_csv('36,Unquoted, The (1990),Drama,m')[2] == "The (1990)"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_matches_model(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    distinct = feed.distinct_messages(spark, data_dir)
    rows = msg.classify_messages(distinct).collect()
    values = [(r["msg_offset"], r["value"]) for r in rows]
    keys = [(r["topic"], r["kafka_partition"], r["msg_offset"]) for r in rows]
    assert len(keys) == len(set(keys))
    by_key = {}
    for r in rows:
        by_key[(r["topic"], r["kafka_partition"], r["msg_offset"])] = r
    for key, r in by_key.items():
        kind, movie, rating, reason = classify(r["value"])
        assert (r["kind"], r["reason"]) == (kind, reason), (r["value"], r["kind"], r["reason"])
        if movie:
            assert (r["m_movieid"], r["m_title"], r["m_genres"]) == movie
        if rating:
            assert (r["r_userid"], r["r_movieid"], r["r_rating"]) == rating


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_each_message_lands_once(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    n = feed.dedupe_feed_messages(spark, data_dir).count()
    movies = feed.parse_movie_messages(spark, data_dir)
    ratings = feed.parse_rating_messages(spark, data_dir)
    bad = feed.quarantine_feed_messages(spark, data_dir)
    keys = movies.select(*MESSAGE_KEY).unionByName(ratings.select(*MESSAGE_KEY)).unionByName(
        bad.select(*MESSAGE_KEY))
    assert keys.count() == n
    assert keys.distinct().count() == n


def test_dedupe_is_idempotent(spark, odd):
    once = feed.dedupe_feed_messages(spark, odd)
    again = feed.dedupe_feed_messages(spark, odd)
    twice = msg.dedupe_messages(once.unionByName(again))
    first = sorted(tuple(r) for r in once.collect())
    assert first == sorted(tuple(r) for r in twice.collect())
    assert len(first) == len(set(first))


def test_union_keeps_every_row(spark, odd):
    union = feed.union_history_live(spark, odd)
    history = feed.all_ratings(spark, odd).where(F.col("source") == "history").count()
    live = feed.live_ratings(spark, odd).count()
    assert union.count() == history + live
