"""Encoding rows as message lines and parsing them back gives the rows."""

import math

from pyspark.sql import functions as F

from feed_model import classify, split_csv
from reelstream.operators import producer
from reelstream.plans import feed
from reelstream.sources.tables import read_catalog, read_history


def test_movie_lines_round_trip(spark, odd):
    catalog = read_catalog(spark, odd)
    lines = producer.movie_lines(catalog).collect()
    rows = catalog.collect()
    assert len(lines) == len(rows)
    expected = sorted((r.movieid, r.title, r.genres or "") for r in rows)
    got = []
    for line in lines:
        assert line.topic == "movie-feed"
        fields = split_csv(line.value)
        assert fields[-1] == "m" and len(fields) == 4
        got.append((int(fields[0]), fields[1], fields[2]))
    assert sorted(got) == expected


def test_quoting_rule(spark):
    movies = spark.createDataFrame(
        [(1, "Plain", "Drama"), (2, "Harbor, The", None), (3, ' Edge ', "A|B"), (4, 'Say "Hi"', "x")],
        "movieid BIGINT, title STRING, genres STRING")
    values = [r.value for r in producer.movie_lines(movies).orderBy("value").collect()]
    assert values == ['1,Plain,Drama,m', '2,"Harbor, The",,m', '3," Edge ",A|B,m',
                      '4,"Say ""Hi""",x,m']


def test_rating_lines_round_trip(spark, odd):
    history = read_history(spark, odd)
    rows = history.collect()
    lines = producer.rating_lines(history).collect()
    assert len(lines) == len(rows)

    def expected(r):
        rating = r.rating
        return (r.userid, r.movieid,
                None if rating is None else ("nan" if math.isnan(rating) else rating),
                None if r.rated_at is None else math.floor(r.rated_at.timestamp()))

    def parsed(value):
        parts = value.split(",")
        assert parts[-1] == "r" and len(parts) == 5
        num = lambda s, f: None if s == "" else f(s)
        rating = num(parts[2], float)
        return (num(parts[0], int), num(parts[1], int),
                None if rating is None else ("nan" if math.isnan(rating) else rating),
                num(parts[3], int))

    assert sorted(map(repr, map(expected, rows))) == sorted(repr(parsed(r.value)) for r in lines)


def test_rating_text_forms(spark):
    df = spark.createDataFrame([(1, 2, v, None) for v in [4.0, 0.25, -1.0, 10.0, float("nan"), 3.5, -0.0]],
                               "userid BIGINT, movieid BIGINT, rating DOUBLE, rated_at TIMESTAMP")
    values = [r.value.split(",")[2] for r in producer.rating_lines(df).collect()]
    assert values == ["4.0", "0.25", "-1.0", "10.0", "NaN", "3.5", "-0.0"]


def test_published_lines_parse_as_movies(spark, sf001):
    published = feed.movie_feed_producer(spark, sf001)
    assert published.count() == read_catalog(spark, sf001).count()
    for row in published.limit(200).collect():
        kind, movie, _, reason = classify(row.value)
        assert kind == "movie" and reason is None and movie is not None


def test_published_ratings(spark, sf001):
    published = feed.rating_feed_producer(spark, sf001)
    assert published.count() == read_history(spark, sf001).count()
    assert published.where(~F.col("value").endswith(",r")).count() == 0


def test_building_block_jobs(spark, sf001):
    from reelstream.plans import blocks
    from reelstream.sources.tables import read_catalog, read_history
    published = blocks.publish_tagged_lines(spark, sf001)
    assert published.count() == read_catalog(spark, sf001).count() + read_history(spark, sf001).count()
    lines = blocks.drop_header_lines(spark, sf001)
    assert lines.count() == read_catalog(spark, sf001).count()
    assert lines.where(F.col("value").startswith("movieid,")).count() == 0
    batches = blocks.stream_micro_batches(spark, sf001).collect()
    assert sum(r.messages for r in batches) == feed.dedupe_feed_messages(spark, sf001).count()
    assert blocks.encode_rating_lines(spark, sf001).count() == read_history(spark, sf001).count()
