"""Five movies and nine ratings written as text files in the CSV layouts (made up
for this test), read with the file readers, then every report checked by hand."""

import os

import pytest
from pyspark.sql import functions as F

from reelstream.operators import messages as msg
from reelstream.operators import reports
from reelstream.operators.ratings import combine_ratings, register_views, usable_ratings
from reelstream.operators.recommend import preview
from reelstream.plans.result_tables import TABLES, ResultStore
from reelstream.schemas import FEED_MESSAGES
from reelstream.sinks.keyed_table import winners
from reelstream.sources.files import drop_header, read_movies_file, read_ratings_file, tagged_file_lines

MOVIES = """movieId,title,genres
1,Morning Tide (1993),Drama|Romance
2,Paper Comet (1995),Adventure
3,"Harbor, The (1993)",Drama
4,midnight 1993 (2004),Comedy
5,Maple Street (2001),Comedy|Drama
"""
HISTORY = """10,1,5.0,900000001
10,2,4.0,900000002
11,1,0.5,900000003
11,4,4.5,900000004
12,2,0.0,900000005
12,99,3.0,900000006
"""
LIVE = """userId,movieId,rating,timestamp
10,1,4.5,900000007
13,3,5.0,900000008
13,2,4.0,900000009
"""


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    for name, text in (("movies.csv", MOVIES), ("history.csv", HISTORY), ("live.csv", LIVE)):
        (folder / name).write_text(text)
    return str(folder)


@pytest.fixture(scope="module")
def inputs(spark, files):
    movies = read_movies_file(spark, os.path.join(files, "movies.csv"))
    history = usable_ratings(read_ratings_file(spark, os.path.join(files, "history.csv")))
    live = usable_ratings(read_ratings_file(spark, os.path.join(files, "live.csv"), header=True))
    return combine_ratings(history, live).select("userid", "movieid", "rating"), movies


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_movies_file_keeps_quoted_title(inputs):
    _, movies = inputs
    assert rows(movies.where("movieid = 3"), "title") == [("Harbor, The (1993)",)]
    assert movies.count() == 5


def test_reports(inputs):
    r, m = inputs
    assert rows(reports.movie_rating_stats(r, m), "movieid", "maxrate", "minrate", "usercount") == [
        (2, 4.0, 0.0, 3), (1, 5.0, 0.5, 2), (3, 5.0, 5.0, 1), (4, 4.5, 4.5, 1)]
    assert sorted(rows(reports.titles_by_year(m), "movieid")) == [(1,), (3,), (4,)]
    assert rows(reports.titles_by_prefix(m), "movieid") == [(5,), (1,)]
    assert rows(reports.user_rating_count(r, m, 10), "userid", "numberofmovies") == [(10, 3)]
    assert rows(reports.user_rating_count(r, m, 12), "userid", "numberofmovies") == [(12, 1)]
    assert rows(reports.user_rating_count(r, m, 99), "userid") == []
    assert rows(reports.top_rating_rows(r, m, 3), "movieid", "rating") == [(1, 5.0), (3, 5.0), (1, 4.5)]
    assert rows(reports.most_active_users(r), "userid", "moviescount") == [(10, 3), (11, 2), (12, 2), (13, 2)]
    assert sorted(rows(reports.ratings_above(r, m), "movieid", "rating")) == [
        (1, 4.5), (1, 5.0), (3, 5.0), (4, 4.5)]
    assert rows(reports.movie_ratings_with_genres(r, m), "movieid", "rating") == [
        (1, 5.0), (3, 5.0), (1, 4.5), (4, 4.5), (2, 4.0), (1, 0.5), (2, 0.0)]
    extreme = reports.extreme_ratings(r, m)
    assert sorted(rows(extreme, "userid", "mostlikedanddisliked")) == [
        (10, 4.5), (10, 5.0), (11, 0.5), (11, 4.5), (12, 0.0), (13, 5.0)]
    stored = winners(extreme, TABLES["mostlikedanddisliked_movies"])
    assert sorted(rows(stored, "userid", "mostlikedanddisliked")) == [(10, 5.0), (11, 4.5), (12, 0.0), (13, 5.0)]
    assert rows(reports.zero_ratings(r, m), "userid", "rating") == [(12, 0.0)]


def test_sql_views(spark, inputs):
    r, m = inputs
    register_views(m, r)
    got = spark.sql("SELECT count(DISTINCT userid) AS n FROM ratings JOIN movies USING (movieid)").first().n
    assert got == 4


def test_producer_file_lines(spark, files):
    lines = tagged_file_lines(spark, os.path.join(files, "movies.csv"), "m", "movie-feed")
    values = sorted(r.value for r in lines.collect())
    assert len(values) == 5 and '3,"Harbor, The (1993)",Drama,m' in values
    data = [("movie-feed", 0, i, None, v) for i, v in enumerate(values)]
    parsed = msg.parse_movie_messages(spark.createDataFrame(data, FEED_MESSAGES))
    assert sorted(rows(parsed, "movieid")) == [(1,), (2,), (3,), (4,), (5,)]
    text = spark.createDataFrame([("h",), ("a",), ("h",)], "value STRING")
    assert rows(drop_header(text), "value") == [("a",)]


def test_fail_mode(spark):
    data = [("rating-feed", 0, 1, None, "1,2,3.0,4,r"), ("rating-feed", 0, 2, None, "x,2,3.0,4,r")]
    feed = spark.createDataFrame(data, FEED_MESSAGES)
    assert msg.parse_rating_messages(feed).count() == 1
    with pytest.raises(msg.UnparsableMessages):
        msg.parse_rating_messages(feed, on_error="fail")


def test_create_tables_and_preview(spark, scratch, inputs):
    store = ResultStore(spark, f"{scratch}/ns")
    store.create()
    assert all(t.read().count() == 0 for t in store.tables.values())
    r, _ = inputs
    assert rows(preview(r.withColumn("prediction", F.lit(1.0))), "userid", "movieid") == [(10, 1), (10, 1)]


def test_ratings_file_with_dirty_lines(spark, tmp_path):
    # made up for this test: a header where none is expected, a bad number,
    # a missing rating and a line without timestamp
    path = tmp_path / "dirty.csv"
    path.write_text("userId,movieId,rating,timestamp\n1,2,4.5,900000000\nx,2,3.0,1\n3,4,,5\n5,6,2.0\n")
    raw = read_ratings_file(spark, str(path))
    assert raw.count() == 5
    usable = usable_ratings(raw)
    got = sorted(rows(usable, "userid", "movieid", "rating"), key=repr)
    assert got == sorted([(1, 2, 4.5), (5, 6, 2.0), (None, 2, 3.0)], key=repr)
    stamped = raw.where("userid = 1").first()
    assert stamped.rated_at is not None


def test_validated_history_is_written(spark, odd, scratch):
    from reelstream.operators.ratings import write_validated
    from reelstream.sources.tables import read_catalog as catalog_of, read_history as history_of
    good, bad = write_validated(history_of(spark, odd), catalog_of(spark, odd), f"{scratch}/v")
    total = history_of(spark, odd).count()
    assert good.count() + bad.count() == total
    assert good.columns == ["userid", "movieid", "rating", "rated_at"]
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_movieid", "bad_rating", "out_of_range", "unknown_movie"}
