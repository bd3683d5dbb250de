"""Sittings of raters, files published as they arrive, and raters per period."""

import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from reelstream.operators import rater_counts
from reelstream.plans import feed, streams
from reelstream.schemas import FEED_MESSAGES, MOVIE_CATALOG, RATING_HISTORY
from reelstream.sinks.keyed_table import KeyedTable
from reelstream.sources.tables import read_catalog, read_history
from reelstream.streaming.publisher import publish_arriving
from reelstream.streaming.sessions import RatingSessions
from reelstream.streaming.source import FeedSource

ONCE = {"availableNow": True}
START = 1_700_000_000


def plain_sessions(ratings, gap):
    by_user = defaultdict(list)
    for user, movie, at in ratings:
        by_user[user].append((at, movie))
    found = []
    for user, given in by_user.items():
        runs = []
        for at, movie in sorted(given):
            if not runs or at - runs[-1][-1][0] > gap:
                runs.append([])
            runs[-1].append((at, movie))
        found += [(user, r[0][0], r[-1][0], len(r), len({m for _, m in r})) for r in runs]
    return sorted(found)


def test_sessions_in_any_order_with_copies_and_a_restart(spark, tmp_path):
    # Made-up ratings, shuffled, so that late ones extend and join stored sessions.
    rng = random.Random(5)
    ratings = [(rng.randint(1, 4), rng.randint(1, 6), START + rng.randint(0, 150) * 600) for _ in range(160)]
    # One pause of exactly the gap, and one a second longer.
    ratings += [(9, 1, START), (9, 1, START + 1800), (9, 2, START + 3601)]
    rng.shuffle(ratings)
    lines = [("rating-feed", 0, i, datetime(2020, 1, 1), f"{u},{m},3.0,{at},r") for i, (u, m, at) in enumerate(ratings)]
    for part in range(4):
        # Every file repeats some messages of the one before.
        rows = lines[max(0, part * 41 - 7):(part + 1) * 41]
        spark.createDataFrame(rows, FEED_MESSAGES).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        # A new object stands for a restarted job.
        sessions = RatingSessions(spark, f"{tmp_path}/job")
        sessions.run(FeedSource(path=f"{tmp_path}/in", max_files=1), ONCE).awaitTermination()
    got = sessions.read().select("userid", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "ratings", "movies")
    assert sorted(map(tuple, got.collect())) == plain_sessions(ratings, 1800)
    before = sessions.table.current_version()
    sessions.on_batch(spark.createDataFrame(lines, FEED_MESSAGES), 3)  # a replayed batch
    assert sessions.table.current_version() == before


def test_sessions_need_a_gap(spark, tmp_path):
    with pytest.raises(ValueError):
        RatingSessions(spark, f"{tmp_path}/job", 0)


def test_files_are_published_once_also_late_and_after_a_restart(spark, tmp_path):
    movies, ratings = f"{tmp_path}/movies", f"{tmp_path}/ratings"
    when = datetime(2020, 1, 1, tzinfo=timezone.utc)

    def publish():
        publish_arriving(spark, movies, ratings, f"{tmp_path}/topics", f"{tmp_path}/_checkpoint", trigger=ONCE).awaitTermination()
        return Counter(map(tuple, spark.read.parquet(f"{tmp_path}/topics").collect()))

    spark.createDataFrame([(1, "A, b", None), (1, "A, b", None)], MOVIE_CATALOG).write.parquet(movies)
    spark.createDataFrame([(1, 1, 4.5, when)], RATING_HISTORY).coalesce(1).write.parquet(ratings)
    first = Counter({("movie-feed", '1,"A, b",,m'): 2, ("rating-feed", "1,1,4.5,1577836800,r"): 1})
    assert publish() == first
    assert publish() == first
    known = set(os.listdir(ratings))
    spark.createDataFrame([(1, 1, 4.5, when), (2, None, None, None)], RATING_HISTORY).coalesce(1).write.mode("append").parquet(ratings)
    for name in set(os.listdir(ratings)) - known:
        os.utime(f"{ratings}/{name}", (START, START))  # far older than what was published
    assert publish() == first + Counter({("rating-feed", "1,1,4.5,1577836800,r"): 1, ("rating-feed", "2,,,,r"): 1})


def test_published_files_equal_the_batch_producers(spark, odd):
    got = streams.stream_publish_files(spark, odd)
    expected = feed.movie_feed_producer(spark, odd).unionByName(feed.rating_feed_producer(spark, odd))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert got.count() == read_catalog(spark, odd).count() + read_history(spark, odd).count()


def exact_periods(rows):
    """Ratings and users of each period, by plain counting."""
    found = defaultdict(list)
    for user, at in rows:
        day = (datetime(1970, 1, 1) + timedelta(seconds=at)).date()
        for key in (("day", day), ("week", day - timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            found[key].append(user)
    return {key: (len(users), len(set(users))) for key, users in found.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_raters_by_period_stay_near_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history, live = feed.given_ratings(spark, data_dir)
    rows = history.select("userid", "given_at").unionByName(live.select("userid", "given_at")).where("given_at IS NOT NULL")
    expected = exact_periods([tuple(r) for r in rows.select("userid", F.unix_seconds("given_at")).collect()])
    got = {(r.period, r.start): (r.ratings, r.raters) for r in feed.raters_by_period(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (ratings, raters) in expected.items():
        assert got[key][0] == ratings
        assert abs(got[key][1] - raters) <= max(1, 0.05 * raters), key


def test_late_ratings_change_only_their_day(spark, tmp_path):
    days = KeyedTable(spark, f"{tmp_path}/days", rater_counts.DAILY_RATERS)
    # Made-up ratings: two days, one before 1970, and one without a time.
    rows = [(1, -1), (1, 0), (2, 86_399), (2, 86_400), (3, None)]
    given = lambda found: spark.createDataFrame(found, "userid BIGINT, at BIGINT").select("userid", F.timestamp_seconds("at").alias("given_at"))
    assert rater_counts.add_ratings(days, given(rows), "a")
    before = {r.day: r for r in days.read().collect()}
    assert sorted(before) == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 2)]
    assert rater_counts.add_ratings(days, given([(1, 5), (7, 6)]), "b")
    assert not rater_counts.add_ratings(days, given([(1, 5), (7, 6)]), "b")
    after = {r.day: r for r in days.read().collect()}
    assert [d for d in before if before[d] != after[d]] == [date(1970, 1, 1)]
    month = rater_counts.raters_by_period(days.read()).where("period = 'month' AND start = '1970-01-01'").first()
    assert (month.ratings, month.raters) == (5, 3)
