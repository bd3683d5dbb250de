"""Batch jobs over the message feed of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstream.operators import messages as msg, producer, rater_counts
from reelstream.operators import ratings as rt
from reelstream.operators.ratings import combine_ratings, usable_ratings
from reelstream.schemas import FEED_MESSAGES, MESSAGE_KEY
from reelstream.session import fresh_dir
from reelstream.sinks.batch_table import BatchTable
from reelstream.sinks.keyed_table import KeyedTable
from reelstream.sources.tables import read_catalog, read_feed, read_history


def distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.dedupe_messages(read_feed(spark, data_dir))


def dedupe_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message of the at-least-once dump, written once through a
    per-batch table (a replayed write of the same batch is skipped) and read
    back."""
    table = BatchTable(spark, f"{fresh_dir(spark, 'messages')}/distinct", FEED_MESSAGES)
    table.append(distinct_messages(spark, data_dir), 0)
    return table.read()


def route_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.route_by_tag(distinct_messages(spark, data_dir))


def parse_movie_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_movie_messages(distinct_messages(spark, data_dir))


def parse_rating_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.parse_rating_messages(distinct_messages(spark, data_dir))


def quarantine_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.quarantine_messages(distinct_messages(spark, data_dir))


def live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_messages(spark, data_dir).select("userid", "movieid", "rating")


def all_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history rows plus every live rating of the feed, with source."""
    history = usable_ratings(read_history(spark, data_dir))
    return combine_ratings(history, live_ratings(spark, data_dir))


def union_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return all_ratings(spark, data_dir)


def given_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """History and live ratings, each with ``given_at``."""
    history = usable_ratings(read_history(spark, data_dir), "rated_at").withColumnRenamed("rated_at", "given_at")
    return history, msg.timed_ratings(msg.classify_messages(distinct_messages(spark, data_dir)))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie, by when it was given."""
    return rt.latest_ratings(*given_ratings(spark, data_dir))


def raters_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who rated per day, week and month. The history's days are summed up and
    stored first; the live ratings then change only the summaries of their own days."""
    days = KeyedTable(spark, f"{fresh_dir(spark, 'daily-raters')}/days", rater_counts.DAILY_RATERS)
    history, live = given_ratings(spark, data_dir)
    rater_counts.add_ratings(days, history, "history")
    rater_counts.add_ratings(days, live, "live")
    return rater_counts.raters_by_period(days.read())


def rating_titles_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live rating with the title its movie had when the rating was given."""
    classified = msg.classify_messages(distinct_messages(spark, data_dir))
    periods = rt.title_periods(read_catalog(spark, data_dir), msg.movie_rows(classified, with_time=True))
    return rt.with_titles_as_of(msg.timed_ratings(classified, *MESSAGE_KEY), periods)


def movie_feed_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog as movie messages to a folder and read them back."""
    target = fresh_dir(spark, "movie-feed")
    producer.publish(producer.movie_lines(read_catalog(spark, data_dir)), target)
    return spark.read.parquet(target)


def rating_feed_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rating history as rating messages to a folder and read them back."""
    target = fresh_dir(spark, "rating-feed")
    producer.publish(producer.rating_lines(read_history(spark, data_dir)), target)
    return spark.read.parquet(target)


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery and classification counts per topic of the feed."""
    return msg.feed_health(read_feed(spark, data_dir))
