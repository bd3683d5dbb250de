"""Stream jobs over the feed table of a data folder.

The feed table is read as a file stream (standing in for the two Kafka
topics) and processed to the end with an available-now trigger. Each job's
state, result tables and checkpoint live in a new folder below the shared
working folder. Within one session, the report jobs share one cumulative run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstream.operators import reports
from reelstream.operators.ratings import usable_ratings
from reelstream.plans.result_tables import ResultTables, SqlResultStore
from reelstream.plans.stored import listed
from reelstream.session import fresh_dir
from reelstream.sources.tables import read_catalog, read_history, tables_stamp
from reelstream.streaming.feed_job import REPORTS, FeedJob
from reelstream.streaming.publisher import publish_arriving
from reelstream.streaming.sessions import RatingSessions
from reelstream.streaming.source import table_file_source
from reelstream.streaming.summaries import by_pair

_runs: dict[tuple, FeedJob] = {}


def run_feed_job(spark: SparkSession, data_dir: str, scope: str = "cumulative",
                 tables: list[str] | None = None, recommend: bool = False, lists: tuple[str, ...] = (),
                 results: ResultTables | None = None) -> FeedJob:
    job = FeedJob(spark, usable_ratings(read_history(spark, data_dir)), read_catalog(spark, data_dir),
                  fresh_dir(spark, f"stream-{scope}"), scope=scope, tables=tables, recommend=recommend, lists=lists,
                  results=results)
    job.run_available(table_file_source(data_dir))
    return job


def cumulative_run(spark: SparkSession, data_dir: str) -> FeedJob:
    key = (spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))
    if key not in _runs:
        _runs[key] = run_feed_job(spark, data_dir, "cumulative")
    return _runs[key]


def stream_parse_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed live ratings, one row per distinct accepted message."""
    return cumulative_run(spark, data_dir).live_ratings.read()


def stream_movie_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_run(spark, data_dir).current_movies()


def _state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    job = cumulative_run(spark, data_dir)
    return job.all_ratings().select("userid", "movieid", "rating"), job.current_movies()


def stream_movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = _state(spark, data_dir)
    return reports.movie_rating_stats(by_pair(ratings, ratings.count()), movies, current=True)


def stream_most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_active_users(_state(spark, data_dir)[0])


def stream_user_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_rating_count(*_state(spark, data_dir), current=True)


def stream_top_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rating_rows(*_state(spark, data_dir), current=True)


def stream_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.titles_by_year(_state(spark, data_dir)[1], current=True)


def stream_titles_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.titles_by_prefix(_state(spark, data_dir)[1], current=True)


def stream_ratings_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratings_above(*_state(spark, data_dir), current=True)


def stream_movie_ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_ratings_with_genres(*_state(spark, data_dir), current=True)


def stream_extreme_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_ratings(*_state(spark, data_dir), current=True)


def stream_zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_ratings(*_state(spark, data_dir), current=True)


def stream_unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current movies that a user has not rated, refreshed with each batch."""
    return run_feed_job(spark, data_dir, tables=[], lists=("unrated_movies",)).lists["unrated_movies"].read()


def stream_daily_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten movies with most live raters, corrected by late messages."""
    return run_feed_job(spark, data_dir, tables=[], lists=("daily_top_movies",)).lists["daily_top_movies"].read()


def stream_rating_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Each user's sittings of live ratings, with a pause of over ``gap_seconds`` between them."""
    sessions = RatingSessions(spark, fresh_dir(spark, "sessions"), gap_seconds)
    sessions.run(table_file_source(data_dir), {"availableNow": True}).awaitTermination()
    return sessions.read()


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of the catalog and the history published as they arrive, read back."""
    root = fresh_dir(spark, "published")
    movies, ratings = (table_file_source(data_dir, name).path for name in ("movie_catalog", "rating_history"))
    publish_arriving(spark, movies, ratings, f"{root}/topics", f"{root}/_checkpoint",
                     trigger={"availableNow": True}).awaitTermination()
    return spark.read.schema("topic STRING, value STRING").parquet(f"{root}/topics")


def stream_cumulative_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the ten report tables refreshed over everything received."""
    return cumulative_run(spark, data_dir).summary()


def stream_reports_other_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten report tables kept in a database of the session's catalog, without rows
    that only earlier refreshes held."""
    root = fresh_dir(spark, "results")
    store = SqlResultStore(spark, root.rsplit("/", 1)[-1].replace("-", "_"), root)
    job = run_feed_job(spark, data_dir, results=store)
    return listed({name: job.last_refresh(name) for name in REPORTS})


def stream_refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stateless per-batch refresh: each batch reports over history plus that batch."""
    return run_feed_job(spark, data_dir, "batch").summary()


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch retraining; returns the recommendation table."""
    job = run_feed_job(spark, data_dir, "batch", tables=[], recommend=True)
    return job.results.table("top_n_recommendations").read()


def ratings_stream_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job: ten reports and the recommender per batch, twelve tables."""
    return run_feed_job(spark, data_dir, "batch", recommend=True).summary()
