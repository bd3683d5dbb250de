"""Batch jobs over the input tables of one data folder.

Each function takes a session and the folder holding the parquet tables and
returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstream.operators import insights, ratings as rt, reports
from reelstream.operators.dims import movie_titles
from reelstream.session import fresh_dir
from reelstream.sources.tables import read_catalog, read_history, read_requests


def inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Usable history rows and the movie catalog of ``data_dir``."""
    return rt.usable_ratings(read_history(spark, data_dir)), read_catalog(spark, data_dir)


def scan_ratings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history rows: userid, movieid, rating."""
    return rt.usable_ratings(read_history(spark, data_dir))


def scan_movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id-to-title lookup: one title per movieid."""
    return movie_titles(read_catalog(spark, data_dir))


def validate_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validated history and the quarantine to a new folder below the
    shared working folder; return the quarantined rows with their reasons."""
    _, bad = rt.write_validated(read_history(spark, data_dir), read_catalog(spark, data_dir),
                                fresh_dir(spark, "validated"))
    return bad


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.orphan_ratings(*inputs(spark, data_dir))


def join_ratings_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, catalog = inputs(spark, data_dir)
    return rt.with_movies(ratings, catalog).select(
        "userid", "movieid", "rating", "title", "genres")


def lookup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles for the movie ids named in score requests; null when unknown."""
    requests = read_requests(spark, data_dir).where("movieid IS NOT NULL")
    return rt.attach_titles(requests, read_catalog(spark, data_dir)).select(
        "request_id", "movieid", "title")


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_rating_stats(*inputs(spark, data_dir))


def titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.titles_by_year(read_catalog(spark, data_dir))


def titles_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.titles_by_prefix(read_catalog(spark, data_dir))


def user_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_rating_count(*inputs(spark, data_dir))


def top_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_rating_rows(*inputs(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_active_users(scan_ratings_history(spark, data_dir))


def ratings_above(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ratings_above(*inputs(spark, data_dir))


def movie_ratings_with_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_ratings_with_genres(*inputs(spark, data_dir))


def extreme_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extreme_ratings(*inputs(spark, data_dir))


def zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.zero_ratings(*inputs(spark, data_dir))


def titles_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.titles_by_release_year(read_catalog(spark, data_dir))


def user_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.user_top_movies(*inputs(spark, data_dir))


def top_movie_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.top_movie_per_genre(*inputs(spark, data_dir))


def most_liked_and_disliked(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.most_liked_and_disliked(*inputs(spark, data_dir))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.unrated_movies(*inputs(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.genre_rating_stats(*inputs(spark, data_dir))


def rating_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.rating_value_distribution(scan_ratings_history(spark, data_dir))
