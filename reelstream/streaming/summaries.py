"""Compact, mergeable summaries of rating rows for per-batch table refresh.

The rating history does not change while the stream runs, so each report
table is refreshed from a summary of the history computed once per job plus
the same summary of the live rows, merged. Every summary is a commutative
aggregate (max, min, count, distinct, per-movie top-k), so merging gives
exactly what the report over history plus live rows would put into the keyed
table, at a per-batch cost that follows the number of movies, users and live
rows instead of the history's size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstream.operators.dims import checked_broadcast
from reelstream.sinks.batch_table import PLACE


# Pairs of movie and user that a task groups at a time, so that they fit in its memory.
PAIRS_PER_TASK = 500_000


@dataclass(frozen=True)
class Summary:
    """``rows`` makes rows of the summary's columns from rating rows, without grouping
    them; ``merge`` groups such rows and combines summaries of disjoint row sets into
    the summary of their union."""
    rows: Callable[[DataFrame, dict], DataFrame]
    merge: Callable[[DataFrame, dict], DataFrame]
    schema: str

    def build(self, ratings: DataFrame, params: dict) -> DataFrame:
        """The summary of rating rows."""
        return self.merge(self.rows(ratings, params), params)


def _top_rows_per_movie(r: DataFrame, p: dict) -> DataFrame:
    # A movie contributes at most k rows to the global top k, so its k highest rows
    # stand for all of them. Equal ratings of a movie are counted first, which combines
    # before the shuffle, so only the counts are sorted.
    order = Window.partitionBy("movieid").orderBy(F.desc("rating"))
    highest = (r.groupBy("movieid", "rating").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= p["k"]))
    left = F.lit(p["k"]) - F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("_n")
    return (highest.withColumn("_left", left).where("_left > 0")
            .select("movieid", "rating", F.explode(F.array_repeat(F.lit(0), F.least("_n", "_left").cast("int"))))
            .select("movieid", "rating"))


def _extreme(r: DataFrame, p: dict) -> DataFrame:
    rating = F.col("rating")
    return r.where((rating > F.lit(p["high"])) | (rating < F.lit(p["low"])))


def _highest(*keys: str) -> Callable[[DataFrame, dict], DataFrame]:
    return lambda u, p: u.groupBy(*keys).agg(F.max("rating").alias("rating"))


def by_pair(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` dealt to tasks by movie and user, for ``count`` rows or so. Few pairs
    repeat, so grouping them before the shuffle takes memory and saves next to nothing."""
    return rows.repartition(max(1, math.ceil(count / PAIRS_PER_TASK)), "movieid", "userid")


def _merge_pairs(u: DataFrame, p: dict) -> DataFrame:
    # A table cut into buckets deals the rows by its own columns, which then are keys too.
    dealt = [c for c in PLACE if c in u.columns]
    return u.groupBy("movieid", "userid", *dealt).agg(F.max("maxrate").alias("maxrate"), F.min("minrate").alias("minrate"))


SUMMARIES: dict[str, Summary] = {
    "pair_minmax": Summary(
        lambda r, p: r.select("movieid", "userid", F.col("rating").alias("maxrate"), F.col("rating").alias("minrate"),
                              *[c for c in PLACE if c in r.columns]),
        _merge_pairs, "movieid BIGINT, userid BIGINT, maxrate DOUBLE, minrate DOUBLE"),
    "user_counts": Summary(
        lambda r, p: r.select("userid", F.lit(1).cast("bigint").alias("n")),
        lambda u, p: u.groupBy("userid").agg(F.sum("n").alias("n")),
        "userid BIGINT, n BIGINT"),
    "movie_top_rows": Summary(
        lambda r, p: r.select("movieid", "rating"), _top_rows_per_movie, "movieid BIGINT, rating DOUBLE"),
    "user_movie_counts": Summary(
        lambda r, p: (r.where(F.col("userid") == F.lit(p["user"]).cast("bigint"))
                      .select("userid", "movieid", F.lit(1).cast("bigint").alias("n"))),
        lambda u, p: u.groupBy("userid", "movieid").agg(F.sum("n").alias("n")),
        "userid BIGINT, movieid BIGINT, n BIGINT"),
    "movie_max_above": Summary(
        lambda r, p: r.where(F.col("rating") > F.lit(p["threshold"])).select("movieid", "rating"),
        _highest("movieid"), "movieid BIGINT, rating DOUBLE"),
    "movie_max": Summary(
        lambda r, p: r.select("movieid", "rating"), _highest("movieid"), "movieid BIGINT, rating DOUBLE"),
    "user_movie_extreme": Summary(
        lambda r, p: _extreme(r, p).select("userid", "movieid", "rating"),
        _highest("userid", "movieid"), "userid BIGINT, movieid BIGINT, rating DOUBLE"),
    "user_movie_zero": Summary(
        lambda r, p: r.where(F.col("rating") == F.lit(0.0)).select("userid", "movieid", "rating"),
        _highest("userid", "movieid"), "userid BIGINT, movieid BIGINT, rating DOUBLE"),
}


def _titles(movies: DataFrame) -> DataFrame:
    return checked_broadcast(movies.select("movieid", "title"))


def _max_min(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    stats = s.groupBy("movieid").agg(F.max("maxrate").alias("maxrate"), F.min("minrate").alias("minrate"),
                                      F.count(F.lit(1)).alias("usercount"))
    return stats.join(_titles(movies), "movieid")


def _user_count(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    known = s.join(checked_broadcast(movies.select("movieid")), "movieid", "left_semi")
    return known.groupBy("userid").agg(F.sum("n").alias("numberofmovies"))


def _top10(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return (s.join(_titles(movies), "movieid").select("movieid", "title", "rating")
            .orderBy(F.desc("rating"), "movieid", "title").limit(p["k"]))


def _active(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return (s.select("userid", F.col("n").alias("moviescount"))
            .orderBy(F.desc("moviescount"), "userid").limit(p["k"]))


def _movie_rating(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return s.join(_titles(movies), "movieid").select("movieid", "title", "rating")


def _genres(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return s.join(checked_broadcast(movies.select("movieid", "title", "genres")), "movieid")


def _extreme_rows(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return s.join(_titles(movies), "movieid").select(
        "userid", "title", F.col("rating").alias("mostlikedanddisliked"))


def _zero_rows(s: DataFrame, movies: DataFrame, p: dict) -> DataFrame:
    return s.join(_titles(movies), "movieid").select("userid", "title", "rating")


# Result table -> (summary it reads, rows to upsert from the merged summary).
TABLE_FROM_SUMMARY: dict[str, tuple[str, Callable[[DataFrame, DataFrame, dict], DataFrame]]] = {
    "max_min_ratings": ("pair_minmax", _max_min),
    "movies_rated_by_specific_user": ("user_movie_counts", _user_count),
    "top10movies": ("movie_top_rows", _top10),
    "activeusers": ("user_counts", _active),
    "movietitles_above_4_ratings": ("movie_max_above", _movie_rating),
    "ratedmovies_base_on_genres": ("movie_max", _genres),
    "mostlikedanddisliked_movies": ("user_movie_extreme", _extreme_rows),
    "not_rated_movies": ("user_movie_zero", _zero_rows),
}


def merge_summaries(name: str, parts: list[DataFrame], params: dict, whole: bool = False) -> DataFrame:
    """One summary from summaries of disjoint row sets, or from their ungrouped rows.
    ``whole`` tells that the parts are read as they are stored, so they can be counted
    cheaply."""
    union = reduce(DataFrame.unionByName, parts)
    if whole and name == "pair_minmax":
        union = by_pair(union, union.count())
    return SUMMARIES[name].merge(union, params)


def merged(name: str, history_summary: DataFrame, live: DataFrame, params: dict) -> DataFrame:
    """The summary of history plus live rows."""
    return merge_summaries(name, [history_summary, SUMMARIES[name].rows(live, params)], params, whole=True)
