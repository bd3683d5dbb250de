"""The ten rating reports refreshed by the stream job.

Each report takes usable rating rows (``userid, movieid, rating``) and a movie
table and returns the query result with fixed tie-breakers. The keyed result
tables collapse these rows separately (see ``reelstream.plans.result_tables``).
Aggregations run before joins so that only one row per movie or user meets
the movie dimension, and the dimension is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.operators.dims import checked_broadcast, movie_dim, movie_titles
from reelstream.operators.ratings import with_movies

DEFAULT_YEAR = 1993
DEFAULT_PREFIX = "M"
DEFAULT_USER = 4169
DEFAULT_K = 10
DEFAULT_THRESHOLD = 4.0
DEFAULT_LOW, DEFAULT_HIGH = 1.0, 4.0


def _movies(movies: DataFrame, current: bool, genres: bool = False) -> DataFrame:
    """The movie dimension: as given when it is already one row per movie
    (``current``), else built from the catalog, with genres only if needed."""
    if current:
        return movies
    return movie_dim(movies) if genres else movie_titles(movies)


def movie_rating_stats(ratings: DataFrame, movies: DataFrame, current: bool = False) -> DataFrame:
    """Highest and lowest rating and distinct raters per rated movie,
    most raters first, then by movieid."""
    stats = (ratings.groupBy("movieid")
             .agg(F.max("rating").alias("maxrate"), F.min("rating").alias("minrate"),
                  F.countDistinct("userid").alias("usercount")))
    dim = _movies(movies, current)
    titles = checked_broadcast(dim.select("movieid", "title"))
    return (stats.join(titles, "movieid")
            .select("movieid", "title", "maxrate", "minrate", "usercount")
            .orderBy(F.desc("usercount"), "movieid"))


def titles_by_year(movies: DataFrame, year: int = DEFAULT_YEAR, current: bool = False) -> DataFrame:
    """Movies whose stored title contains the year's digits anywhere."""
    return (_movies(movies, current).where(F.col("title").contains(str(year)))
            .select("movieid", "title"))


def titles_by_prefix(movies: DataFrame, prefix: str = DEFAULT_PREFIX, current: bool = False) -> DataFrame:
    """Movies whose stored title starts with ``prefix`` (case-sensitive),
    sorted by title in code point order, then movieid."""
    return (_movies(movies, current).where(F.col("title").startswith(prefix))
            .select("movieid", "title").orderBy("title", "movieid"))


def user_rating_count(ratings: DataFrame, movies: DataFrame, user: int = DEFAULT_USER,
                      current: bool = False) -> DataFrame:
    """Rows one user gave to known movies; no row when there are none."""
    mine = ratings.where(F.col("userid") == F.lit(user).cast("bigint"))
    dim = _movies(movies, current)
    known = mine.join(checked_broadcast(dim.select("movieid")), "movieid", "left_semi")
    return known.groupBy("userid").agg(F.count(F.lit(1)).alias("numberofmovies"))


def top_rating_rows(ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K,
                    current: bool = False) -> DataFrame:
    """The k highest rating rows with titles; a movie may repeat."""
    joined = with_movies(ratings, None, _movies(movies, current))
    return (joined.select("movieid", "title", "rating")
            .orderBy(F.desc("rating"), "movieid", "title").limit(k))


def most_active_users(ratings: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k users with most rating rows, with no join to the catalog."""
    return (ratings.groupBy("userid").agg(F.count(F.lit(1)).alias("moviescount"))
            .orderBy(F.desc("moviescount"), "userid").limit(k))


def ratings_above(ratings: DataFrame, movies: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                  current: bool = False) -> DataFrame:
    """Every rating row strictly above ``threshold`` with its title."""
    above = ratings.where(F.col("rating") > F.lit(threshold))
    return with_movies(above, None, _movies(movies, current)).select("movieid", "title", "rating")


def movie_ratings_with_genres(ratings: DataFrame, movies: DataFrame, current: bool = False) -> DataFrame:
    """Distinct (movie, rating) pairs with title and genres, highest first."""
    pairs = ratings.select("movieid", "rating").distinct()
    return (with_movies(pairs, None, _movies(movies, current, genres=True))
            .select("movieid", "title", "rating", "genres")
            .orderBy(F.desc("rating"), "movieid"))


def extreme_ratings(ratings: DataFrame, movies: DataFrame, low: float = DEFAULT_LOW,
                    high: float = DEFAULT_HIGH, current: bool = False) -> DataFrame:
    """Rows strictly above ``high`` or strictly below ``low``, with user and title."""
    rating = F.col("rating")
    extreme = ratings.where((rating > F.lit(high)) | (rating < F.lit(low)))
    return (with_movies(extreme, None, _movies(movies, current))
            .select("userid", "title", rating.alias("mostlikedanddisliked")))


def zero_ratings(ratings: DataFrame, movies: DataFrame, current: bool = False) -> DataFrame:
    """Rows whose rating is exactly zero, with user and title."""
    zeros = ratings.where(F.col("rating") == F.lit(0.0))
    return with_movies(zeros, None, _movies(movies, current)).select("userid", "title", "rating")
