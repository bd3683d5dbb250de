"""Rating rows: cleaning, validation, combination with live ratings and
joins with the movie dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelstream.operators.dims import checked_broadcast, movie_dim, movie_ids, movie_titles


def usable_ratings(history: DataFrame, *more: str) -> DataFrame:
    """Rows that can be ratings: movieid and rating present, rating not NaN.

    Out-of-range values and ratings of unknown movies stay; nothing is
    rounded, and repeated rows stay repeated. ``more`` names further columns to
    keep."""
    rating = F.col("rating")
    return (history
            .where(F.col("movieid").isNotNull() & rating.isNotNull() & ~F.isnan(rating))
            .select("userid", "movieid", "rating", *more))


RATING_LOW, RATING_HIGH = 0.0, 5.0


def rating_problems(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every history row with ``reason``: the first problem found, or null.

    Reasons, in order: null_movieid, bad_rating (null or NaN), out_of_range
    (below 0 or above 5), unknown_movie (not in the catalog). Ratings between
    0 and 5 that are not half steps and odd timestamps are fine."""
    known = checked_broadcast(movie_ids(catalog).withColumn("_known", F.lit(True)))
    rating = F.col("rating")
    reason = (F.when(F.col("movieid").isNull(), "null_movieid")
              .when(rating.isNull() | F.isnan(rating), "bad_rating")
              .when((rating < RATING_LOW) | (rating > RATING_HIGH), "out_of_range")
              .when(F.col("_known").isNull(), "unknown_movie"))
    return (history.join(known, "movieid", "left")
            .select("userid", "movieid", "rating", "rated_at", reason.alias("reason")))


def validate_history(history: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the history into trusted rows and quarantined rows with reasons."""
    checked = rating_problems(history, catalog)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def write_validated(history: DataFrame, catalog: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Check the history once and write it to ``target`` partitioned by
    ``reason``: trusted rows land in the null-reason partition, quarantined
    rows in one partition per reason. Returns (validated history, quarantine)
    read back with partition filters, so each side reads only its files."""
    rating_problems(history, catalog).write.partitionBy("reason").parquet(target)
    schema = StructType([*history.select("userid", "movieid", "rating", "rated_at").schema, StructField("reason", StringType())])
    checked = history.sparkSession.read.schema(schema).parquet(target)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull()).select(
        "userid", "movieid", "rating", "rated_at", "reason")
    return good, bad


def combine_ratings(history: DataFrame, live: DataFrame) -> DataFrame:
    """All history rows followed by all live rows, tagged with their source.

    Nothing is de-duplicated or replaced: a re-rating adds a row."""
    cols = ["userid", "movieid", "rating"]
    return (history.select(*cols, F.lit("history").alias("source"))
            .unionByName(live.select(*cols, F.lit("live").alias("source"))))


def latest_ratings(history: DataFrame, live: DataFrame) -> DataFrame:
    """Each user's latest rating of each movie by ``given_at``.

    A null time is earlier than any other; at equal times live beats history,
    then the higher rating wins. The winner is a max over a struct, which
    combines before the shuffle, so a user with many rows is no hot key."""
    rows = history.withColumn("_live", F.lit(False)).unionByName(live.withColumn("_live", F.lit(True)))
    best = F.max(F.struct("given_at", "_live", "rating")).alias("best")
    return rows.groupBy("userid", "movieid").agg(best).select(
        "userid", "movieid", "best.rating", F.when(F.col("best._live"), "live").otherwise("history").alias("source"),
        "best.given_at")


def title_periods(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """When each title of a movie held: ``movieid, title, title_since, until``.

    A catalog title holds from the beginning, with a null ``title_since``. The title
    of a movie message (with ``msg_time`` and its coordinates) holds from its time to
    the movie's next message. Of several at one time the last by partition and offset
    holds. Null ``until`` means that the title still holds."""
    latest = F.max(F.struct("kafka_partition", "msg_offset", "title")).alias("latest")
    announced = messages.groupBy("movieid", F.col("msg_time").alias("title_since")).agg(latest).select(
        "movieid", "latest.title", "title_since")
    first = movie_titles(catalog).withColumn("title_since", F.lit(None).cast("timestamp"))
    order = Window.partitionBy("movieid").orderBy(F.asc_nulls_first("title_since"))
    return first.unionByName(announced).withColumn("until", F.lead("title_since").over(order))


def with_titles_as_of(ratings: DataFrame, periods: DataFrame) -> DataFrame:
    """Every rating with the ``title`` that its movie had at ``given_at``, and since
    when; both null where it had none.

    The periods of a movie don't overlap, so each rating meets one at most. They grow
    with the movie messages alone and are broadcast while small; beyond that, a join
    by movie, in which a movie with many ratings is split at run time."""
    at = F.col("given_at")
    holds = ((F.col("p.title_since").isNull() | (F.col("p.title_since") <= at))
             & (F.col("p.until").isNull() | (at < F.col("p.until"))))
    found = ratings.alias("r").join(checked_broadcast(periods).alias("p"), (F.col("r.movieid") == F.col("p.movieid")) & holds, "left")
    return found.select("r.*", "p.title", "p.title_since")


def with_movies(ratings: DataFrame, catalog: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Attach title and genres; ratings of movies missing from the catalog drop.

    ``dim`` may pass an already de-duplicated movie table (for instance the
    current movies of a stream); otherwise one is built from ``catalog``."""
    movies = dim if dim is not None else movie_dim(catalog)
    return ratings.join(checked_broadcast(movies), "movieid", "inner")


def of_known_movies(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings whose movie is in the catalog, without adding columns."""
    return ratings.join(checked_broadcast(movie_ids(catalog)), "movieid", "left_semi")


def orphan_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Movie ids rated but missing from the catalog, with row and user counts."""
    return (ratings.join(checked_broadcast(movie_ids(catalog)), "movieid", "left_anti")
            .groupBy("movieid")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.countDistinct("userid").alias("users")))


def attach_titles(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join one title per movieid; unknown ids get a null title."""
    titles = movie_titles(catalog)
    return df.join(checked_broadcast(titles), "movieid", "left")


def register_views(movies: DataFrame, ratings: DataFrame) -> None:
    """Expose ``movies`` and ``ratings`` as temporary views for ad-hoc SQL,
    e.g. ``spark.sql("SELECT userid, count(*) FROM ratings GROUP BY userid")``."""
    movies.createOrReplaceTempView("movies")
    ratings.createOrReplaceTempView("ratings")
