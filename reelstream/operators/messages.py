"""The tagged message feed: de-duplication, routing and parsing.

A message is a CSV line followed by a tag field: ``m`` for a movie
(``movieid,title,genres,m``) and ``r`` for a rating
(``userid,movieid,rating,epoch_seconds,r``). Lines are split once into
decoded fields (see ``reelstream.functions.csv_text``); routing looks at the
last field only, so a movie titled ``r`` stays a movie and the topic plays no
part. Messages that carry no known tag or fail to parse are kept with a
reason instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.csv_text import csv_fields, field, last_field
from reelstream.functions.numbers import parse_bigint, parse_finite_double
from reelstream.schemas import MESSAGE_KEY

MOVIE_TAG, RATING_TAG = "m", "r"
MIN_FIELDS = 4
RATING_FIELDS = 5
LAST_EPOCH = 253402300799  # the last second of the year 9999


def dedupe_messages(feed: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, msg_offset).

    Redelivered copies are identical in all columns, so a batch takes distinct
    rows, which needs no sort; a stream remembers the coordinates alone.
    The shuffle is keyed by the message coordinates, which are close to
    unique, so no task receives a hot key."""
    return feed.dropDuplicates(MESSAGE_KEY) if feed.isStreaming else feed.distinct()


_DERIVED = ["kind", "valid", "reason", "m_movieid", "m_title", "m_genres",
            "r_userid", "r_movieid", "r_rating", "r_epoch"]


def classify_messages(messages: DataFrame) -> DataFrame:
    """Split every message once and derive its kind, parsed fields and status.

    Adds ``kind`` (movie, rating or null), the movie columns, the rating
    columns (``r_epoch`` null where a line holds no usable time), ``valid`` and ``reason`` (null, untagged or unparsable).

    The split, the per-field parses and the flags are computed in successive
    projections, each once per row. The finished columns then pass through a
    one-row generator: filters on them cannot be pushed below it, so the
    optimizer never re-inlines the split into a filter condition."""
    cols = messages.columns
    fields = F.col("_fields")
    split = messages.withColumn("_fields", csv_fields(F.col("value")))
    parts = split.select(
        *cols, last_field(fields).alias("_tag"), F.size(fields).alias("_n"),
        parse_bigint(field(fields, 1)).alias("_id1"), parse_bigint(field(fields, 2)).alias("_id2"),
        parse_finite_double(field(fields, 3)).alias("_num3"),
        field(fields, 2).alias("_f2"), field(fields, 3).alias("_f3"),
        F.when(F.size(fields) == RATING_FIELDS, parse_bigint(field(fields, 4))).alias("_epoch"))
    kind = F.when(F.col("_tag") == MOVIE_TAG, "movie").when(F.col("_tag") == RATING_TAG, "rating")
    flagged = parts.select(
        *cols, "_id1", "_id2", "_num3", "_f2", "_f3", "_epoch", kind.alias("kind"),
        F.coalesce((kind == "movie") & (F.col("_n") >= MIN_FIELDS) & F.col("_id1").isNotNull(),
                   F.lit(False)).alias("_movie_ok"),
        F.coalesce((kind == "rating") & (F.col("_n") >= MIN_FIELDS) & F.col("_id1").isNotNull()
                   & F.col("_id2").isNotNull() & F.col("_num3").isNotNull(), F.lit(False)).alias("_rating_ok"))
    movie_ok, rating_ok = F.col("_movie_ok"), F.col("_rating_ok")
    derived = flagged.select(
        *cols, "kind", (movie_ok | rating_ok).alias("valid"),
        F.when(F.col("kind").isNull(), "untagged").when(~(movie_ok | rating_ok), "unparsable").alias("reason"),
        F.when(movie_ok, F.col("_id1")).alias("m_movieid"),
        F.when(movie_ok, F.col("_f2")).alias("m_title"),
        F.when(movie_ok & (F.col("_f3") != ""), F.col("_f3")).alias("m_genres"),
        F.when(rating_ok, F.col("_id1")).alias("r_userid"),
        F.when(rating_ok, F.col("_id2")).alias("r_movieid"),
        F.when(rating_ok, F.col("_num3")).alias("r_rating"),
        F.when(rating_ok & F.col("_epoch").between(0, LAST_EPOCH), F.col("_epoch")).alias("r_epoch"))
    fence = F.inline(F.array(F.struct(*[F.col(c) for c in _DERIVED])))
    return derived.select(*cols, fence)


def route_by_tag(messages: DataFrame) -> DataFrame:
    return classify_messages(messages).select(*MESSAGE_KEY, "kind")


def movie_rows(classified: DataFrame, with_time: bool = False) -> DataFrame:
    extra = ["msg_time"] if with_time else []
    return (classified.where((F.col("kind") == "movie") & F.col("valid"))
            .select(*MESSAGE_KEY, *extra, F.col("m_movieid").alias("movieid"),
                    F.col("m_title").alias("title"), F.col("m_genres").alias("genres")))


def rating_rows(classified: DataFrame, with_time: bool = False) -> DataFrame:
    extra = ["msg_time"] if with_time else []
    return (classified.where((F.col("kind") == "rating") & F.col("valid"))
            .select(*MESSAGE_KEY, *extra, F.col("r_userid").alias("userid"),
                    F.col("r_movieid").alias("movieid"), F.col("r_rating").alias("rating")))


def timed_ratings(classified: DataFrame, *more: str) -> DataFrame:
    """Live ratings with ``given_at``: the time in the line, else the message's.
    ``more`` names further columns to keep."""
    given = F.coalesce(F.timestamp_seconds("r_epoch"), F.col("msg_time"))
    return (classified.where((F.col("kind") == "rating") & F.col("valid"))
            .select(*more, F.col("r_userid").alias("userid"), F.col("r_movieid").alias("movieid"),
                    F.col("r_rating").alias("rating"), given.alias("given_at")))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*MESSAGE_KEY, "value", "reason")


class UnparsableMessages(ValueError):
    """Raised by the ``on_error='fail'`` parse mode."""


def _check(classified: DataFrame, kind: str, on_error: str) -> None:
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error is 'drop' or 'fail'")
    if on_error == "fail":
        bad = classified.where((F.col("kind") == kind) & ~F.col("valid")).select(*MESSAGE_KEY, "value")
        first = bad.first()
        if first is not None:
            raise UnparsableMessages(f"unparsable {kind} message {first.asDict()}")


def parse_movie_messages(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Movie rows of movie-tagged messages; lines that do not parse drop, or
    raise with ``on_error='fail'`` (which runs a check job first)."""
    classified = classify_messages(messages)
    _check(classified, "movie", on_error)
    return movie_rows(classified)


def parse_rating_messages(messages: DataFrame, on_error: str = "drop") -> DataFrame:
    """Live rating rows of rating-tagged messages; lines that do not parse
    drop, or raise with ``on_error='fail'``."""
    classified = classify_messages(messages)
    _check(classified, "rating", on_error)
    return rating_rows(classified)


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that are neither a valid movie nor a valid rating, with reason."""
    return quarantine_rows(classify_messages(messages))


def feed_health(feed: DataFrame) -> DataFrame:
    """Per topic: delivered rows, distinct messages, redelivered copies and
    how the distinct messages classify (movies, ratings, untagged,
    unparsable). A monitor for the at-least-once feed."""
    delivered = feed.groupBy("topic").agg(F.count(F.lit(1)).alias("delivered"))
    classified = classify_messages(dedupe_messages(feed))
    kinds = classified.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("valid") & (F.col("kind") == "movie"), 1)).alias("movies"),
        F.count(F.when(F.col("valid") & (F.col("kind") == "rating"), 1)).alias("ratings"),
        F.count(F.when(F.col("reason") == "untagged", 1)).alias("untagged"),
        F.count(F.when(F.col("reason") == "unparsable", 1)).alias("unparsable"))
    return delivered.join(kinds, "topic").select(
        "topic", "delivered", "messages", (F.col("delivered") - F.col("messages")).alias("redelivered"),
        "movies", "ratings", "untagged", "unparsable")
