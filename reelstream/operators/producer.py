"""Encoding rows as tagged message lines, as the file-to-topic producer does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.functions.csv_text import csv_quote
from reelstream.functions.numbers import double_text, epoch_seconds

MOVIE_TOPIC, RATING_TOPIC = "movie-feed", "rating-feed"


def _text(col) -> F.Column:
    return F.coalesce(col, F.lit(""))


def movie_lines(movies: DataFrame, topic: str = MOVIE_TOPIC, tag: str = "m") -> DataFrame:
    """``movieid,title,genres,tag`` per movie; title and genres are quoted by
    CSV rules when needed and a null genres is an empty field."""
    value = F.concat_ws(",", _text(F.col("movieid").cast("string")), csv_quote(F.col("title")),
                        csv_quote(F.col("genres")), F.lit(tag))
    return movies.select(F.lit(topic).alias("topic"), value.alias("value"))


def rating_lines(ratings: DataFrame, topic: str = RATING_TOPIC, tag: str = "r") -> DataFrame:
    """``userid,movieid,rating,epoch_seconds,tag`` per rating, unquoted; null
    fields are empty."""
    value = F.concat_ws(",", _text(F.col("userid").cast("string")),
                        _text(F.col("movieid").cast("string")),
                        _text(double_text(F.col("rating"))),
                        _text(epoch_seconds(F.col("rated_at")).cast("string")), F.lit(tag))
    return ratings.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish(lines: DataFrame, target: str, fmt: str = "parquet",
            options: dict[str, str] | None = None) -> None:
    """Publish keyless ``(topic, value)`` messages.

    ``fmt='kafka'`` sends them to the brokers named in ``options`` (each row's
    ``topic`` column picks its topic); any file format writes them to the
    folder ``target`` as a stand-in for the topic."""
    writer = lines.select("topic", "value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").save()
    else:
        writer.mode("errorifexists").format(fmt).save(target)
