"""Readers for plain text inputs: a headed movies file and headerless
or headed ratings files, with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A private-use character that no field holds, so no text reads as null.
_NO_NULLS = "\ue000"

MOVIES_FILE = "movieid BIGINT, title STRING, genres STRING"
RATINGS_FILE = "userid BIGINT, movieid BIGINT, rating DOUBLE, epoch_seconds BIGINT"


def read_movies_file(spark: SparkSession, path: str) -> DataFrame:
    """A headed ``movieId,title,genres`` file; quoted titles keep their commas
    and line breaks.

    The header line is skipped and a title is kept exactly as written. Empty
    genres read as null. A file is read by one task, as only its start tells
    whether a line break is quoted; a movies file is small."""
    rows = (spark.read.schema(MOVIES_FILE).option("multiLine", True).option("lineSep", "\n")
            .option("header", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", _NO_NULLS).option("mode", "PERMISSIVE").csv(path))
    return rows.withColumn("genres", F.nullif("genres", F.lit("")))


def read_ratings_file(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A ``userId,movieId,rating[,timestamp]`` file as rating rows with
    ``rated_at``; lines that are not ratings read as nulls and drop later."""
    raw = (spark.read.schema(RATINGS_FILE).option("header", header)
           .option("mode", "PERMISSIVE").csv(path))
    return raw.select("userid", "movieid", "rating",
                      F.timestamp_seconds("epoch_seconds").alias("rated_at"))


def drop_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Drop every line equal to the header; by default the header is the first
    line of the input, which is read once to find it."""
    if header is None:
        first = lines.select("value").first()
        if first is None:
            return lines
        header = first["value"]
    return lines.where(F.col("value").isNull() | (F.col("value") != F.lit(header)))


def tagged_file_lines(spark: SparkSession, path: str, tag: str, topic: str,
                      skip_header: bool = True) -> DataFrame:
    """Lines of a text file, header dropped, each followed by ``,tag``, as
    keyless ``(topic, value)`` messages: what the file-to-topic producer sends."""
    lines = spark.read.text(path)
    if skip_header:
        lines = drop_header(lines)
    return lines.select(F.lit(topic).alias("topic"),
                        F.concat(F.col("value"), F.lit("," + tag)).alias("value"))
