"""Publishing files of movies and ratings as they arrive.

One long-running query watches the folders of both tables and sends each new file's
rows to the topics, in place of a producer that is started for every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelstream.operators.producer import movie_lines, rating_lines
from reelstream.schemas import TABLES


def _arriving(spark: SparkSession, path: str, table: str, max_files: int) -> DataFrame:
    # By default the source passes over files a week older than the newest one.
    return (spark.readStream.schema(TABLES[table]).option("maxFileAge", "36500d")
            .option("maxFilesPerTrigger", max_files).parquet(path))


def publish_arriving(spark: SparkSession, movies: str, ratings: str, target: str, checkpoint: str,
                     fmt: str = "parquet", options: dict[str, str] | None = None, trigger: dict | None = None,
                     max_files: int = 1000) -> StreamingQuery:
    """Publish every row of the Parquet files in the folders ``movies`` and ``ratings``
    as a keyless ``(topic, value)`` message; equal rows are each published.

    Files are remembered in ``checkpoint``, so a restarted query sends only what it has
    not finished. A folder ``target`` holds each row once, also when a batch was
    repeated: read it with Spark, which skips what an unfinished batch left. With
    ``fmt='kafka'`` and the brokers in ``options`` a repeated batch is sent again, as
    Kafka's sink gives no more than that."""
    lines = movie_lines(_arriving(spark, movies, "movie_catalog", max_files)).unionByName(
        rating_lines(_arriving(spark, ratings, "rating_history", max_files)))
    writer = lines.writeStream.format(fmt).options(**(options or {})).option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start() if fmt == "kafka" else writer.start(target)
