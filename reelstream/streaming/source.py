"""The message feed as a stream: Kafka topics, or files standing in for them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.schemas import FEED_MESSAGES

TOPICS = ("movie-feed", "rating-feed")


@dataclass
class FeedSource:
    """Where the feed comes from.

    ``fmt='kafka'`` subscribes to ``topics`` with the given options (brokers
    in ``kafka.bootstrap.servers``), from the earliest offsets on first start;
    the Kafka source records its offsets in the query checkpoint. Any file
    format reads a folder of files with the feed's columns; ``pattern``
    selects files inside it. ``max_files`` and ``max_offsets`` (Kafka) limit a
    micro-batch, so a first start takes its backlog in bounded steps."""
    path: str | None = None
    fmt: str = "parquet"
    pattern: str | None = None
    max_files: int | None = 1000
    max_offsets: int | None = 10_000_000
    topics: tuple[str, ...] = TOPICS
    options: dict[str, str] = field(default_factory=dict)


def read_feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """A streaming DataFrame with the feed's columns."""
    if source.fmt == "kafka":
        limit = {"maxOffsetsPerTrigger": str(source.max_offsets)} if source.max_offsets else {}
        raw = (spark.readStream.format("kafka").option("subscribe", ",".join(source.topics))
               .option("startingOffsets", "earliest").options(**limit | source.options).load())
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_time"),
                          F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(FEED_MESSAGES).options(**source.options)
    if source.pattern:
        reader = reader.option("pathGlobFilter", source.pattern)
    if source.max_files:
        reader = reader.option("maxFilesPerTrigger", source.max_files)
    return reader.format(source.fmt).load(source.path)


def table_file_source(data_dir: str, table: str = "feed_messages") -> FeedSource:
    """The feed table of a data folder read as a stream of its files."""
    # The source wants a folder or a pattern; this pattern fits the one name,
    # whether the table is a file or a folder of part files.
    return FeedSource(path=f"{data_dir}/{table}.parque[t]")
