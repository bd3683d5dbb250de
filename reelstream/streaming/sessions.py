"""Sittings of users who rate, kept current while live ratings arrive.

A sitting is a run of one user's ratings with no pause longer than a gap. Ratings may
arrive in any order and however late, so sittings are kept in a table instead of in
windows that a watermark closes: each micro-batch fetches the stored sittings of its
own users, joins to them what lies within the gap, and writes back those that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.operators import messages as msg
from reelstream.schemas import MESSAGE_KEY
from reelstream.sinks.keyed_table import KeyedTable, TableSpec
from reelstream.streaming.runner import run_stream
from reelstream.streaming.source import FeedSource, read_feed_stream

SESSIONS = TableSpec("rating_sessions", ("userid", "session_start"),
                     "userid BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, ratings BIGINT, movieids ARRAY<BIGINT>")


def session_parts(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Ratings (``userid, movieid, given_at``) summed up into pieces of sessions.

    Ratings in one stretch of ``gap_seconds`` always belong together. Summing them up
    before any shuffle leaves a user at most one piece for each stretch of time,
    however many ratings they gave."""
    stretch = F.floor(F.unix_seconds("given_at") / gap_seconds)
    return ratings.groupBy("userid", stretch.alias("_stretch")).agg(
        F.min("given_at").alias("session_start"), F.max("given_at").alias("session_end"),
        F.count(F.lit(1)).alias("ratings"), F.collect_set("movieid").alias("movieids")).drop("_stretch")


def joined_sessions(stored: DataFrame, parts: DataFrame, gap_seconds: int) -> DataFrame:
    """The sessions that ``parts`` add, extend or join.

    A stored session that became part of an earlier one comes back with 0 ratings,
    which marks its row as void."""
    pieces = stored.withColumn("_stored", F.lit(True)).unionByName(parts.withColumn("_stored", F.lit(False)))
    by_time = Window.partitionBy("userid").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(before)
    numbered = pieces.withColumn("_first", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")) \
        .withColumn("_session", F.sum("_first").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("userid", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("ratings").alias("ratings"), F.array_distinct(F.flatten(F.collect_list("movieids"))).alias("movieids"),
        F.collect_list(F.when(F.col("_stored"), F.col("session_start"))).alias("_starts"),
        F.bool_and("_stored").alias("_unchanged")).where("NOT _unchanged")
    void = whole.select("userid", F.explode(F.array_except("_starts", F.array("session_start"))).alias("session_start"),
                        "session_end", F.lit(0).cast("bigint").alias("ratings"),
                        F.array().cast("array<bigint>").alias("movieids"))
    return whole.drop("_session", "_starts", "_unchanged").unionByName(void)


class RatingSessions:
    """Sessions of the live ratings of a feed, stored below ``root``.

    Each message counts once, also when it is delivered again or a batch is replayed.
    A restart with the same ``root`` goes on after the last finished batch."""

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = 1800):
        if gap_seconds < 1:
            raise ValueError("gap_seconds is at least 1")
        self.spark, self.root, self.gap_seconds = spark, root, gap_seconds
        self.table = KeyedTable(spark, f"{root}/sessions", SESSIONS)

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self.table.applied(tag):
            return
        parts = session_parts(msg.timed_ratings(msg.classify_messages(batch)), self.gap_seconds).persist()
        # The optimizer moves this join below the merge of the table's versions.
        stored = self.table.read().join(parts.select("userid").distinct(), "userid", "left_semi").where("ratings > 0")
        self.table.upsert(joined_sessions(stored, parts, self.gap_seconds), tag)
        parts.unpersist()

    def run(self, source: FeedSource, trigger: dict | None = None):
        """Start the query; by default it takes a batch every 10 seconds."""
        stream = read_feed_stream(self.spark, source).dropDuplicates(MESSAGE_KEY)
        return run_stream(stream, self.on_batch, f"{self.root}/_checkpoint", trigger)

    def read(self) -> DataFrame:
        """``userid, session_start, session_end, ratings, movies`` for each session."""
        return self.table.read().where("ratings > 0").select(
            "userid", "session_start", "session_end", "ratings", F.size("movieids").cast("bigint").alias("movies"))
