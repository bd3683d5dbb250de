"""Jobs that exercise single building blocks over the tables of a data folder:
publishing, the stream source and runner, the keyed sink and its table
management, header handling, SQL over views and result-type conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import producer, reports
from reelstream.operators.dims import movie_dim
from reelstream.operators.ratings import register_views, usable_ratings
from reelstream.plans.result_tables import TABLES, ResultStore
from reelstream.session import fresh_dir
from reelstream.sinks.batch_table import BatchTable
from reelstream.sinks.keyed_table import KeyedTable, conform
from reelstream.sources.files import drop_header
from reelstream.sources.tables import read_catalog, read_history
from reelstream.streaming.runner import run_stream
from reelstream.streaming.source import read_feed_stream, table_file_source
from reelstream.schemas import FEED_MESSAGES, MESSAGE_KEY


def publish_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog and the rating history as tagged lines to one
    folder standing in for the two topics, and read back what was sent."""
    target = fresh_dir(spark, "topics")
    lines = producer.movie_lines(read_catalog(spark, data_dir)).unionByName(
        producer.rating_lines(read_history(spark, data_dir)))
    producer.publish(lines, target)
    return spark.read.parquet(target)


def encode_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows as ``userid,movieid,rating,epoch_seconds,r`` lines."""
    return producer.rating_lines(read_history(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog as a headed movies file, read it back as text lines
    and drop the header, which every part file repeats."""
    target = fresh_dir(spark, "movies-file")
    movie_dim(read_catalog(spark, data_dir)).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(target)
    return drop_header(spark.read.text(target))


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream to its end, each message once."""
    root = fresh_dir(spark, "messages")
    sink = BatchTable(spark, f"{root}/messages", FEED_MESSAGES)
    stream = read_feed_stream(spark, table_file_source(data_dir)).dropDuplicates(MESSAGE_KEY)
    run_stream(stream, lambda batch, batch_id: sink.append(batch, batch_id), f"{root}/_checkpoint",
               {"availableNow": True}).awaitTermination()
    return sink.read()


def stream_micro_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a callback per micro-batch of the feed stream and report, per
    batch, how many distinct messages and ratings-topic messages it held."""
    root = fresh_dir(spark, "batches")
    schema = "batch_id BIGINT, messages BIGINT, rating_topic BIGINT"
    sink = BatchTable(spark, f"{root}/counts", schema)

    def count(batch: DataFrame, batch_id: int) -> None:
        sink.append(batch.agg(F.lit(batch_id).cast("bigint").alias("batch_id"),
                              F.count(F.lit(1)).alias("messages"),
                              F.count(F.when(F.col("topic") == "rating-feed", 1)).alias("rating_topic")),
                    batch_id)

    stream = read_feed_stream(spark, table_file_source(data_dir)).dropDuplicates(MESSAGE_KEY)
    run_stream(stream, count, f"{root}/_checkpoint", {"availableNow": True}).awaitTermination()
    return sink.read()


def sink_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the zero-ratings report twice into not_rated_movies (the second
    time as a replayed batch) and return the table."""
    ratings, catalog = usable_ratings(read_history(spark, data_dir)), read_catalog(spark, data_dir)
    table = KeyedTable(spark, f"{fresh_dir(spark, 'results')}/not_rated_movies", TABLES["not_rated_movies"])
    rows = reports.zero_ratings(ratings, catalog)
    table.upsert(rows, "b0")
    table.upsert(rows, "b0")
    return table.read()


def _table_counts(store: ResultStore) -> DataFrame:
    parts = [t.read().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table"), "rows")
             for n, t in store.tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def result_tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the twelve result tables, empty, and list them with row counts."""
    store = ResultStore(spark, fresh_dir(spark, "results"))
    store.create()
    return _table_counts(store)


def result_tables_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill activeusers and max_min_ratings from the history, truncate every
    table, and list the row counts (all zero)."""
    ratings, catalog = usable_ratings(read_history(spark, data_dir)), read_catalog(spark, data_dir)
    store = ResultStore(spark, fresh_dir(spark, "results"))
    store.table("activeusers").upsert(reports.most_active_users(ratings), "b0")
    store.table("max_min_ratings").upsert(reports.movie_rating_stats(ratings, catalog), "b0")
    store.truncate("t1")
    return _table_counts(store)


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics written in Spark SQL over the ``movies`` and
    ``ratings`` views, aggregating before the join."""
    register_views(movie_dim(read_catalog(spark, data_dir)), usable_ratings(read_history(spark, data_dir)))
    return spark.sql("""
        SELECT m.movieid, m.title, s.maxrate, s.minrate, s.usercount
        FROM (SELECT movieid, max(rating) AS maxrate, min(rating) AS minrate,
                     count(DISTINCT userid) AS usercount
              FROM ratings GROUP BY movieid) s
        JOIN movies m ON s.movieid = m.movieid
        ORDER BY s.usercount DESC, m.movieid""")


def conform_result_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie statistics narrowed to the max_min_ratings column types."""
    ratings, catalog = usable_ratings(read_history(spark, data_dir)), read_catalog(spark, data_dir)
    return conform(reports.movie_rating_stats(ratings, catalog), TABLES["max_min_ratings"])
