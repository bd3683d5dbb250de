"""Tables stored as folders, grown tables, and unusual lines and numbers."""

import time

import pytest
from pyspark.sql import functions as F

from reelstream.functions.csv_text import csv_fields
from reelstream.functions.numbers import double_text
from reelstream.operators.ratings import write_validated
from reelstream.plans import recommender
from reelstream.sources.tables import read_catalog, read_feed, read_history
from reelstream.streaming.source import read_feed_stream, table_file_source


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_reads_folder_tables(spark, odd, scratch, parts):
    feed = read_feed(spark, odd)
    feed.repartition(parts).write.parquet(f"{scratch}/feed_messages.parquet")
    query = (read_feed_stream(spark, table_file_source(scratch)).writeStream.format("parquet")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == feed.count()


def test_long_lines_parse_within_seconds(spark):
    # Made-up lines: many quotes in a title, many commas.
    lines = ['1,"' + '""' * 20_000 + '",,m', "x," * 40_000 + "m", "abc \n", ""]
    start = time.perf_counter()
    rows = spark.createDataFrame([(v,) for v in lines], "v string").select(csv_fields(F.col("v")).alias("f")).collect()
    assert time.perf_counter() - start < 20
    assert rows[0]["f"] == ["1", '"' * 20_000, "", "m"]
    assert len(rows[1]["f"]) == 40_001
    assert rows[2]["f"] == ["abc \n"] and rows[3]["f"] == [""]


def test_ratings_are_written_without_exponent(spark):
    values = [1e-5, 1.25e-7, -1e-5, 1e20, 12345678.5, 1e7, 4.0, 0.25, -3.5, 0.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    assert [float(t) for t in got] == values
    assert got[:6] == ["0.00001", "0.000000125", "-0.00001", "1" + "0" * 20 + ".0", "12345678.5", "10000000.0"]


def test_empty_history_is_valid(spark, odd, scratch):
    good, bad = write_validated(read_history(spark, odd).limit(0), read_catalog(spark, odd), f"{scratch}/checked")
    assert good.count() == 0 and bad.count() == 0


def test_split_follows_a_grown_history(spark, odd, scratch):
    for name in ("movie_catalog", "feed_messages"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    history = read_history(spark, odd)
    history.write.parquet(f"{scratch}/rating_history.parquet")
    before = recommender.written_split(spark, scratch).count()
    history.write.mode("append").parquet(f"{scratch}/rating_history.parquet")
    assert recommender.written_split(spark, scratch).count() > before
