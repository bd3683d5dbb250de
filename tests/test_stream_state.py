"""State of the stream job: buckets of pairs, a grown catalog, another result store
and new factors for users between fits."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstream.operators import recommend as rec
from reelstream.operators.ratings import usable_ratings
from reelstream.plans import recommender
from reelstream.plans.result_tables import ResultStore, SqlResultStore
from reelstream.sinks.batch_table import BatchTable
from reelstream.sources.tables import read_catalog, read_history
from reelstream.streaming.feed_job import REPORTS, FeedJob
from reelstream.streaming.runner import STATE_STORE, run_stream
from reelstream.streaming.source import FeedSource, read_feed_stream
from reelstream.streaming.summaries import SUMMARIES

MESSAGE = "topic STRING, kafka_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, value STRING"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def feed_files(odd, folder, count=3):
    os.makedirs(folder)
    table = pq.read_table(f"{odd}/feed_messages.parquet")
    cuts = [i * table.num_rows // count for i in range(count + 1)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(max(0, a - 20), b - max(0, a - 20)), f"{folder}/{i}.parquet")  # 20 come twice
    return FeedSource(path=folder, max_files=1)


def message(spark, folder, offset, value):
    """One made-up message as a file of its own."""
    spark.createDataFrame([("rating-feed", 99, offset, None, value)], MESSAGE).withColumn(
        "msg_time", F.timestamp_seconds(F.lit(1_790_000_000 + offset))).coalesce(1).write.mode("append").parquet(folder)


def test_state_is_kept_outside_the_heap_by_default(spark, odd, tmp_path):
    """Also in a session that names no state store, whose settings stay as they were."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key in STATE_STORE:
        spark.conf.unset(key)
    try:
        stream = read_feed_stream(spark, feed_files(odd, f"{tmp_path}/in", 1)).dropDuplicates(["topic", "kafka_partition", "msg_offset"])
        query = run_stream(stream, lambda batch, _: batch.count(), f"{tmp_path}/_checkpoint", {"availableNow": True})
        query.awaitTermination()
        assert [spark.conf.get(key, None) for key in STATE_STORE] == [None] * len(STATE_STORE)
    finally:
        for key, value in before.items():
            if value is not None:
                spark.conf.set(key, value)
    state = query.recentProgress[0]["stateOperators"][0]
    assert any(name.startswith("rocksdb") for name in state["customMetrics"])


def test_table_in_buckets_is_compacted_again(spark, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/t", "id BIGINT", bucket_by="id", buckets=4)
    for batch in range(4):
        table.append(spark.range(batch * 10, batch * 10 + 15), batch)
        if batch % 2:
            assert table.compact(batch, combine=lambda d: d.distinct())
        assert {r.id for r in table.read().collect()} == {*range(batch * 10 + 15)}
    assert table.read().count() == 45 and table.read([1]).count() == table.read().where(table.bucket(F.col("id")) == 1).count() > 0


def test_batch_opens_only_the_buckets_of_its_movies(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    movie = history.join(catalog, "movieid", "left_semi").first().movieid
    job = FeedJob(spark, history, catalog, f"{tmp_path}/job", tables=["max_min_ratings"], pair_buckets=16)
    source = FeedSource(path=f"{tmp_path}/in")
    message(spark, f"{tmp_path}/in", 1, f"-7,{movie},3.5,1790000000,r")
    job.run_available(source)
    pairs = job.summaries["pair_minmax"]
    own = spark.range(1).select(pairs.bucket(F.lit(movie).cast("bigint"))).first()[0]
    spoilt = 0
    for folder, _, files in os.walk(pairs.root):
        for name in files:
            if name.endswith(".parquet") and not folder.endswith(f"_bucket={own}"):
                os.truncate(f"{folder}/{name}", 0)  # a reader of this file would fail
                spoilt += 1
    assert spoilt
    before = {r.movieid: r for r in job.results.table("max_min_ratings").read().collect()}
    message(spark, f"{tmp_path}/in", 2, f"-8,{movie},5.0,1790000000,r")
    message(spark, f"{tmp_path}/in", 3, f"-8,{movie},0.5,1790000000,r")
    job.run_available(source)
    after = {r.movieid: r for r in job.results.table("max_min_ratings").read().collect()}
    assert after[movie].usercount == before[movie].usercount + 1
    assert (after.pop(movie).maxrate, before.pop(movie).maxrate) and after == before


def test_daily_list_opens_only_the_days_of_a_batch(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    movie = catalog.where("movieid IS NOT NULL").first().movieid
    job = FeedJob(spark, history, catalog, f"{tmp_path}/job", tables=[], lists=("daily_top_movies",), pair_buckets=16)
    source, day = FeedSource(path=f"{tmp_path}/in"), 86_400
    for n in range(5):
        message(spark, f"{tmp_path}/in", n * day, f"-7,{movie},3.5,1790000000,r")
    job.run_available(source)
    own = spark.range(1).select(job.day_raters.bucket(F.to_date(F.timestamp_seconds(F.lit(1_790_000_000))))).first()[0]
    spoilt = 0
    for folder, _, files in os.walk(job.day_raters.root):
        for name in files:
            if name.endswith(".parquet") and not folder.endswith(f"_bucket={own}"):
                os.truncate(f"{folder}/{name}", 0)  # a reader of this file would fail
                spoilt += 1
    assert spoilt
    message(spark, f"{tmp_path}/in", 1, f"-8,{movie},5.0,1790000000,r")
    job.run_available(source)
    assert [r.users for r in job.lists["daily_top_movies"].read().orderBy("day").collect()] == [2, 1, 1, 1, 1]


def test_restart_takes_in_a_grown_catalog(spark, odd, tmp_path):
    history, whole = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    source = feed_files(odd, f"{tmp_path}/in", 2)
    os.rename(f"{tmp_path}/in/1.parquet", f"{tmp_path}/later.parquet")
    for name, part in (("small", whole.where("movieid % 3 <> 0").withColumn("title", F.concat(F.lit("old "), "title"))), ("whole", whole)):
        part.write.parquet(f"{tmp_path}/{name}")
    FeedJob(spark, history, spark.read.parquet(f"{tmp_path}/small"), f"{tmp_path}/job").run_available(source)
    os.rename(f"{tmp_path}/later.parquet", f"{tmp_path}/in/1.parquet")
    again = FeedJob(spark, history, spark.read.parquet(f"{tmp_path}/whole"), f"{tmp_path}/job")
    again.run_available(source)
    fresh = FeedJob(spark, history, spark.read.parquet(f"{tmp_path}/whole"), f"{tmp_path}/fresh")
    fresh.run_available(source)
    assert rows(again.current_movies()) == rows(fresh.current_movies())
    for name in ("max_min_ratings", "mostlikedanddisliked_movies"):
        assert rows(again.results.table(name).read()) == rows(fresh.results.table(name).read()), name


def test_other_store_holds_the_same_tables(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    source = feed_files(odd, f"{tmp_path}/in")
    first = FeedJob(spark, history, catalog, f"{tmp_path}/first")
    first.run_available(source)
    store = SqlResultStore(spark, "other_store_test", f"{tmp_path}/tables")
    for table in store.tables.values():
        table.compact_every = 2
    os.rename(f"{tmp_path}/in/2.parquet", f"{tmp_path}/later.parquet")
    FeedJob(spark, history, catalog, f"{tmp_path}/second", results=store).run_available(source)
    os.rename(f"{tmp_path}/later.parquet", f"{tmp_path}/in/2.parquet")
    second = FeedJob(spark, history, catalog, f"{tmp_path}/second", results=store)
    second.run_available(source)
    ratings, movies = first.all_ratings().select("userid", "movieid", "rating"), first.current_movies()
    once = ResultStore(spark, f"{tmp_path}/once")
    for name, report in REPORTS.items():
        table = store.table(name)
        assert rows(table.read()) == rows(first.results.table(name).read()), name
        assert not table.upsert(table.read().limit(1), table.last_tag())  # a repeated batch
        once.table(name).upsert(report(ratings, movies, first.params), "all")
        assert rows(second.last_refresh(name)) == rows(once.table(name).read()), name
    # A session that has forgotten the tables finds them again by their files.
    kept = rows(store.table("activeusers").read())
    spark.sql("DROP TABLE other_store_test.activeusers")
    assert rows(SqlResultStore(spark, "other_store_test", f"{tmp_path}/tables").table("activeusers").read()) == kept
    assert store.table("activeusers").truncate("t1") and not store.table("activeusers").read().count()


def solved(movies, ratings, reg=0.01):
    """Least squares by stacking the penalty below the equations."""
    m, r = np.array([movies[i] for i, _ in ratings], float), np.array([x for _, x in ratings])
    size = m.shape[1]
    x = np.linalg.lstsq(np.vstack([m, np.sqrt(reg * len(r)) * np.eye(size)]), np.concatenate([r, np.zeros(size)]), rcond=None)[0]
    return x, np.sqrt(np.mean((r - m @ x) ** 2))


def test_fold_in_solves_each_user(spark, odd):
    got = {r.userid: r for r in recommender.als_fold_in(spark, odd).collect()}
    movies = {r.id: r.features for r in recommender.history_model(spark, odd).itemFactors.collect()}
    given, live = {}, set()
    for r in recommender.written_split(spark, odd).collect():
        if r.movieid in movies:
            given.setdefault(r.userid, []).append((r.movieid, r.rating))
            live |= {r.userid} if r.source == "live" else set()
    assert got.keys() == live
    for user in live:
        x, error = solved(movies, given[user])
        assert got[user].ratings == len(given[user])
        assert np.linalg.norm(np.array(got[user].features) - x) <= 1e-3 * np.linalg.norm(x) + 1e-6
        assert got[user].rmse == pytest.approx(error, abs=1e-4)


def test_stream_recommends_with_new_factors_between_fits(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    liked = [r.movieid for r in history.groupBy("movieid").count().orderBy(F.desc("count"), "movieid").limit(6).collect()]
    job = FeedJob(spark, history, catalog, f"{tmp_path}/job", tables=[], recommend=True, retrain_every=100, fold_in=True,
                  params={"user": -5})
    source = FeedSource(path=f"{tmp_path}/in", max_files=1)
    message(spark, f"{tmp_path}/in", 1, f"-6,{liked[0]},3.0,1790000000,r")
    job.run_available(source)
    assert job.results.table("top_n_recommendations").read().count() == 0  # nobody knows the user yet
    for i, movie in enumerate(liked):
        message(spark, f"{tmp_path}/in", 2 + i, f"-5,{movie},5.0,1790000000,r")
    job.run_available(source)
    assert len(job.models.committed()) == 1
    own = job.current_model().userFactors.where("id = -5").first()
    movies = {r.id: r.features for r in job.current_model().itemFactors.collect()}
    assert np.allclose(own.features, solved(movies, [(m, 5.0) for m in liked])[0], atol=1e-3)
    best = rec.recommend(job.current_model(), spark.createDataFrame([(-5,)], "userid long"), 5).count()
    assert job.results.table("top_n_recommendations").read().count() >= 1 and best == 5


def test_pairs_are_summarised_with_one_shuffle(spark, scratch):
    ratings = spark.range(900).selectExpr("id % 7 AS movieid", "id % 30 AS userid", "CAST(id % 11 AS DOUBLE) AS rating")
    table = BatchTable(spark, f"{scratch}/pairs", SUMMARIES["pair_minmax"].schema, bucket_by="movieid", buckets=2)
    summary = SUMMARIES["pair_minmax"].build(table.by_bucket(ratings, "userid", 5), {})
    assert summary._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    table.append(summary, 0)
    expected = ratings.groupBy("movieid", "userid").agg(F.max("rating"), F.min("rating"))
    assert sorted(table.read().collect()) == sorted(expected.collect())


def test_highest_rows_keep_repeated_ratings(spark):
    rows = [(1, r) for r in (5.0, 4.0, 5.0, 1.0, 4.0, 4.0)] + [(2, 3.0), (2, 3.0)]
    top = SUMMARIES["movie_top_rows"].build(spark.createDataFrame(rows, "movieid BIGINT, rating DOUBLE"), {"k": 4})
    assert sorted(map(tuple, top.collect())) == [(1, 4.0), (1, 4.0), (1, 5.0), (1, 5.0), (2, 3.0), (2, 3.0)]
