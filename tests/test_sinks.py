"""Keyed result tables: one row per key, later writes win, absent keys
survive, and replays change nothing."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from reelstream.plans import sql_names, sql_text, stored
from reelstream.plans.result_tables import TABLES, ResultStore
from reelstream.sinks.keyed_table import KeyedTable, TableSpec, winners

STORE_JOBS = [name for name in sql_names() if hasattr(stored, name)]


@pytest.mark.parametrize("name", STORE_JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_store_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(stored, name)(spark, data_dir), duckdb_rows(data_dir, sql_text(name)))


def test_upsert_rules(spark, scratch):
    spec = TABLES["mostlikedanddisliked_movies"]
    table = KeyedTable(spark, f"{scratch}/t", spec)
    first = spark.createDataFrame([(1, "b", 5.0), (1, "a", 5.0), (1, "c", 0.5), (2, "x", 0.0)],
                                  "userid BIGINT, title STRING, mostlikedanddisliked DOUBLE")
    assert table.upsert(first, "b1")
    rows = {r.userid: (r.title, r.mostlikedanddisliked) for r in table.read().collect()}
    assert rows == {1: ("a", 5.0), 2: ("x", 0.0)}
    second = spark.createDataFrame([(1, "z", 0.5), (3, "y", 4.5)],
                                   "userid BIGINT, title STRING, mostlikedanddisliked DOUBLE")
    assert table.upsert(second, "b2")
    rows = {r.userid: (r.title, r.mostlikedanddisliked) for r in table.read().collect()}
    assert rows == {1: ("z", 0.5), 2: ("x", 0.0), 3: ("y", 4.5)}
    assert not table.upsert(first, "b2")  # a replayed batch is skipped
    assert table.upsert(second, "b3")  # the same rows again change nothing
    again = {r.userid: (r.title, r.mostlikedanddisliked) for r in table.read().collect()}
    assert again == rows
    assert dict(table.read().dtypes)["mostlikedanddisliked"] == "float"


def test_null_keys_are_skipped(spark):
    spec = TABLES["top_n_recommendations"]
    rows = spark.createDataFrame([(1, None, 4.0), (2, "t", 3.0), (3, "t", 3.0), (4, "t", 2.0)],
                                 "userid BIGINT, title STRING, rating DOUBLE")
    got = winners(rows, spec).collect()
    assert [(r.title, r.userid, r.rating) for r in got] == [("t", 2, 3.0)]


def test_hot_key_collapses(spark):
    spec = TableSpec("t", ("k",), "k BIGINT, v DOUBLE", (("v", "desc"),))
    rows = spark.range(200000).select(F.lit(1).cast("bigint").alias("k"), (F.col("id") % 977).cast("double").alias("v"))
    assert [tuple(r) for r in winners(rows, spec).collect()] == [(1, 976.0)]


def test_truncate_and_store(spark, scratch):
    store = ResultStore(spark, f"{scratch}/ns")
    table = store.table("activeusers")
    table.upsert(spark.createDataFrame([(1, 5)], "userid BIGINT, moviescount BIGINT"), "a")
    store.truncate("t1")
    assert table.read().count() == 0
    assert store.table("predict_ratings").read().count() == 0


def test_later_refresh_wins(spark, odd):
    from reelstream.operators import reports
    from reelstream.plans import feed
    from reelstream.plans.reports import inputs
    final = {r.userid: (r.title, r.mostlikedanddisliked) for r in stored.upsert_later_batch_wins(spark, odd).collect()}
    history, catalog = inputs(spark, odd)
    live = reports.extreme_ratings(feed.live_ratings(spark, odd), catalog)
    spec = TABLES["mostlikedanddisliked_movies"]
    live_best = {r.userid: (r.title, float(r.mostlikedanddisliked)) for r in winners(live, spec).collect()}
    hist_best = {r.userid: (r.title, float(r.mostlikedanddisliked))
                 for r in winners(reports.extreme_ratings(history, catalog), spec).collect()}
    assert set(final) == set(live_best) | set(hist_best)
    for user, (title, value) in final.items():
        expect = live_best.get(user) or hist_best[user]
        assert title == expect[0] and abs(value - expect[1]) < 1e-6


def test_uncommitted_attempt_is_ignored(spark, scratch):
    import os
    spec = TABLES["activeusers"]
    table = KeyedTable(spark, f"{scratch}/t", spec)
    assert table.upsert(spark.createDataFrame([(1, 5)], "userid BIGINT, moviescount BIGINT"), "b1")
    # a folder left by an attempt that died before committing
    os.makedirs(f"{scratch}/t/v0000000002-delta-b2.deadbeef")
    assert not table.applied("b2")
    assert table.upsert(spark.createDataFrame([(2, 7)], "userid BIGINT, moviescount BIGINT"), "b2")
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 5), (2, 7)]


@pytest.mark.parametrize("merge", ["latest", "best"])
def test_deltas_and_compaction(spark, scratch, merge):
    import random
    spec = TABLES["mostlikedanddisliked_movies"]
    table = KeyedTable(spark, f"{scratch}/t-{merge}", spec, merge=merge, compact_every=3)
    rng = random.Random(7)
    expected = {}
    for step in range(8):
        batch = [(rng.randint(1, 6), rng.choice("abc"), rng.choice([0.0, 0.5, 4.5, 5.0])) for _ in range(5)]
        table.upsert(spark.createDataFrame(batch, "userid BIGINT, title STRING, mostlikedanddisliked DOUBLE"),
                     f"s{step}")
        best = {}
        for user, title, value in batch:
            key = (-value, title)
            if user not in best or key < best[user]:
                best[user] = key
        for user, key in best.items():
            if merge == "latest" or user not in expected or key < expected[user]:
                expected[user] = key
        got = {r.userid: (-r.mostlikedanddisliked, r.title) for r in table.read().collect()}
        assert got == expected, step
    kinds = [v[1] for v in table._versions()]
    assert "delta" in kinds and kinds.count("base") >= 1


def test_readers_opened_before_a_compaction_finish(spark, scratch):
    spec = TableSpec("t", ("id",), "id BIGINT, v INT")
    row = lambda v: spark.range(1).select("id", F.lit(v).alias("v"))
    table = KeyedTable(spark, f"{scratch}/kept", spec, compact_every=2)
    for v in (1, 2):
        table.upsert(row(v), f"w{v}")
    before = table.read()
    for v in (3, 4):
        table.upsert(row(v), f"w{v}")
    assert [r.v for r in before.collect()] == [2] and [r.v for r in table.read().collect()] == [4]
    short = KeyedTable(spark, f"{scratch}/short", spec, compact_every=2, keep_seconds=0)
    for v in range(1, 5):
        short.upsert(row(v), f"w{v}")
    assert len(short._versions()) == 2 and [r.v for r in short.read().collect()] == [4]


def test_plans_leave_out_empty_tables(spark, scratch):
    empty = KeyedTable(spark, f"{scratch}/t", TableSpec("t", ("id",), "id BIGINT, name STRING")).read()
    assert empty.dtypes == [("id", "bigint"), ("name", "string")] and empty.count() == 0
    rows = spark.range(3).withColumn("name", F.lit("a"))
    plan = rows.unionByName(empty)._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "RDD" not in plan
