"""The stream job over several micro-batches: restarts and redeliveries lose
and double-count nothing, and the final state equals the batch computation."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_rows
from reelstream.operators import reports
from reelstream.operators.ratings import usable_ratings
from reelstream.plans import feed, sql_text
from reelstream.sources.tables import read_catalog, read_history
from reelstream.streaming.feed_job import FeedJob
from reelstream.streaming.source import FeedSource

TABLES = ["max_min_ratings", "activeusers", "mostlikedanddisliked_movies", "movietitles_with_sorted_order"]


def _feed_parts(odd, count=3):
    table = pq.read_table(os.path.join(odd, "feed_messages.parquet"))
    n = table.num_rows
    cuts = [i * n // count for i in range(count + 1)]
    parts = [table.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(count)]
    # the last part also redelivers the first 50 messages of the first part
    parts[-1] = pa.concat_tables([parts[-1], parts[0].slice(0, 50)])
    return parts


def _write(folder, index, part):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(part, os.path.join(folder, f"part-{index:03d}.parquet"))


def _job(spark, odd, root, scope="cumulative", tables=TABLES):
    history = usable_ratings(read_history(spark, odd))
    return FeedJob(spark, history, read_catalog(spark, odd), root, scope=scope, tables=tables)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def runs(spark, odd):
    import tempfile
    base = tempfile.mkdtemp(prefix="reelstream-stream-")
    parts = _feed_parts(odd)
    # one run over all files, one batch per file
    for i, part in enumerate(parts):
        _write(f"{base}/all", i, part)
    whole = _job(spark, odd, f"{base}/whole")
    whole.run_available(FeedSource(path=f"{base}/all", max_files=1))
    # the same files arriving in two sessions of the job, restarted from its checkpoint
    _write(f"{base}/inc", 0, parts[0])
    _write(f"{base}/inc", 1, parts[1])
    first = _job(spark, odd, f"{base}/restart")
    first.run_available(FeedSource(path=f"{base}/inc", max_files=1))
    _write(f"{base}/inc", 2, parts[2])
    second = _job(spark, odd, f"{base}/restart")
    second.run_available(FeedSource(path=f"{base}/inc", max_files=1))
    return whole, second


def test_restart_equals_single_run(runs):
    whole, restarted = runs
    assert len(whole.live_ratings.committed()) == 3
    assert _rows(whole.live_ratings.read()) == _rows(restarted.live_ratings.read())
    assert _rows(whole.current_movies()) == _rows(restarted.current_movies())
    for name in TABLES:
        assert _rows(whole.results.table(name).read()) == _rows(restarted.results.table(name).read()), name


def test_live_ratings_equal_batch_parse(spark, odd, runs):
    whole, _ = runs
    expected = feed.parse_rating_messages(spark, odd)
    got = whole.live_ratings.read().drop("msg_time")
    assert _rows(got) == _rows(expected)
    keys = got.select("topic", "kafka_partition", "msg_offset")
    assert keys.count() == keys.distinct().count()
    assert whole.quarantine.read().count() == feed.quarantine_feed_messages(spark, odd).count()


def test_current_movies_latest_message_wins(spark, odd, runs):
    whole, _ = runs
    catalog = {r.movieid: (r.title, r.genres) for r in read_catalog(spark, odd).collect()}
    best = {}
    for r in feed.parse_movie_messages(spark, odd).join(
            feed.dedupe_feed_messages(spark, odd).select("topic", "kafka_partition", "msg_offset", "msg_time"),
            ["topic", "kafka_partition", "msg_offset"]).collect():
        rank = (r.msg_time, r.kafka_partition, r.msg_offset)
        if r.movieid not in best or rank > best[r.movieid][0]:
            best[r.movieid] = (rank, (r.title, r.genres))
    expected = dict(catalog)
    expected.update({k: v for k, (_, v) in best.items()})
    got = {r.movieid: (r.title, r.genres) for r in whole.current_movies().collect()}
    assert got == expected


def test_cumulative_tables_match_batch_reports(spark, odd, runs):
    whole, _ = runs
    ratings = whole.all_ratings().select("userid", "movieid", "rating")
    movies = whole.current_movies()
    stats = reports.movie_rating_stats(ratings, movies, current=True)
    stored = whole.results.table("max_min_ratings").read()
    assert _rows(stats.select("movieid", "usercount")) == _rows(
        stored.select("movieid", F.col("usercount").cast("bigint")))
    history_only = usable_ratings(read_history(spark, odd))
    assert ratings.count() == history_only.count() + feed.live_ratings(spark, odd).count()


def test_batch_scope_keeps_no_state(spark, odd, tmp_path):
    import tempfile
    base = tempfile.mkdtemp(prefix="reelstream-scope-")
    parts = _feed_parts(odd)
    _write(f"{base}/in", 0, parts[0])
    _write(f"{base}/in", 1, parts[1])
    job = _job(spark, odd, f"{base}/job", scope="batch", tables=["activeusers"])
    job.run_available(FeedSource(path=f"{base}/in", max_files=1))
    assert len(job.live_ratings.committed()) == 2
    assert job.results.table("activeusers").read().count() >= 10


def test_incremental_refresh_equals_full(spark, odd):
    import tempfile
    base = tempfile.mkdtemp(prefix="reelstream-refresh-")
    for i, part in enumerate(_feed_parts(odd)):
        _write(f"{base}/in", i, part)
    history = usable_ratings(read_history(spark, odd))
    catalog = read_catalog(spark, odd)
    results = {}
    for mode in ("incremental", "full"):
        for scope in ("cumulative", "batch"):
            job = FeedJob(spark, history, catalog, f"{base}/{mode}-{scope}", scope=scope, refresh=mode,
                          compact_every=2)
            job.run_available(FeedSource(path=f"{base}/in", max_files=1))
            results[(mode, scope)] = {name: _rows(t.read()) for name, t in job.results.tables.items()}
    for scope in ("cumulative", "batch"):
        inc, full = results[("incremental", scope)], results[("full", scope)]
        for name in inc:
            assert inc[name] == full[name], (scope, name)


def test_compaction_keeps_rows(spark, odd):
    import tempfile
    base = tempfile.mkdtemp(prefix="reelstream-compact-")
    for i, part in enumerate(_feed_parts(odd)):
        _write(f"{base}/in", i, part)
    job = FeedJob(spark, usable_ratings(read_history(spark, odd)), read_catalog(spark, odd), f"{base}/job",
                  tables=["activeusers"], compact_every=2)
    job.run_available(FeedSource(path=f"{base}/in", max_files=1))
    assert _rows(job.live_ratings.read().drop("msg_time")) == _rows(feed.parse_rating_messages(spark, odd))
    names = os.listdir(f"{base}/job/live_ratings")
    assert any(n.startswith("upto=") for n in names)
    assert not job.live_ratings.append(job.live_ratings.read(), 0)


def test_retrain_cadence(spark, odd):
    import tempfile
    base = tempfile.mkdtemp(prefix="reelstream-retrain-")
    for i, part in enumerate(_feed_parts(odd)):
        _write(f"{base}/in", i, part)
    job = FeedJob(spark, usable_ratings(read_history(spark, odd)), read_catalog(spark, odd), f"{base}/job",
                  scope="batch", tables=[], recommend=True, retrain_every=2, params={"user": 1})
    job.run_available(FeedSource(path=f"{base}/in", max_files=1))
    top = job.results.table("top_n_recommendations")
    assert top.applied("b0") and not top.applied("b1") and top.applied("b2")
    assert top.read().count() > 0
    assert job.results.table("predict_ratings").read().count() >= 1


@pytest.mark.parametrize("compact_every", [50, 1])
def test_restart_with_other_parameters_equals_a_fresh_run(spark, odd, tmp_path, compact_every):
    tables = ["movies_rated_by_specific_user", "mostlikedanddisliked_movies", "movietitles_above_4_ratings", "top10movies"]
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    user = history.where("userid <> 4169").first().userid
    other = {"user": user, "threshold": 2.0, "low": 2.0, "high": 3.0, "k": 12}
    job = lambda root, params: FeedJob(spark, history, catalog, f"{tmp_path}/{root}", tables=tables, params=params,
                                       compact_every=compact_every)
    parts = _feed_parts(odd)
    _write(f"{tmp_path}/in", 0, parts[0])
    job("restarted", None).run_available(FeedSource(path=f"{tmp_path}/in"))
    _write(f"{tmp_path}/in", 1, parts[1])
    again, fresh = job("restarted", other), job("fresh", other)
    again.run_available(FeedSource(path=f"{tmp_path}/in"))
    fresh.run_available(FeedSource(path=f"{tmp_path}/in"))
    for name in tables:
        assert _rows(again.results.table(name).read()) == _rows(fresh.results.table(name).read()), name


def test_lists_follow_late_messages_and_restarts(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    for i, part in enumerate(reversed(_feed_parts(odd))):
        _write(f"{tmp_path}/in", i, part)
        job = FeedJob(spark, history, catalog, f"{tmp_path}/job", tables=[], lists=("unrated_movies", "daily_top_movies"))
        job.run_available(FeedSource(path=f"{tmp_path}/in", max_files=1))
    for name, table in job.lists.items():
        assert_same_rows(table.read(), duckdb_rows(odd, sql_text(f"stream_{name}")))


def test_tables_take_in_batches_that_came_while_they_were_not_wanted(spark, odd, tmp_path):
    history, catalog = usable_ratings(read_history(spark, odd)), read_catalog(spark, odd)
    wanted = [(), ("daily_top_movies",), (), ("unrated_movies", "daily_top_movies")]
    tables = ["max_min_ratings", "mostlikedanddisliked_movies"]
    for i, (part, lists) in enumerate(zip(_feed_parts(odd, len(wanted)), wanted, strict=True)):
        _write(f"{tmp_path}/in", i, part)
        job = FeedJob(spark, history, catalog, f"{tmp_path}/job", tables=tables if lists else [], lists=lists,
                      compact_every=2)
        job.run_available(FeedSource(path=f"{tmp_path}/in", max_files=1))
    whole = FeedJob(spark, history, catalog, f"{tmp_path}/whole", tables=tables, refresh="full")
    whole.run_available(FeedSource(path=f"{tmp_path}/in"))
    for name in tables:
        assert _rows(job.results.table(name).read()) == _rows(whole.results.table(name).read()), name
    for name, table in job.lists.items():
        assert_same_rows(table.read(), duckdb_rows(odd, sql_text(f"stream_{name}")))
