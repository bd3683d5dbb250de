"""The stream job: messages in, parsed tables, current movies, refreshed
report tables and recommendations out.

Per micro-batch (``foreachBatch``) the job
1. routes and parses the batch once and appends live ratings, movie messages
   and quarantined messages to their batch tables (exactly once per batch id);
2. merges movie messages into the current movie table, where the message
   with the greatest (msg_time, kafka_partition, msg_offset) wins per movie;
3. recomputes the selected reports and upserts them into their result
   tables, and optionally retrains the recommender.

``scope='cumulative'`` reports over history plus every live rating received
so far and the current movies. ``scope='batch'`` reports over history plus
this batch's ratings and only this batch's movies, keeping no state between
batches.

Messages are de-duplicated by (topic, kafka_partition, msg_offset) in the
stream itself; that state lives in the checkpoint, so redeliveries are
dropped also across restarts. A job may be restarted with other parameters, a
changed history or a changed catalog: summaries made for the old ones are then left
aside, and the result tables are emptied and filled anew with the next batch. There
is no watermark: early and out-of-order message times are kept. Batches with no data
are skipped.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from hashlib import md5

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstream.operators import messages as msg
from reelstream.operators import recommend as rec
from reelstream.operators import insights, reports
from reelstream.operators.dims import movie_dim
from reelstream.operators.ratings import combine_ratings
from reelstream.plans.result_tables import ResultStore, ResultTables
from reelstream.schemas import MESSAGE_KEY
from reelstream.sinks.batch_table import BatchTable
from reelstream.sinks.keyed_table import KeyedTable, TableSpec
from reelstream.sources.tables import files_stamp
from reelstream.streaming.runner import run_stream
from reelstream.streaming.source import FeedSource, read_feed_stream
from reelstream.streaming.summaries import PAIRS_PER_TASK, SUMMARIES, TABLE_FROM_SUMMARY, merge_summaries, merged

LIVE_RATINGS = ("topic STRING, kafka_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, "
                "userid BIGINT, movieid BIGINT, rating DOUBLE")
LIVE_MOVIES = ("topic STRING, kafka_partition INT, msg_offset BIGINT, msg_time TIMESTAMP, "
               "movieid BIGINT, title STRING, genres STRING")
QUARANTINE = "topic STRING, kafka_partition INT, msg_offset BIGINT, value STRING, reason STRING"

CURRENT_MOVIES = TableSpec(
    "current_movies", ("movieid",),
    "movieid BIGINT, title STRING, genres STRING, from_feed INT, msg_micros BIGINT, "
    "kafka_partition INT, msg_offset BIGINT",
    (("from_feed", "desc"), ("msg_micros", "desc"), ("kafka_partition", "desc"), ("msg_offset", "desc")))

# Who rated which movie on which day, and the days on which each movie was rated.
DAY_RATERS = "day DATE, movieid BIGINT, userid BIGINT"
MOVIE_DAYS = "movieid BIGINT, day DATE"

MODEL = "kind STRING, id BIGINT, features ARRAY<FLOAT>"
FOLDED_USERS = TableSpec("folded_users", ("userid",), "userid BIGINT, features ARRAY<FLOAT>")

# Lists kept current over everything received so far (cumulative scope).
LISTS = {spec.name: spec for spec in [
    TableSpec("unrated_movies", ("movieid",), "userid BIGINT, movieid BIGINT, title STRING"),
    TableSpec("daily_top_movies", ("day", "rank"),
              "day DATE, rank INT, movieid BIGINT, title STRING, users BIGINT"),
]}

ReportFn = Callable[[DataFrame, DataFrame, dict], DataFrame]

# Result table -> report over (ratings, current movies, parameters).
REPORTS: dict[str, ReportFn] = {
    "max_min_ratings": lambda r, m, p: reports.movie_rating_stats(r, m, current=True),
    "movietitles_based_on_year": lambda r, m, p: reports.titles_by_year(m, p["year"], current=True),
    "movietitles_with_sorted_order": lambda r, m, p: reports.titles_by_prefix(m, p["prefix"], current=True),
    "movies_rated_by_specific_user": lambda r, m, p: reports.user_rating_count(r, m, p["user"], current=True),
    "top10movies": lambda r, m, p: reports.top_rating_rows(r, m, p["k"], current=True),
    "activeusers": lambda r, m, p: reports.most_active_users(r, p["k"]),
    "movietitles_above_4_ratings": lambda r, m, p: reports.ratings_above(r, m, p["threshold"], current=True),
    "ratedmovies_base_on_genres": lambda r, m, p: reports.movie_ratings_with_genres(r, m, current=True),
    "mostlikedanddisliked_movies": lambda r, m, p: reports.extreme_ratings(r, m, p["low"], p["high"], current=True),
    "not_rated_movies": lambda r, m, p: reports.zero_ratings(r, m, current=True),
}

# Cumulative refresh upserts only the keys a batch can change in the tables that
# need a summary as long as the ratings: the users who rated in the batch or rated
# a movie announced in it, and the movies rated or announced in it. The other
# tables are bounded by the movie dimension or by k and are refreshed whole (as a
# delta version of their table).
AFFECTED_KEYS = {"mostlikedanddisliked_movies": "user", "not_rated_movies": "user", "max_min_ratings": "movie"}
# Distinct raters need all pairs of movie and user. Cut by movie, a batch reads
# the buckets of its own movies. Large histories want more buckets than the default,
# so that each holds up to about 1 GB.
BUCKETED = {"pair_minmax": "movieid"}

DEFAULT_PARAMS = {"year": 1993, "prefix": "M", "user": 4169, "k": 10, "threshold": 4.0,
                  "low": 1.0, "high": 4.0, "movie": 2, "n": 5}


def feed_movie_rows(movies: DataFrame) -> DataFrame:
    """Parsed movie messages as candidate rows of the current movie table."""
    return movies.select("movieid", "title", "genres", F.lit(1).alias("from_feed"),
                         F.unix_micros("msg_time").alias("msg_micros"), "kafka_partition", "msg_offset")


def catalog_movie_rows(catalog: DataFrame, read_at: int = 0) -> DataFrame:
    """Catalog movies as candidate rows of the current movie table. They yield to all
    messages and to a catalog read later, in microseconds."""
    return movie_dim(catalog).select("movieid", "title", "genres", F.lit(0).alias("from_feed"),
                                     F.lit(read_at).cast("bigint").alias("msg_micros"),
                                     F.lit(0).alias("kafka_partition"),
                                     F.lit(0).cast("bigint").alias("msg_offset"))


def run_together(actions: list[Callable[[], object]], workers: int = 8) -> list[object]:
    """Run independent Spark actions from a thread pool so their jobs share
    the cluster instead of queueing one after another; errors propagate."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


class FeedJob:
    """State folders and the per-batch logic of the stream job."""

    def __init__(self, spark: SparkSession, history: DataFrame, catalog: DataFrame, root: str,
                 scope: str = "cumulative", tables: list[str] | None = None,
                 recommend: bool = False, params: dict | None = None, refresh: str = "incremental",
                 compact_every: int = 50, retrain_every: int = 1, lists: tuple[str, ...] = (),
                 results: ResultTables | None = None, pair_buckets: int = 64, fold_in: bool = False):
        if scope not in ("cumulative", "batch"):
            raise ValueError("scope is 'cumulative' or 'batch'")
        if refresh not in ("incremental", "full"):
            raise ValueError("refresh is 'incremental' or 'full'")
        if lists and scope != "cumulative":
            raise ValueError("lists need the cumulative scope")
        self.refresh = refresh
        self.compact_every = compact_every
        # Retraining on every batch follows the data most closely; on large
        # histories a fit takes longer than a batch interval, so the model can
        # be refitted every n-th batch instead (recommendations change only
        # when it is).
        self.retrain_every = max(1, retrain_every)
        # Between fits, users who rate can get new factors for the fitted movies.
        self.fold_in = fold_in
        self.spark, self.root, self.scope = spark, root.rstrip("/"), scope
        self.history = history.select("userid", "movieid", "rating")
        self.catalog = catalog
        self.tables = list(REPORTS) if tables is None else tables
        self.recommend = recommend
        self.params = {**DEFAULT_PARAMS, **(params or {})}
        self.live_ratings = BatchTable(spark, f"{self.root}/live_ratings", LIVE_RATINGS)
        self.live_movies = BatchTable(spark, f"{self.root}/live_movies", LIVE_MOVIES)
        self.quarantine = BatchTable(spark, f"{self.root}/quarantine", QUARANTINE)
        self.movies = KeyedTable(spark, f"{self.root}/current_movies", CURRENT_MOVIES, merge="best")
        self.results = results or ResultStore(spark, f"{self.root}/results")
        self.lists = {name: KeyedTable(spark, f"{self.root}/lists/{name}", LISTS[name]) for name in lists}
        self.day_raters = BatchTable(spark, f"{self.root}/day_raters-{pair_buckets}", DAY_RATERS, bucket_by="day", buckets=pair_buckets)
        self.movie_days = BatchTable(spark, f"{self.root}/movie_days", MOVIE_DAYS)
        self.models = BatchTable(spark, f"{self.root}/models", MODEL)
        self.folded = KeyedTable(spark, f"{self.root}/folded_users", FOLDED_USERS)
        self.checkpoint = f"{self.root}/_checkpoint"
        self._live_state: dict[str, tuple[DataFrame, DataFrame]] = {}
        # What the summaries and results depend on besides the messages.
        params_mark = md5(repr(sorted(self.params.items())).encode()).hexdigest()[:12]
        history_mark = md5(f"{params_mark} {files_stamp(history)}".encode()).hexdigest()[:12]
        self.catalog_mark = md5(files_stamp(catalog).encode()).hexdigest()[:12]
        self.settings = md5(f"{history_mark} {self.catalog_mark} {pair_buckets}".encode()).hexdigest()[:12]
        self._catalog_read = False

        def summary_tables(folder: str, mark: str) -> dict[str, BatchTable]:
            return {name: BatchTable(spark, f"{self.root}/{folder}/{name}-{mark}{f'-{pair_buckets}' * (name in BUCKETED)}", spec.schema,
                                     bucket_by=BUCKETED.get(name), buckets=pair_buckets)
                    for name, spec in SUMMARIES.items()}
        self.summaries = summary_tables("history_summary", history_mark)
        # Summaries of the live rows (cumulative scope), added at each
        # compaction for the batches it covers and merged into one, so a
        # refresh reads the history summary, this summary and only the raw
        # rows of the batches since the last compaction.
        self.live_summaries = summary_tables("live_summary", params_mark)

    def needed_summaries(self) -> list[str]:
        if self.refresh != "incremental":
            return []
        listed = {"user_movie_counts"} if "unrated_movies" in self.lists else set()
        return sorted(listed | {TABLE_FROM_SUMMARY[t][0] for t in self.tables if t in TABLE_FROM_SUMMARY})

    def build_summaries(self) -> None:
        """Compute the history summaries the configured tables need, and those
        of compacted live rows that another set of parameters left behind."""
        run_together([lambda n=n: self.history_summary(n) for n in self.needed_summaries()])
        compacted = self.live_ratings.last_compaction()
        if self.scope == "cumulative" and compacted >= 0:
            run_together([lambda n=n: self._catch_up(n, compacted) for n in self.needed_summaries()])

    def _catch_up(self, name: str, compacted: int) -> None:
        table = self.live_summaries[name]
        if table.last_compaction() < compacted:
            # The whole compacted part is summarised again under a new start.
            rows = self.live_ratings.read_compacted().select("userid", "movieid", "rating")
            table.replace(SUMMARIES[name].build(rows, self.params), compacted)

    def history_summary(self, name: str) -> DataFrame:
        """The named summary of the history, computed on first use and kept
        below the job folder, so restarts reuse it."""
        table = self.summaries[name]
        if not table.committed():
            rows = self.history
            if table.bucket_by:
                rows = table.by_bucket(rows, "userid", max(1, math.ceil(rows.count() / PAIRS_PER_TASK)))
            table.append(SUMMARIES[name].build(rows, self.params), 0)
        return table.read()

    def table_rows(self, name: str, live: DataFrame, movies: DataFrame,
                   batch: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
        """Rows to upsert into result table ``name`` for history plus ``live``.

        With ``batch`` (this batch's live ratings and the ids of its movie
        messages) some tables get only the users or movies the batch can have
        changed; see ``AFFECTED_KEYS``."""
        if batch is not None and AFFECTED_KEYS.get(name) == "movie":
            return self._changed_movies(name, movies, batch)
        only_changes = batch is not None and AFFECTED_KEYS.get(name) == "user"
        if self.refresh == "incremental" and name in TABLE_FROM_SUMMARY:
            summary_name, rows = TABLE_FROM_SUMMARY[name]
            if self.scope == "cumulative":
                summary = self._summary_so_far(summary_name)
            else:
                summary = merged(summary_name, self.history_summary(summary_name), live, self.params)
            if only_changes:
                batch_ratings, changed_movies = batch
                retitled = summary.join(changed_movies.distinct(), "movieid", "left_semi").select("userid")
                users = batch_ratings.select("userid").unionByName(retitled).distinct()
                summary = summary.join(users, "userid", "left_semi")
            return rows(summary, movies, self.params)
        ratings = combine_ratings(self.history, live).select("userid", "movieid", "rating")
        return REPORTS[name](ratings, movies, self.params)

    def _summary_so_far(self, name: str) -> DataFrame:
        """The named summary of the history and all live ratings."""
        live_summary, recent = self._live_state[name]
        return merge_summaries(name, [self.history_summary(name), live_summary,
                                      SUMMARIES[name].rows(recent, self.params)], self.params, whole=True)

    def _changed_movies(self, name: str, movies: DataFrame, batch: tuple[DataFrame, DataFrame]) -> DataFrame:
        """Rows of a table keyed by movie for the movies of a batch, from the buckets
        that hold them."""
        summary_name, rows = TABLE_FROM_SUMMARY[name]
        ratings, announced = batch
        changed = ratings.select("movieid").union(announced).distinct()
        tables = self.summaries[summary_name], self.live_summaries[summary_name]
        buckets = [r[0] for r in changed.select(tables[0].bucket(F.col("movieid"))).distinct().collect()]
        parts = [t.read(buckets) for t in tables]
        parts.append(SUMMARIES[summary_name].rows(self._live_state[summary_name][1], self.params))
        summary = merge_summaries(summary_name, [p.join(changed, "movieid", "left_semi") for p in parts], self.params)
        return rows(summary, movies, self.params)

    # -- state as seen after the batches processed so far --------------------
    def current_movies(self) -> DataFrame:
        return self.movies.read().select("movieid", "title", "genres")

    def all_ratings(self) -> DataFrame:
        return combine_ratings(self.history, self.live_ratings.read())

    def last_refresh(self, name: str) -> DataFrame:
        """Rows of a result table that the last refresh stands for, without those left
        from earlier ones; for stores that tell them apart. Tables that are refreshed
        by changes never lose a key."""
        table = self.results.table(name)
        return table.read() if name in AFFECTED_KEYS else table.last_write()

    # -- per-batch logic ------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The batch plan holds the stateful de-duplication: run it once.
        classified = msg.classify_messages(batch).persist()
        held = [classified]
        try:
            if classified.isEmpty():
                return
            tag = f"b{batch_id}"
            if not self._catalog_read:
                self.movies.upsert(catalog_movie_rows(self.catalog, time.time_ns() // 1000), f"catalog-{self.catalog_mark}")
                self._catalog_read = True
            # Tables that the batch before wrote need only what this one changes.
            before = f"b{self._batch_before(batch_id)}-{self.settings}"
            batch_ratings = msg.rating_rows(classified, with_time=True)
            batch_movies = msg.movie_rows(classified, with_time=True)
            run_together([
                lambda: self.live_ratings.append(batch_ratings, batch_id),
                lambda: self.live_movies.append(batch_movies, batch_id),
                lambda: self.quarantine.append(msg.quarantine_rows(classified), batch_id),
                lambda: self.movies.upsert(feed_movie_rows(batch_movies), tag),
            ])
            stored = self.live_ratings.read_batch(batch_id), self.live_movies.read_batch(batch_id)
            if None not in stored:
                # The written rows are smaller than the messages, whose memory the reports need.
                batch_ratings, batch_movies = stored
                held.remove(classified)
                classified.unpersist()
            self.build_summaries()
            if "daily_top_movies" in self.lists:
                daily_follows = self.lists["daily_top_movies"].last_tag() == before
                self._keep_day_raters(batch_ratings, batch_id, daily_follows)
            if self.compact_every and batch_id % self.compact_every == self.compact_every - 1:
                self._compact(batch_id)
            if self.scope == "cumulative":
                live, movies = self.live_ratings.read(), self.current_movies()
                recent = self.live_ratings.read_batches(self.live_ratings.last_compaction()) \
                    .select("userid", "movieid", "rating")
                self._live_state = {n: (self.live_summaries[n].read(), recent) for n in self.needed_summaries()}
            else:
                live, movies = batch_ratings, self._batch_movies(batch_movies)
            live = live.select("userid", "movieid", "rating")
            movies = movies.persist()
            held.append(movies)

            changes = (batch_ratings.select("userid", "movieid", "rating"), batch_movies.select("movieid"))

            def refresh(name: str) -> Callable[[], object]:
                def run() -> bool:
                    table = self.results.table(name)
                    last = table.last_tag()
                    if last is not None and not last.endswith(self.settings):
                        table.truncate(f"emptied-{tag}-{self.settings}")
                    only_changes = self.scope == "cumulative" and self.refresh == "incremental" and last == before
                    rows = self.table_rows(name, live, movies, changes if only_changes else None)
                    return table.upsert(rows, f"{tag}-{self.settings}")
                return run
            run_together([refresh(name) for name in self.tables])
            if "unrated_movies" in self.lists:
                # Rated movies leave the list, so it is written whole; it is
                # never longer than the movie table.
                rated = (self._summary_so_far("user_movie_counts") if self.refresh == "incremental"
                         else combine_ratings(self.history, live))
                unrated = insights.unrated_movies(rated, movies, self.params["user"])
                self.lists["unrated_movies"].replace(unrated, f"{tag}-{self.settings}")
            if "daily_top_movies" in self.lists:
                self._refresh_daily_top(batch_ratings, batch_movies, movies, f"{tag}-{self.settings}", daily_follows)
            refit = batch_id % self.retrain_every == 0
            if self.recommend and (refit or self.fold_in):
                ratings = combine_ratings(self.history, live).select("userid", "movieid", "rating")
                self._refresh_recommendations(ratings, batch_ratings, batch_id, refit)
        finally:
            for df in held:
                df.unpersist()

    def _batch_before(self, batch_id: int) -> int:
        """The last batch with messages before this one, or -1."""
        done = {*self.live_ratings.committed(), self.live_ratings.last_compaction()}
        return max((b for b in done if b < batch_id), default=-1)

    def _refresh_daily_top(self, batch_ratings: DataFrame, batch_movies: DataFrame, movies: DataFrame,
                           tag: str, only_changes: bool) -> None:
        """Rank again the days that a batch can change: those of its ratings and
        those on which a movie it announces was rated. Raters are kept in buckets of
        days, and only those of the changed days are read. Ranks never fall away, as
        a day's movies and their users only grow."""
        table = self.lists["daily_top_movies"]
        if not only_changes:
            table.replace(insights.daily_top_movies(self.day_raters.read(), movies, self.params["k"]), tag)
            return
        announced = self.movie_days.read().join(batch_movies.select("movieid").distinct(), "movieid", "left_semi").select("day")
        days = announced.union(batch_ratings.select(insights.utc_day(F.col("msg_time")))).distinct()
        buckets = [r[0] for r in days.select(self.day_raters.bucket(F.col("day"))).distinct().collect()]
        rated = self.day_raters.read(buckets).join(days, "day", "left_semi")
        table.upsert(insights.daily_top_movies(rated, movies, self.params["k"]), tag)

    def _keep_day_raters(self, batch_ratings: DataFrame, batch_id: int, complete: bool) -> None:
        """Add a batch to the raters by day, or make them anew from all live ratings
        where they aren't ``complete``."""
        def raters(ratings: DataFrame, table: BatchTable) -> DataFrame:
            day = insights.utc_day(F.col("msg_time")).alias("day")
            return ratings.select(day, "movieid", "userid").select(*table.schema.names).distinct()
        for table in (self.day_raters, self.movie_days):
            if complete:
                table.append(raters(batch_ratings, table), batch_id)
            else:
                table.replace(raters(self.live_ratings.read(), table), batch_id)

    def _compact(self, batch_id: int) -> None:
        """Summarise the live rows since the last compaction into the live
        summaries (first, so a crash in between loses nothing), then compact
        the per-batch tables up to ``batch_id``."""
        if self.scope == "cumulative":
            recent = self.live_ratings.read_batches(self.live_ratings.last_compaction()) \
                .select("userid", "movieid", "rating")

            def summarise(name: str) -> Callable[[], object]:
                table = self.live_summaries[name]
                merge = SUMMARIES[name].merge
                return lambda: (table.append(SUMMARIES[name].build(recent, self.params), batch_id),
                                table.compact(batch_id, combine=lambda d: merge(d, self.params)))
            run_together([summarise(n) for n in self.needed_summaries()])
        if "daily_top_movies" in self.lists:
            run_together([lambda t=t: t.compact(batch_id, combine=DataFrame.distinct) for t in (self.day_raters, self.movie_days)])
        run_together([lambda t=t: t.compact(batch_id)
                      for t in (self.live_ratings, self.live_movies, self.quarantine)])

    def _batch_movies(self, batch_movies: DataFrame) -> DataFrame:
        """This batch's movies, the latest message winning per movie."""
        latest = F.max(F.struct(F.col("msg_time"), "kafka_partition", "msg_offset", "title", "genres"))
        return (batch_movies.groupBy("movieid").agg(latest.alias("m"))
                .select("movieid", "m.title", "m.genres"))

    def _refresh_recommendations(self, ratings: DataFrame, batch_ratings: DataFrame, batch_id: int, refit: bool) -> None:
        """Recommend with a new model, or with the last one and new factors for the
        users of the batch."""
        tag = f"b{batch_id}"
        top = self.results.table("top_n_recommendations")
        predictions = self.results.table("predict_ratings")
        if top.applied(tag) and predictions.applied(tag):
            return
        if refit or not self.models.committed():
            # The fit reads its rows several times; hashing them takes longer than reading them.
            train = rec.hash_split(ratings).where("is_train").drop("is_train").persist(StorageLevel.DISK_ONLY)
            try:
                self.models.append(rec.factor_table(rec.train_als(train)), batch_id)
            finally:
                train.unpersist()
            self.folded.truncate(tag)
        else:
            users = batch_ratings.select("userid").distinct()
            movies = self.current_model().itemFactors
            self.folded.upsert(rec.fold_in(ratings.join(users, "userid", "left_semi"), movies), tag)
        model = self.current_model()
        user = self.spark.range(1).select(F.lit(self.params["user"]).cast("bigint").alias("userid"))
        recs = rec.with_titles(rec.recommend(model, user, self.params["n"]), self.catalog)
        top.upsert(recs, tag)
        pair = user.select("userid", F.lit(self.params["movie"]).cast("bigint").alias("movieid"))
        predictions.upsert(rec.predict_pairs(pair, model).select(F.col("prediction").alias("rating")), tag)

    def current_model(self) -> rec.Factors:
        """The last fitted model, with the factors that users were given since."""
        rows = self.models.read_batches(max(self.models.committed()) - 1)
        factors = lambda kind: rows.where(F.col("kind") == kind).select("id", "features")
        folded = self.folded.read().withColumnRenamed("userid", "id")
        return rec.Factors(factors("user").join(folded, "id", "left_anti").unionByName(folded), factors("movie"))

    # -- running ----------------------------------------------------------------
    def start(self, source: FeedSource, trigger: dict | None = None) -> StreamingQuery:
        """Start the query; ``trigger`` defaults to a 10-second processing-time
        interval."""
        stream = read_feed_stream(self.spark, source).dropDuplicates(MESSAGE_KEY)
        return run_stream(stream, self.process, self.checkpoint, trigger)

    def run_available(self, source: FeedSource) -> None:
        """Process everything available now, then stop."""
        query = self.start(source, {"availableNow": True})
        query.awaitTermination()

    def summary(self) -> DataFrame:
        """Row counts of the result tables and the job's own tables."""
        def count(name: str, df: DataFrame) -> DataFrame:
            return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
        counts = [count(name, t.read()) for name, t in self.results.tables.items()]
        counts.append(count("live_ratings", self.live_ratings.read()))
        out = counts[0]
        for part in counts[1:]:
            out = out.unionByName(part)
        return out
