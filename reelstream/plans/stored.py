"""Jobs that write a report into its keyed result table and return the
table's contents. Each job writes into a new, empty table folder below the
session's shared working folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import reports
from reelstream.operators.ratings import usable_ratings
from reelstream.plans import feed
from reelstream.plans.reports import inputs
from reelstream.plans.result_tables import TABLES, ResultStore
from reelstream.session import fresh_dir
from reelstream.sinks.keyed_table import KeyedTable
from reelstream.sources.files import read_movies_file, read_ratings_file
from reelstream.sources.tables import read_catalog


def new_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{fresh_dir(spark, 'results')}/{name}", TABLES[name])


def store(spark: SparkSession, name: str, rows: DataFrame, tag: str = "refresh-1") -> DataFrame:
    table = new_table(spark, name)
    table.upsert(rows, tag)
    return table.read()


def store_max_min_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "max_min_ratings", reports.movie_rating_stats(*inputs(spark, data_dir)))


def store_titles_above_4(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "movietitles_above_4_ratings", reports.ratings_above(*inputs(spark, data_dir)))


def store_titles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "movietitles_based_on_year", reports.titles_by_year(read_catalog(spark, data_dir)))


def store_titles_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "movietitles_with_sorted_order",
                 reports.titles_by_prefix(read_catalog(spark, data_dir)))


def store_user_rating_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "movies_rated_by_specific_user",
                 reports.user_rating_count(*inputs(spark, data_dir)))


def store_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, _ = inputs(spark, data_dir)
    return store(spark, "activeusers", reports.most_active_users(ratings))


def store_top10movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "top10movies", reports.top_rating_rows(*inputs(spark, data_dir)))


def store_extreme_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "mostlikedanddisliked_movies", reports.extreme_ratings(*inputs(spark, data_dir)))


def store_genre_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "ratedmovies_base_on_genres",
                 reports.movie_ratings_with_genres(*inputs(spark, data_dir)))


def store_zero_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(spark, "not_rated_movies", reports.zero_ratings(*inputs(spark, data_dir)))


def upsert_later_batch_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extreme ratings over history, then over the live ratings alone, upserted
    in turn: the later refresh replaces the users it holds."""
    history, catalog = inputs(spark, data_dir)
    live = feed.live_ratings(spark, data_dir)
    table = new_table(spark, "mostlikedanddisliked_movies")
    table.upsert(reports.extreme_ratings(history, catalog), "history")
    table.upsert(reports.extreme_ratings(live, catalog), "live")
    return table.read()


# The columns that all result tables are listed under, each with the names it
# has in the single tables.
LISTED = {"id": ["movieid", "userid"], "title": ["title"], "rating": ["rating", "maxrate", "mostlikedanddisliked"],
          "minrate": ["minrate"], "total": ["usercount", "numberofmovies", "moviescount"], "genres": ["genres"]}
LISTED_TYPES = {"id": "bigint", "title": "string", "rating": "float", "minrate": "float", "total": "int", "genres": "string"}


def listed(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of result tables under common columns, with each table's name."""
    found = []
    for name, rows in tables.items():
        own = {c: next((n for n in names if n in rows.columns), None) for c, names in LISTED.items()}
        found.append(rows.select(F.lit(name).alias("result_table"), *[
            (F.col(n) if n else F.lit(None)).cast(LISTED_TYPES[c]).alias(c) for c, n in own.items()]))
    return reduce(DataFrame.unionByName, found)


def reports_of_files(spark: SparkSession, movies_path: str, ratings_path: str, results: str,
                     tag: str = "refresh-1") -> DataFrame:
    """Run the ten reports over a headed movies file and a headerless ratings
    file and upsert them into the tables below ``results``; a repeated run with
    the same ``tag`` changes nothing. Returns the rows of all ten tables."""
    # The text is parsed once; the reports then read columns.
    parsed = fresh_dir(spark, "parsed-files")
    read_movies_file(spark, movies_path).write.parquet(f"{parsed}/movies")
    usable_ratings(read_ratings_file(spark, ratings_path)).write.parquet(f"{parsed}/ratings")
    movies, ratings = spark.read.parquet(f"{parsed}/movies"), spark.read.parquet(f"{parsed}/ratings")
    rows = {
        "max_min_ratings": reports.movie_rating_stats(ratings, movies),
        "movietitles_above_4_ratings": reports.ratings_above(ratings, movies),
        "movietitles_based_on_year": reports.titles_by_year(movies),
        "movietitles_with_sorted_order": reports.titles_by_prefix(movies),
        "movies_rated_by_specific_user": reports.user_rating_count(ratings, movies),
        "activeusers": reports.most_active_users(ratings),
        "top10movies": reports.top_rating_rows(ratings, movies),
        "mostlikedanddisliked_movies": reports.extreme_ratings(ratings, movies),
        "ratedmovies_base_on_genres": reports.movie_ratings_with_genres(ratings, movies),
        "not_rated_movies": reports.zero_ratings(ratings, movies),
    }
    store = ResultStore(spark, results)
    for name, report in rows.items():
        store.table(name).upsert(report, tag)
    return listed({name: store.table(name).read() for name in rows})
