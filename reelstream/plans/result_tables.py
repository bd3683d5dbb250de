"""The twelve keyed result tables and the reports that feed them."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from reelstream.sinks.keyed_table import KeyedTable, TableSpec
from reelstream.sinks.sql_table import SqlTable

DESC, ASC = "desc", "asc"

TABLES = {spec.name: spec for spec in [
    TableSpec("max_min_ratings", ("movieid",),
              "movieid BIGINT, title STRING, maxrate FLOAT, minrate FLOAT, usercount INT"),
    TableSpec("top_n_recommendations", ("title",), "title STRING, userid BIGINT, rating FLOAT",
              (("rating", DESC), ("userid", ASC))),
    TableSpec("movietitles_above_4_ratings", ("movieid",), "movieid BIGINT, title STRING, rating FLOAT",
              (("rating", DESC),)),
    TableSpec("movietitles_based_on_year", ("movieid",), "movieid BIGINT, title STRING"),
    TableSpec("movietitles_with_sorted_order", ("movieid",), "movieid BIGINT, title STRING"),
    TableSpec("movies_rated_by_specific_user", ("userid",), "userid BIGINT, numberofmovies INT"),
    TableSpec("activeusers", ("userid",), "userid BIGINT, moviescount INT"),
    TableSpec("top10movies", ("movieid",), "movieid BIGINT, title STRING, rating FLOAT",
              (("rating", DESC),)),
    TableSpec("mostlikedanddisliked_movies", ("userid",),
              "userid BIGINT, title STRING, mostlikedanddisliked FLOAT",
              (("mostlikedanddisliked", DESC), ("title", ASC))),
    TableSpec("ratedmovies_base_on_genres", ("movieid",),
              "movieid BIGINT, title STRING, rating FLOAT, genres STRING", (("rating", DESC),)),
    TableSpec("not_rated_movies", ("userid",), "userid BIGINT, title STRING, rating FLOAT",
              (("rating", DESC), ("title", ASC))),
    TableSpec("predict_ratings", ("rating",), "rating FLOAT"),
]}


class ResultTable(Protocol):
    """What the stream job asks of a result table. A write with a tag that was applied
    before changes nothing and returns False."""

    def upsert(self, rows: DataFrame, tag: str) -> bool: ...
    def truncate(self, tag: str) -> bool: ...
    def applied(self, tag: str) -> bool: ...
    def last_tag(self) -> str | None: ...
    def read(self) -> DataFrame: ...


class ResultTables(Protocol):
    """A store of all result tables; ``ResultStore`` and ``SqlResultStore`` are two."""
    tables: dict[str, ResultTable]

    def table(self, name: str) -> ResultTable: ...


class SqlResultStore:
    """The result tables as tables of a database of the session's catalog, with their
    files below ``root``. Others can read them with SQL."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        self.tables = {name: SqlTable(spark, database, f"{root.rstrip('/')}/{name}", spec) for name, spec in TABLES.items()}

    def table(self, name: str) -> SqlTable:
        return self.tables[name]


class ResultStore:
    """The result tables of one namespace folder."""

    def __init__(self, spark: SparkSession, root: str, keep_history: bool = False):
        self.spark, self.root = spark, root.rstrip("/")
        self.tables = {name: KeyedTable(spark, f"{self.root}/{name}", spec, keep_history)
                       for name, spec in TABLES.items()}

    def table(self, name: str) -> KeyedTable:
        return self.tables[name]

    def create(self) -> None:
        """Give every table that has no version yet an empty first version."""
        for table in self.tables.values():
            if table.current_version() is None:
                table.truncate("created")

    def truncate(self, tag: str, names: list[str] | None = None) -> None:
        """Empty the named tables (all twelve by default)."""
        for name in names or list(self.tables):
            self.tables[name].truncate(tag)
