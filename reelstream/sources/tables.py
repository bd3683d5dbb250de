"""Readers for the four input tables, always with their fixed schemas."""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelstream import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_catalog")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_history")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def files_stamp(df: DataFrame) -> str:
    """Tells apart the states of the files that a DataFrame reads, by their
    names, sizes and times of change. Empty without files."""
    files = df.inputFiles()
    if not files:
        return ""
    path, conf = df.sparkSession._jvm.org.apache.hadoop.fs.Path, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    store = path(files[0]).getFileSystem(conf)
    digest = hashlib.md5()
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        for s in sorted((f.getPath().toString(), f.getLen(), f.getModificationTime())
                        for f in store.listStatus(path(unquote(folder)))):
            digest.update(repr(s).encode())
    return digest.hexdigest()


def tables_stamp(spark: SparkSession, data_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Name, bytes and time of change of the rating tables, to tell whether what
    was computed from them still holds."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for name in ("movie_catalog", "rating_history", "feed_messages"):
        table = path(f"{data_dir}/{name}.parquet")
        store = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if store.exists(table):
            found.append((name, store.getContentSummary(table).getLength(), store.getFileStatus(table).getModificationTime()))
    return tuple(found)
