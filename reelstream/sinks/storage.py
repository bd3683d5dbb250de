"""Small file-system helpers over the Hadoop FileSystem of a path, so the
sinks work the same on local disks, HDFS and object stores."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty, so that plans leave it out."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).where(F.lit(False))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote itself (callers track ownership)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


class Superseded:
    """Folders this process wrote and has since replaced. They stay for
    ``keep_seconds``, so that readers who opened a table before can finish."""

    def __init__(self, spark: SparkSession, keep_seconds: float):
        self.spark, self.keep_seconds = spark, keep_seconds
        self._since: dict[str, float] = {}

    def add(self, path: str) -> None:
        self._since[path] = time.monotonic()

    def remove_expired(self) -> None:
        due = time.monotonic() - self.keep_seconds
        for path in [p for p, since in self._since.items() if since <= due]:
            remove_own(self.spark, path)
            del self._since[path]
