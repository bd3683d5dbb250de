"""Keyed result tables in the session's catalog.

Each write adds one partition to a table, ``_version=N/_kind=K/_tag=T``, which
appears in the catalog when it is complete. Kind ``rows`` holds the written rows
alone; kind ``whole`` stands for the table, in place of all versions before. Every
``compact_every``-th write is of that kind. Each row keeps in ``_written`` the version
that wrote it, so the latest row of a key wins. A write whose tag is there already is
skipped, which makes repeated micro-batches harmless. One writer per table is assumed.

With a catalog that forgets its tables when the session ends, the next session
finds the partitions again by their folders.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.sinks import storage
from reelstream.sinks.keyed_table import TableSpec, conform, winners

_PARTITION = re.compile(r"_version=(\d+)/_kind=(rows|whole)/_tag=(.+)")
_TAG = re.compile(r"[A-Za-z0-9_-]+")


class SqlTable:
    """One result table, ``database.name`` of the catalog, with its files in ``path``."""

    def __init__(self, spark: SparkSession, database: str, path: str, spec: TableSpec, compact_every: int = 20):
        self.spark, self.spec, self.compact_every = spark, spec, compact_every
        self.name = f"`{database}`.`{spec.name}`"
        if not spark.catalog.tableExists(self.name):
            spark.sql(f"CREATE TABLE {self.name} ({spec.schema}, _written BIGINT, _version BIGINT, _kind STRING, _tag STRING) "
                      f"USING parquet PARTITIONED BY (_version, _kind, _tag) LOCATION '{path}'")
            if storage.exists(spark, path):
                spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def _versions(self) -> list[tuple[int, str, str]]:
        """Version, kind and tag of each write, the oldest first."""
        found = [_PARTITION.fullmatch(r[0]).groups() for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()]
        return sorted((int(version), kind, tag) for version, kind, tag in found)

    def applied(self, tag: str) -> bool:
        return any(t == tag for _, _, t in self._versions())

    def last_tag(self) -> str | None:
        versions = self._versions()
        return versions[-1][2] if versions else None

    def _rows(self) -> DataFrame:
        """The latest row of each key, with the version that wrote it."""
        whole = max((v for v, kind, _ in self._versions() if kind == "whole"), default=0)
        payload = [c for c in self.spec.columns() if c not in self.spec.key]
        latest = F.max(F.struct("_written", *payload)).alias("latest")
        rows = self.spark.table(self.name).where(F.col("_version") >= whole).groupBy(*self.spec.key).agg(latest)
        return rows.select(*self.spec.key, "latest.*").select(*self.spec.columns(), "_written")

    def read(self) -> DataFrame:
        return self._rows().drop("_written")

    def last_write(self) -> DataFrame:
        """The rows of the latest write alone, without those that earlier ones left."""
        versions = self._versions()
        return self._rows().where(F.col("_written") == (versions[-1][0] if versions else 0)).drop("_written")

    def _write(self, rows: DataFrame, version: int, kind: str, tag: str) -> None:
        rows.select("*", F.lit(version).alias("_version"), F.lit(kind).alias("_kind"), F.lit(tag).alias("_tag")) \
            .write.insertInto(self.name)
        # A write without rows makes no partition of its own.
        self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (_version={version}, _kind='{kind}', _tag='{tag}')")

    def upsert(self, rows: DataFrame, tag: str) -> bool:
        if not _TAG.fullmatch(tag):
            raise ValueError(f"bad tag {tag!r}")
        versions = self._versions()
        if any(t == tag for _, _, t in versions):
            return False
        version = versions[-1][0] + 1 if versions else 1
        incoming = conform(winners(rows, self.spec), self.spec).withColumn("_written", F.lit(version).cast("bigint"))
        since_whole = len(versions) - max((i for i, v in enumerate(versions) if v[1] == "whole"), default=0)
        if since_whole < self.compact_every:
            self._write(incoming, version, "rows", tag)
        else:
            kept = self._rows().join(incoming, [*self.spec.key], "left_anti")
            self._write(kept.unionByName(incoming), version, "whole", tag)
        return True

    def truncate(self, tag: str) -> bool:
        versions = self._versions()
        if any(t == tag for _, _, t in versions):
            return False
        nothing = self.spark.createDataFrame([], f"{self.spec.schema}, _written BIGINT")
        self._write(nothing, versions[-1][0] + 1 if versions else 1, "whole", tag)
        return True
