"""Append-only tables written once per micro-batch.

Each batch lands in its own folder ``batch=<id>-<attempt>``; Spark's commit
marker ``_SUCCESS`` makes it visible and the first committed attempt of a
batch id is the one readers see. A replayed batch finds its id committed and
writes nothing, so ``foreachBatch`` output is exactly-once without deleting
anything.

``compact(upto)`` rewrites all committed batches up to ``upto`` into one
folder ``upto=<id>-<attempt>``; readers then take the newest committed
compaction plus the batches after it, so a long-running stream does not read
an ever-growing number of small folders. Batch folders written by this
object in the same run are removed some time after a compaction covers them.

A table may be cut into buckets by the hash of a column. Each bucket is a folder of
its own, so a reader who names buckets opens no file of the others.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from reelstream.sinks import storage

_BATCH = re.compile(r"^batch=(\d{12})-([0-9a-f]+)$")
_COMPACT = re.compile(r"^upto=(\d{12})-([0-9a-f]+)$")
_BUCKET, _PART = "_bucket", "_part"
# Columns by which ``by_bucket`` deals rows to tasks.
PLACE = (_BUCKET, _PART)


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, keep_seconds: float = 3600,
                 bucket_by: str | None = None, buckets: int = 1024):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), StructType.fromDDL(schema)
        self.bucket_by, self.buckets = bucket_by, buckets
        self._written: set[str] = set()
        self._superseded = storage.Superseded(spark, keep_seconds)

    def bucket(self, value: Column) -> Column:
        """The bucket of a value of the column that the table is cut by."""
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def by_bucket(self, rows: DataFrame, spread_by: str, tasks: int) -> DataFrame:
        """``rows`` dealt to tasks by bucket, and within a bucket by ``spread_by`` where
        there are more tasks than buckets. Groups that have the columns of ``PLACE``
        among their keys can be made and appended without another shuffle."""
        part = F.pmod(F.xxhash64(spread_by), F.lit(math.ceil(tasks / self.buckets))).cast("int")
        return rows.withColumn(_BUCKET, self.bucket(F.col(self.bucket_by))).withColumn(_PART, part).repartition(tasks, *PLACE)

    def _write(self, rows: DataFrame, target: str) -> None:
        dealt = _BUCKET in rows.columns
        rows = rows.select(*self.schema.names, *[_BUCKET] * dealt)
        if dealt:
            rows.write.partitionBy(_BUCKET).parquet(target)
        elif self.bucket_by:
            # Rebalancing gathers a bucket's rows in few files and splits a large one.
            rows = rows.withColumn(_BUCKET, self.bucket(F.col(self.bucket_by))).hint("rebalance", _BUCKET)
            rows.write.partitionBy(_BUCKET).parquet(target)
        else:
            rows.write.parquet(target)
        self._written.add(target)

    def _load(self, paths: list[str], buckets: list[int] | None = None) -> DataFrame:
        if not paths:
            return storage.no_rows(self.spark, self.schema)
        if not self.bucket_by:
            return self.spark.read.schema(self.schema).parquet(*paths)
        # Spark reads folders of buckets below one parent at a time.
        read = self.spark.read.schema(StructType([*self.schema, StructField(_BUCKET, IntegerType())]))
        rows = reduce(DataFrame.unionByName, [read.parquet(path) for path in paths])
        return (rows if buckets is None else rows.where(F.col(_BUCKET).isin(buckets))).drop(_BUCKET)

    def _listing(self) -> tuple[dict[int, str], dict[int, str]]:
        batches: dict[int, str] = {}
        compactions: dict[int, str] = {}
        for name in storage.child_dirs(self.spark, self.root):
            for pattern, found in ((_BATCH, batches), (_COMPACT, compactions)):
                match = pattern.match(name)
                if match and storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    found.setdefault(int(match.group(1)), f"{self.root}/{name}")
        return batches, compactions

    def committed(self) -> dict[int, str]:
        """Committed batch folders by batch id."""
        return self._listing()[0]

    def last_compaction(self) -> int:
        """The batch id the newest committed compaction covers, or -1."""
        compactions = self._listing()[1]
        return max(compactions) if compactions else -1

    def read_batches(self, after: int) -> DataFrame:
        """Rows of the committed batch folders with id above ``after``."""
        return self._load([p for b, p in sorted(self.committed().items()) if b > after])

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """Rows of one committed batch folder; None if there is none."""
        path = self.committed().get(batch_id)
        return self._load([path]) if path else None

    def read_compacted(self) -> DataFrame:
        """Rows of the newest committed compaction."""
        compactions = self._listing()[1]
        return self._load([compactions[max(compactions)]] if compactions else [])

    def replace(self, rows: DataFrame, upto: int) -> None:
        """Commit ``rows`` as the compaction up to ``upto``, in place of all
        that earlier compactions and batches hold."""
        self._write(rows, f"{self.root}/upto={upto:012d}-{uuid.uuid4().hex[:8]}")

    def _live_paths(self) -> list[str]:
        batches, compactions = self._listing()
        upto = max(compactions) if compactions else -1
        paths = [compactions[upto]] if compactions else []
        return paths + [batches[b] for b in sorted(batches) if b > upto]

    def append(self, rows: DataFrame, batch_id: int) -> bool:
        batches, compactions = self._listing()
        if batch_id in batches or (compactions and batch_id <= max(compactions)):
            return False
        self._write(rows, f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
        return True

    def compact(self, upto: int, files: int | None = None,
                combine: Callable[[DataFrame], DataFrame] | None = None) -> bool:
        """Merge every committed batch up to ``upto`` into one folder;
        ``combine`` may reduce the rows on the way (for mergeable summaries)."""
        batches, compactions = self._listing()
        done = max(compactions) if compactions else -1
        if upto <= done or not any(b <= upto for b in batches):
            return False
        paths = ([compactions[done]] if compactions else []) + \
            [batches[b] for b in sorted(batches) if done < b <= upto]
        data = self._load(paths)
        if combine is not None:
            data = combine(data)
        if files:
            data = data.repartition(files)
        self._write(data, f"{self.root}/upto={upto:012d}-{uuid.uuid4().hex[:8]}")
        self._superseded.remove_expired()
        for path in paths:
            if path in self._written:
                self._superseded.add(path)
                self._written.discard(path)
        return True

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of the given buckets only."""
        return self._load(self._live_paths(), buckets)
