"""Keyed result tables with upsert semantics.

Writing a report into its result table keeps one row per key: a key present
in the new rows takes the new row, a key absent from them keeps its old row,
and rows are never deleted. Within one write, rows sharing a key collapse to
a single winner chosen by a fixed order, so the outcome does not depend on
partitioning.

Storage: versions live in folders ``<root>/v<sequence>-<kind>-<tag>.<attempt>``
(kind ``base`` or ``delta``, see ``KeyedTable``); Spark's commit marker
``_SUCCESS`` makes a version visible. An attempt that died before committing
leaves a folder without the marker, which is ignored, and the retry writes
under a new attempt name. A write whose tag is already committed (a replayed
micro-batch) is skipped, which makes ``foreachBatch`` writes idempotent. One
writer per table is assumed.

A write costs what its own rows cost; the whole table is rewritten only on
compaction. A store with native upserts (a Cassandra or lakehouse connector)
can be used instead through ``ConnectorTable``.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstream.sinks import storage

_VERSION = re.compile(r"^v(\d{10})-(base|delta)-(.+)\.([0-9a-f]{8})$")


@dataclass(frozen=True)
class TableSpec:
    """Name, key columns, stored schema and within-write winner order.

    ``prefer`` lists ``(column, 'desc' | 'asc')`` pairs; the remaining
    columns follow in ascending order to make the winner unique."""
    name: str
    key: tuple[str, ...]
    schema: str
    prefer: tuple[tuple[str, str], ...] = ()

    def struct_type(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def columns(self) -> list[str]:
        return [f.name for f in self.struct_type().fields]


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the table's columns with the table's (narrower) types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in spec.struct_type().fields])


def _sort_value(col: Column, direction: str, dtype: str) -> Column:
    if direction == "asc":
        return col
    if dtype in ("string", "binary", "boolean", "date", "timestamp"):
        raise ValueError(f"descending preference on a {dtype} column is not supported")
    return -col


def winners(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key: the first row by the spec's preference order.

    Implemented as ``min`` over a struct whose leading fields encode the
    order, an aggregate that combines map-side, so a key holding a large share
    of the rows is reduced before the shuffle."""
    dtypes = dict(df.dtypes)
    rest = [c for c in spec.columns() if c not in spec.key and c not in dict(spec.prefer)]
    order = list(spec.prefer) + [(c, "asc") for c in rest]
    sort_fields = [_sort_value(F.col(c), d, dtypes[c]).alias(f"_s{i}") for i, (c, d) in enumerate(order)]
    payload = [F.col(c).alias(c) for c in spec.columns() if c not in spec.key]
    keyed = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in spec.key)))
    if not payload:
        return keyed.select(*spec.key).distinct()
    best = F.min(F.struct(*sort_fields, *payload)).alias("_best")
    return keyed.groupBy(*spec.key).agg(best).select(
        *spec.key, *[F.col(f"_best.{c}").alias(c) for c in spec.columns() if c not in spec.key])


class KeyedTable:
    """A keyed result table stored as parquet versions below ``root``.

    ``merge='latest'``: a key written later replaces the stored row.
    ``merge='best'``: stored and new rows compete under the spec's preference
    order, so the result does not depend on the order of writes.

    A write appends a delta version holding only its own rows; every
    ``compact_every``-th write instead writes a base version with the whole
    resolved table. Readers take the newest base plus the deltas after it and
    resolve each key (newest delta wins, or best row), which is an aggregation
    that combines map-side. Versions this object wrote and a newer base
    supersedes are removed ``keep_seconds`` later, unless ``keep_history``."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, keep_history: bool = False,
                 merge: str = "latest", compact_every: int = 20, keep_seconds: float = 3600):
        if merge not in ("latest", "best"):
            raise ValueError("merge is 'latest' or 'best'")
        self.spark, self.root, self.spec = spark, root.rstrip("/"), spec
        self.keep_history, self.merge, self.compact_every = keep_history, merge, compact_every
        self._written: list[str] = []
        self._superseded = storage.Superseded(spark, keep_seconds)

    def _versions(self) -> list[tuple[int, str, str, str]]:
        """Committed versions as (sequence, kind, tag, folder), oldest first."""
        found = []
        for name in storage.child_dirs(self.spark, self.root):
            match = _VERSION.match(name)
            if match and storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                found.append((int(match.group(1)), match.group(2), match.group(3), name))
        return sorted(found)

    def current_version(self) -> tuple[int, str, str, str] | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def last_tag(self) -> str | None:
        """The tag of the latest write, or None for a table without any."""
        version = self.current_version()
        return version[2] if version else None

    def applied(self, tag: str) -> bool:
        return any(t == tag for _, _, t, _ in self._versions())

    @staticmethod
    def _live(versions: list[tuple[int, str, str, str]]) -> list[tuple[int, str, str, str]]:
        bases = [i for i, v in enumerate(versions) if v[1] == "base"]
        return versions[bases[-1]:] if bases else versions

    def _resolve(self, parts: list[DataFrame]) -> DataFrame:
        if len(parts) == 1:
            return parts[0]
        if self.merge == "best":
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            return conform(winners(union, self.spec), self.spec)
        tagged = parts[0].withColumn("_seq", F.lit(0))
        for i, part in enumerate(parts[1:], start=1):
            tagged = tagged.unionByName(part.withColumn("_seq", F.lit(i)))
        payload = [c for c in self.spec.columns() if c not in self.spec.key]
        newest = F.max(F.struct("_seq", *payload)).alias("_row")
        return tagged.groupBy(*self.spec.key).agg(newest).select(
            *self.spec.key, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*self.spec.columns())

    def read(self) -> DataFrame:
        live = self._live(self._versions())
        if not live:
            return storage.no_rows(self.spark, self.spec.struct_type())
        schema = self.spec.struct_type()
        return self._resolve([self.spark.read.schema(schema).parquet(f"{self.root}/{v[3]}") for v in live])

    def _write(self, data: DataFrame, sequence: int, kind: str, tag: str) -> None:
        name = f"v{sequence:010d}-{kind}-{tag}.{uuid.uuid4().hex[:8]}"
        data.write.mode("errorifexists").parquet(f"{self.root}/{name}")
        self._written.append(name)

    def upsert(self, rows: DataFrame, tag: str) -> bool:
        """Merge ``rows`` into the table; returns False when ``tag`` was
        already applied and nothing was written."""
        if not re.fullmatch(r"[A-Za-z0-9_=-]+", tag):
            raise ValueError(f"bad tag {tag!r}")
        versions = self._versions()
        if any(t == tag for _, _, t, _ in versions):
            return False
        incoming = conform(winners(rows, self.spec), self.spec)
        self._superseded.remove_expired()
        live = self._live(versions)
        sequence = (versions[-1][0] + 1) if versions else 1
        if not live:
            self._write(incoming, sequence, "base", tag)
        elif len(live) < self.compact_every:
            self._write(incoming, sequence, "delta", tag)
        else:
            self._write(self._resolve([self.read(), incoming]), sequence, "base", tag)
            self._retire(live)
        return True

    def _retire(self, versions: list[tuple[int, str, str, str]]) -> None:
        """Mark versions that a newer base supersedes for removal."""
        for _, _, _, name in [] if self.keep_history else versions:
            if name in self._written:
                self._superseded.add(f"{self.root}/{name}")
                self._written.remove(name)

    def replace(self, rows: DataFrame, tag: str) -> bool:
        """Make ``rows`` the whole table, for lists that also lose rows;
        returns False when ``tag`` was already applied."""
        versions = self._versions()
        if any(t == tag for _, _, t, _ in versions):
            return False
        self._superseded.remove_expired()
        self._write(conform(winners(rows, self.spec), self.spec), versions[-1][0] + 1 if versions else 1, "base", tag)
        self._retire(self._live(versions))
        return True

    def truncate(self, tag: str) -> bool:
        """Make the table empty by committing an empty base version."""
        versions = self._versions()
        if any(t == tag for _, _, t, _ in versions):
            return False
        sequence = (versions[-1][0] + 1) if versions else 1
        self._write(self.spark.createDataFrame([], self.spec.struct_type()), sequence, "base", tag)
        return True


@dataclass
class ConnectorTable:
    """A result table in an external store whose writes upsert by primary key
    (for example ``org.apache.spark.sql.cassandra``). Rows are collapsed to
    one winner per key first, so the store's choice does not matter."""
    spec: TableSpec
    fmt: str
    options: dict[str, str] = field(default_factory=dict)

    def upsert(self, rows: DataFrame, tag: str) -> bool:
        conform(winners(rows, self.spec), self.spec).write.format(self.fmt) \
            .options(**self.options).mode("append").save()
        return True
