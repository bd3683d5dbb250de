"""Shards of near equal size, cut from the corpus by a k-d tree over metadata.

The whole table is a node. A node of several shards is split at the weighted
median of the dimension along which it is widest, so a shard holds documents that
are alike. Medians are found by adding up bytes over ranges of a key and looking
closer at the range that holds the median, for all nodes of a level at once.

Each row carries its node. Nodes and their medians are small tables, with a row for
each node of a level, so neither the driver nor a plan grows with their number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reelstream.llm.tables import written
from reelstream.operators.dims import checked_broadcast
from reelstream.session import fresh_dir
from reelstream.sinks.storage import remove_own

# A key has the place along a dimension in its upper bits. Below it come a hash
# of the text, so copies stay together, and one of the id, so ties can be cut.
_PLACE_BITS, _TEXT_BITS, _ID_BITS = 20, 22, 20
_KEY_BITS = _PLACE_BITS + _TEXT_BITS + _ID_BITS
_STEP_BITS = 12
_ROWS_PER_RUN = 1 << 17
# How far a cut may lie from the median, in parts of a shard, anywhere and where it
# would part equal texts otherwise.
_SLACK, _SLACK_AT_COPIES = 1 / 2000, 1 / 100


def _key(place: Column, text_hash: Column, id_hash: Column) -> Column:
    top = F.least(F.greatest(F.floor(place * (1 << _PLACE_BITS)), F.lit(0)), F.lit((1 << _PLACE_BITS) - 1)).cast("long")
    part = lambda h, bits: F.pmod(h, F.lit(1 << bits)).cast("long")
    return (top * (1 << _TEXT_BITS) + part(text_hash, _TEXT_BITS)) * (1 << _ID_BITS) + part(id_hash, _ID_BITS)


def _medians(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """``node, dim, cut`` for each node of several shards: its left half has the keys
    of that dimension below the cut, and its share of the bytes."""
    dims = sum(c.startswith("key") for c in rows.columns)
    key = F.get(F.array(*[f"key{d}" for d in range(dims)]), F.col("dim"))
    widths = F.array(*[F.max(f"key{d}") - F.min(f"key{d}") for d in range(dims)])
    half = F.floor(F.col("shards") / 2) / F.col("shards")
    nodes = (rows.where("shards > 1").groupBy("node", "shards").agg(F.sum("size").alias("bytes"), widths.alias("widths"))
             .select("node", F.greatest(F.lit(1), F.col("bytes") * half).cast("long").alias("want"),
                     (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("dim"),
                     F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("before"),
                     F.lit(None).cast("long").alias("cut")))
    found, bits = written(nodes, "shard-nodes"), _KEY_BITS
    cuts = found.where("cut IS NOT NULL")
    while bits:
        # The range [low, low + 2^bits) holds the median. One step ends between texts.
        step = max(bits - _STEP_BITS, _ID_BITS if bits > _ID_BITS else 0)
        place = key - F.col("low")
        sums = (rows.join(checked_broadcast(found.where("cut IS NULL")), "node").where(F.shiftright(place, bits) == 0)
                .groupBy("node", "want", "dim", "low", "before", F.shiftright(place, step).alias("part"))
                .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")))
        upto = F.col("before") + F.sum("bytes").over(Window.partitionBy("node").orderBy("part"))
        over, under = F.col("upto") - F.col("want"), F.col("want") - F.col("upto") + F.col("bytes")
        low = F.col("low") + F.shiftleft("part", step)
        slack = shard_bytes * (_SLACK_AT_COPIES if step == _ID_BITS else _SLACK)
        done = (F.least(over, under) <= slack) | (F.col("rows") == 1) | F.lit(step == 0)
        found = written(
            sums.withColumn("upto", upto).where((over >= 0) & (under > 0))
            .select("node", "want", "dim", low.alias("low"), (F.col("upto") - F.col("bytes")).alias("before"),
                    F.when(done, F.when(under <= over, low).otherwise(low + (1 << step))).alias("cut")), "shard-medians")
        cuts, bits = cuts.unionByName(found.where("cut IS NOT NULL")), step
        if found.where("cut IS NULL").isEmpty():
            break
    return cuts.select("node", "dim", "cut")


def _halved(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """``rows`` with each node of several shards replaced by its two halves."""
    dims = sum(c.startswith("key") for c in rows.columns)
    left = F.floor(F.col("shards") / 2).cast("int")
    right = F.get(F.array(*[f"key{d}" for d in range(dims)]), F.col("dim")) >= F.col("cut")
    halves = (F.when(F.col("cut").isNull(), F.struct("node", "shards"))
              .when(right, F.struct((F.col("node") + left).alias("node"), (F.col("shards") - left).alias("shards")))
              .otherwise(F.struct("node", left.alias("shards"))))
    rest = [c for c in rows.columns if c not in ("node", "shards")]
    return (rows.join(checked_broadcast(_medians(rows, shard_bytes)), "node", "left")
            .select(*rest, halves.alias("half")).select(*rest, "half.node", "half.shards"))


def sharded(docs: DataFrame, id_col: str, text_col: str, dimensions: dict[str, Column], target_bytes: int | None = None,
            shards: int | None = None) -> DataFrame:
    """Columns ``id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``dimensions`` gives places from 0 to 1 along each metadata dimension; null
    places are 0. Shards take at most about ``target_bytes``, or their number is
    given by ``shards``. ``size`` is the text's bytes in UTF-8 plus 1, so null
    and empty texts count. ``slot`` numbers a shard's rows from 0 without gaps,
    in runs of hashed ids. Equal texts at the same places stay in one shard, unless
    they hold over about 2 % of a shard's bytes and the cut falls among them. Rows with
    equal ids and texts are told apart only by their slots. An empty table gives an
    empty result."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    places = [F.coalesce(place.cast("double"), F.lit(0.0)) for place in dimensions.values()]
    crc, mark = F.crc32(text), F.xxhash64(F.col(id_col), text)
    # Nodes are named by the first of their shards.
    rows = written(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), crc.alias("text_crc32"),
        mark.alias("mark"), *[_key(p, crc, mark).alias(f"key{d}") for d, p in enumerate(places)], F.lit(0).alias("node")), "sizes")
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    count = shards or max(1, math.ceil(total["bytes"] / target_bytes))
    rows, last = rows.withColumn("shards", F.lit(count)), None
    for _ in range(math.ceil(math.log2(count))):
        path = fresh_dir(spark, "shard-level")
        halved = _halved(rows, total["bytes"] / count)
        halved.write.parquet(path)
        rows = spark.read.schema(halved.schema).parquet(path)
        if last:  # nothing reads the level above any more
            remove_own(spark, last)
        last = path
    placed = rows.withColumnRenamed("node", "shard")
    return _with_slots(placed, total["rows"], count).select("id", "size", "text_crc32", "shard", "slot")


def _with_slots(placed: DataFrame, rows: int, shards: int) -> DataFrame:
    """Numbers within shards: those within short runs, plus the rows of earlier
    runs, so no task sorts a whole shard."""
    runs = max(8, rows // (shards * _ROWS_PER_RUN))
    step = placed.withColumn("run", F.pmod(F.xxhash64("mark"), F.lit(runs)))
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    before = step.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id", "mark"))
    return (step.withColumn("place", place).join(before, ["shard", "run"])
            .withColumn("slot", (F.col("before") + F.col("place") - 1).cast("long")))
