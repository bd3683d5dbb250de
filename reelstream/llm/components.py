"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.llm.tables import written


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"] or 0


def _hook(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours, and itself, are linked to the smallest
    node that it sees."""
    low = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return links.join(low, "a")


def components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for all nodes in ``links (a, b)``, where the
    component is the smallest node reachable.

    Links are rewritten in alternating star contractions until each node hangs
    off its component's smallest node. The number of passes grows with the
    logarithm of the longest chain; each pass is two joins on node ids, with
    minima combined before the shuffle, and is cut by a written table. Self
    links and repeated links are allowed; an empty table gives an empty one."""
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct(), "links")
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        if not now[0]:
            break
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hook(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _hook(large)
        links = written(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .union(small.select("a", F.col("low").alias("b")))
                        .where("a <> b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
