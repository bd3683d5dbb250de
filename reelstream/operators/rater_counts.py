"""Distinct raters per day, week and month from one stored summary per day.

A summary is a HyperLogLog sketch of the day's users. Sketches of several days merge
into one that counts a user once, so longer periods never read the ratings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstream.sinks.keyed_table import KeyedTable, TableSpec

DAILY_RATERS = TableSpec("daily_raters", ("day",), "day DATE, ratings BIGINT, raters BINARY")
# 2^14 registers: a standard error of 0.8 %, in at most 16 KB a day.
SKETCH_BITS = 14


def daily_raters(ratings: DataFrame) -> DataFrame:
    """``day, ratings, raters`` for each UTC day of ``given_at``; rows without a time
    are left out. ``raters`` is a sketch of the day's users."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("given_at") / 86400).cast("int"))
    return ratings.where("given_at IS NOT NULL").groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("ratings"), F.hll_sketch_agg("userid", F.lit(SKETCH_BITS)).alias("raters"))


def add_ratings(table: KeyedTable, ratings: DataFrame, tag: str) -> bool:
    """Add ratings to the stored summaries of their days; other days stay untouched.
    Returns False when ``tag`` was added before."""
    if table.applied(tag):
        return False
    new = daily_raters(ratings)
    stored = table.read().select("day", F.col("ratings").alias("_ratings"), F.col("raters").alias("_raters"))
    both = F.when(F.col("_raters").isNull(), F.col("raters")).otherwise(F.hll_union("raters", "_raters"))
    merged = new.join(stored, "day", "left").select(
        "day", (F.col("ratings") + F.coalesce("_ratings", F.lit(0))).alias("ratings"), both.alias("raters"))
    return table.upsert(merged, tag)


def raters_by_period(days: DataFrame) -> DataFrame:
    """``period, start, ratings, raters`` for each day, week (from Monday) and month
    that has ratings. ``ratings`` is exact, ``raters`` an estimate."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
        ("day", F.col("day")), ("week", F.trunc("day", "week")), ("month", F.trunc("day", "month")))])
    return days.select(F.inline(periods), "ratings", "raters").groupBy("period", "start").agg(
        F.sum("ratings").alias("ratings"), F.hll_sketch_estimate(F.hll_union_agg("raters")).alias("raters"))
