"""The movie dimension and the size check that guards its broadcast.

The catalog is a dimension of bounded size (it does not grow with the rating
history), so joins of ratings against it should not shuffle the ratings. The
broadcast is still taken only after a check of its bytes, and a larger catalog
falls back to a shuffle join chosen by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that a join ships to every executor.
MAX_BROADCAST_BYTES = 256 << 20


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when the optimizer's estimate of its size, taken
    from the files as they are now, is at most ``max_bytes``. Beyond it, or
    where nothing is known, the optimizer chooses the join at run time."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= max_bytes else df


def movie_dim(catalog: DataFrame) -> DataFrame:
    """One row per movieid: movieid, title, genres.

    Should an id occur twice, the greatest title in binary order wins, then
    the greatest genres, so every join sees exactly one row per movie."""
    best = F.max(F.struct("title", "genres")).alias("best")
    return (catalog.where(F.col("movieid").isNotNull())
            .groupBy("movieid").agg(best)
            .select("movieid", "best.title", "best.genres"))


def movie_titles(catalog: DataFrame) -> DataFrame:
    """One row per movieid: movieid and the greatest title, the same title
    ``movie_dim`` keeps; reads only the two columns it needs."""
    return (catalog.where(F.col("movieid").isNotNull())
            .groupBy("movieid").agg(F.max("title").alias("title")))


def movie_ids(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("movieid").isNotNull()).select("movieid").distinct()
