"""Collaborative filtering with alternating least squares.

Ratings split 80/20 by a seeded hash of (user, movie), so a split never
depends on row order or partitioning. The model is ``pyspark.ml`` ALS with
explicit feedback; its regularisation is scaled by each user's and movie's
number of ratings. Scores are unclipped dot products of factor vectors.

Top-N scoring needs every (user, movie) score of the requesting users. It
runs in blocks: users are hashed into blocks of bounded size, movie factors
are cut into blocks of bounded size, and each (user block, movie block)
group scores its pairs with one matrix product in a grouped Pandas function
that keeps only the n best per user. Only those candidates leave the task,
and a window per user merges them. No group ever holds more than one user
block and one movie block, and no pair is materialised as a row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstream.operators.dims import checked_broadcast, movie_titles
from reelstream.session import fresh_dir

RANK, MAX_ITER, REG_PARAM, SEED = 20, 10, 0.01, 0
TRAIN_FRACTION = 0.8
USERS_PER_BLOCK = 131_072
LEAST_USERS_PER_BLOCK = 2048
MOVIES_PER_BLOCK = 250_000
# Pairs of blocks to make, if there are users enough, so that all cores score.
WORK_BLOCKS = 24
# Blocks follow the training rows alone, so a fit is the same on every cluster. In each
# step of it a vector is sent to every block that has a rating of its user or movie, so
# blocks are as large as a task can hold.
ROWS_PER_TRAIN_BLOCK = 40_000_000
MOVIES_PER_TRAIN_BLOCK = 500_000
LEAST_TRAIN_BLOCKS = 8
# The solver's tasks each hold a buffer for every pair of a user and a movie block.
MOST_BLOCK_PAIRS = 100_000
# From so many training rows on, ids are dealt to blocks by their rows. In smaller fits
# that costs more than it saves.
ROWS_TO_EVEN = 1_000_000
_INT_MIN, _INT_MAX = -2**31, 2**31 - 1
_ID_BUCKETS = 1024
RATINGS_PER_FOLD_BLOCK = 250_000
# Rows whose products of factors a task holds at a time.
_FOLD_STEP = 1000
# Users scored together in one matrix product inside a task.
_USER_CHUNK = 1024
# Movies scored at a time before users drop out.
_MOVIE_STEP = 512


def train_flag(fraction: float = TRAIN_FRACTION, seed: int = SEED) -> Column:
    """True when the first four hex digits of md5('userid:movieid:seed') fall
    below ``fraction`` of the 16-bit range."""
    cutoff = format(math.ceil(fraction * 65536), "04x")
    text = F.concat_ws(":", F.col("userid").cast("string"), F.col("movieid").cast("string"), F.lit(str(seed)))
    return F.substring(F.md5(text), 1, 4) < F.lit(cutoff)


def hash_split(ratings: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Every rating row with ``is_train``; all rows of a pair fall on one side."""
    return ratings.withColumn("is_train", train_flag(fraction, seed))


def random_split(ratings: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """Seeded random sampling, as ``randomSplit([0.8, 0.2], seed)`` does."""
    train, test = ratings.randomSplit([fraction, 1.0 - fraction], seed)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


@dataclass(frozen=True)
class Factors:
    """A fitted model: ``id BIGINT, features ARRAY<FLOAT>`` for users and movies."""
    userFactors: DataFrame
    itemFactors: DataFrame

    def save(self, path: str) -> None:
        self.userFactors.write.parquet(f"{path}/users")
        self.itemFactors.write.parquet(f"{path}/movies")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Factors:
        read = spark.read.schema("id BIGINT, features ARRAY<FLOAT>")
        return Factors(read.parquet(f"{path}/users"), read.parquet(f"{path}/movies"))


def _numbered(ids: DataFrame) -> DataFrame:
    """``id, number`` with a different 32-bit number for each distinct id.

    Ids are ranked within hash buckets and the bucket is the number's remainder,
    so no task sees more than a bucket and about two billion ids fit."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(_ID_BUCKETS))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("id")).cast("bigint")
    numbers = (ids.distinct().withColumn("_bucket", bucket)
               .select("id", ((rank - 1) * _ID_BUCKETS + F.col("_bucket")).cast("int").alias("number")))
    path = fresh_dir(ids.sparkSession, "id-numbers")
    numbers.write.parquet(path)
    return ids.sparkSession.read.schema("id BIGINT, number INT").parquet(path)


def train_blocks(rows: int, movies: int) -> tuple[int, int]:
    """Numbers of user and movie blocks for a fit. Movie blocks follow the movies and
    user blocks the rows, up to ``MOST_BLOCK_PAIRS`` pairs; beyond it blocks grow."""
    most = math.isqrt(MOST_BLOCK_PAIRS)
    movie_blocks = min(most, max(LEAST_TRAIN_BLOCKS, math.ceil(movies / MOVIES_PER_TRAIN_BLOCK)))
    user_blocks = max(LEAST_TRAIN_BLOCKS, math.ceil(rows / ROWS_PER_TRAIN_BLOCK))
    return min(user_blocks, MOST_BLOCK_PAIRS // movie_blocks), movie_blocks


@dataclass(frozen=True)
class BlockNumbers:
    """Numbers for ids that put equally many rows into each of the solver's blocks.

    The solver puts an id into the block of its remainder, so the block of a very active
    user has far more rows than the others, and all wait for it. Here ids are taken by
    their remainder modulo ``len(places)``: each such class has a place, whose own
    remainder is the block, and ``width`` places follow each other in the numbers."""
    places: tuple[int, ...]
    width: int

    @staticmethod
    def even(rows: list[int], blocks: int) -> BlockNumbers:
        """Deal classes with so many ``rows`` to blocks: the largest first, each to the
        block with the fewest rows so far."""
        total, taken, places = [0] * blocks, [0] * blocks, [0] * len(rows)
        for c in sorted(range(len(rows)), key=lambda c: (-rows[c], c)):
            # Classes without rows go where they widen the numbers least.
            block = min(range(blocks), key=lambda b: (total[b], taken[b]) if rows[c] else (taken[b], b))
            places[c] = taken[block] * blocks + block
            total[block] += rows[c]
            taken[block] += 1
        return BlockNumbers(tuple(places), max(taken) * blocks)

    def fit(self, low: int, high: int) -> bool:
        """Whether the numbers of ids from ``low`` to ``high`` have 32 bits."""
        size = len(self.places)
        return low // size * self.width >= _INT_MIN and (high // size + 1) * self.width <= _INT_MAX

    def number(self, i: Column) -> Column:
        return self._moved(i, self.places, self.width)

    def id(self, number: Column) -> Column:
        classes = [0] * self.width
        for c, place in enumerate(self.places):
            classes[place] = c
        return self._moved(number, classes, len(self.places))

    @staticmethod
    def _moved(value: Column, to: Sequence[int], width: int) -> Column:
        value, size = value.cast("bigint"), len(to)
        rest = F.pmod(value, F.lit(size).cast("bigint"))
        whole = ((value - rest) / size).cast("bigint")
        return whole * width + F.get(F.lit(list(to)), rest.cast("int"))


def _even_numbers(data: DataFrame, column: str, blocks: int) -> BlockNumbers | None:
    """Numbers for the ids of ``column``, or None where they would not have 32 bits."""
    of_class = F.pmod(F.col(column), F.lit(_ID_BUCKETS)).cast("int").alias("c")
    counted = data.where(F.col(column).isNotNull()).groupBy(of_class).agg(
        F.count(F.lit(1)).alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
    rows = [0] * _ID_BUCKETS
    for r in counted:
        rows[r["c"]] = r["n"]
    numbers = BlockNumbers.even(rows, blocks)
    return numbers if numbers.fit(min(r["low"] for r in counted), max(r["high"] for r in counted)) else None


def train_als(train: DataFrame, rank: int = RANK, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
              seed: int = SEED, blocks: int | None = None) -> Factors:
    """Fit explicit-feedback ALS on ``userid, movieid, rating`` rows.

    Repeated rows weigh as often as they occur. The solver takes 32-bit ids;
    where a column holds larger ones, its ids are numbered for the fit and put
    back into the factors. So are ids that would fill the blocks of a large fit
    unevenly. ``blocks`` sets the user and item block counts, by default those of
    ``train_blocks``."""
    data = train.select("userid", "movieid", F.col("rating").cast("float").alias("rating"))
    seen = data.agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("movieid").alias("movies"), *[
        F.coalesce(F.min(c).between(_INT_MIN, _INT_MAX) & F.max(c).between(_INT_MIN, _INT_MAX), F.lit(True)).alias(c)
        for c in ("userid", "movieid")]).first()
    numbers = {}
    for column in ("userid", "movieid"):
        if not seen[column]:
            numbers[column] = _numbered(data.select(F.col(column).alias("id")))
            data = (data.join(numbers[column].withColumnRenamed("id", column), column)
                    .drop(column).withColumnRenamed("number", column))
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
              userCol="userid", itemCol="movieid", ratingCol="rating", coldStartStrategy="drop")
    user_blocks, movie_blocks = (blocks, blocks) if blocks else train_blocks(seen["rows"], seen["movies"])
    als.setNumUserBlocks(user_blocks).setNumItemBlocks(movie_blocks)
    even = {}
    if seen["rows"] >= ROWS_TO_EVEN:
        even = {c: _even_numbers(data, c, n) for c, n in (("userid", user_blocks), ("movieid", movie_blocks))}
        data = data.withColumns({c: numbers.number(F.col(c)) for c, numbers in even.items() if numbers})
    model = als.fit(data.select(F.col("userid").cast("int"), F.col("movieid").cast("int"), "rating"))

    def with_ids(factors: DataFrame, column: str) -> DataFrame:
        if even.get(column):
            factors = factors.withColumn("id", even[column].id(F.col("id")))
        if column in numbers:
            factors = factors.withColumnRenamed("id", "number").join(numbers[column], "number")
        return factors.select(F.col("id").cast("bigint").alias("id"), "features")
    return Factors(with_ids(model.userFactors, "userid"), with_ids(model.itemFactors, "movieid"))


def _fitted_users(reg: float):
    def solve(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("userid")
        size, users, sums = 0, [np.zeros(0, np.int64)], []
        for batch in rows.to_batches(max_chunksize=_FOLD_STEP):
            ids, n = batch["userid"].to_numpy(), batch["n"].to_numpy()
            movies = batch["mf"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
            size = movies.shape[1]
            products = (movies[:, :, None] * (movies * n[:, None])[:, None, :]).reshape(len(ids), -1)
            starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
            users.append(ids[starts])
            sums.append(np.add.reduceat(np.column_stack(
                [products, movies * batch["total"].to_numpy()[:, None], n, batch["squares"].to_numpy()]), starts))
        # A user whose rows lie in two batches has two sums.
        ids = np.concatenate(users)
        starts = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        gram, weighted, n, squares = np.split(np.add.reduceat(np.vstack(sums), starts), [size * size, size * (size + 1), -1], axis=1)
        gram = gram.reshape(-1, size, size)
        x = np.linalg.solve(gram + reg * n[:, :, None] * np.eye(size), weighted[:, :, None])[:, :, 0]
        left = squares[:, 0] - 2 * (x * weighted).sum(axis=1) + np.einsum("ui,uij,uj->u", x, gram, x)
        features = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, x.astype(np.float32).ravel())
        return pa.table({"userid": ids[starts], "ratings": n[:, 0].astype(np.int64), "features": features,
                         "rmse": np.sqrt(np.maximum(left, 0.0) / n[:, 0])})
    return solve


def fold_in(ratings: DataFrame, movies: DataFrame, reg: float = REG_PARAM) -> DataFrame:
    """Factors for users from all their ratings, with the movies' factors as they are.

    ``movies`` has ``id, features`` of a fitted model. A user's vector x is the one
    for which the squared errors plus ``reg`` times the number of ratings times the
    squared length of x are least, as in a step of the fit itself. Returns ``userid,
    ratings, features, rmse`` for users who rated a movie of the model; repeated
    ratings weigh as often as they occur.

    Users are solved many at a time, in blocks that follow the number of ratings, so a
    task's memory stays the same as they grow. Ratings of one movie are summed up first,
    so no user has more rows than there are movies, however many ratings they gave."""
    blocks = max(1, math.ceil(ratings.count() / RATINGS_PER_FOLD_BLOCK))
    sums = (ratings.withColumn("_block", F.pmod(F.xxhash64("userid"), F.lit(blocks))).repartition(blocks, "_block")
            .groupBy("_block", "userid", "movieid").agg(
                F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares")))
    factors = movies.select(F.col("id").alias("movieid"), F.col("features").alias("mf"))
    return sums.join(checked_broadcast(factors), "movieid").groupBy("_block").applyInArrow(
        _fitted_users(reg), "userid BIGINT, ratings BIGINT, features ARRAY<FLOAT>, rmse DOUBLE")


def user_factors(model: Factors) -> DataFrame:
    return model.userFactors.select(F.col("id").cast("bigint").alias("userid"), F.col("features").alias("uf"))


def movie_factors(model: Factors) -> DataFrame:
    return model.itemFactors.select(F.col("id").cast("bigint").alias("movieid"), F.col("features").alias("mf"))


def factor_table(model: Factors) -> DataFrame:
    """``kind, id, features`` rows for users and movies."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    movies = model.itemFactors.select(F.lit("movie").alias("kind"), F.col("id").cast("bigint").alias("id"), "features")
    return users.unionByName(movies)


def dot(left: Column, right: Column) -> Column:
    """Dot product of two float arrays, summed in double precision."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict_pairs(pairs: DataFrame, model: Factors) -> DataFrame:
    """Add ``prediction`` (FLOAT) to rows with userid and movieid; rows whose
    user or movie has no factors drop out.

    Movie factors are bounded by the movie dimension and broadcast after a
    size check; user factors grow with the users and are joined by shuffle,
    where adaptive execution splits the partition of a user who holds a large
    share of the rows (skew join) instead of sending it to one task."""
    scored = (pairs.join(user_factors(model), "userid")
              .join(checked_broadcast(movie_factors(model)), "movieid"))
    return scored.withColumn("prediction", dot(F.col("uf"), F.col("mf")).cast("float")).drop("uf", "mf")


def best_movies(users: np.ndarray, movie_ids: np.ndarray, movies: np.ndarray, n: int,
                seen: list[np.ndarray] | None = None) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Places and scores of each user's n best movies, and how many pairs were scored.

    No score exceeds the product of both vectors' lengths. So movies are taken from
    the longest vector on, some at a time, and a user drops out once no later movie
    can reach the lowest score on the list. Ties go to the smaller id. ``seen`` holds
    for each user the ids to leave out."""
    lengths = np.linalg.norm(movies, axis=1)
    by_length = np.argsort(-lengths, kind="stable")
    # A little more than the length, as scores are rounded too.
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-9)
    top, at = np.full((len(users), n), -np.inf), np.full((len(users), n), -1)
    seen_user, seen_turn = _seen_turns(movie_ids, by_length, seen)
    scored = 0
    for start in range(0, len(by_length), _MOVIE_STEP):
        open_users = np.nonzero(reach * lengths[by_length[start]] >= top[:, -1])[0]
        if not open_users.size:
            break
        step = by_length[start:start + _MOVIE_STEP]
        found = users[open_users] @ movies[step].T
        scored += found.size
        first, last = np.searchsorted(seen_turn, [start, start + len(step)])
        if first < last:
            row = np.full(len(users), -1)
            row[open_users] = np.arange(len(open_users))
            rows = row[seen_user[first:last]]
            found[rows[rows >= 0], seen_turn[first:last][rows >= 0] - start] = -np.inf
        np.copyto(found, -np.inf, where=~np.isfinite(found))
        lowest = top[open_users, -1]
        short = np.isneginf(lowest)
        if short.any() and len(step) > n:
            lowest[short] = np.partition(found[short], -n, axis=1)[:, -n]
        row, column = np.divmod(np.flatnonzero(found >= np.maximum(lowest, np.finfo(float).min)[:, None]), len(step))
        if row.size:
            # The lists of users with new movies are ranked again, all at once.
            user, changed = open_users[row], open_users[np.unique(row)]
            user = np.concatenate([user, np.repeat(changed, n)])
            place = np.concatenate([step[column], at[changed].ravel()])
            score = np.concatenate([found[row, column], top[changed].ravel()])
            user, place, score = user[place >= 0], place[place >= 0], score[place >= 0]
            order = np.lexsort((movie_ids[place], -score, user))
            user, place, score = user[order], place[order], score[order]
            rank = np.arange(len(user)) - np.searchsorted(user, user)
            kept = rank < n
            top[user[kept], rank[kept]], at[user[kept], rank[kept]] = score[kept], place[kept]
    return [row[row >= 0] for row in at], [row[places >= 0] for row, places in zip(top, at)], scored


def _seen_turns(movie_ids: np.ndarray, by_length: np.ndarray, seen: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """User and turn of each movie to leave out, in the order in which movies are scored."""
    if not seen:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ids, user = np.concatenate(seen), np.repeat(np.arange(len(seen)), [*map(len, seen)])
    by_id = np.argsort(movie_ids)
    place = by_id[np.minimum(np.searchsorted(movie_ids, ids, sorter=by_id), len(movie_ids) - 1)]
    known = movie_ids[place] == ids
    turn = np.empty(len(by_length), np.int64)
    turn[by_length] = np.arange(len(by_length))
    user, turn = user[known], turn[place[known]]
    order = np.argsort(turn)
    return user[order], turn[order]


def _top_n_scores(n: int):
    def score(users: pd.DataFrame, movies: pd.DataFrame) -> pd.DataFrame:
        found = {"userid": [np.zeros(0, np.int64)], "movieid": [np.zeros(0, np.int64)], "score": [np.zeros(0)]}
        seen = {}
        if "seen" in users:
            # Rows without a vector hold the movies that a user has seen.
            lists = users[users["uf"].isna()]
            seen, users = dict(zip(lists["userid"], lists["seen"])), users[users["uf"].notna()]
        if len(movies):
            movie_ids = movies["movieid"].to_numpy(dtype=np.int64)
            vectors = np.vstack(movies["mf"].to_numpy()).astype(np.float64)
            for start in range(0, len(users), _USER_CHUNK):
                chunk = users.iloc[start:start + _USER_CHUNK]
                leave_out = [np.asarray(seen.get(u, ()), np.int64) for u in chunk["userid"]] if seen else None
                places, scores, _ = best_movies(np.vstack(chunk["uf"].to_numpy()).astype(np.float64), movie_ids, vectors, n, leave_out)
                found["userid"].append(np.repeat(chunk["userid"].to_numpy(np.int64), [*map(len, places)]))
                found["movieid"] += [movie_ids[p] for p in places]
                found["score"] += scores
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in found.items()})
    return score


def score_blocks(users: int, movies: int) -> tuple[int, int]:
    """Numbers of user and movie blocks for scoring. All movies are sent to each user
    block, so there are few: as many as memory asks for, or as give every core a pair
    of blocks to work on."""
    movie_blocks = max(1, math.ceil(movies / MOVIES_PER_BLOCK))
    busy = min(math.ceil(WORK_BLOCKS / movie_blocks), math.ceil(users / LEAST_USERS_PER_BLOCK))
    return max(1, math.ceil(users / USERS_PER_BLOCK), busy), movie_blocks


def recommend(model: Factors, users: DataFrame, n: int = 5, seen: DataFrame | None = None) -> DataFrame:
    """The n best-scoring movies for each distinct ``userid`` of ``users``.

    Returns ``userid, rank, movieid, rating`` with rank 1 the highest score and
    ties broken by the smaller movieid. Users without factors get no rows.
    With ``seen`` (``userid, movieid`` rows), those movies are excluded; each
    goes only to the block that scores it, once however many rows it has."""
    wanted = users.select("userid").distinct()
    ufac, mfac = user_factors(model).join(wanted, "userid", "left_semi"), movie_factors(model)
    user_blocks, movie_blocks = score_blocks(ufac.count(), mfac.count())
    ublock = F.pmod(F.xxhash64("userid"), F.lit(user_blocks)).cast("int").alias("ub")
    mblock = F.pmod(F.xxhash64("movieid"), F.lit(movie_blocks)).cast("int").alias("mb")
    users_rep = ufac.select(ublock, F.explode(F.sequence(F.lit(0), F.lit(movie_blocks - 1))).alias("mb"), "userid", "uf")
    movies_rep = mfac.select(F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("ub"), mblock, "movieid", "mf")
    if seen is not None:
        rated = (seen.join(wanted, "userid", "left_semi").groupBy(ublock, mblock, "userid")
                 .agg(F.collect_set("movieid").alias("seen")))
        users_rep = users_rep.unionByName(rated, allowMissingColumns=True)
    scored = (users_rep.groupBy("ub", "mb").cogroup(movies_rep.groupBy("ub", "mb"))
              .applyInPandas(_top_n_scores(n), "userid BIGINT, movieid BIGINT, score DOUBLE"))
    order = Window.partitionBy("userid").orderBy(F.desc("score"), "movieid")
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.select("userid", F.col("rank").cast("int").alias("rank"), "movieid",
                      F.col("score").cast("float").alias("rating"))


def similar_movies(model: Factors, n: int = 5) -> DataFrame:
    """For each movie, the n others whose factors point most nearly its way.

    Returns ``movieid, rank, similar_movieid, similarity`` (the cosine), ties
    going to the smaller id. Movies without any factor but zeros take no part.
    With factors of length 1 this is top-n scoring of movies by movies."""
    length = F.sqrt(dot(F.col("features"), F.col("features")))
    unit = (model.itemFactors.withColumn("_length", length).where("_length > 0")
            .select("id", F.transform("features", lambda x: (x / F.col("_length")).cast("float")).alias("features")))
    ids = unit.select(F.col("id").alias("userid"))
    found = recommend(Factors(unit, unit), ids, n, seen=ids.withColumn("movieid", F.col("userid")))
    cosine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("rating").cast("double")))
    return found.select(F.col("userid").alias("movieid"), "rank", F.col("movieid").alias("similar_movieid"),
                        cosine.alias("similarity"))


def preview(scored: DataFrame, n: int = 2) -> DataFrame:
    """A small, deterministic sample of scored rows for logging."""
    return scored.orderBy("userid", "movieid").limit(n)


def with_titles(recs: DataFrame, catalog: DataFrame) -> DataFrame:
    titles = checked_broadcast(movie_titles(catalog))
    return recs.join(titles, "movieid", "left").select("userid", "rank", "movieid", "title", "rating")


def holdout_rmse(scored: DataFrame, train: DataFrame) -> DataFrame:
    """``n, rmse, baseline_rmse`` over scored held-out rows; the baseline
    predicts the mean training rating everywhere."""
    mean_rating = train.agg(F.avg("rating")).first()[0]
    err = F.col("prediction").cast("double") - F.col("rating")
    base = F.lit(mean_rating).cast("double") - F.col("rating")
    return scored.agg(F.count(F.lit(1)).alias("n"),
                      F.sqrt(F.avg(err * err)).alias("rmse"),
                      F.sqrt(F.avg(base * base)).alias("baseline_rmse"))
