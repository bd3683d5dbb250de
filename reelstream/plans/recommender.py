"""Recommender jobs: split all ratings, fit the model once per data folder and
session, then recommend, predict and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstream.operators import ranking, recommend as rec
from reelstream.operators.dims import checked_broadcast, movie_titles
from reelstream.operators.ratings import usable_ratings
from reelstream.plans import feed
from reelstream.plans.result_tables import TABLES
from reelstream.session import fresh_dir
from reelstream.sinks.keyed_table import KeyedTable
from reelstream.sources.tables import read_catalog, read_history, read_requests, tables_stamp

DEFAULT_USER, DEFAULT_MOVIE, DEFAULT_N = 4169, 2, 5
CANDIDATES = (0.01, 0.03, 0.1, 0.3)

_models: dict[tuple, rec.Factors] = {}
_splits: dict[tuple, DataFrame] = {}


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable history rows plus live ratings, each with ``is_train``."""
    return rec.hash_split(feed.all_ratings(spark, data_dir))


def written_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split, written once below the shared working folder and read back,
    so training and every scoring job use the same rows without re-parsing
    the feed (and the lineage is cut there)."""
    key = (spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))
    if key not in _splits:
        target = fresh_dir(spark, "split")
        split_ratings(spark, data_dir).write.parquet(target)
        _splits[key] = spark.read.parquet(target)
    return _splits[key]


_model_paths: dict[tuple, str] = {}


def fitted_model(spark: SparkSession, data_dir: str) -> tuple[rec.Factors, DataFrame]:
    """The model fitted on the training rows of the written split, and that
    split. The fit is saved below the shared working folder (see
    ``model_path``) and reused within a session."""
    key = (spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))
    split = written_split(spark, data_dir)
    if key not in _models:
        path = fresh_dir(spark, "als-model")
        rec.train_als(split.where("is_train")).save(path)
        _models[key], _model_paths[key] = rec.Factors.load(spark, path), path
    return _models[key], split


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the fitted model was saved; ``Factors.load`` reads it back."""
    fitted_model(spark, data_dir)
    return _model_paths[(spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both parts of the split, as kept for training and scoring."""
    return written_split(spark, data_dir)


def random_split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.random_split(feed.all_ratings(spark, data_dir))


def als_train(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fitted_model(spark, data_dir)
    return rec.factor_table(model)


def _asking_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir).where(F.col("movieid").isNull()).select("userid")


def top_n_for_requests(spark: SparkSession, data_dir: str, n: int = DEFAULT_N, model_dir: str | None = None) -> DataFrame:
    """The n best movies of each asking user, by the fitted model or by the one saved
    in ``model_dir``, such as ``tuned_model_path`` names."""
    model = rec.Factors.load(spark, model_dir) if model_dir else fitted_model(spark, data_dir)[0]
    recs = rec.recommend(model, _asking_users(spark, data_dir), n)
    return rec.with_titles(recs, read_catalog(spark, data_dir))


def _result_table(spark: SparkSession, name: str) -> KeyedTable:
    return KeyedTable(spark, f"{fresh_dir(spark, 'results')}/{name}", TABLES[name])


def als_recommend_top_n(spark: SparkSession, data_dir: str, n: int = DEFAULT_N, model_dir: str | None = None) -> DataFrame:
    """Top-n movies per requesting user; the rows are written once and also
    upserted into the top_n_recommendations table."""
    target = fresh_dir(spark, "recommendations")
    top_n_for_requests(spark, data_dir, n, model_dir).write.parquet(target)
    recs = spark.read.parquet(target)
    _result_table(spark, "top_n_recommendations").upsert(recs, "refresh-1")
    return recs


def als_recommend_unseen(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    model, split = fitted_model(spark, data_dir)
    recs = rec.recommend(model, _asking_users(spark, data_dir), n, seen=split)
    return rec.with_titles(recs, read_catalog(spark, data_dir))


def als_predict_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fitted_model(spark, data_dir)
    pairs = read_requests(spark, data_dir).where(F.col("movieid").isNotNull()) \
        .select("request_id", "userid", "movieid")
    return rec.predict_pairs(pairs, model).select("request_id", "userid", "movieid", "prediction")


def predict_one(spark: SparkSession, model: rec.Factors, user: int, movie: int) -> DataFrame:
    pair = spark.range(1).select(F.lit(user).cast("bigint").alias("userid"),
                                 F.lit(movie).cast("bigint").alias("movieid"))
    return rec.predict_pairs(pair, model).select("userid", "movieid", F.col("prediction").alias("rating"))


def als_predict_one(spark: SparkSession, data_dir: str, user: int = DEFAULT_USER,
                    movie: int = DEFAULT_MOVIE) -> DataFrame:
    """The user's predicted rating of the movie, also upserted into
    predict_ratings (keyed by the rating value)."""
    model, _ = fitted_model(spark, data_dir)
    prediction = predict_one(spark, model, user, movie)
    _result_table(spark, "predict_ratings").upsert(prediction.select("rating"), "refresh-1")
    return prediction


def als_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    model, split = fitted_model(spark, data_dir)
    test = split.where(~F.col("is_train")).select("userid", "movieid", "rating")
    return rec.predict_pairs(test, model).select("userid", "movieid", "rating", "prediction")


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    _, split = fitted_model(spark, data_dir)
    return rec.holdout_rmse(als_predict_holdout(spark, data_dir), split.where("is_train"))


def store_top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _result_table(spark, "top_n_recommendations")
    table.upsert(top_n_for_requests(spark, data_dir), "refresh-1")
    return table.read()


def recommender_run(spark: SparkSession, data_dir: str, user: int = DEFAULT_USER,
                    n: int = DEFAULT_N, movie: int = DEFAULT_MOVIE,
                    results: str | None = None) -> DataFrame:
    """One run: split, fit, recommend n movies to ``user``, predict its rating
    of ``movie``, score the holdout, and upsert the recommendations and the
    prediction into their result tables. Returns the user's recommendations."""
    model, split = fitted_model(spark, data_dir)
    root = results or fresh_dir(spark, "results")
    catalog = read_catalog(spark, data_dir)
    recs = rec.with_titles(rec.recommend(model, spark.range(1).select(
        F.lit(user).cast("bigint").alias("userid")), n), catalog)
    run = fresh_dir(spark, "recommender-run")
    recs.write.parquet(f"{run}/recommendations")
    recs = spark.read.parquet(f"{run}/recommendations")
    KeyedTable(spark, f"{root}/top_n_recommendations", TABLES["top_n_recommendations"]).upsert(recs, "run-1")
    KeyedTable(spark, f"{root}/predict_ratings", TABLES["predict_ratings"]).upsert(
        predict_one(spark, model, user, movie), "run-1")
    test = split.where(~F.col("is_train")).select("userid", "movieid", "rating")
    rec.holdout_rmse(rec.predict_pairs(test, model), split.where("is_train")) \
        .write.parquet(f"{run}/holdout_rmse")
    return recs


def store_predict_ratings(spark: SparkSession, data_dir: str, user: int = DEFAULT_USER,
                          movie: int = DEFAULT_MOVIE) -> DataFrame:
    """The predict_ratings table after one full run into empty result tables.
    It stays empty if the user or the movie has no training rows."""
    root = fresh_dir(spark, "results")
    recommender_run(spark, data_dir, user, movie=movie, results=root)
    return KeyedTable(spark, f"{root}/predict_ratings", TABLES["predict_ratings"]).read()


_history_models: dict[tuple, rec.Factors] = {}


def history_model(spark: SparkSession, data_dir: str) -> rec.Factors:
    """The model fitted on all usable history rows, as it stands when live ratings
    arrive; fitted once in a session."""
    key = (spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))
    if key not in _history_models:
        path = fresh_dir(spark, "history-model")
        rec.train_als(usable_ratings(read_history(spark, data_dir))).save(path)
        _history_models[key] = rec.Factors.load(spark, path)
    return _history_models[key]


def als_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-to-date factors of everyone who rated since the fit, without a new fit."""
    movies = history_model(spark, data_dir).itemFactors
    ratings = written_split(spark, data_dir).select("userid", "movieid", "rating", "source")
    known = checked_broadcast(movies.select(F.col("id").alias("movieid")))
    users = ratings.where("source = 'live'").join(known, "movieid", "left_semi").select("userid").distinct()
    return rec.fold_in(ratings.join(users, "userid", "left_semi"), movies)


def als_similar_movies(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """For every movie the model knows, the n movies most like it."""
    model, _ = fitted_model(spark, data_dir)
    titles = movie_titles(read_catalog(spark, data_dir)).withColumnRenamed("movieid", "similar_movieid")
    return rec.similar_movies(model, n).join(checked_broadcast(titles), "similar_movieid", "left").select(
        "movieid", "rank", "similar_movieid", "title", "similarity")


def tuned_model(spark: SparkSession, data_dir: str,
                candidates: tuple[float, ...] = CANDIDATES) -> tuple[DataFrame, str]:
    """Fit a model with each regularisation and compare their errors on the
    held-out rows. Returns the comparison and the folder of the best model,
    which ``Factors.load`` reads for scoring."""
    split = written_split(spark, data_dir)
    train, test = split.where("is_train"), split.where("NOT is_train")
    found = {}
    for reg in candidates:
        path = fresh_dir(spark, "tuned-model")
        rec.train_als(train, reg=reg).save(path)
        score = rec.holdout_rmse(rec.predict_pairs(test, rec.Factors.load(spark, path)), train).first()
        found[reg] = (path, *score)
    # Without held-out rows to score there is no error; the largest wins then.
    best = min(found, key=lambda reg: (found[reg][2] or 0.0, -reg))
    rows = [(reg, *score, reg == best) for reg, (_, *score) in found.items()]
    return spark.createDataFrame(
        rows, "regularisation DOUBLE, n BIGINT, rmse DOUBLE, baseline_rmse DOUBLE, chosen BOOLEAN"), found[best][0]


_tuned_paths: dict[tuple, str] = {}


def tune_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out error of each regularisation, with the best one marked. Its model
    is kept for scoring: see ``tuned_model_path``."""
    found, path = tuned_model(spark, data_dir)
    _tuned_paths[(spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))] = path
    return found


def tuned_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the best model of the last tuning lies; tunes first if there was none."""
    key = (spark.sparkContext.applicationId, data_dir, tables_stamp(spark, data_dir))
    if key not in _tuned_paths:
        tune_recommender(spark, data_dir)
    return _tuned_paths[key]


def recommender_ranking_quality(spark: SparkSession, data_dir: str, k: int = DEFAULT_N) -> DataFrame:
    """How many held-out movies that users liked are on their lists of k movies, next
    to lists of the most popular movies."""
    model, split = fitted_model(spark, data_dir)
    return ranking.ranking_quality(model, split.where("is_train"), split.where("NOT is_train"), k)


def holdout_preview(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first n held-out rows with their predictions, to look a model over."""
    return rec.preview(als_predict_holdout(spark, data_dir), n)
