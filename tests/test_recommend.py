"""Recommender checks: the split rule, accuracy on a planted low-rank table,
top-N against a brute-force ranking (ties included), and predictions equal
to factor dot products."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows
from reelstream.operators import recommend as rec
from reelstream.operators.ratings import usable_ratings
from reelstream.plans import recommender
from reelstream.sources.tables import read_history


@pytest.fixture(scope="module")
def planted(spark):
    # A rank-3 table of 200 users x 100 movies built for this test; movies 100
    # and 101 copy the ratings of movie 7 so that their scores tie exactly.
    base = spark.sql("""
        SELECT u.id AS userid, i.id AS movieid,
               CAST(1 + (u.id % 5) * (i.id % 7) / 12 + (u.id % 3) * (i.id % 4) / 3 AS DOUBLE) AS rating
        FROM range(200) u JOIN range(100) i ON true""")
    copies = base.where("movieid = 7").select("userid", F.lit(100).cast("bigint").alias("movieid"), "rating") \
        .unionByName(base.where("movieid = 7").select("userid", F.lit(101).cast("bigint").alias("movieid"), "rating"))
    return base.unionByName(copies).cache()


@pytest.fixture(scope="module")
def model(planted):
    split = rec.hash_split(planted)
    return rec.train_als(split.where("is_train"), blocks=4), split


def test_split_matches_sql(spark, sf001):
    ours = rec.hash_split(usable_ratings(read_history(spark, sf001)))
    expected = duckdb_rows(sf001, """
        SELECT count(*) FILTER (WHERE substr(md5(CAST(userid AS VARCHAR) || ':' || CAST(movieid AS VARCHAR) || ':0'), 1, 4) < 'cccd') AS train,
               count(*) AS total
        FROM rating_history WHERE movieid IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)""")
    assert ours.where("is_train").count() == int(expected.train[0])
    assert ours.count() == int(expected.total[0])
    pairs = ours.groupBy("userid", "movieid").agg(F.countDistinct("is_train").alias("sides"))
    assert pairs.where("sides > 1").count() == 0


def test_planted_accuracy(model):
    fitted, split = model
    scored = rec.predict_pairs(split.where(~F.col("is_train")), fitted)
    metrics = rec.holdout_rmse(scored, split.where("is_train")).first()
    assert metrics.n > 3000
    assert metrics.rmse < 0.1 < metrics.baseline_rmse


def _brute_force(fitted, users, n, seen=None):
    uf = {r.id: np.array(r.features, dtype=np.float64) for r in fitted.userFactors.collect()}
    mf = {r.id: np.array(r.features, dtype=np.float64) for r in fitted.itemFactors.collect()}
    out = {}
    for u in users:
        if u not in uf:
            continue
        scored = [(-(uf[u] @ v), m) for m, v in mf.items() if not seen or m not in seen.get(u, ())]
        out[u] = [(m, -s) for s, m in sorted(scored)[:n]]
    return out


def test_top_n_matches_brute_force(spark, model):
    fitted, _ = model
    users = spark.createDataFrame([(u,) for u in [0, 1, 7, 42, 199, 5000, 7]], "userid BIGINT")
    got = rec.recommend(fitted, users, n=5).collect()
    expected = _brute_force(fitted, [0, 1, 7, 42, 199, 5000], 5)
    assert {r.userid for r in got} == set(expected)
    for user, items in expected.items():
        mine = sorted((r.rank, r.movieid, r.rating) for r in got if r.userid == user)
        assert [m for _, m, _ in mine] == [m for m, _ in items]
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        for (_, _, score), (_, want) in zip(mine, items):
            assert abs(score - want) <= 1e-4 * max(1.0, abs(want))


def test_block_pairs_stay_bounded():
    assert rec.train_blocks(20_000, 3_000) == (8, 8)
    assert rec.train_blocks(10**9, 10**6) == (25, 8)
    # Few blocks while ratings grow, as each is sent the vectors it needs in every step.
    assert rec.train_blocks(300_000_000, 4_000_000) == (8, 8)
    for rows in (10**12, 10**15):
        for movies in (10**4, 10**7, 10**9):
            users, items = rec.train_blocks(rows, movies)
            assert users * items <= rec.MOST_BLOCK_PAIRS and users >= items >= 8


def test_tie_rule_in_blocks():
    import pandas as pd
    users = pd.DataFrame({"userid": [1, 2], "uf": [np.array([1.0, 0.0]), np.array([0.0, 1.0])]})
    movies = pd.DataFrame({"movieid": [30, 10, 20, 40],
                           "mf": [np.array([2.0, 0.0]), np.array([2.0, 1.0]), np.array([2.0, 5.0]),
                                  np.array([1.0, 5.0])]})
    out = rec._top_n_scores(2)(users, movies)
    got = {u: list(g.movieid) for u, g in out.groupby("userid")}
    assert got == {1: [10, 20], 2: [20, 40]}


def test_tied_movies_rank_by_id(spark, planted):
    fitted = rec.train_als(planted, blocks=2)
    factors = {r.id: r.features for r in fitted.itemFactors.where("id IN (100, 101)").collect()}
    assert factors[100] == factors[101]
    users = spark.createDataFrame([(u,) for u in range(200)], "userid BIGINT")
    got = rec.recommend(fitted, users, n=100).where("movieid IN (100, 101)").collect()
    ranks = {}
    for r in got:
        ranks.setdefault(r.userid, {})[r.movieid] = r.rank
    assert all(v[100] < v[101] for v in ranks.values() if len(v) == 2)


def test_unseen_excludes_rated(spark, model):
    fitted, split = model
    users = spark.createDataFrame([(3,), (4,)], "userid BIGINT")
    seen_rows = split.where("userid IN (3, 4) AND movieid < 60").select("userid", "movieid")
    got = rec.recommend(fitted, users, n=5, seen=seen_rows).collect()
    seen = {}
    for r in seen_rows.collect():
        seen.setdefault(r.userid, set()).add(r.movieid)
    expected = _brute_force(fitted, [3, 4], 5, seen)
    for user in (3, 4):
        mine = [r.movieid for r in sorted((r for r in got if r.userid == user), key=lambda r: r.rank)]
        assert mine == [m for m, _ in expected[user]]
        assert not set(mine) & seen[user]


def test_predictions_are_dot_products(spark, model):
    fitted, _ = model
    pairs = spark.createDataFrame([(1, 2), (1, 2), (10, 50), (5000, 1), (3, 9999)], "userid BIGINT, movieid BIGINT")
    got = rec.predict_pairs(pairs, fitted).collect()
    assert len(got) == 3
    uf = {r.id: np.array(r.features) for r in fitted.userFactors.collect()}
    mf = {r.id: np.array(r.features) for r in fitted.itemFactors.collect()}
    for r in got:
        want = float(uf[r.userid] @ mf[r.movieid])
        assert abs(r.prediction - want) <= 1e-4 * max(1.0, abs(want))


def test_factor_table(model):
    fitted, split = model
    table = rec.factor_table(fitted)
    assert table.where("kind = 'user'").count() == split.where("is_train").select("userid").distinct().count()
    assert table.where("size(features) <> 20").count() == 0


def test_model_quality_on_tables(spark, sf001):
    from reelstream.plans import recommender
    model, split = recommender.fitted_model(spark, sf001)
    train = split.where("is_train").select("userid", "movieid", "rating")
    scored = rec.predict_pairs(train, model)
    assert scored.count() == train.count()
    means = train.groupBy("movieid").agg(F.avg("rating").alias("m"))
    fit = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    base = train.join(means, "movieid").agg(F.sqrt(F.avg((F.col("m") - F.col("rating")) ** 2))).first()[0]
    assert fit <= 0.9 * base
    run = recommender.recommender_run(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in run] == [1, 2, 3, 4, 5]
    assert len({r.movieid for r in run}) == 5
    assert all(a.rating >= b.rating for a, b in zip(run, run[1:]))
    assert {r.userid for r in run} == {4169}


def test_saved_model_loads(spark, sf001):
    from reelstream.plans import recommender
    model, _ = recommender.fitted_model(spark, sf001)
    loaded = rec.Factors.load(spark, recommender.model_path(spark, sf001))
    for factors in (loaded, model):
        assert {len(r.features) for r in factors.userFactors.unionByName(factors.itemFactors).collect()} == {20}
    assert loaded.userFactors.count() == model.userFactors.count()


def test_ids_above_32_bits(spark, planted):
    far = 3_000_000_000
    shifted = planted.withColumn("userid", F.col("userid") + far)
    fitted = rec.train_als(shifted)
    assert {r.id for r in fitted.userFactors.collect()} == {far + u for u in range(200)}
    assert {r.id for r in fitted.itemFactors.collect()} == set(range(102))
    asked = spark.range(1).select(F.lit(far + 4).cast("bigint").alias("userid"), F.lit(6).cast("bigint").alias("movieid"))
    expected = shifted.where(f"userid = {far + 4} AND movieid = 6").first().rating
    assert rec.predict_pairs(asked, fitted).first().prediction == pytest.approx(expected, abs=0.2)
    assert [r["rank"] for r in rec.recommend(fitted, asked, 3).orderBy("rank").collect()] == [1, 2, 3]


def test_stored_prediction_is_the_factors_dot_product(spark, sf001):
    from reelstream.plans import recommender
    user, movie = recommender.written_split(spark, sf001).where("is_train").select("userid", "movieid").first()
    factors = {(r.kind, r.id): np.array(r.features, dtype=np.float64) for r in recommender.als_train(spark, sf001).collect()}
    stored = recommender.store_predict_ratings(spark, sf001, user, movie).collect()
    assert [r.rating for r in stored] == [pytest.approx(factors["user", user] @ factors["movie", movie], rel=1e-4)]
    assert recommender.store_predict_ratings(spark, sf001, -5, movie).count() == 0


def test_preview_shows_held_out_rows(spark, sf001):
    from reelstream.plans import recommender
    rows = recommender.holdout_preview(spark, sf001).collect()
    held_out = recommender.als_predict_holdout(spark, sf001)
    assert rows == held_out.orderBy("userid", "movieid").limit(2).collect() and len(rows) == 2


def test_similar_movies_match_all_cosines(spark):
    draw = np.random.default_rng(4).normal(size=(40, 6)).astype("float32")
    draw[7], draw[9] = 0, draw[8]
    items = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(draw)], "id BIGINT, features ARRAY<FLOAT>")
    got = {(r.movieid, r.rank): (r.similar_movieid, r.similarity) for r in rec.similar_movies(rec.Factors(items, items), 5).collect()}
    ids = [i for i in range(40) if i != 7]
    unit = {i: draw[i].astype(float) / np.linalg.norm(draw[i].astype(float)) for i in ids}
    assert len(got) == 5 * len(ids) and got[8, 1][0] == 9
    for i in ids:
        best = sorted((-float(unit[i] @ unit[j]), j) for j in ids if j != i)[:5]
        for rank, (cosine, _) in enumerate(best, 1):
            assert got[i, rank][0] != i and abs(got[i, rank][1] + cosine) < 1e-4


def test_tuning_keeps_the_best_model(spark, odd):
    rows, path = recommender.tuned_model(spark, odd, (0.03, 0.3))
    scores = {r.regularisation: r for r in rows.collect()}
    best = min(scores.values(), key=lambda r: r.rmse)
    assert [r.chosen for r in scores.values()].count(True) == 1 and best.chosen
    test = recommender.written_split(spark, odd).where("NOT is_train")
    assert rec.predict_pairs(test, rec.Factors.load(spark, path)).count() == best.n > 0


def test_fold_in_solves_many_users_at_once():
    # Made-up ratings: one user has more rows than a step takes, the others a few each.
    pick = np.random.default_rng(5)
    users = np.concatenate([np.full(2 * rec._FOLD_STEP + 7, 3), np.repeat(np.arange(10, 60), 4)])
    movies, n = pick.normal(size=(len(users), 6)).astype("float32"), pick.integers(1, 4, len(users))
    ratings, order = pick.integers(0, 6, len(users)).astype(float), pick.permutation(len(users))
    rows = pa.table({"userid": users, "n": n, "total": n * ratings, "squares": n * ratings ** 2, "mf": pa.array(movies.tolist(), pa.list_(pa.float32()))})
    got = {r["userid"]: r for r in rec._fitted_users(0.01)(rows.take(order)).to_pylist()}
    assert got.keys() == set(users.tolist())
    for user, row in got.items():
        own = np.repeat(np.flatnonzero(users == user), n[users == user])
        m, r = movies[own].astype(float), ratings[own]
        x = np.linalg.solve(m.T @ m + 0.01 * len(r) * np.eye(6), m.T @ r)
        assert row["ratings"] == len(r) and np.allclose(row["features"], x, atol=1e-5)
        assert row["rmse"] == pytest.approx(np.sqrt(np.mean((r - m @ x) ** 2)), abs=1e-6)


def test_users_are_ranked_together(monkeypatch):
    # Made-up vectors of one length, so that no user can stop early.
    pick, sorts = np.random.default_rng(6), []
    movies, ids = pick.choice([-1.0, 1.0], (1500, 8)), pick.permutation(1500)
    users, seen = movies[:200], [ids[[i, (i + 9) % 1500]] for i in range(200)]
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorts.append(1) or lexsort(keys))
    places, scores, _ = rec.best_movies(users, ids, movies, 5, seen)
    assert len(sorts) <= 3  # one for each step over the movies, not for each user
    for u, user in enumerate(users):
        order = [m for m in lexsort((ids, -(movies @ user))) if ids[m] not in seen[u]][:5]
        assert places[u].tolist() == order and scores[u].tolist() == (movies[order] @ user).tolist()


def test_movies_are_sent_to_few_user_blocks():
    assert rec.score_blocks(0, 0) == (1, 1) and rec.score_blocks(5000, 100) == (3, 1)
    assert rec.score_blocks(500_000, 4_000_000) == (4, 16)
    assert rec.score_blocks(4_000_000, 4_000_000) == (31, 16)


def test_similar_movies_in_many_blocks(spark, monkeypatch):
    for name, size in (("USERS_PER_BLOCK", 9), ("MOVIES_PER_BLOCK", 11)):
        monkeypatch.setattr(rec, name, size)
    test_similar_movies_match_all_cosines(spark)
