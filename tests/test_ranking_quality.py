"""Quality of recommended lists against plain loops."""

import math
import random

import pytest
from reelstream.operators.recommend import Factors, predict_pairs
from reelstream.plans import recommender


def plain_quality(users, movies, train, test, k):
    seen = {}
    for u, m, _ in train:
        seen.setdefault(u, set()).add(m)
    known = {m for _, m, _ in train}
    raters = {m: len({u for u, x, _ in train if x == m}) for m in known}
    liked = {}
    for u, m, r in test:
        if r > 4 and m in known and u in seen:
            liked.setdefault(u, set()).add(m)

    def mean(score):
        recall = ndcg = 0.0
        for u, wanted in liked.items():
            best = sorted(known - seen[u], key=lambda m: (-score(u, m), m))[:k]
            recall += len(wanted & set(best)) / len(wanted)
            ndcg += (sum(1 / math.log2(i + 2) for i, m in enumerate(best) if m in wanted)
                     / sum(1 / math.log2(i + 2) for i in range(min(k, len(wanted)))))
        return recall / len(liked), ndcg / len(liked)
    own = mean(lambda u, m: sum(a * b for a, b in zip(users[u], movies[m])))
    return (k, len(liked), *own, *mean(lambda u, m: raters[m]))


def test_scoring_takes_the_tuned_model(spark, odd):
    chosen = recommender.tune_recommender(spark, odd).where("chosen").first()
    path = recommender.tuned_model_path(spark, odd)
    model, split = Factors.load(spark, path), recommender.written_split(spark, odd)
    test = split.where("NOT is_train").select("userid", "movieid", "rating")
    error = recommender.rec.holdout_rmse(predict_pairs(test, model), split.where("is_train")).first()
    assert error.rmse == pytest.approx(chosen.rmse)
    lists = recommender.als_recommend_top_n(spark, odd, model_dir=path)
    pairs = lists.select("userid", "movieid", "rating")
    assert pairs.count() and predict_pairs(pairs, model).where("abs(prediction - rating) > 1e-4").count() == 0
