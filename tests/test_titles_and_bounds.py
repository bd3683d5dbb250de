"""Titles at the time of a rating, and top lists that stop early, against plain loops."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstream.operators import messages as msg
from reelstream.operators import recommend as rec
from reelstream.plans import feed
from reelstream.sources.tables import read_catalog


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_titles_as_of_match_a_plain_loop(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    classified = msg.classify_messages(feed.distinct_messages(spark, data_dir)).collect()
    titles = {r.movieid: [(None, -1, -1, r.title)] for r in read_catalog(spark, data_dir).collect()}
    for r in classified:
        if r.kind == "movie" and r.valid:
            titles.setdefault(r.m_movieid, []).append((r.msg_time, r.kafka_partition, r.msg_offset, r.m_title))
    got = {(r.topic, r.kafka_partition, r.msg_offset): r for r in feed.rating_titles_as_of(spark, data_dir).collect()}
    live = [r for r in classified if r.kind == "rating" and r.valid]
    assert len(got) == len(live) and live
    for r in live:
        row = got[r.topic, r.kafka_partition, r.msg_offset]
        before = [t for t in titles.get(r.r_movieid, []) if t[0] is None or t[0] <= row.given_at]
        since, _, _, title = max(before, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]), default=(None, 0, 0, None))
        assert (row.title, row.title_since) == (title, since)


@pytest.mark.parametrize("n", [1, 5, 700])
def test_lists_that_stop_early_equal_full_scoring(n):
    pick = np.random.default_rng(2)
    # Whole numbers, so that scores are exact and ties are real.
    movies = np.round(4 * pick.normal(size=(3000, 8)) * pick.exponential(size=(3000, 1)) ** 2)
    movies[1000:1500] = movies[:500]  # ties
    users, ids = np.round(4 * pick.normal(size=(40, 8))), pick.permutation(3000)
    users[0] = 0
    seen = [pick.choice(ids, 100 * (i % 3)) for i in range(len(users))]
    places, scores, scored = rec.best_movies(users, ids, movies, n, seen)
    for u, user in enumerate(users):
        full = movies @ user
        order = [m for m in np.lexsort((ids, -full)) if ids[m] not in set(seen[u].tolist())][:n]
        assert scores[u].tolist() == full[order].tolist() and places[u].tolist() == order
    assert n > 5 or scored < users.shape[0] * len(ids) / 2
