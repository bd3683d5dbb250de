"""Fits put equally many rows into each block of the solver."""

import pytest
from pyspark.sql import functions as F

from reelstream.operators import recommend as rec


def test_an_active_user_shares_a_block_with_fewer_others(spark):
    # Made-up ratings: user 1 gave a tenth of them, and all ids are odd.
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, 1).otherwise(F.col("id") * 2 - 20_001).alias("userid"))
    numbers = rec._even_numbers(rows, "userid", 8)
    moved = rows.withColumn("number", numbers.number(F.col("userid"))).withColumn("back", numbers.id(F.col("number")))
    assert moved.where("back != userid OR number != CAST(number AS INT)").count() == 0
    assert moved.agg(F.countDistinct("userid") == F.countDistinct("number")).first()[0]
    blocks = [r["count"] for r in moved.groupBy(F.pmod("number", F.lit(8))).count().collect()]
    assert len(blocks) == 8 and max(blocks) < 1.05 * 20_000 / 8


def test_ids_that_would_outgrow_the_solver_stay(spark):
    rows = spark.createDataFrame([(2**31 - 1,), (-2**31,), (5,)], "userid BIGINT")
    assert rec._even_numbers(rows, "userid", 8) is None


@pytest.mark.parametrize("first", [1, -40, 2**40])
def test_factors_have_the_ids_of_the_ratings(spark, monkeypatch, first):
    monkeypatch.setattr(rec, "ROWS_TO_EVEN", 1)
    # Made-up ratings of 60 users and 12 movies that follow from two numbers each.
    ratings = spark.range(720).select((F.col("id") % 60 + first).alias("userid"), (F.col("id") % 12 * 7 + F.floor(F.col("id") / 60) % 2).alias("movieid"),
                                      (1 + (F.col("id") % 60 % 4) * (F.col("id") % 12 % 3) / 2).cast("double").alias("rating"))
    model = rec.train_als(ratings, rank=4)
    for factors, column in ((model.userFactors, "userid"), (model.itemFactors, "movieid")):
        assert sorted(r["id"] for r in factors.collect()) == sorted(r[0] for r in ratings.select(column).distinct().collect())
    assert rec.holdout_rmse(rec.predict_pairs(ratings, model), ratings).first()["rmse"] < 0.2
