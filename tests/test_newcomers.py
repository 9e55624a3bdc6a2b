import numpy as np
from pyspark.sql import functions as F

from marketlab.operators.fold_in import order_of_arrival
from marketlab.plans import movie_service


def test_order_of_arrival_across_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 2).cast("int").alias("p"), F.expr("id div 2").alias("at"),
                                    (F.col("id") % 7 == 0).alias("who"))
    found = order_of_arrival(rows, "who", "p", "at", bucket_size=16).toPandas().sort_values(["who", "p", "at"])
    for _, group in found.groupby("who"):
        assert group["nth"].tolist() == list(range(1, len(group) + 1))
        assert set(group["n"]) == {len(group)}


def test_newcomers_are_predicted_better_than_by_the_mean(spark, sf001):
    messages = movie_service.message_ratings(spark, sf001)
    found = movie_service.newcomer_predictions(messages).toPandas()
    theirs = set(found["user_id"])
    others = messages.select("user_id", "rating").toPandas()
    mean = others[~others["user_id"].isin(theirs)]["rating"].mean()
    error = np.sqrt(((found["prediction"] - found["rating"]) ** 2).mean())
    assert np.isfinite(found["prediction"]).all()
    assert error < np.sqrt(((mean - found["rating"]) ** 2).mean())
    per_user = found.groupby("user_id").agg(rows=("given", "size"), given=("given", "first"))
    assert (per_user["given"] - per_user["rows"]).isin([0, 1]).all()


def test_a_newcomer_does_not_change_another(spark):
    """Made-up ratings: without one newcomer, the predictions for the others stay."""
    ratings = spark.range(4000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), (F.col("id") % 100).cast("int").alias("user_id"),
        (F.xxhash64("id") % 20 + 20).cast("int").alias("movie_id"), (F.abs(F.xxhash64("id", F.lit(1))) % 5 + 1.0).alias("rating"))
    everyone = {r["offset"]: r for r in movie_service.newcomer_predictions(ratings).collect()}
    left_out = min(r["user_id"] for r in everyone.values())
    fewer = movie_service.newcomer_predictions(ratings.where(F.col("user_id") != left_out)).collect()
    assert fewer and len(fewer) < len(everyone)
    for r in fewer:
        assert abs(r["prediction"] - everyone[r["offset"]]["prediction"]) < 1e-3
