"""Collaborative filtering with Spark ML's ALS, generic over the kind of item.

Every function names its user, item and rating columns, so the same code serves
jokes and movies.  Scores come from the fitted factors only; top-k lists use
ALS's blocked scoring (``recommendFor*``), which keeps a bounded queue per key
instead of materialising every (user, item) pair.  Lists without rated items score
in blocks as well, as ALS can't leave items out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.functions.rows import evaluate_once


@dataclass(frozen=True)
class Columns:
    user: str = "user_id"
    item: str = "item_id"
    rating: str = "rating"


@dataclass(frozen=True)
class AlsSettings:
    """Explicit-feedback factorisation settings (rank 10, 5 rounds, regularisation 0.01).

    ``blocks`` is the number of user blocks ALS splits the factors into.  The start
    values depend on it, so it is a setting and does not follow the cluster: raise it for
    ratings that need more than ten tasks.

    ``item_blocks`` only deals out the work: explicit ALS computes the first item factors
    from the users' start values, so the model is the same for any number.  Each round
    sends a user's factors to every block that holds an item they rated, which is most of
    what a fit shuffles, and there are far fewer items than users.
    """

    rank: int = 10
    max_iter: int = 5
    reg: float = 0.01
    seed: int = 1
    blocks: int = 10
    item_blocks: int = 3


def complete_rows(df: DataFrame, cols: Columns) -> DataFrame:
    """Rows with a non-null user, item and rating, unchanged; repeats stay."""
    return df.na.drop(subset=[cols.user, cols.item, cols.rating])


def split_train_test(df: DataFrame, cols: Columns, train: float = 0.8, seed: int = 1,
                     precision: int = 1_000_000) -> DataFrame:
    """Add ``part`` = 'train' or 'test' from a seeded hash of the row's values.

    The choice depends only on the seed and the values (identical rows go
    together), never on partitioning or order, so reruns agree.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), cols.user, cols.item, cols.rating), F.lit(precision))
    return df.withColumn("part", F.when(h < F.lit(int(train * precision)), "train")
                         .otherwise("test"))


def fit(ratings: DataFrame, cols: Columns, settings: AlsSettings = AlsSettings()) -> ALSModel:
    """Fit explicit ALS; unknown users or items are dropped at scoring time."""
    als = ALS(userCol=cols.user, itemCol=cols.item, ratingCol=cols.rating,
              rank=settings.rank, maxIter=settings.max_iter, regParam=settings.reg,
              seed=settings.seed, coldStartStrategy="drop", implicitPrefs=False,
              numUserBlocks=settings.blocks, numItemBlocks=settings.item_blocks)
    return als.fit(ratings.select(cols.user, cols.item, cols.rating))


def factors(model: ALSModel, cols: Columns) -> DataFrame:
    """User and item factor vectors as (side, id, features)."""
    users = model.userFactors.select(F.lit(cols.user).alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit(cols.item).alias("side"), "id", "features")
    return users.unionByName(items)


def _whole_id(name: str) -> Column:
    """The id as an int; a null or any other number fails the job, as it does in ``model.transform``."""
    given = F.col(name)
    wrong = F.raise_error(F.lit(f"{name}: ids must be whole numbers in int range, not null"))
    return F.when(given.isNull() | (given != given.cast("int")), wrong).otherwise(given.cast("int"))


def score(model: ALSModel, rows: DataFrame, broadcast_bytes: int = 64 << 20) -> DataFrame:
    """Add ``prediction``; rows whose user or item the model has not seen are dropped.

    The values are those of ``model.transform``, which sends every row together with its
    user's factors to the row's item once the items exceed Spark's broadcast threshold.
    Here item factors of up to ``broadcast_bytes`` go to the rows instead.
    """
    users = model.userFactors.select(F.col("id").alias("_user"), F.col("features").alias("_user_factors"))
    items = model.itemFactors.select(F.col("id").alias("_item"), F.col("features").alias("_item_factors"))
    if items.count() * (4 * model.rank + 40) <= broadcast_bytes:
        items = F.broadcast(items)
    products = F.zip_with("_user_factors", "_item_factors", lambda u, i: u * i)
    user, item = model.getUserCol(), model.getItemCol()
    found = rows.withColumns({user: _whole_id(user), item: _whole_id(item)}) \
        .join(users, F.col(user) == F.col("_user")).join(items, F.col(item) == F.col("_item"))
    prediction = F.aggregate(products, F.lit(0.0).cast("float"), lambda total, p: total + p).alias("prediction")
    return evaluate_once(found, *rows.columns, prediction).na.drop(subset=["prediction"])


def rmse(scored: DataFrame, cols: Columns, prediction: str = "prediction") -> DataFrame:
    """Root-mean-square error and the number of scored rows."""
    err = F.col(prediction) - F.col(cols.rating)
    return scored.agg(F.count(F.lit(1)).alias("scored_rows"),
                      F.sqrt(F.avg(err * err)).alias("rmse"))


def predict_pairs(model: ALSModel, pairs: DataFrame, cols: Columns) -> DataFrame:
    """Predicted rating for distinct requested (user, item) pairs both known to the model."""
    distinct = pairs.select(cols.user, cols.item).distinct()
    return score(model, distinct).select(cols.user, cols.item, "prediction")


def _flatten(recs: DataFrame, key: str, other: str, k: int) -> DataFrame:
    """Arrays of (id, score) to rows ranked 1..n by score, ties to the lower id."""
    ordered = F.sort_array(F.transform(
        "recommendations",
        lambda r: F.struct((-r["rating"]).alias("neg"), r[other].alias("id"),
                           r["rating"].alias("score"))))
    return (recs.select(key, F.posexplode(F.slice(ordered, 1, k)).alias("pos", "r"))
            .select(key, F.col("r.id").alias(other), (F.col("pos") + 1).alias("rank"),
                    F.col("r.score").alias("score")))


def top_items(model: ALSModel, cols: Columns, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """The k best items per user (all users, or the distinct known ids in ``users``)."""
    recs = (model.recommendForAllUsers(k) if users is None
            else model.recommendForUserSubset(users.select(cols.user), k))
    return _flatten(recs, cols.user, cols.item, k)


def top_users(model: ALSModel, cols: Columns, k: int = 10, items: DataFrame | None = None) -> DataFrame:
    """The k users with the highest prediction per item (all, or those in ``items``)."""
    recs = (model.recommendForAllItems(k) if items is None
            else model.recommendForItemSubset(items.select(cols.item), k))
    return _flatten(recs, cols.item, cols.user, k)


def _best_in_block(users: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best items of one block for each user of another, without those the user has rated."""
    if users.empty or items.empty:
        return pd.DataFrame({"user": [], "item": [], "score": []})
    items = items.sort_values("item", ignore_index=True)
    ids = items["item"].to_numpy()
    scores = np.stack(users["features"]) @ np.stack(items["features"]).T
    for row, rated in enumerate(users["rated"]):
        if rated is not None:
            scores[row, np.searchsorted(ids, rated)] = -np.inf
    least = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[first], column[first]
    return pd.DataFrame({"user": users["user"].to_numpy()[row], "item": ids[column], "score": scores[row, column]})


def top_unrated(model: ALSModel, ratings: DataFrame, users: DataFrame, cols: Columns,
                k: int = 10, block_users: int = 2048, block_items: int = 4096) -> DataFrame:
    """The k best items each requested user has not rated in ``ratings``.

    Users and items are dealt into blocks.  A task scores one block of users on one
    block of items, leaves out what they have rated, and passes on k items a user at
    most; the best of these over all blocks remain.  So each pair is scored once, and
    neither a long history nor a large catalog has to fit into one task.  Ties go to
    the lower item id; users the model does not know give no rows.
    """
    wanted = users.select(F.col(cols.user).alias("id")).distinct().join(model.userFactors, "id") \
        .select(F.col("id").cast("int").alias("user"), "features")
    user_blocks = max(1, -(-wanted.count() // block_users))
    item_blocks = max(1, -(-model.itemFactors.count() // block_items))
    item_block = F.pmod(F.xxhash64("item"), F.lit(item_blocks)).cast("int").alias("item_block")
    items = model.itemFactors.select(F.col("id").alias("item"), "features")
    # Only items that the model knows can be in a block.
    rated = ratings.select(F.col(cols.user).cast("int").alias("user"), F.col(cols.item).cast("int").alias("item")) \
        .join(wanted, "user", "left_semi").join(items, "item", "left_semi") \
        .groupBy("user", item_block).agg(F.collect_set("item").alias("rated"))
    left = wanted.select("user", "features", F.explode(F.sequence(F.lit(0), F.lit(item_blocks - 1))).alias("item_block")) \
        .join(rated, ["user", "item_block"], "left") \
        .withColumn("user_block", F.pmod(F.xxhash64("user"), F.lit(user_blocks)).cast("int"))
    right = items.select("item", "features", item_block,
                         F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("user_block"))
    blocks = ["user_block", "item_block"]
    best = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)) \
        .applyInPandas(lambda u, i: _best_in_block(u, i, k), "user int, item int, score float")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item")))
    return best.withColumn("rank", rank).where(F.col("rank") <= k) \
        .select(F.col("user").alias(cols.user), F.col("item").alias(cols.item), "rank", "score")


def append_ratings(existing: DataFrame, batch: DataFrame, cols: Columns) -> DataFrame:
    """Existing rows plus batch rows, matched by column name and cast to int, int, double.

    Nothing is replaced or de-duplicated.  ``origin`` tells the two apart.  A
    batch value that does not fit its type fails the job (ANSI cast).
    """
    def typed(df: DataFrame, origin: str) -> DataFrame:
        return df.select(F.col(cols.user).cast("int").alias(cols.user),
                         F.col(cols.item).cast("int").alias(cols.item),
                         F.col(cols.rating).cast("double").alias(cols.rating),
                         F.lit(origin).alias("origin"))
    return typed(existing, "existing").unionByName(typed(batch, "new"))


def attach_catalog(rows: DataFrame, catalog: DataFrame, item: str) -> DataFrame:
    """Inner join with the item catalog; rows whose item is not listed drop out."""
    return rows.join(catalog, item, "inner")


def history(ratings: DataFrame, users: DataFrame, catalog: DataFrame, cols: Columns) -> DataFrame:
    """Every rating of the requested users whose item is in the catalog."""
    wanted = users.select(cols.user).distinct()
    return attach_catalog(ratings.join(wanted, cols.user, "left_semi"), catalog, cols.item)
