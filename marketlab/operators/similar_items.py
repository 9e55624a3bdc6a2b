"""Items that the same users rate alike, as a product of sparse matrix blocks.

The cosine of two items is a cell of the product of the rating matrix with itself.  Pairs
of items within a user would grow with the square of the user's ratings.  Instead items
are dealt into blocks and users into groups, and each pair of blocks is multiplied once for
each group of users.  A user with very many ratings then is one row in many small
products, and an item that everybody rates is spread over the groups.  Only sums leave a
task: one row for each pair of items that a group has in common.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlab.session import new_output_dir

# Items of a block, ratings of a product, and rows that are laid out at once.
BLOCK_ITEMS, CELL_RATINGS, DENSE_USERS = 512, 2_000_000, 1024

PRODUCTS = "a int, b int, dot double, common bigint"


def _laid_out(ratings: pd.DataFrame, items: np.ndarray, begin: int) -> tuple[np.ndarray, np.ndarray]:
    """Ratings of some users as a table of users by items, and which cells have one."""
    values, known = np.zeros((2, DENSE_USERS, len(items)))
    at = ratings["user"].to_numpy() - begin, np.searchsorted(items, ratings["item"].to_numpy())
    values[at], known[at] = ratings["rating"].to_numpy(), 1
    return values, known


def _multiply(cell: pd.DataFrame) -> pd.DataFrame:
    """Sum of products and number of common users for each pair of items of two blocks."""
    cell = cell.assign(user=pd.factorize(cell["user"])[0]).sort_values("user", kind="stable")
    low, high = int(cell["low"].iat[0]), int(cell["high"].iat[0])
    left, right = (cell[cell["block"] == b] for b in (low, high))
    a, b = np.unique(left["item"]), np.unique(right["item"])
    dot, common = np.zeros((2, len(a), len(b)))
    users = int(cell["user"].iat[-1]) + 1 if len(a) and len(b) else 0
    for begin in range(0, users, DENSE_USERS):
        (x, x_known), (y, y_known) = (
            _laid_out(side[slice(*np.searchsorted(side["user"], (begin, begin + DENSE_USERS)))], items, begin)
            for side, items in ((left, a), (right, b)))
        dot += x.T @ y
        common += x_known.T @ y_known
    i, j = np.nonzero(common)
    if low == high:
        i, j = i[i < j], j[i < j]
    return pd.DataFrame({"a": a[i], "b": b[j], "dot": dot[i, j], "common": common[i, j].astype(np.int64)})


def item_products(ratings: DataFrame, block_items: int = BLOCK_ITEMS, cell_ratings: int = CELL_RATINGS) -> DataFrame:
    """For each two items with a common user: ``a``, ``b``, ``dot`` and ``common``.

    ``ratings`` has one row per ``user`` and ``item``.  Every pair comes once.
    """
    size = ratings.agg(F.count(F.lit(1)), F.count_distinct("item")).first()
    blocks = -(-size[1] // block_items) or 1
    groups = -(-2 * size[0] // (blocks * cell_ratings)) or 1
    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    cells = ratings.withColumn("block", block) \
        .withColumn("group", F.pmod(F.xxhash64("user", F.lit("group")), F.lit(groups)).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return cells.groupBy("group", "low", "high").applyInPandas(_multiply, PRODUCTS) \
        .groupBy("a", "b").agg(F.sum("dot").alias("dot"), F.sum("common").alias("common"))


def similar_items(ratings: DataFrame, user: str, item: str, rating: str, k: int = 10) -> DataFrame:
    """The ``k`` items most similar to each item: ``item``, ``rank``, ``similar_id``, ``similarity``, ``common_users``.

    A user's rating of an item is the mean of all that they gave it.  Similarity is the
    cosine of two items over all users; without a rating a user counts as 0.  Only items
    with a common user are compared, and items whose ratings are all 0 take no part.
    Similarities that agree to 9 decimals are ordered by id.
    """
    spark = ratings.sparkSession
    folder = new_output_dir(spark, "similar-items")
    ratings.groupBy(F.col(user).alias("user"), F.col(item).alias("item")).agg(F.avg(rating).alias("rating")) \
        .write.parquet(f"{folder}/means")
    means = spark.read.parquet(f"{folder}/means")
    item_products(means).write.parquet(f"{folder}/products")
    products = spark.read.parquet(f"{folder}/products")
    # One row per item on each side; adaptive execution sends it to all tasks if it is small.
    squares = means.groupBy("item").agg(F.sum(F.col("rating") * F.col("rating")).alias("square")).where("square > 0")
    similarity = F.col("dot") / F.sqrt(F.col("square_a") * F.col("square_b"))
    scored = products.join(squares.toDF("a", "square_a"), "a").join(squares.toDF("b", "square_b"), "b") \
        .select("a", "b", similarity.alias("similarity"), F.col("common").alias("common_users"))
    both = scored.union(scored.select("b", "a", "similarity", "common_users"))
    best = Window.partitionBy("a").orderBy(F.round("similarity", 9).desc(), F.col("b"))
    return both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select(F.col("a").alias(item), "rank", F.col("b").alias("similar_id"), "similarity", "common_users")
