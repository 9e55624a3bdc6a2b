"""Predictions for users who joined after a factorisation model was fitted.

The item factors stay as they are.  A newcomer's own vector is the most likely one given
their first ratings, if vectors are spread as those of the known users and ratings scatter
around the predictions as the known users' do: a ridge regression that falls back on the
typical user where ratings are few.  Sums over the ratings are all it needs, so a newcomer
with very many ratings is as easy as one with two.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALSModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlab.operators.recommend import Columns


def order_of_arrival(rows: DataFrame, key: str, group: str, pos: str, bucket_size: int = 1 << 16) -> DataFrame:
    """Add ``nth``, a row's place among its key's rows by (group, pos), from 1, and ``n``, their number.

    Windows hold the rows of one key in a range of ``bucket_size`` positions, and one row for
    each such range, so that no task gets all rows of a frequent key.
    """
    bucket = [key, group, "_bucket"]
    dealt = rows.withColumn("_bucket", F.floor(F.col(pos) / bucket_size))
    sizes = dealt.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size"))
    of_key = Window.partitionBy(key)
    earlier = of_key.orderBy(group, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*bucket, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
                          F.sum("_size").over(of_key).alias("n"))
    return dealt.withColumn("_nth", F.row_number().over(Window.partitionBy(*bucket).orderBy(pos))) \
        .join(starts, bucket).withColumn("nth", F.col("_start") + F.col("_nth")).drop("_bucket", "_start", "_nth")


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)


def _solve(batches: Iterator[pa.RecordBatch], rank: int, precision: np.ndarray, pull: np.ndarray,
           noise: float) -> Iterator[pa.RecordBatch]:
    upper = np.triu_indices(rank)
    for batch in batches:
        sums = np.stack([c.to_numpy() for c in batch.columns[1:]], axis=1)
        products = np.zeros((len(batch), rank, rank))
        products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = sums[:, rank:]
        vectors = np.linalg.solve(products / noise + precision, (sums[:, :rank] / noise + pull)[:, :, None])[:, :, 0]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(vectors), pa.list_(pa.float64()))],
                                         [batch.schema.names[0], "vector"])


def newcomer_vectors(model: ALSModel, given: DataFrame, known: DataFrame, cols: Columns) -> DataFrame:
    """A ``vector`` for each user of ``given``, from the model and their own ratings alone.

    ``known`` are the ratings that the model was fitted on; they tell how users and ratings vary.
    """
    rank = model.rank
    items = model.itemFactors.select(F.col("id").alias(cols.item), "features")
    vectors = model.userFactors.select(array_to_vector("features").alias("v"), "features")
    mean = vectors.agg(Summarizer.mean(F.col("v"))).first()[0].toArray()
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    f = F.col("features")
    second = vectors.agg(*[F.avg(f[i].cast("double") * f[j]) for i, j in pairs]).first()
    spread = np.zeros((rank, rank))
    for (i, j), value in zip(pairs, second, strict=True):
        spread[i, j] = spread[j, i] = value - mean[i] * mean[j]
    precision = np.linalg.inv(spread + 1e-4 * np.eye(rank))
    error = F.col("prediction") - F.col(cols.rating)
    noise = max(model.transform(known).agg(F.avg(error * error)).first()[0], 1e-3)
    sums = given.join(items, cols.item).groupBy(cols.user).agg(
        *[F.sum(F.col(cols.rating) * f[i]).alias(f"r{i}") for i in range(rank)],
        *[F.sum(f[i].cast("double") * f[j]).alias(f"p{i}_{j}") for i, j in pairs])
    return sums.mapInArrow(partial(_solve, rank=rank, precision=precision, pull=precision @ mean, noise=noise),
                           f"{cols.user} int, vector array<double>")


def predict_newcomers(model: ALSModel, wanted: DataFrame, vectors: DataFrame, cols: Columns) -> DataFrame:
    """Add ``prediction`` to the rows of ``wanted`` whose user has a vector and whose item the model knows."""
    items = model.itemFactors.select(F.col("id").alias(cols.item), "features")
    return wanted.join(items, cols.item).join(vectors, cols.user) \
        .withColumn("prediction", _dot("features", "vector")).drop("features", "vector")
