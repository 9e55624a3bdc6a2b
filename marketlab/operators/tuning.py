"""Recommender settings chosen by measurement, and models measured on common rows."""

from __future__ import annotations

from dataclasses import replace
from itertools import product

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.operators import recommend as rec

RANKS, REGULARISATIONS = (5, 10, 20), (0.01, 0.05, 0.1)
FOLDS = 3


def fold_of(columns: list[str], folds: int, seed: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends only on the seed and the values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(folds)).cast("int")


def known_rows(test: DataFrame, train: DataFrame, cols: rec.Columns) -> DataFrame:
    """The rows of ``test`` whose user and item both occur in ``train``."""
    return test.join(train.select(cols.user).distinct(), cols.user, "left_semi") \
        .join(train.select(cols.item).distinct(), cols.item, "left_semi")


def squared_errors(model: ALSModel, rows: DataFrame, cols: rec.Columns) -> tuple[int, float]:
    """How many rows the model predicts, and the sum of their squared errors."""
    error = F.col("prediction") - F.col(cols.rating)
    found = rec.score(model, rows).agg(F.count(F.lit(1)), F.coalesce(F.sum(error * error), F.lit(0.0))).first()
    return found[0], found[1]


def cross_validate(ratings: DataFrame, cols: rec.Columns, base: rec.AlsSettings, ranks: tuple[int, ...] = RANKS,
                   regularisations: tuple[float, ...] = REGULARISATIONS, folds: int = FOLDS) -> DataFrame:
    """Error of each combination of rank and regularisation: one row per setting.

    Every row is predicted by a model that was fitted without its fold; equal rows share a
    fold, and rows whose user or item occurs in no other fold are left out.  ``best`` marks
    the lowest error; ties go to the lower rank, then to the stronger regularisation.  With
    nothing to predict all errors are null.  ``ratings`` are read many times and should be stored.
    """
    spark = ratings.sparkSession
    dealt = ratings.withColumn("fold", fold_of([cols.user, cols.item, cols.rating], folds, base.seed)).checkpoint()
    settings = [replace(base, rank=r, reg=g) for r, g in product(ranks, regularisations)]
    totals = {s: [0, 0.0] for s in settings}
    for fold in range(folds):
        train, test = dealt.where(F.col("fold") != fold), dealt.where(F.col("fold") == fold)
        test = known_rows(test, train, cols).checkpoint()
        if test.isEmpty():
            continue
        for s in settings:
            rows, error = squared_errors(rec.fit(train, cols, s), test, cols)
            totals[s][0] += rows
            totals[s][1] += error
    rmse = {s: (error / rows) ** 0.5 if rows else None for s, (rows, error) in totals.items()}
    best = min(settings, key=lambda s: (rmse[s] or 0.0, s.rank, -s.reg))
    return spark.createDataFrame([(s.rank, s.reg, totals[s][0], rmse[s], s == best) for s in settings],
                                 "rank int, regularisation double, scored_rows bigint, rmse double, best boolean")


def fit_best(results: DataFrame, ratings: DataFrame, cols: rec.Columns, base: rec.AlsSettings) -> ALSModel:
    """Fit the best setting of :func:`cross_validate` on all ratings."""
    best = results.where("best").first()
    return rec.fit(ratings, cols, replace(base, rank=best.rank, reg=best.regularisation))
