"""The joke recommender: offline evaluation and the one-model service.

``JokeService`` holds the cleaned ratings, the cleaned catalog and one fitted
model; each route takes a DataFrame of requests (many users or jokes at once)
and returns a DataFrame.  It keeps no global state: adding ratings returns a
new service with a refitted model, and concurrent callers each hold their own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import recommend as rec
from marketlab.operators import tuning
from marketlab.session import new_output_dir
from marketlab.sources.tables import read_table

JOKES = rec.Columns(user="user_id", item="joke_id", rating="rating")
SETTINGS = rec.AlsSettings(rank=10, max_iter=5, reg=0.01, seed=1)
TOP_K = 10


def clean_catalog(jokes: DataFrame) -> DataFrame:
    """Catalog rows with no null column; the text is kept unchanged."""
    return jokes.na.drop()


def rating_history(ratings: DataFrame, jokes: DataFrame, users: DataFrame) -> DataFrame:
    """Every complete rating by the requested users, with joke text; needs no model."""
    return rec.history(rec.complete_rows(ratings, JOKES), users, clean_catalog(jokes), JOKES) \
        .select("user_id", "joke_id", "rating", "joke_text")


@dataclass
class JokeService:
    ratings: DataFrame
    catalog: DataFrame
    model: ALSModel

    @classmethod
    def boot(cls, ratings: DataFrame, jokes: DataFrame) -> "JokeService":
        """Clean both inputs and fit the model before any request is served.

        The cleaned ratings are checkpointed to the cluster's checkpoint folder
        so that every route and refit reads the same rows without recomputing
        the cleaning.
        """
        clean = rec.complete_rows(ratings, JOKES).select(*JOKES.__dict__.values()).checkpoint()
        return cls(clean, clean_catalog(jokes), rec.fit(clean, JOKES, SETTINGS))

    def summary(self) -> DataFrame:
        """One row: ratings, distinct users and jokes, catalog size, rated jokes in the catalog."""
        catalog_ids = self.catalog.select(F.col("joke_id").alias("_cat")).distinct()
        flagged = self.ratings.join(catalog_ids, F.col("joke_id") == F.col("_cat"), "left")
        catalog_jokes = self.catalog.count()
        return flagged.agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("joke_id").alias("jokes"),
            F.lit(catalog_jokes).cast("bigint").alias("catalog_jokes"),
            F.count_distinct("_cat").alias("rated_in_catalog"))

    def top_jokes(self, users: DataFrame, k: int = TOP_K) -> DataFrame:
        """Route 'top ratings': the k best jokes per requested user, with text."""
        ranked = rec.top_items(self.model, JOKES, k, users)
        return (rec.attach_catalog(ranked, self.catalog, "joke_id")
                .select("user_id", "joke_id", "rank", "score", "joke_text"))

    def audience(self, jokes: DataFrame, k: int = TOP_K) -> DataFrame:
        """Route 'recommend joke': the k users predicted to like each joke most, with text."""
        ranked = rec.top_users(self.model, JOKES, k, jokes)
        return (rec.attach_catalog(ranked, self.catalog, "joke_id")
                .select("joke_id", "user_id", "rank", "score", "joke_text"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Route 'rating for joke': predictions for requested (user, joke) pairs."""
        return rec.predict_pairs(self.model, pairs, JOKES)

    def history(self, users: DataFrame) -> DataFrame:
        """Route 'history': every rating by the requested users, with joke text."""
        return rating_history(self.ratings, self.catalog, users)

    def top_unrated(self, users: DataFrame, k: int = TOP_K) -> DataFrame:
        return rec.top_unrated(self.model, self.ratings, users, JOKES, k)

    def add_ratings(self, batch: DataFrame) -> "JokeService":
        """Route 'give rating': append a batch and refit once, from scratch."""
        appended = rec.append_ratings(self.ratings, batch, JOKES).drop("origin").checkpoint()
        return JokeService(appended, self.catalog, rec.fit(appended, JOKES, SETTINGS))


def joke_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "joke_ratings"), read_table(spark, folder, "jokes")


def boot_service(spark: SparkSession, folder: str) -> JokeService:
    return JokeService.boot(*joke_tables(spark, folder))


def training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rec.complete_rows(read_table(spark, folder, "joke_ratings"), JOKES)


def complete_joke_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(spark, folder)


def joke_service_boot_job(spark: SparkSession, folder: str) -> DataFrame:
    return boot_service(spark, folder).summary()


def joke_rating_split_job(spark: SparkSession, folder: str) -> DataFrame:
    return rec.split_train_test(training_rows(spark, folder), JOKES)


@dataclass
class Evaluation:
    train: DataFrame
    test: DataFrame
    model: ALSModel
    scored: DataFrame


def evaluate(rows: DataFrame) -> Evaluation:
    """Seeded 80/20 split, fit on train, score the test rows the model knows."""
    split = rec.split_train_test(rows, JOKES).checkpoint()
    train = split.where(F.col("part") == "train").drop("part")
    test = split.where(F.col("part") == "test").drop("part")
    model = rec.fit(train, JOKES, SETTINGS)
    return Evaluation(train, test, model, rec.score(model, test))


def joke_holdout_predictions_job(spark: SparkSession, folder: str) -> DataFrame:
    ev = evaluate(training_rows(spark, folder))
    return ev.scored.select("user_id", "joke_id", "rating", "prediction")


def joke_recommender_evaluation(rows: DataFrame, out_dir: str) -> DataFrame:
    """The offline evaluation end to end.

    Writes the top 10 jokes of every user and the top 10 users of every joke
    (from the train model) under ``out_dir``; returns one row of split sizes,
    scored rows and holdout RMSE.
    """
    ev = evaluate(rows)
    rec.top_items(ev.model, JOKES, TOP_K).write.mode("overwrite").parquet(f"{out_dir}/top_jokes")
    rec.top_users(ev.model, JOKES, TOP_K).write.mode("overwrite").parquet(f"{out_dir}/top_users")
    train_rows, test_rows = ev.train.count(), ev.test.count()
    return rec.rmse(ev.scored, JOKES).select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(test_rows).cast("bigint").alias("test_rows"), "scored_rows", "rmse")


def joke_recommender_evaluation_job(spark: SparkSession, folder: str) -> DataFrame:
    return joke_recommender_evaluation(training_rows(spark, folder),
                                       new_output_dir(spark, "joke_recommender_evaluation"))


def joke_als_factors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Factor vectors of the model fitted on all complete joke ratings."""
    model = rec.fit(training_rows(spark, folder), JOKES, SETTINGS)
    return rec.factors(model, JOKES)


def joke_top10_for_all_users_job(spark: SparkSession, folder: str) -> DataFrame:
    model = rec.fit(training_rows(spark, folder), JOKES, SETTINGS)
    return rec.top_items(model, JOKES, TOP_K)


def joke_top10_users_for_all_jokes_job(spark: SparkSession, folder: str) -> DataFrame:
    model = rec.fit(training_rows(spark, folder), JOKES, SETTINGS)
    return rec.top_users(model, JOKES, TOP_K)


def joke_recommender_tuning(rows: DataFrame, out_dir: str) -> DataFrame:
    """Compare settings by cross-validation; the best one's model on all rows goes to ``out_dir/model``."""
    stored = rows.select(*JOKES.__dict__.values()).checkpoint()
    results = tuning.cross_validate(stored, JOKES, SETTINGS)
    if not stored.isEmpty():
        tuning.fit_best(results, stored, JOKES, SETTINGS).save(f"{out_dir}/model")
    return results


def joke_recommender_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    return joke_recommender_tuning(training_rows(spark, folder), new_output_dir(spark, "joke_recommender_tuning"))


COMPLETE_JOKE_RATINGS_SQL = """
SELECT user_id, joke_id, rating FROM joke_ratings
WHERE user_id IS NOT NULL AND joke_id IS NOT NULL AND rating IS NOT NULL
"""

JOKE_SERVICE_BOOT_SQL = """
WITH r AS (SELECT * FROM joke_ratings
           WHERE user_id IS NOT NULL AND joke_id IS NOT NULL AND rating IS NOT NULL),
c AS (SELECT * FROM jokes WHERE joke_id IS NOT NULL AND joke_text IS NOT NULL)
SELECT (SELECT count(*) FROM r) AS ratings, (SELECT count(DISTINCT user_id) FROM r) AS users,
       (SELECT count(DISTINCT joke_id) FROM r) AS jokes, (SELECT count(*) FROM c) AS catalog_jokes,
       (SELECT count(DISTINCT joke_id) FROM r WHERE joke_id IN (SELECT joke_id FROM c))
         AS rated_in_catalog
"""
