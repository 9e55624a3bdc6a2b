"""A model that learns fraud from the ledger's first weeks and scores the later ones.

The features are SQL over a transfer's own columns, and part of the saved pipeline, so a
later job scores new transfers with the loaded model alone.  Nulls become features of
their own instead of dropping a row or spoiling its score, and a type that training never
saw simply is none of the known ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators.transfers import one_per_transaction
from marketlab.session import new_output_dir
from marketlab.sources.tables import read_table

# The first three weeks, in hours.
TRAINING_STEPS = 504
TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
# Score from which a transfer counts as suspected.
SUSPECTED = 0.5

_MONEY = ("amount", "old_balance_orig", "new_balance_orig", "old_balance_dest", "new_balance_dest")
# What balances say about a transfer; the ledger's sums don't always add up.
_DERIVED = {
    "emptied": "double(old_balance_orig > 0 and new_balance_orig = 0)",
    "share_taken": "amount / (old_balance_orig + 1)",
    "error_orig": "new_balance_orig + amount - old_balance_orig",
    "error_dest": "old_balance_dest + amount - new_balance_dest",
    "to_merchant": "double(name_dest like 'M%')",
    "hour": "double(step % 24)",
}
FEATURES = {
    **{f"is_{t.lower()}": f"double(type = '{t}')" for t in TYPES},
    **{c: f"double({c})" for c in _MONEY},
    **{f"no_{c}": f"double({c} is null)" for c in ("type", "name_dest", *_MONEY)},
    **_DERIVED,
}


def feature_stages() -> list:
    """Stages that add the vector ``features`` and keep all columns."""
    values = ", ".join(f"coalesce(nanvl({sql}, 0D), 0D) as _{name}" for name, sql in FEATURES.items())
    return [SQLTransformer(statement=f"SELECT *, {values} FROM __THIS__"),
            VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features")]


@dataclass
class FraudModel:
    """A fitted pipeline, or the one label that training held."""
    pipeline: PipelineModel
    constant: float | None = None

    def score(self, txn: DataFrame) -> DataFrame:
        """Add ``score``, the suspicion of fraud from 0 to 1; never null."""
        columns = txn.columns
        scored = self.pipeline.transform(txn)
        value = F.lit(self.constant) if self.constant is not None else vector_to_array("probability")[1]
        return scored.select(*columns, value.cast("double").alias("score"))


def fit_fraud_model(training: DataFrame, rounds: int = 20, depth: int = 5) -> FraudModel:
    """Fit boosted trees on ``is_fraud``.

    Fraud is rare, so its rows weigh as much as all others together.  With a single label
    there is nothing to tell apart, and every transfer gets the same score.
    """
    frauds, rows = training.agg(F.count_if(F.col("is_fraud") == 1), F.count(F.lit(1))).first()
    features = PipelineModel(feature_stages())
    if frauds in (0, rows):
        return FraudModel(features, float(frauds > 0))
    weight = F.when(F.col("is_fraud") == 1, (rows - frauds) / frauds).otherwise(1.0)
    ready = features.transform(training).select("features", F.col("is_fraud").cast("double").alias("label"), weight.alias("weight"))
    trees = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=rounds, maxDepth=depth,
                          seed=1, cacheNodeIds=False).fit(ready)
    return FraudModel(PipelineModel([*features.stages, trees]))


def detection_quality(scored: DataFrame, suspected: float = SUSPECTED) -> DataFrame:
    """Precision and recall of the model and of the ledger's own flag; null where undefined."""
    def row(name: str, said):
        return F.struct(F.lit(name).alias("detector"), F.count_if(said).alias("suspected"),
                        F.count_if(said & (F.col("is_fraud") == 1)).alias("caught"))

    counts = scored.agg(F.array(row("model", F.col("score") >= suspected), row("flag", F.col("is_flagged_fraud") == 1)).alias("d"),
                        F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    return counts.select(F.inline("d"), "frauds").select(
        "detector", "suspected", "caught", "frauds", F.try_divide("caught", "suspected").alias("precision"),
        F.try_divide("caught", "frauds").alias("recall"))


def fraud_detection(txn: DataFrame, out_dir: str, training_steps: int = TRAINING_STEPS) -> DataFrame:
    """Learn from transfers up to ``training_steps`` and score all later ones.

    Writes the fitted pipeline to ``out_dir/model``, the scores to ``out_dir/scores`` and
    :func:`detection_quality` to ``out_dir/quality``.
    """
    spark = txn.sparkSession
    one_per_transaction(txn).write.parquet(f"{out_dir}/transfers")
    records = spark.read.parquet(f"{out_dir}/transfers")
    model = fit_fraud_model(records.where(F.col("step") <= training_steps))
    model.pipeline.save(f"{out_dir}/model")
    model.score(records.where(F.col("step") > training_steps)) \
        .select("txn_id", "is_fraud", "is_flagged_fraud", "score").write.parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    detection_quality(scores).write.parquet(f"{out_dir}/quality")
    return scores


def fraud_detection_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud scores of every transfer after the first three weeks."""
    return fraud_detection(read_table(spark, folder, "money_transfers"), new_output_dir(spark, "fraud_detection_model"))
