"""Amount clustering: k-means on the amounts of distinct transfer profiles.

Points are the distinct (type, amount, is_fraud) combinations with a non-null
amount, so a repeated transfer carries no extra weight.  The only feature is
the amount, unscaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.operators import clustering as C
from marketlab.operators.transfers import distinct_amount_profiles
from marketlab.session import new_output_dir
from marketlab.sources.tables import read_table

K, SEED, MAX_ITER = 3, 1, 20


def amount_points(txn: DataFrame) -> DataFrame:
    return distinct_amount_profiles(txn).where(F.col("amount").isNotNull())


def cluster_amounts(txn: DataFrame) -> DataFrame:
    """Points with their cluster (by ascending centre) and that cluster's centre.

    The distinct points are checkpointed: k-means makes several passes over them.
    """
    points = amount_points(txn).checkpoint()
    model = C.fit_kmeans(points, "amount", K, SEED, MAX_ITER)
    return C.assign_clusters(model, points, "amount")


def transfer_amount_clustering(txn: DataFrame, out_dir: str) -> DataFrame:
    """Assignments, plus ``out_dir/centres`` (with point counts) and ``out_dir/silhouette``."""
    assigned = cluster_amounts(txn).checkpoint()
    C.cluster_centres(assigned).write.mode("overwrite").parquet(f"{out_dir}/centres")
    C.silhouette(assigned, "amount", "cluster").write.mode("overwrite").parquet(
        f"{out_dir}/silhouette")
    return assigned


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "money_transfers")


def transfer_amount_clustering_job(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_amount_clustering(ledger(spark, folder),
                                      new_output_dir(spark, "transfer_amount_clustering"))


def amount_cluster_centres_job(spark: SparkSession, folder: str) -> DataFrame:
    return C.cluster_centres(cluster_amounts(ledger(spark, folder)))


def type_silhouette_job(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette of the amounts when the transaction type is the cluster label."""
    points = amount_points(ledger(spark, folder)).where(F.col("type").isNotNull())
    return C.silhouette(points, "amount", "type")


# Brute-force silhouette over all pairs of points; the job uses the closed form.
TYPE_SILHOUETTE_SQL = """
WITH p AS (SELECT DISTINCT type, amount, is_fraud FROM money_transfers
           WHERE type IS NOT NULL AND amount IS NOT NULL),
pid AS (SELECT row_number() OVER () AS id, type, amount FROM p),
d AS (SELECT x.id, x.type AS xt, y.type AS yt,
             sum((x.amount - y.amount) * (x.amount - y.amount)) AS ss, count(*) AS cnt
      FROM pid x JOIN pid y ON x.id <> y.id GROUP BY x.id, x.type, y.type),
ab AS (SELECT id, max(CASE WHEN xt = yt THEN ss / cnt END) AS a,
              min(CASE WHEN xt <> yt THEN ss / cnt END) AS b
       FROM d GROUP BY id),
s AS (SELECT CASE WHEN a IS NULL OR greatest(a, b) = 0 THEN 0.0
                  ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT CASE WHEN (SELECT count(DISTINCT type) FROM p) < 2 THEN NULL ELSE avg(s) END AS silhouette
FROM s
"""
